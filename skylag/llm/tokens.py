"""Token ids of texts, from a tokenizer file that treats words between spaces on their own."""

from __future__ import annotations

import functools
import os
import re

DEFAULT_VOCABULARY = "word_bpe_49k.json"
#: Latin letters with one written form each.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
#: Words of such letters and of ASCII digits and marks, and the pieces that the tokenizer takes them apart into.
PLAIN = re.compile(f"[!-~{LETTERS}]+")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")


class WordIds(dict):
    """Word -> its ids as little-endian unsigned 32-bit integers.

    A tokenizer's cost lies in words it has not seen; language repeats most words. The cache
    is emptied when it reaches `limit` words, which bounds a worker's memory.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._limit = limit

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, word: str) -> bytes:
        if "<|" in word or not PLAIN.fullmatch(word):
            ids = self._encode(word)
        elif (lower := word.lower()) != word:
            ids = self[lower]
        elif len(pieces := PIECES.findall(word)) > 1:
            ids = b"".join([self[piece] for piece in pieces])
        elif word.isalpha():
            # Normalising changes nothing here, and there is nothing to split.
            text = word if word.isascii() else self._bytes.pre_tokenize_str(word)[0][0]
            ids = b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(text)])
        else:
            ids = self._encode(word)
        if len(self) >= self._limit:
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text counts as empty."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


@functools.lru_cache(maxsize=1)
def word_ids(path: str | None = None) -> WordIds:
    """This process's cache for the tokenizer file at `path`.

    The file must be one of byte pairs whose vocabulary is lower case, and that drops white space and
    splits words into runs of letters, single digits, English endings like 's and runs of marks. Without a
    path it is the `word_bpe_49k.json` in the folder that TOKENIZER_DIR names on the worker.
    """
    return WordIds(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
