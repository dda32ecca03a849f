"""Count the tokens of texts under byte-pair merges, many words at a time in numpy.

A tokenizer file names pairs of symbols in the order in which they merge. All words of a batch lie
in one array of symbols; in each step every word applies its own lowest-ranking pair, wherever the
word holds it. What is left when no pair merges is the number of tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
#: How byte-level tokenizers part a text into words before they merge bytes.
WORDS = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: From here on, libraries disagree about characters that are new to Unicode.
OTHER_SCRIPTS = re.compile("[԰-\U0010ffff]")
#: Characters looked at together, and a place where any text can be cut without parting a word.
SLICE = 1 << 19
SAFE_CUT = re.compile(r"\S(?=\s)")
#: Known words that a task keeps, and the characters that such a word has at most.
KNOWN_WORDS, KNOWN_CHARS = 200_000, 40
#: Rank of a pair that does not merge.
NEVER = np.iinfo(np.int32).max


class PairMerges:
    """The merges of a byte-level tokenizer file."""

    def __init__(self, path: str | None = None):
        from tokenizers import pre_tokenizers

        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), encoding="utf-8") as f:
            file = json.load(f)
        model, added = file["model"], file["added_tokens"]
        if file["normalizer"] or file["pre_tokenizer"]["type"] != "ByteLevel" or file["pre_tokenizer"]["add_prefix_space"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only plain byte-level vocabularies are supported")
        special = sorted((t["content"] for t in added), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)

        ids = model["vocab"]
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._of_byte = np.full(256, -1, np.int64)
        # These characters together hold every byte that UTF-8 uses.
        for char in map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]):
            for byte, symbol in zip(char.encode(), written.pre_tokenize_str(char)[0][0]):
                self._of_byte[byte] = ids[symbol]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right, joined = (np.array([ids[x] for x in side], np.int64) for side in (*zip(*pairs), [a + b for a, b in pairs]))
        self._base = max(ids.values()) + 1
        keys = left * self._base + right
        order = np.argsort(keys)
        self._keys, self._ranks, self._joined = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, NEVER).astype(np.int32), joined

        made = np.full(self._base, -1)
        made[joined] = np.arange(len(joined))
        if len(set(joined)) < len(joined) or (np.maximum(made[left], made[right]) >= np.arange(len(joined))).any():
            raise ValueError("a pair merges before its own parts exist")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self._base + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], NEVER)

    def tokens_of(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word; none of the words is empty."""
        raw = [w.encode() for w in words]
        counts = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols, word = self._of_byte[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), counts)
        rank = np.full(len(symbols), NEVER, np.int32)
        rank[:-1] = np.where(word[1:] == word[:-1], self._rank(symbols[:-1], symbols[1:]), NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            at = np.flatnonzero((rank == lowest) & (rank != NEVER))
            # In a row of one symbol, pairs overlap: the first, third and so on merge.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            counts -= np.bincount(word[at], minlength=len(counts))
            symbols[at] = self._joined[rank[at]]
            keep = lowest != NEVER  # words that are done leave
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            symbols, word, rank, at = symbols[keep], word[keep], rank[keep], place[at]
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            last = near == len(symbols) - 1
            following = np.where(last, near, near + 1)
            rank[near] = np.where(~last & (word[near] == word[following]), self._rank(symbols[near], symbols[following]), NEVER)
        return counts

    def words_of(self, text: str) -> tuple[list[str], int]:
        """(the words of a text, how many special tokens stand between them)."""
        parts = self._special.split(text)
        words = []
        for part in parts:
            if OTHER_SCRIPTS.search(part):
                words += [part[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(part)]
            else:
                words += WORDS.findall(part)
        return words, len(parts) - 1

    def slices(self, text: str) -> Iterator[str]:
        """A text in parts that can be tokenized on their own."""
        at = 0
        while len(text) - at > SLICE:
            cut = SAFE_CUT.search(text, at + SLICE)
            while cut and any(m.start() < cut.end() < m.end() for m in self._special.finditer(text, max(at, cut.end() - 100), cut.end() + 100)):
                cut = SAFE_CUT.search(text, cut.end())
            if not cut:
                break
            yield text[at : cut.end()]
            at = cut.end()
        yield text[at:]


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Add n_bytes (UTF-8) and n_tokens to every row, from its whole text.

    `tokenizer` is the file of a byte-level vocabulary, `byte_bpe_50k.json` in the folder that
    TOKENIZER_DIR names on the worker by default. Special tokens written in a text count as one
    token each. A null text counts as empty, with no tokens. Rows keep their number and repeat as
    they did; columns called like the new ones are replaced.
    """
    added = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    docs = docs.drop(*(f.name for f in added))
    schema, at = T.StructType([*docs.schema.fields, *added]), docs.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, known = PairMerges(tokenizer), {}

        def count_slices(parts: list[tuple[int, str]], totals: np.ndarray) -> None:
            found = [(row, *merges.words_of(text)) for row, text in parts]
            new = list(set().union(*(words for _, words, _ in found)).difference(known))
            sizes = dict(zip(new, merges.tokens_of(new).tolist())) if new else {}
            known.update(sizes)
            for row, words, special in found:
                totals[row] += special + sum(map(known.__getitem__, words))
            if len(known) > KNOWN_WORDS:
                known.clear()
            else:
                for word in new:
                    if len(word) > KNOWN_CHARS:
                        del known[word]

        for batch in batches:
            totals, parts, size = np.zeros(batch.num_rows, np.int64), [], 0
            for row, text in enumerate(batch.column(at)):
                for part in merges.slices(text.as_py() or ""):
                    parts.append((row, part))
                    size += len(part)
                    if size >= SLICE:
                        count_slices(parts, totals)
                        parts, size = [], 0
            count_slices(parts, totals)
            n_bytes = pc.fill_null(pc.binary_length(batch.column(at)), 0).cast(pa.int64())
            yield pa.record_batch([*batch.columns, n_bytes, pa.array(totals)], names=schema.names)

    return docs.mapInArrow(count, schema)
