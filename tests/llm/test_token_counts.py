"""Token counts against the tokenizer library itself."""

import os
import random

import pytest
from tokenizers import Tokenizer

from skylag.llm import token_counts

#: Pieces of made-up text that words, white space and special tokens are tested with.
PIECES = ["a", "b", "aa", "é", " ", "  ", "\n", "\t", "<|endoftext|>", "<|END|>", "'s", "'S", "1", "中文字符", "😀", "՘", "x" * 50, "\x85", "\x00", "ab" * 40, "…"]


def texts(many, most):
    draw = random.Random(3)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, most))) for _ in range(many)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_counts_equal_the_library(docs_of, tokenizer):
    rows = [(i, t) for i, t in enumerate(texts(300, 40))] + [(1, None), (2, ""), (2, ""), (None, "no id"), (7, "long text, " * 60_000)]
    docs = docs_of(rows).withColumnRenamed("source", "n_tokens")
    found = token_counts.count_tokens(docs).collect()
    assert [(r["doc_id"], r["text"]) for r in found] == rows
    for r in found:
        text = r["text"] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_long_texts_are_cut_between_words(monkeypatch, tokenizer):
    monkeypatch.setattr(token_counts, "SLICE", 50)
    merges = token_counts.PairMerges()
    for text in texts(300, 200):
        parts = list(merges.slices(text))
        assert "".join(parts) == text
        assert sum(len(tokenizer.encode(p, add_special_tokens=False).ids) for p in parts) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_empty_table(docs_of):
    found = token_counts.count_tokens(docs_of([]))
    assert found.columns == ["doc_id", "text", "source", "n_bytes", "n_tokens"] and found.count() == 0
