"""Token blocks and packing against the tokenizer itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylag.llm import packing, token_store
from skylag.llm.storage import new_path
from skylag.llm.tokens import WordIds

TEXTS = [None, "", " \n ", "Hello, WORLD!", "don't 4a5 ... x).", "ΟΔΟΣ İstanbul ﬁ é é", "a<|endoftext|>b <|ENDOFTEXT|>", "word\x1cword\u0085x", "tail " * 3000]


def plain_ids(text, end):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("ids", [
    [], [0], [5] * 1000, [2**32 - 1, 0, 7], list(range(70000)),
    [random.Random(1).choice([3, 9, 49407, 70]) for _ in range(5000)],
])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert token_store.decode_ids(*token_store.encode_ids(ids), len(ids)).tolist() == ids.tolist()


def test_new_plain_words_skip_the_normalizer(monkeypatch):
    # Made-up words.
    text = "Vorgelt, it's o'Trame/b2c ÖRBELŦ (straße) ŉaĸ \"'s don'tx"
    words, asked = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda word: asked.append(word) or encode(word))
    assert np.frombuffer(words.text_ids(text), "<u4").tolist() == plain_ids(text, 1)[:-1]
    assert not any(c.isalpha() and len(word) > 3 for word in asked for c in word)


def test_store_keeps_all_ids_in_order(spark, docs_of):
    rows = [(i, t) for i, t in enumerate(TEXTS * 2)] + [(3, "again"), (None, "no id")]
    random.Random(2).shuffle(rows)
    path = new_path(spark, "test_blocks")
    token_store.write_token_blocks(docs_of(rows), path)
    got = sorted(token_store.read_token_blocks(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in got) == sorted((str(i), plain_ids(t, 1)) for i, t in rows)
    ends = np.cumsum([r["n_tokens"] for r in got])
    assert [r["start"] for r in got] == [0, *ends[:-1]]


def test_sequences_hold_every_piece_once(docs_of):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(0, None)]
    pieces = packing.token_pieces(docs_of(rows), max_tokens=64)
    placed = packing.pack_best_fit(pieces, max_tokens=64).collect()
    whole = {}
    for r in placed:
        whole.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in whole.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    total = sum(len(plain_ids(t, 0)) for _, t in rows)
    assert sum(r["length"] for r in placed) == total
    assert len(whole) <= -(-total // 64) + 1


def test_written_sequences_hold_the_tokens(spark, docs_of):
    path = new_path(spark, "test_sequences")
    found = packing.write_sequences(docs_of(enumerate(TEXTS)), path).collect()
    whole = {r["sequence_id"]: r["ids"] for r in spark.read.parquet(path).collect()}
    texts = {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["piece"])):
        part = whole[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert (r["ids"], r["ids_crc32"]) == (part, zlib.crc32(part))
        texts[r["doc_id"]] = texts.get(r["doc_id"], b"") + part
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in texts.items()} == {i: plain_ids(t, 0) for i, t in enumerate(TEXTS)}
    assert sum(map(len, whole.values())) == sum(map(len, texts.values()))


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_plan_respects_every_capacity(rule):
    counts = {n: 1 + n * 7 % 13 for n in range(1, 65, 3)}
    plan = packing.best_fit_plan(counts, (64, 5, 2 * 64**2 / 2), rule)
    bins = {}
    for length, first, end, sequence, each, offset in plan.tolist():
        for rank in range(first, end):
            bins.setdefault(sequence + (rank - first) // each, []).append((offset + (rank - first) % each * length, length))
    assert sum(len(b) for b in bins.values()) == sum(counts.values())
    for parts in bins.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        assert len(parts) <= 5 and sum(n for _, n in parts) <= 64 and sum(n * n for _, n in parts) <= 64**2
    with pytest.raises(ValueError):
        packing.best_fit_plan({65: 1}, (64, 5, 1e9))


@pytest.mark.parametrize("further", [(float("inf"), float("inf")), (64, 64**2)])
def test_piece_goes_where_least_room_is_left(further):
    plan = packing.best_fit_plan({37: 2, 31: 1, 28: 1, 3: 1}, (64, *further))
    assert plan[0].tolist() == [3, 0, 1, 2, 1, 59]


def test_empty_table(spark, docs_of):
    assert packing.write_sequences(docs_of([]), new_path(spark, "test_sequences")).count() == 0
    assert packing.pack_best_fit(packing.token_pieces(docs_of([]))).count() == 0
