"""Each stage of the corpus pipeline on a small made-up corpus: what goes, what is cut, what stays."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.test_tokens import plain_ids

WORDS = {
    "en": "the of and to in is that it was for on are with they at this have from river mountain bread".split(),
    "de": "der die und das ist nicht ein sich auf für werden aus hat dass sie nach wird bei Brücke straße".split(),
}


def text(seed, lang="en", sentences=12):
    draw = random.Random(seed)
    return "".join(" ".join(draw.choices(WORDS[lang], k=9)).capitalize() + ". " for _ in range(sentences))


SHARED, ITEM = text(1000, sentences=5), text(2000, sentences=3)
CLEAN = {i: text(i, "de" if i % 3 == 0 else "en") for i in range(30)}
ROWS = CLEAN | {
    40: SHARED + text(40), 41: text(41) + SHARED,  # a passage that two documents share
    50: text(5).replace("bread", "bread", 1), 51: text(5),  # copies of document 5
    60: text(60) + ITEM + text(61),  # holds a benchmark item
    70: None, 71: "", 72: "12345 !!! 678",  # no language
}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents after each stage, and the packed pieces."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "de" if i % 3 == 0 and i < 30 else "en", len(t or ""), "kept") for i, t in ROWS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, ranges string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        found[name] = docs
    found["run"] = corpus_pipeline.run(spark, folder)
    return found


def texts(docs):
    assert docs.columns == ["doc_id", "text", "lang", "n_chars", "ranges"]
    rows = docs.collect()
    assert all(r["n_chars"] == len(r["text"]) and r["ranges"] == "kept" for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_only_texts_without_language_go(stages):
    assert texts(stages["language ID"]) == {i: t for i, t in ROWS.items() if i < 70}


def test_repeated_passages_are_cut_once(stages):
    found = texts(stages["line dedup"])
    assert found[40] == ROWS[40] and found[41].strip() == text(41).strip()
    assert 50 not in found and 51 not in found  # nothing is left of whole copies
    assert {i: found[i] for i in CLEAN} == CLEAN


def test_clean_documents_are_no_duplicates(stages):
    assert texts(stages["SimHash near-dedup"]) == texts(stages["line dedup"])


def test_benchmark_text_is_cut(stages):
    found = texts(stages["benchmark decontamination"])
    assert ITEM.strip() not in found[60] and found[60].startswith(text(60)[:-2]) and text(61).strip() in found[60]
    assert {i: found[i] for i in CLEAN} == CLEAN


def test_all_tokens_are_packed(stages):
    want = {i: plain_ids(t, 0) for i, t in texts(stages["benchmark decontamination"]).items()}
    for packed in (stages["best-fit packing"], stages["run"]):
        found = {}
        for r in packed.orderBy("doc_id", "piece").collect():
            found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        assert found == want
