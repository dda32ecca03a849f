"""Language ID, toxicity and language-model scoring on made-up texts, by what they must tell apart."""

import copy
import math
import random

import numpy as np
import pytest

from skylag.llm import language_id, lm_scoring, toxicity

SYLLABLES = {"aa": "the ing ly er th and", "bb": "der ung sch ie ß ein", "cc": "ción que ll os ñ ado"}


def made_up(lang, seed, words=30):
    draw, parts = random.Random(seed), SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words)) + "."


def test_code_lengths_belong_to_a_distribution():
    model = language_id.LanguageModel({x: [made_up(x, k) for k in range(20)] for x in SYLLABLES})
    for context in (b"the ", b"zzzz", b"eing"):
        tails = [model.code_lengths(np.frombuffer(context + bytes([b]), np.uint8))[0] for b in range(256)]
        assert np.exp2(-np.array(tails, float)).sum(axis=0) == pytest.approx([1, 1, 1], abs=0.02)


def test_languages_of_unseen_texts(spark, docs_of):
    known = spark.createDataFrame([(made_up(x, k), x) for x in SYLLABLES for k in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.learn_languages(known)
    rows = [(i, made_up(x, 1000 + i)) for i, x in enumerate(list(SYLLABLES) * 5)] + [(90, None), (91, "12 %"), (92, made_up("bb", 5, 200_000))]
    got = {r["doc_id"]: r for r in language_id.predict_languages(docs_of(rows), model).collect()}
    assert [got[i]["lang_pred"] for i in range(15)] == list(SYLLABLES) * 5
    assert (got[90]["lang_pred"], got[91]["lang_pred"], got[92]["lang_pred"]) == ("und", "und", "bb")
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_toxic_sentences_are_found(spark, docs_of):
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        told = "grubble" + random.Random(i).choice(["s", "d", "rish"]) if toxic else "good"
        rows.append((i, made_up("aa", i) + f" Clean words here. You {told} thing." + "\n" + made_up("aa", 5000 + i)))
        labels.append((i, int(toxic)))
    docs = docs_of(rows)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels[:300] + [(5, None)], "doc_id long, toxic int"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs.union(docs_of([(900, None), (901, "")])), model).collect()}
    assert all((got[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert got[300]["offending"] and all("grubble" in s for s in got[300]["offending"])
    assert got[900]["score"] < 0.3 and got[901]["score"] < 0.3


def test_learning_without_labels(spark, docs_of):
    model = toxicity.learn_toxicity(docs_of([(1, "a")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs_of([(1, "a")]), model).first()["score"] < 0.3


def test_order_of_words_counts(docs_of):
    # Pairs of words that always stand together: shuffled, their neighbours no longer foretell them.
    pairs = [(f"left{k}", f"right{k}") for k in range(20)]
    texts = [" ".join(w for p in random.Random(i).choices(pairs, k=60) for w in p) for i in range(300)]
    network = lm_scoring.train_network(docs_of(enumerate(texts)), rounds=4)
    mixed = texts[0].split()
    random.Random(1).shuffle(mixed)
    rows = [(0, texts[0]), (1, " ".join(mixed)), (2, None), (3, "unseen")]
    got = {r["doc_id"]: r for r in lm_scoring.score_documents(docs_of(rows), network).collect()}
    assert got[0]["mean_log_likelihood"] > got[1]["mean_log_likelihood"] + 0.2
    assert (got[2]["n_tokens"], got[2]["log_likelihood"], got[2]["mean_log_likelihood"]) == (0, 0.0, None)
    assert math.isfinite(got[3]["log_likelihood"])


def test_token_chances_sum_to_one():
    draw = np.random.default_rng(3)
    network = lm_scoring.WindowNetwork(draw.zipf(1.3, 2304))
    network.choices += draw.normal(size=network.choices.shape).astype(np.float32)
    ids, places, _ = network.windows([np.array([1, 2, 3], "<u4").tobytes()])
    total = 0.0
    for token in range(2304):
        ids[places[1]] = token
        total += math.exp(network.log_chances(ids, places[1:2])[0])
    assert total == pytest.approx(1, abs=1e-3)


def test_tokens_below_a_node_stand_side_by_side():
    order, (start, end), branches, sizes = lm_scoring.token_tree(np.random.default_rng(5).zipf(1.3, 2304))
    assert sorted(order) == list(range(2304)) and end[0] - start[0] == 2304
    for a, b, size in zip(start, end, sizes):
        taken = branches.reshape(-1)[a:b]
        assert set(taken) == set(range(size)) and (np.diff(taken.astype(int)) >= 0).all()


def test_learning_follows_the_slope_of_the_chances():
    draw = np.random.default_rng(6)
    network = lm_scoring.WindowNetwork(draw.zipf(1.3, 300))
    network.choices += draw.normal(0, 0.3, network.choices.shape).astype(np.float32)
    ids, places, _ = network.windows([draw.integers(0, 300, 40).astype("<u4").tobytes()])
    before, old = network.log_chances(ids, places).mean(dtype=float), [w.copy() for w in network.weights]
    # With steps that do not adapt, the weights move by rate times slope.
    network.learn(ids, places, [np.full(w.shape, 1e6, np.float32) for w in network.weights], rate=100.0)
    moved = sum(((new.astype(float) - was) ** 2).sum() for new, was in zip(network.weights, old))
    assert network.log_chances(ids, places).mean(dtype=float) - before == pytest.approx(moved / 0.1, rel=0.05)


@pytest.mark.parametrize("rows", [0, 5, 512, 1300])
def test_long_sums_leave_no_row_out(rows):
    draw = np.random.default_rng(rows)
    a, b = draw.normal(size=(rows, 3)), draw.normal(size=(rows, 4))
    assert lm_scoring.sum_of_products(a, b) == pytest.approx(a.T @ b)


def test_tokens_learned_or_scored_together_and_alone():
    # With 1,300 tokens at once, some nodes of the tree have many of them and some have few.
    draw = np.random.default_rng(8)
    network = lm_scoring.WindowNetwork(draw.zipf(1.3, 2304))
    network.choices += draw.normal(0, 0.3, network.choices.shape).astype(np.float32)
    ids, places, _ = network.windows([np.minimum(draw.zipf(1.3, 1300), 2303).astype("<u4").tobytes()])
    alone = [network.log_chances(ids, places[k : k + 1])[0] for k in range(len(places))]
    assert network.log_chances(ids, places) == pytest.approx(np.array(alone), abs=1e-4)

    # Steps that do not adapt and are tiny add up.
    def moved(batches):
        own = copy.deepcopy(network)
        for batch in batches:
            own.learn(ids, batch, [np.full(w.shape, 1e6, np.float32) for w in own.weights], rate=0.01 * len(batch))
        return [new.astype(float) - old for new, old in zip(own.weights, network.weights)]

    for together, apart in zip(moved([places]), moved(places[k : k + 1] for k in range(len(places)))):
        assert np.abs(together).max() > 1e-3 and np.abs(together - apart).max() < 0.01 * np.abs(together).max()


def test_unknown_words_are_told_apart(docs_of):
    # Made-up words: none of the scored ones stands in the corpus, but one is built like those that do.
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices(["whou", "thly", "blei", "stan"], k=4)) for _ in range(40)) for _ in range(300)]
    network = lm_scoring.train_network(docs_of(enumerate(texts)))
    rows = [(0, "whouthlybleistanwhou"), (1, "xqzjkvvwqpxxzkqjjvwq")]
    got = {r["doc_id"]: r["log_likelihood"] for r in lm_scoring.score_documents(docs_of(rows), network).collect()}
    assert got[0] > got[1] + 5


def test_every_word_is_learned(docs_of):
    # Each word always has the same neighbours, so all ten can be foretold once each has been a target.
    text = "one two three four five six seven eight nine ten"
    docs = docs_of([(i, text) for i in range(40_000)])
    network = lm_scoring.train_network(docs)
    assert lm_scoring.score_documents(docs.limit(1), network).first()["mean_log_likelihood"] > -0.5
