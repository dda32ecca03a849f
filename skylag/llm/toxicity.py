"""Score texts for toxicity and name the sentences at fault, learned from labels of whole texts.

Multiple-instance learning: every sentence gets a chance of being toxic, and a text is toxic
unless all of its sentences are clean (noisy-or). Only texts have labels; training finds the
sentences, and in them the words and word beginnings, that explain them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 18
#: Labelled texts of each class to learn from, and the longest of them.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 50_000
#: A word is described by itself and by its beginnings, so that its inflections count as well.
BEGINNINGS = (3, 4, 5)
STEPS = 300
#: Likelihood ratio from which a word or beginning counts as a sign.
MIN_RATIO = 12.0
#: Words that a worker remembers at a time.
REMEMBERED = 1_000_000

EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[int]:
    """Buckets of a word; none if it has no letter or digit."""
    word = EDGES.sub("", word).lower()
    if not word:
        return []
    parts = ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def words_of(text: str | None) -> list[str]:
    """Words with their punctuation; a line break ends a sentence as a full stop does."""
    return text.replace("\n", " . ").split() if text else []


def ends_sentence(word: str) -> bool:
    return word[-1] in ".!?"


def telling(bucket: np.ndarray, toxic: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Buckets found in toxic texts more often than chance allows, by the likelihood ratio.

    bucket, toxic: one entry for each text that has the bucket. Rare words that happen to stand
    in one class only would otherwise explain the training texts, and no others.
    """
    bad, all_of = np.bincount(bucket, toxic, BUCKETS), np.bincount(bucket, minlength=BUCKETS)
    share = label.mean()
    good = all_of - bad
    ratio = 2 * (bad * np.log(np.maximum(bad, 1e-9) / np.maximum(all_of * share, 1e-9)) + good * np.log(np.maximum(good, 1e-9) / np.maximum(all_of * (1 - share), 1e-9)))
    return (ratio > MIN_RATIO) & (bad > all_of * share)


class ToxicityModel:
    def __init__(self, texts: list[str], toxic: list[int], class_weights: tuple[float, float] = (1.0, 1.0), steps: int = STEPS):
        """Learn by gradient descent. class_weights: of clean and toxic texts, to restore their share."""
        self.weights, self.bias = np.zeros(BUCKETS), -6.0
        known: dict[str, list[int]] = {}
        bucket, sentence, doc_of = [], [], []
        for doc, text in enumerate(texts):
            seen: set[int] = set()
            for word in words_of(text):
                if word not in known:
                    known[word] = features(word)
                seen.update(known[word])
                if ends_sentence(word) and seen:
                    bucket.extend(seen)
                    sentence.extend([len(doc_of)] * len(seen))
                    doc_of.append(doc)
                    seen = set()
            bucket.extend(seen)
            sentence.extend([len(doc_of)] * len(seen))
            doc_of.append(doc)
        if not bucket or len(set(toxic)) < 2:
            self.bias = 6.0 if toxic and all(toxic) else -6.0
            return
        bucket, sentence, doc_of = (np.array(x, np.int32) for x in (bucket, sentence, doc_of))
        label = np.array(toxic, float)
        pairs = np.unique(bucket.astype(np.int64) * len(texts) + doc_of[sentence])
        common = telling(pairs // len(texts), label[pairs % len(texts)], label)
        bucket, sentence = bucket[common[bucket]], sentence[common[bucket]]
        of_doc = np.where(label == 1, class_weights[1], class_weights[0])
        of_doc = of_doc / of_doc.sum()
        squares, square = np.full(BUCKETS, 1e-12), 1e-12
        for _ in range(steps):
            z = np.clip(self.bias + np.bincount(sentence, self.weights[bucket], len(doc_of)), -30, 30)
            p = 1 / (1 + np.exp(-z))
            clean = np.exp(np.bincount(doc_of, np.log1p(-p), len(texts)))
            pull = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * of_doc
            slope = pull[doc_of] * p
            step = np.bincount(bucket, slope[sentence], BUCKETS) + 1e-6 * self.weights
            squares += step**2
            square += slope.sum() ** 2
            self.weights -= 0.5 * step / np.sqrt(squares) * common
            self.bias -= 0.2 * slope.sum() / np.sqrt(square)


class Scorer:
    """Scores texts; remembers each word's weight."""

    def __init__(self, model: ToxicityModel):
        self.model, self.number = model, {}
        self.weight, self.ends = np.zeros(0), np.zeros(0, bool)

    def _learn(self, words: set[str]) -> None:
        if len(self.number) + len(words) > REMEMBERED:
            self.number, self.weight, self.ends = {}, np.zeros(0), np.zeros(0, bool)
        new = [w for w in words if w not in self.number]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        weights = self.model.weights
        self.weight = np.concatenate([self.weight, [sum(weights[i] for i in features(w)) for w in new]])
        self.ends = np.concatenate([self.ends, np.array([ends_sentence(w) for w in new], bool)])

    def batch(self, texts: list[str | None], offending: float) -> tuple[list[float], list[list[str]]]:
        """For each text its score and the sentences that score `offending` or more."""
        words = [words_of(t) for t in texts]
        self._learn(set().union(*words))
        scores, found = [], []
        for own in words:
            number = np.fromiter(map(self.number.__getitem__, own), np.int64, len(own))
            ends = np.flatnonzero(self.ends[number]) + 1
            starts = np.concatenate([[0], ends[ends < len(own)]])
            z = self.model.bias + (np.add.reduceat(self.weight[number], starts) if len(own) else np.zeros(1))
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            scores.append(float(-np.expm1(np.log1p(-p).sum())))
            bad = np.flatnonzero(p >= offending)
            found.append([" ".join(own[starts[k] : starts[k + 1] if k + 1 < len(starts) else None]) for k in bad])
        return scores, found


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most `sample_texts` labelled texts of each class, drawn by a hash of their id.

    Drawn texts of more than `sample_chars` characters are left out, which bounds the sample's size on
    the driver. Scoring has no such limit.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)").distinct()
    counts = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(sample_texts) for k in (0, 1)]
    # At most two samples of ids: small enough to send to every executor.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "id")
    texts = texts.where(F.length("text") <= sample_chars).dropDuplicates(["id", "toxic"])
    rows = sorted((tuple(r) for r in texts.select("toxic", "text", F.xxhash64("id")).collect()), key=lambda r: (r[2], r[0]))
    weights = tuple(max(1.0, counts.get(k, 0) / sample_texts) for k in (0, 1))
    return ToxicityModel([r[1] for r in rows], [r[0] for r in rows], weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.3, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1) and offending (sentences) to every row, from its whole text.

    A text without words, null included, counts as one empty sentence. Columns of `docs` with
    these names are replaced.
    """
    docs = docs.drop("score", "offending")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.names.index(text_col))
            scores, found = [], []
            for at in range(0, len(column), 1000):
                some = scorer.batch([x.as_py() for x in column[at : at + 1000]], offending)
                scores += some[0]
                found += some[1]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))], names=schema.names)

    return docs.mapInArrow(score, schema)
