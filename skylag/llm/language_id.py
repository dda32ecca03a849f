"""Predict a text's language by prediction by partial matching (PPM) over bytes.

For each language, a tree of contexts of up to four bytes holds how often each byte followed.
An unseen byte escapes to the next shorter context. The counts are frozen after training, so a
text's exact code length is a sum of table entries; the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.tokens import word_ids

UNKNOWN = "und"
#: Bytes of context.
ORDER = 4
#: About this many characters of each language are learned from; what else there is adds little.
SAMPLE_CHARS = 400_000
PIECE_CHARS = 500
#: Bytes scored at a time.
CHUNK = 1 << 19
#: Texts read at a time.
TEXTS = 1000
#: Code length per byte of a guess among all bytes.
GUESS_BITS = 8.0

LETTER = re.compile(r"[^\W\d_]")
#: ASCII letters in lower case; other ASCII bytes tell nothing about the language.
FOLD = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def folded(text: str) -> bytes:
    return b" ".join(text.encode("utf-8", "surrogatepass").translate(FOLD).split())


def grams(text: np.ndarray, size: int) -> np.ndarray:
    """Codes of the `size` bytes that end at each place from `size` - 1 on."""
    code = np.zeros(len(text) - size + 1, np.uint64)
    for k in range(size):
        code = code << np.uint64(8) | text[k : len(text) - size + 1 + k]
    return code


class LanguageModel:
    """Code lengths in bits of a byte after its context, for all languages side by side."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        trees = [self._tree(np.frombuffer(b" " * ORDER + b" ".join(map(folded, texts[x])), np.uint8)) for x in self.languages]
        many = len(trees)
        keys = [np.unique(np.concatenate([np.arange(256, dtype=np.uint64) if n == 0 else t[n][0] for t in trees])) if trees else np.arange(256, dtype=np.uint64) for n in range(ORDER + 1)]
        starts = np.cumsum([0, *map(len, keys)])
        self.cost = np.zeros((starts[-1], many), np.float32)
        self.escape = np.zeros((starts[-1], many), np.float32)
        for language, tree in enumerate(trees):
            for n, known in enumerate(keys):
                own, cost, contexts, escape, root = tree[n]
                if n:
                    shorter = np.searchsorted(keys[n - 1], known & np.uint64((1 << 8 * n) - 1))
                    context = starts[n - 1] + np.searchsorted(keys[n - 1], known >> np.uint64(8))
                    bits = self.cost[starts[n - 1] + shorter, language] + self.escape[context, language]
                else:
                    bits = np.full(256, root + GUESS_BITS, np.float32)
                bits[np.searchsorted(known, own)] = cost
                self.cost[starts[n] : starts[n + 1], language] = bits
                if n < ORDER:  # as a context of the next longer ones
                    self.escape[starts[n] + np.searchsorted(known, tree[n + 1][2]), language] = tree[n + 1][3]
        self._index([k | np.uint64(n << 56) for n, k in enumerate(keys)])

    @staticmethod
    def _tree(text: np.ndarray) -> list[tuple]:
        """For each context length: grams, their code lengths, contexts, their escapes, the root's escape."""
        levels, known, chance = [], np.empty(0, np.uint64), np.empty(0)
        for n in range(ORDER + 1):
            own, times = np.unique(grams(text, n + 1), return_counts=True)
            contexts, at, follow = np.unique(own >> np.uint64(8), return_inverse=True, return_counts=True)
            total = np.bincount(at, times) + follow
            lower = chance[np.searchsorted(known, own & np.uint64((1 << 8 * n) - 1))] if n else np.full(len(own), 1 / 256)
            # Bytes that were seen here are not coded by an escape; the others share their part.
            escape = -np.log2(follow / total / np.maximum(1 - np.bincount(at, lower), 1e-6))
            known, chance = own, times / total[at]
            levels.append((own, -np.log2(chance), contexts, escape, float(escape[0]) if n == 0 else 0.0))
        return levels

    def _index(self, keys: list[np.ndarray]) -> None:
        """Hash table from gram to row, with open addressing."""
        keys = np.concatenate(keys)
        self.bits = int(len(keys) * 3).bit_length()
        self.slots, self.rows = np.full(1 << self.bits, np.uint64(2**64 - 1)), np.full(1 << self.bits, -1, np.int32)
        waiting, at = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            free = self.rows[at] < 0
            place, first = np.unique(at[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self.slots[place], self.rows[place] = keys[waiting[chosen]], waiting[chosen]
            left = np.ones(len(waiting), bool)
            left[chosen] = False
            waiting, at = waiting[left], (at[left] + 1) & (len(self.rows) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Rows of grams, -1 for unseen ones."""
        at = self._slot(keys)
        found = np.where(self.slots[at] == keys, self.rows[at], -1)
        waiting = np.flatnonzero((found < 0) & (self.rows[at] >= 0))
        at = at[waiting]
        while len(waiting):
            at = (at + 1) & (len(self.rows) - 1)
            hit = self.slots[at] == keys[waiting]
            found[waiting[hit]] = self.rows[at[hit]]
            left = ~hit & (self.rows[at] >= 0)
            waiting, at = waiting[left], at[left]
        return found

    def code_lengths(self, text: np.ndarray) -> np.ndarray:
        """Bits of each byte from place ORDER on, in each language."""
        code = grams(text, ORDER + 1)
        bits = np.zeros((len(code), len(self.languages)), np.float32)
        waiting = np.arange(len(code))
        for n in range(ORDER, -1, -1):
            row = self.find(code & np.uint64((1 << 8 * (n + 1)) - 1) | np.uint64(n << 56))
            hit = row >= 0
            if n == ORDER and hit.all():
                return self.cost[row]
            bits[waiting[hit]] += self.cost[row[hit]]
            waiting, code = waiting[~hit], code[~hit]
            if n and len(waiting):
                context = self.find(code >> np.uint64(8) & np.uint64((1 << 8 * n) - 1) | np.uint64(n - 1 << 56))
                seen = context >= 0
                bits[waiting[seen]] += self.escape[context[seen]]
        return bits

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language. A chunk may hold many texts or part of one."""
        bits = np.zeros((len(texts), len(self.languages)))
        lead = b" " * ORDER
        sizes = np.array([len(t) + ORDER for t in texts], np.int64)
        ends = np.cumsum(sizes)
        joined = np.frombuffer(lead.join([b"", *texts]), np.uint8)
        for a in range(ORDER, len(joined), CHUNK):
            b = min(a + CHUNK, len(joined))
            each = self.code_lengths(joined[a - ORDER : b])
            of = np.searchsorted(ends, [a, b - 1], "right")
            cuts = np.concatenate([[a], ends[of[0] : of[1]]])
            # The spaces that lead a text belong to it; they cost the same for each text.
            bits[of[0] : of[1] + 1] += np.add.reduceat(each, cuts - a, axis=0, dtype=np.float64)
        return bits


def learn_languages(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from pieces drawn evenly from all texts with a language, each distinct piece once."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    chars = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect()}
    if not chars:
        return LanguageModel({})
    share = F.create_map(*(F.lit(x) for k, n in chars.items() for x in (k, min(1.0, sample_chars / max(n, 1)))))
    start = F.explode(F.sequence(F.lit(0), F.length("text"), F.lit(PIECE_CHARS))).alias("start")
    drawn = F.pmod(F.xxhash64("text_hash", "start"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    pieces = rows.select("lang", "text", F.xxhash64("text").alias("text_hash"), start).where(drawn)
    texts: dict[str, list[str]] = {k: [] for k in chars}
    for r in pieces.select("lang", F.expr(f"substr(text, start + 1, {PIECE_CHARS})").alias("piece")).distinct().orderBy("lang", "piece").collect():
        texts[r["lang"]].append(r["piece"])
    return LanguageModel(texts)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score and bits_per_byte to every row, from its whole text.

    score is the chance of the predicted language against the others. A text that is null or has
    no letter is `und` with score 0 and no bits. Columns of `docs` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "bits_per_byte")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())]
    schema = T.StructType([*docs.schema.fields, *added])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # workers are reused, and may still hold the words of a tokenizer
        model = shared.value
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            at = batch.schema.names.index(text_col)
            texts = [x.as_py() or "" for x in batch.column(at)]
            usable = [i for i, t in enumerate(texts) if model.languages and LETTER.search(t)]
            langs, scores, per_byte = [UNKNOWN] * len(texts), [0.0] * len(texts), [None] * len(texts)
            coded = [folded(texts[i]) for i in usable]
            bits = model.text_bits(coded)
            for i, text, own in zip(usable, coded, bits):
                best = int(np.argmin(own))
                langs[i] = model.languages[best]
                scores[i] = float(1 / np.exp2(np.maximum(own[best] - own, -1000)).sum())
                per_byte[i] = float(own[best] / (ORDER + len(text)))
            columns = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(per_byte, pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], names=schema.names)

    return docs.mapInArrow(predict, schema)
