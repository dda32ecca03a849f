"""Mine phrases whose words occur together far more often than apart, one language at a time.

Counts come from suffix trees that are cut at the longest phrase, built in parts. First the corpus is
counted by words and by pairs of words. Every phrase that matters starts with a frequent pair, so only
suffixes with such a prefix are gathered. Prefixes are grouped so that the suffixes of a group fit in a
task's memory, and those that alone exceed it are made longer. Each group is sorted into its own
subtree, where a phrase occurs as often as the leaves below it say.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.storage import stored

MAX_WORDS, MIN_COUNT, PER_LANGUAGE = 5, 100, 2000
UNKNOWN = "und"
#: Upper-case letters are lowered, marks and line ends part the text, tabs are spaces.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\r\v\f\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
BREAK = b"\n"
#: Bytes of text, and words, that a task looks at together.
TEXT_BYTES, WORDS = 1 << 20, 1 << 20
#: Distinct words that a task keeps.
KNOWN_WORDS = 300_000
#: Suffixes in one group of prefixes.
GROUP = 1 << 20
#: Bits that tell frequent words and pairs from most others, whatever the size of the corpus.
FILTER_BITS = 27


def texts_of(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words and breaks) of all texts, long ones in parts that end at a break."""
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
        text, at = text.as_py().translate(LETTERS), 0
        while at < len(text):
            end = text.find(BREAK, at + TEXT_BYTES) if len(text) - at > TEXT_BYTES else -1
            end = len(text) if end < 0 else end
            yield lang, text[at:end].replace(BREAK, b" \n ").split(b" ")
            at = end


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n): how often each word occurs; a null word stands for all of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def result() -> Iterator[pa.RecordBatch]:
            for lang, words in counts.items():
                words.pop(b"", None)
                words.pop(BREAK, None)
                found = [pa.array([*words, None], pa.binary()).cast(pa.string()), pa.array([*words.values(), words.total()], pa.int64())]
                yield pa.record_batch([pa.array([lang] * len(found[0])), *found], names=["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, words in texts_of(batch):
                counts.setdefault(lang, Counter()).update(words)
                if sum(map(len, counts.values())) > KNOWN_WORDS:
                    yield from result()
        yield from result()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Filter:
    """A set of 64-bit hashes that may hold some more than were put in; its size is fixed."""

    def __init__(self, hashes: DataFrame):
        slot = F.shiftrightunsigned(F.col("hash"), 64 - FILTER_BITS)
        bits = F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS int)))").alias("bits")
        found = hashes.select(slot.alias("slot")).groupBy(F.shiftrightunsigned("slot", 6).alias("at")).agg(bits).toArrow()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy()
        self.bits = self.bits.view(np.uint64)

    def __contains__(self, hashed: int) -> bool:
        return bool(int(self.bits[hashed >> 70 - FILTER_BITS]) >> (hashed >> 64 - FILTER_BITS & 63) & 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - FILTER_BITS)
        return self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0


class WordHashes(dict):
    """Word of one language -> its hash, as `xxhash64(lang, word)` in Spark; 0 for breaks and infrequent words."""

    def __init__(self, lang: str, frequent: Filter):
        super().__init__()
        self._seed, self._frequent = xxhash.xxh64_intdigest(lang.encode(), 42), frequent

    def __missing__(self, word: bytes) -> int:
        hashed = 0 if word == BREAK else xxhash.xxh64_intdigest(word, self._seed)
        self[word] = hashed = hashed if hashed in self._frequent else 0
        return hashed


def hashed_words(batches: Iterator[pa.RecordBatch], frequent: Filter) -> Iterator[np.ndarray]:
    """The texts as hashes of their words, many texts at a time, with a 0 wherever a phrase cannot go on."""
    known: dict[str, WordHashes] = {}
    parts, size = [], 0
    for batch in batches:
        for lang, words in texts_of(batch):
            of_lang = known.setdefault(lang, WordHashes(lang, frequent))
            parts.append(np.fromiter(map(of_lang.__getitem__, filter(None, [*words, BREAK])), np.uint64))
            size += len(parts[-1])
            if sum(map(len, known.values())) > KNOWN_WORDS:
                known.clear()
            if size > WORDS:
                yield np.concatenate(parts)
                parts, size = [], 0
    if parts:
        yield np.concatenate(parts)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each prefix, given by its own hash, with the word after it."""
    both = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ both >> np.uint64(29)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each word with the one after it; 0 where either is missing."""
    a, b = words[:-1], words[1:]
    return np.where((a != 0) & (b != 0), mixed(a, b), 0)


def over_texts(docs: DataFrame, frequent: Filter, schema: str, found: Callable[[np.ndarray], pa.RecordBatch]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    return docs.mapInArrow(lambda batches: map(found, hashed_words(batches, shared.value)), schema)


def count_pairs(docs: DataFrame, frequent: Filter) -> DataFrame:
    """(hash, n) of pairs of frequent words."""

    def count(words: np.ndarray) -> pa.RecordBatch:
        pairs, n = np.unique(pair_hashes(words), return_counts=True)
        return pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], names=["hash", "n"])

    return over_texts(docs, frequent, "hash long, n long", count).where("hash != 0").groupBy("hash").agg(F.sum("n").alias("n"))


class Suffixes:
    """Cuts texts into suffixes: the words from each place on, at most `max_words`, as long as each two in a row are frequent.

    A suffix is the hashes of its words, filled up with zeros. It is dealt by its first two words, or
    by as many more as it takes until no prefix exceeds a group; `heavy` knows the prefixes of two
    words, three words and so on that do.
    """

    def __init__(self, pairs: Filter, max_words: int):
        self.pairs, self.max_words, self.heavy = pairs, max_words, []

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(distinct suffixes in order, how often each occurs)."""
        pairs = pair_hashes(words)
        goes_on = np.append((pairs != 0) & self.pairs.holds(pairs), False)
        start = np.flatnonzero(goes_on)
        rows, held = np.zeros((len(start), self.max_words), ">u8"), np.ones(len(start), bool)
        for k in range(self.max_words):
            at = np.minimum(start + k, len(words) - 1)
            rows[held, k] = words[at[held]]
            held &= goes_on[at]
        return add_up(rows, np.ones(len(rows), np.int64))

    def prefixes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the prefix by which each suffix is dealt, whether all shorter ones are heavy)."""
        prefix, heavy = mixed(rows[:, 0], rows[:, 1]), np.ones(len(rows), bool)
        for words, known in enumerate(self.heavy, 2):
            heavy &= known.holds(prefix)
            prefix = np.where(heavy, mixed(prefix, rows[:, words]), prefix)
        return prefix, heavy


def add_up(rows: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in order, and the sum of `n` for each."""
    keys = np.ascontiguousarray(rows, ">u8").view(np.dtype((np.void, 8 * rows.shape[1]))).ravel()
    order = np.argsort(keys, kind="stable")
    rows, n = rows[order].astype(np.uint64), n[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))) if len(rows) else np.empty(0, np.int64)
    return rows[first], np.add.reduceat(n, first) if len(rows) else n


def heavy_prefixes(docs: DataFrame, frequent: Filter, cut: Suffixes, group: int) -> DataFrame:
    """(hash, n) of the prefixes that are a word longer than the heavy ones known so far."""
    shared = docs.sparkSession.sparkContext.broadcast(cut)

    def count(words: np.ndarray) -> pa.RecordBatch:
        rows, n = shared.value.of(words)
        prefix, heavy = shared.value.prefixes(rows)
        prefix, n = add_up(prefix[heavy][:, None], n[heavy])
        return pa.record_batch([pa.array(prefix.ravel().view(np.int64)), pa.array(n)], names=["hash", "n"])

    return over_texts(docs, frequent, "hash long, n long", count).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") > group)


def _binary(rows: np.ndarray, cuts: np.ndarray | None = None) -> pa.Array:
    """Rows of numbers as Arrow binary values, one for each row or for all rows between two cuts."""
    cuts = np.arange(len(rows) + 1) if cuts is None else cuts
    ends = (cuts * rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def count_in_subtree(rows: np.ndarray, leaves: np.ndarray, min_count: int, heavy: list[Filter]) -> Iterator[pa.RecordBatch]:
    """(phrase, n) of the nodes of a subtree, from its sorted suffixes and how often each occurs.

    Heavy prefixes have leaves in several subtrees, so they are given whatever their count here.
    """
    alike = np.vstack([np.zeros(rows.shape[1], bool), np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1)])
    prefix = rows[:, 0]
    for depth in range(2, rows.shape[1] + 1):
        prefix = mixed(prefix, rows[:, depth - 1])
        first = np.flatnonzero(~alike[:, depth - 1])
        n = np.add.reduceat(leaves, first)
        kept = n >= min_count
        if depth - 2 < len(heavy):
            kept |= heavy[depth - 2].holds(prefix[first])
        kept &= rows[first, depth - 1] != 0
        yield pa.record_batch([_binary(rows[first[kept], :depth].astype(">u8")), pa.array(n[kept])], names=["phrase", "n"])


def count_phrases(docs: DataFrame, frequent: Filter, pairs: DataFrame, min_count: int, max_words: int, group: int) -> DataFrame:
    """(phrase, n) of all phrases of two words or more that occur at least `min_count` times.

    `pairs` are the frequent pairs of words with their counts. Each is the prefix of as many suffixes.
    """
    cut = Suffixes(Filter(pairs), max_words)
    groups = -(-(pairs.agg(F.sum("n")).first()[0] or 1) // group)
    heavy = pairs.where(F.col("n") > group)
    while len(cut.heavy) < max_words - 2 and not heavy.isEmpty():
        cut.heavy.append(Filter(heavy))
        heavy = stored(heavy_prefixes(docs, frequent, cut, group), "heavy_prefixes")
    shared = docs.sparkSession.sparkContext.broadcast(cut)

    def deal(words: np.ndarray) -> pa.RecordBatch:
        rows, n = shared.value.of(words)
        to = (shared.value.prefixes(rows)[0] % np.uint64(groups)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        to = to[order]
        cuts = np.append(np.flatnonzero(np.diff(to, prepend=-1)), len(to))
        return pa.record_batch([pa.array(to[cuts[:-1]]), _binary(rows[order], cuts), _binary(n[order], cuts)], names=["group", "suffixes", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def subtree() -> Iterator[pa.RecordBatch]:
            rows, n = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*held), (np.uint64, np.int64)))
            return count_in_subtree(*add_up(rows.reshape(-1, max_words), n), min_count, shared.value.heavy)

        for batch in batches:
            for k, to in enumerate(batch["group"].to_pylist()):
                if to != now and held:
                    yield from subtree()
                    held = []
                now = to
                held.append((batch["suffixes"][k].as_py(), batch["n"][k].as_py()))
        if held:
            yield from subtree()

    dealt = over_texts(docs, frequent, "group long, suffixes binary, n binary", deal)
    found = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(count, "phrase binary, n long")
    return found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def as_bytes(hashed: Column) -> Column:
    return F.unhex(F.lpad(F.hex(hashed), 16, "0"))


def part(phrase: str, first: Column | int, words: Column | int) -> Column:
    """So many words of a phrase from the given one on, the first being 0."""
    return F.substring(F.col(phrase), F.lit(first) * 8 + 1, F.lit(words) * 8)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, per_language: int = PER_LANGUAGE, contained_percent: int = 100, group: int = GROUP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and parted at `. , ; : ! ?` and line ends; words are what spaces
    and tabs part. A phrase has 2 to `max_words` words in a row and occurs `a` times, at least
    `min_count`. Cut in two, its parts occur `l` and `r` times, and all words of the language `n`
    times. The score is 1000 * a * n / (l * r), rounded down, at the cut where it is lowest (the
    first of equal ones). Phrases are left out if a longer one that holds them occurs at
    least `contained_percent` of a hundred times as often.

    The first `per_language` phrases by score, `a` and phrase are returned. A null language is
    `und`; null texts count as empty. `group` bounds the suffixes that a task holds.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = stored(count_words(docs).where((F.col("n") >= min_count) | F.col("word").isNull()), "word_counts")
    words = counted.where("word IS NOT NULL").withColumn("hash", F.xxhash64("lang", "word"))
    frequent = Filter(words)
    pairs = stored(count_pairs(docs, frequent).where(F.col("n") >= min_count), "pair_counts")
    phrases = stored(count_phrases(docs, frequent, pairs, min_count, max_words, group), "phrase_counts")
    size = (F.octet_length("phrase") / 8).cast("int")

    # A phrase inside a much longer one is also inside the one that is longer by a word.
    longer = phrases.select("n", F.explode(F.array(part("phrase", 0, size - 1), part("phrase", 1, size - 1))).alias("phrase")).groupBy("phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").where(F.coalesce(F.col("longer") * 100 < F.col("n") * contained_percent, F.lit(True))).select("phrase", F.col("n").alias("a"))

    known = stored(words.select(as_bytes(F.col("hash")).alias("id"), "lang", "word", "n"), "words")
    spelled = kept.select("phrase", F.posexplode(F.transform(F.sequence(F.lit(0), size - 1), lambda k: part("phrase", k, 1))).alias("at", "id")).join(known.drop("n"), "id")
    spelled = spelled.groupBy("phrase").agg(F.any_value("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("phrase", "lang", F.array_join("words.word", " ").alias("written"))

    counts = phrases.unionByName(known.select(F.col("id").alias("phrase"), "n"))
    left, right = (counts.select(F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("left", "l"), ("right", "r")))
    cuts = kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part("phrase", 0, F.col("k")), "right": part("phrase", F.col("k"), size - F.col("k"))})
    cuts = cuts.join(left, "left").join(right, "right").join(spelled, "phrase").join(counted.where("word IS NULL").select("lang", F.col("n").alias("total")), "lang")
    # Products of three counts need more than 64 bits.
    score = F.expr("(1000BD * CAST(a AS decimal(16, 0)) * CAST(total AS decimal(16, 0))) div (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(19, 0)))")
    best = cuts.groupBy("lang", "written", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "written"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long"), F.col("written").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
