"""Find and remove passages of benchmark items in training documents.

Each shard of documents is indexed once (an FM-index over words), then all windows of the
benchmark are searched in it together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.storage import stored

WINDOW = 10
#: Characters of benchmark text that are searched in one pass and held by each worker.
PASS_CHARS = 32_000_000
#: Words of one index.
SHARD_WORDS = 1 << 20
#: Every such position of a piece is kept, to locate what is found.
SAMPLE_EVERY = 8

#: Upper case to lower case; everything but digits, letters and non-ASCII bytes to a space.
FOLD = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


class Windows:
    """The distinct windows of benchmark items and the items that hold each of them."""

    def __init__(self, items: list[tuple[object, str | None]], size: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        of: dict[tuple[int, ...], set[int]] = {}
        self.item_ids: list[object] = []
        for number, (item_id, text) in enumerate(items):
            self.item_ids.append(item_id)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - size + 1) if ids else 0):
                of.setdefault(tuple(ids[at : at + size]), set()).add(number)
        self.patterns = list(of)
        self.items = [sorted(x) for x in of.values()]
        self.lengths = np.array([len(p) for p in self.patterns], np.int64)
        self.shortest = int(self.lengths.min()) if of else 0
        self.longest = int(self.lengths.max()) if of else 0


class Ranks:
    """Wavelet matrix: for each bit of the symbols a bit vector with counts."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("<u8")
            counts = np.bitwise_count(packed).astype(np.int64)
            self.levels.append((bit, packed, np.cumsum(counts) - counts, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        low = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(low)

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where `at` leads in the last level; minus the place of 0, the symbol's count before it."""
        for bit, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, at)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def symbol_at(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros(len(at), np.int64)
        for bit, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, at)
            here = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            symbol |= here << bit
            at = np.where(here, zeros + ones, at - ones)
        return symbol


class FmIndex:
    """Index of pieces of word ids (from 1) that finds and locates phrases inside them."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        """ids: all pieces, one after the other, each followed by a 0."""
        n, ends = len(ids), np.cumsum(lengths + 1) - 1
        rank = ids.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))  # ends differ, so that suffixes of copies do as well
        step = 1
        while True:
            following = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])
            key = rank * (rank.max() + 1) + following
            order = np.argsort(key, kind="stable")
            rises = np.diff(key[order], prepend=-1) > 0
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(rises) - 1
            if rises.all():
                break
            step *= 2
        self.ranks = Ranks(ids[order - 1], int(ids.max()).bit_length())
        counts = np.bincount(ids)
        symbols = np.arange(len(counts))
        self.first = np.cumsum(counts) - counts - self.ranks.place(symbols, np.zeros(len(counts), np.int64))
        self.counts = counts
        within = order - np.repeat(ends - lengths, lengths + 1)[order]
        kept = within % SAMPLE_EVERY == 0
        self.sampled_rows, self.sampled = np.flatnonzero(kept), order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows [from, to) of the phrases (all of one length) that occur, from their last word on."""
        known = (phrases < len(self.counts)).all(axis=1)
        found = np.flatnonzero(known)
        low = np.zeros(len(found), np.int64)
        high = np.full(len(found), self.counts.sum(), np.int64)
        for word in phrases.T[::-1]:
            symbol = word[found]
            low, high = (self.first[symbol] + self.ranks.place(symbol, x) for x in (low, high))
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffix rows: step back word by word until a sampled one."""
        at, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            k = np.searchsorted(self.sampled_rows, rows)
            hit = self.sampled_rows[np.minimum(k, len(self.sampled_rows) - 1)] == rows
            at[waiting[hit]] = self.sampled[k[hit]] + steps
            waiting, rows, steps = waiting[~hit], rows[~hit], steps + 1
            symbol = self.ranks.symbol_at(rows)
            rows = self.first[symbol] + self.ranks.place(symbol, rows)
        return at


def occurrences(ids: np.ndarray, doc_starts: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(window, position in `ids`) of all windows, none across a document's start.

    Words that no item has (id 0) can't be part of an occurrence. They part the text, as
    documents do, and what is shorter than the shortest window between them is left out.
    """
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(ids) or not windows.shortest:
        return nothing
    breaks = ids == 0
    edge = np.zeros(len(ids) + 1, bool)
    edge[doc_starts] = True
    edge[:-1] |= breaks
    edge[1:] |= breaks
    edge[[0, -1]] = True
    cuts = np.flatnonzero(edge)
    start, length = cuts[:-1], np.diff(cuts)
    use = (length >= windows.shortest) & ~breaks[start]
    start, length = start[use], length[use]
    if not len(start):
        return nothing
    # Long runs are cut into pieces that overlap by all but one word of a window.
    overlap = windows.longest - 1
    step = max(64, 16 * windows.longest) - overlap
    pieces = np.maximum(1, -(-(length - overlap) // step))
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.minimum(np.repeat(length, pieces) - nth * step, step + overlap)
    start = np.repeat(start, pieces) + nth * step

    found = []
    shard = (np.cumsum(length + 1) - 1) // SHARD_WORDS
    by_length = {int(k): np.flatnonzero(windows.lengths == k) for k in np.unique(windows.lengths)}
    for part in np.split(np.arange(len(start)), np.flatnonzero(np.diff(shard)) + 1):
        size = length[part] + 1
        first = np.cumsum(size) - size
        source = np.arange(size.sum()) + np.repeat(start[part] - first, size)
        text = np.where(np.isin(np.arange(len(source)), first + size - 1, assume_unique=True), 0, ids[np.minimum(source, len(ids) - 1)])
        index = FmIndex(text, length[part])
        for k, numbers in by_length.items():
            hit, low, high = index.search(np.array([windows.patterns[i] for i in numbers]))
            many = high - low
            rows = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
            found.append((np.repeat(numbers[hit], many), source[index.locate(rows)]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def hits_in(texts: Iterator[str | None], windows: Windows) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: its words, the merged spans of words (from, to) inside windows, and the items."""
    get, ids, sizes = windows.vocabulary.get, [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        ids.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
    sizes = np.array(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    ids = np.concatenate(ids) if len(ids) else np.empty(0, np.int32)
    window, at = occurrences(ids, starts, windows)
    if not len(at):
        yield from ((size, [], set()) for size in sizes.tolist())
        return
    change = np.bincount(at, minlength=len(ids) + 1) - np.bincount(at + windows.lengths[window], minlength=len(ids) + 1)
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    # Spans of neighbouring documents may touch; a document's start parts them.
    edge = inside[1:] != inside[:-1]
    begun = starts[sizes > 0]
    edge[begun] |= inside[begun + 1]
    cuts = np.flatnonzero(edge)
    spans: dict[int, list[tuple[int, int]]] = {}
    items: dict[int, set[int]] = {}
    of = np.repeat(np.arange(len(sizes)), sizes)
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        if inside[a + 1]:
            doc = int(of[a])
            spans.setdefault(doc, []).append((a - int(starts[doc]), b - int(starts[doc])))
    for doc, w in np.unique(np.stack([of[at], window]), axis=1).T.tolist():
        items.setdefault(doc, set()).update(windows.items[w])
    for doc, size in enumerate(sizes.tolist()):
        yield size, spans.get(doc, []), items.get(doc, set())


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """Add n_words, spans and items to every row of `docs`.

    spans: merged word ranges (from, to) inside any occurrence of a window of `window`
    consecutive words of an item; an item of fewer words is one window. items: the ids of the
    items found, each once. Null texts and items without words match nothing; an item without
    an id still marks its words but is not listed. Columns of `docs` with the three names are
    replaced. A benchmark of more than `pass_chars` characters is searched in several passes.
    """
    docs = docs.drop("n_words", "spans", "items")
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    id_type = items.schema["item_id"].dataType
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // pass_chars) or 1
    span = T.StructType([T.StructField("from", T.IntegerType()), T.StructField("to", T.IntegerType())])
    added = [T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)), T.StructField("items", T.ArrayType(id_type))]
    schema = T.StructType([*docs.schema.fields, *added])
    marked = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast(added[1].dataType).alias("spans"), F.array().cast(added[2].dataType).alias("items"))
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct()
        windows = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in own.collect()], window))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = windows.value
            for batch in batches:
                names = batch.schema.names
                earlier = zip(batch.column(len(names) - 2), batch.column(len(names) - 1))
                sizes, spans, ids = [], [], []
                for (size, of_doc, numbers), (before, known) in zip(hits_in((x.as_py() for x in batch.column(names.index(text_col))), found), earlier):
                    sizes.append(size)
                    spans.append([{"from": a, "to": b} for a, b in merged([*((s["from"], s["to"]) for s in before.as_py()), *of_doc])])
                    ids.append(sorted({*known.as_py(), *(found.item_ids[n] for n in numbers)} - {None}))
                columns = [pa.array(x, f.type) for x, f in zip((sizes, spans, ids), list(batch.schema)[-3:])]
                yield pa.record_batch([*batch.columns[:-3], *columns], names=names)

        marked = marked.mapInArrow(mark, schema)
        if passes > 1:
            marked = stored(marked, "benchmark_marks")
    return marked


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_marked_text(marked: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the marked word ranges cut from their texts, without the added columns.

    A range is cut from the first letter of its first word to the last of its last word. Texts
    without a range stay as they are.
    """
    docs = marked.select(*(c for c in marked.columns if c not in ("n_words", "spans", "items")), "spans")
    schema = T.StructType(docs.schema.fields[:-1])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        word = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
        for batch in batches:
            at, texts = batch.schema.names.index(text_col), []
            for text, spans in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                if not len(spans):
                    texts.append(text.as_py())
                    continue
                raw = text.as_py().encode("utf-8", "surrogatepass")
                places = [m.span() for m in word.finditer(raw)]
                end, parts = 0, []
                for s in spans.as_py():
                    parts.append(raw[end : places[s["from"]][0]])
                    end = places[s["to"] - 1][1]
                texts.append(b"".join([*parts, raw[end:]]).decode("utf-8", "surrogatepass"))
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.record_batch(columns, names=schema.names)

    return docs.mapInArrow(cut, schema)
