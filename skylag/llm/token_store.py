"""Token ids of a corpus in word-aligned blocks (Simple-8b), written and read by Spark.

A block holds the ids of consecutive documents. Its frequent ids get small codes; each 64-bit
word has a 4-bit selector that says how many codes of which width fill the other 60 bits. Code 0
marks an escape: a rare id that is kept aside, so that it does not widen its neighbours' slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.tokens import word_ids

#: Codes in a word and bits of each, by selector.
SLOTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30))
COUNTS = np.array([count for count, _ in SLOTS])
#: Ids of a block, but for documents that are longer themselves.
BLOCK_IDS = 1 << 19
#: The share of a block's ids that may be escapes.
ESCAPES = 0.01


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Unsigned 32-bit ids as (distinct ids by code, packed words, escaped ids)."""
    if not len(ids):
        return b"", b"", b""
    if ids.max() < 1 << 20:
        times = np.bincount(ids)
        known = np.flatnonzero(times)
        times = times[known]
    else:
        known, times = np.unique(ids, return_counts=True)
    by_use = np.argsort(-times, kind="stable")
    running = np.cumsum(times[by_use])
    keep = int(np.searchsorted(running, (1 - ESCAPES) * running[-1])) + 1
    # The widest slot that these need can hold more codes; use them all.
    width = next(bits for _, bits in SLOTS if keep < 1 << bits)
    kept = by_use[: (1 << width) - 1]
    code_of = np.zeros(len(known), np.uint32)
    code_of[kept] = np.arange(1, len(kept) + 1)
    if len(known) == known[-1] + 1:
        codes = code_of[ids]
    elif ids.max() < 1 << 20:
        table = np.zeros(int(known[-1]) + 1, np.uint32)
        table[known] = code_of
        codes = table[ids]
    else:
        codes = code_of[np.searchsorted(known, ids)]
    return known[kept].astype("<u4").tobytes(), pack(codes), ids[codes == 0].astype("<u4").tobytes()


def pack(codes: np.ndarray) -> bytes:
    """Codes below 2**30 in 64-bit words, as many in each as fit."""
    n = len(codes)
    codes = np.concatenate([codes, np.zeros(60, codes.dtype)])
    bits = np.zeros(n + 60, np.uint8)
    for b in range(int(codes.max()).bit_length()):
        bits += codes >= 1 << b
    widest = {1: bits}  # most bits among the next k codes
    for k in sorted(COUNTS.tolist()):
        half = max(j for j in widest if j <= k)
        if half != k:
            while half * 2 <= k:
                nxt = widest[half].copy()
                np.maximum(nxt[:-half], nxt[half:], out=nxt[:-half])
                half *= 2
                widest.setdefault(half, nxt)
            if half != k:
                nxt = widest[half].copy()
                np.maximum(widest[half][: half - k], widest[half][k - half :], out=nxt[: half - k])
                widest[k] = nxt
    selector = np.full(n, len(SLOTS) - 1, np.uint8)
    for s in range(len(SLOTS) - 2, -1, -1):
        count, width = SLOTS[s]
        selector[widest[count][:n] <= width] = s
    steps = COUNTS.astype(np.uint8)[selector].tobytes()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    selector = selector[starts].astype(np.uint64)
    words = selector << np.uint64(60)
    for s, (count, width) in enumerate(SLOTS):
        here = np.flatnonzero(selector == s)
        first = starts[here]
        for j in range(count if len(here) else 0):
            words[here] |= codes[first + j].astype(np.uint64) << np.uint64(j * width)
    return words.astype("<u8").tobytes()


def decode_ids(known: bytes, words: bytes, escapes: bytes, n: int) -> np.ndarray:
    """The `n` ids of a block: a pass over its words for each selector."""
    packed = np.frombuffer(words, "<u8")
    selector = (packed >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selector])
    codes = np.zeros(int(ends[-1]) if n else 0, np.uint32)
    for s, (count, width) in enumerate(SLOTS):
        here = np.flatnonzero(selector == s)
        first, word, mask = ends[here] - count, packed[here], np.uint64((1 << width) - 1)
        for j in range(count if len(here) else 0):
            codes[first + j] = (word >> np.uint64(j * width)) & mask
    codes = codes[:n]
    ids = np.concatenate([np.zeros(1, np.uint32), np.frombuffer(known, "<u4")])[codes]
    ids[codes == 0] = np.frombuffer(escapes, "<u4")
    return ids


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every text, each followed by `end_id`, in ascending order of `id_col`.

    Null ids come first. Rows with equal ids are ordered by a hash of their text, so equal rows
    stand together. A null text counts as empty. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    id_type = rows.schema["doc_id"].dataType
    end = int(end_id).to_bytes(4, "little")
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("known", T.BinaryType()),
        T.StructField("words", T.BinaryType()),
        T.StructField("escapes", T.BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, shard, first = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block(kind: pa.DataType) -> pa.RecordBatch:
            known, words, escapes = encode_ids(np.frombuffer(b"".join(parts), "<u4"))
            values = [[shard], [first], [doc_ids], [[len(p) // 4 for p in parts]], [known], [words], [escapes]]
            kinds = [pa.int32(), pa.int64(), pa.list_(kind), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)], names=schema.names)

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                parts.append(cache.text_ids(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(kind)
                    first += size
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield block(kind)

    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, schema).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids before it), n_tokens and its ids.

    `ids` are little-endian unsigned 32-bit integers; `numpy.frombuffer(ids, "<u4")` reads them.
    """
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["doc_ids"].dataType.elementType
    # One row for each task that wrote: small enough to send to every executor.
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)")).alias("ids"))
    before = sizes.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    schema = T.StructType([
        T.StructField("doc_id", id_type),
        T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                first, doc_ids, lengths, known, words, escapes = (batch.column(k)[i] for k in range(6))
                lengths = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = decode_ids(known.as_py(), words.as_py(), escapes.as_py(), int(ends[-1])).astype("<u4").tobytes()
                cut = [ids[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.record_batch([doc_ids.values, pa.array(first.as_py() + ends - lengths), pa.array(lengths), pa.array(cut, pa.binary())], names=schema.names)

    placed = blocks.join(F.broadcast(before), "shard")
    return placed.select((F.col("first_id") + F.col("before")).alias("first"), "doc_ids", "lengths", "known", "words", "escapes").mapInArrow(decode, schema)
