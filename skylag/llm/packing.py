"""Pack pieces of tokenized documents into fixed-size training sequences by vector best-fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.storage import stored
from skylag.llm.tokens import word_ids

MAX_TOKENS = 2048
#: Rows that a task looks at together.
TEXTS = 1000


def token_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, max_tokens: int = MAX_TOKENS, id_bytes: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and cut those over `max_tokens` into pieces.

    Returns doc_id, piece, start, length, ids (little-endian unsigned integers of `id_bytes`), and
    task and number: the piece is the number-th of its length in that task. A null or empty text is
    one piece that holds only the end id. Repeated rows and null ids are kept as they are.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "task", "number")),
        T.StructField("ids", T.BinaryType()),
    ])
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task, many = word_ids(tokenizer), TaskContext.get().partitionId(), [0] * (max_tokens + 1)
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            row, piece, start, length, number, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                of_text = np.frombuffer(cache.text_ids(text.as_py()) + end, "<u4").astype(f"<u{id_bytes}")
                for k, at in enumerate(range(0, len(of_text), max_tokens)):
                    part = of_text[at : at + max_tokens]
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part))
                    number.append(many[len(part)])
                    many[len(part)] += 1
                    ids.append(part.tobytes())
            longs = (pa.array(x, pa.int64()) for x in (start, length, [task] * len(row), number))
            yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()), *longs, pa.array(ids, pa.binary())], names=schema.names)

    return rows.mapInArrow(cut, schema)


def best_fit_plan(counts: dict[int, int], capacity: tuple[float, float, float], rule: str = "residual_norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> np.ndarray:
    """Where pieces of each length go, the longest first.

    counts: pieces of each length. capacity: tokens, documents and attention cost (the sum of
    squared lengths) that one sequence may hold. `rule` picks among the sequences with room:
    "residual_norm" the one with the least weighted room left, "dot_product" the one whose room
    matches the piece's needs best. Pieces of one length are alike, so whole groups of like
    sequences are filled at once, and the work depends on the lengths that occur, not on the pieces.

    Returns rows (length, first rank, end rank, first sequence, pieces a sequence, offset),
    ordered by length and rank: the pieces of that length with these ranks fill consecutive
    sequences from the offset on.
    """
    limit, weight = np.array(capacity, float), np.array(weights, float)
    scale = np.where(np.isfinite(limit), limit, 1.0)
    weight = np.where(np.isfinite(limit), weight, 0.0)
    room = np.empty((0, 3))  # by group of like sequences
    first, many, used = (np.empty(0, np.int64) for _ in range(3))
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1.0, float(length) ** 2])
        if (need > limit).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of an empty sequence")
        left, rank = counts[length], 0
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                if rule == "residual_norm":
                    score = -(weight * (np.where(np.isfinite(limit), room[fits] - need, 0) / scale) ** 2).sum(axis=1)
                else:
                    score = (np.where(weight > 0, np.where(np.isfinite(room[fits]), room[fits], 0) / scale, 0) * weight * need / scale).sum(axis=1)
                g = int(fits[np.argmax(score)])
            else:
                each = int(np.floor(limit / need).min())
                new = -(-left // each)
                g = len(first)
                room, first, many, used = np.vstack([room, limit]), np.append(first, sequences), np.append(many, new), np.append(used, 0)
                sequences += new
            each = int(np.floor(room[g] / need).min())
            full = min(int(many[g]), left // each)
            take, bins = (each, full) if full else (left, 1)
            if bins < many[g]:  # the other sequences of the group stay as they are
                room, first = np.vstack([room, room[g]]), np.append(first, first[g] + bins)
                many, used = np.append(many, many[g] - bins), np.append(used, used[g])
                many[g] = bins
            runs.append((length, rank, rank + take * bins, first[g], take, used[g]))
            room[g] -= take * need
            used[g] += take * length
            rank, left = rank + take * bins, left - take * bins
    return np.array(sorted(runs), np.int64).reshape(-1, 6)


def pack_best_fit(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: float | None = None, max_attention_cost: float | None = None, rule: str = "residual_norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0)) -> DataFrame:
    """Add sequence_id and offset to the pieces of `token_pieces`, in place of task and number.

    Without further limits a sequence may hold `max_tokens` documents and the attention cost of
    one piece of `max_tokens`: no sequence can exceed these, but they count in the choice.

    The plan is made from the number of pieces of each length, at most `max_tokens` numbers, and so
    is one plan for the whole corpus. A piece finds its place from its rank among all of its length:
    its number in its task, after the pieces of earlier tasks. So the ids needn't be moved to be counted.
    """
    spark = pieces.sparkSession
    max_documents = max_tokens if max_documents is None else max_documents
    max_attention_cost = max_tokens**2 if max_attention_cost is None else max_attention_cost
    # A task that is repeated may number its pieces in another way, so the numbers are stored with them.
    pieces = stored(pieces, "pieces", "zstd")
    sizes = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_plan(counts, (max_tokens, max_documents, max_attention_cost), rule, weights)
    runs = spark.createDataFrame(pa.table(dict(zip(("length", "first", "end", "sequence", "each", "at"), plan.T))))

    before = sizes.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("number"))
    here = (ranked["length"] == runs["length"]) & (ranked["rank"] >= runs["first"]) & (ranked["rank"] < runs["end"])
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(runs), here).select(
        *(pieces[c] for c in pieces.columns if c not in ("task", "number")),
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * pieces["length"]).alias("offset"),
    )


def build_sequences(placed: DataFrame) -> DataFrame:
    """The training sequences themselves, from placed pieces: sequence_id, ids (unsigned 32-bit), and the pieces in them."""
    names = ["offset", *(c for c in placed.columns if c not in ("sequence_id", "offset", "ids"))]
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()), T.StructField("ids", T.BinaryType()),
        T.StructField("pieces", T.ArrayType(T.StructType([placed.schema[c] for c in names]))),
    ])

    def join(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        sequence, length = rows["sequence_id"].to_numpy(), rows["length"].to_numpy()
        cuts = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence)).astype(np.int32)
        ids = b"".join(rows["ids"].to_pylist())
        ids = np.frombuffer(ids, f"<u{len(ids) // length.sum()}").astype("<u4")
        ends = (4 * np.append(0, np.cumsum(length))[cuts]).astype(np.int32)
        whole = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        pieces = pa.StructArray.from_arrays([rows[c].combine_chunks() for c in names], names)
        return pa.record_batch([pa.array(sequence[cuts[:-1]]), whole, pa.ListArray.from_arrays(pa.array(cuts), pieces)], names=schema.names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last sequence so far may go on in the next batch
        for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            sequence = held["sequence_id"].to_numpy()
            done = int(np.searchsorted(sequence, sequence[-1]))
            if done:
                yield join(held.slice(0, done))
                held = held.slice(done)
        if held:
            yield join(held)

    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(build, schema)


def write_sequences(docs: DataFrame, path: str) -> DataFrame:
    """Pack whole texts, write the training sequences to `path`, and return the pieces as they lie there.

    Each piece comes with its place (sequence_id, offset), its ids and their checksum, all read
    from the written sequences.
    """
    small = word_ids().vocabulary <= 1 << 16
    placed = pack_best_fit(token_pieces(docs, id_bytes=2 if small else 4))
    build_sequences(placed).write.option("compression", "zstd").parquet(path)
    written = docs.sparkSession.read.parquet(path).select("sequence_id", "ids", F.explode("pieces").alias("p"))
    ids = F.expr("substring(ids, CAST(4 * p.offset + 1 AS int), CAST(4 * p.length AS int))")
    found = written.select("p.doc_id", "p.piece", "p.start", "p.length", ids.alias("ids"), "sequence_id", "p.offset")
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")
