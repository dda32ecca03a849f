"""Exact top-k search by inner product, in KD-trees over shards of the vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.storage import stored

#: Vectors in a tree and queries that visit it together: what a task holds.
SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096
LEAF_ROWS = 128
#: Below any score.
NONE = -(1 << 63)


class KdTree:
    """Median splits along the widest side of tight boxes."""

    def __init__(self, vectors: np.ndarray):
        """vectors: in order of preference among equal scores."""
        self.vectors = vectors
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # corners of the boxes of each level
        parts = [np.arange(len(vectors))]
        while True:
            self.levels.append((np.array([vectors[p].min(axis=0) for p in parts]), np.array([vectors[p].max(axis=0) for p in parts])))
            if len(parts[0]) <= LEAF_ROWS:
                break
            halves = []
            for part, low, high in zip(parts, *self.levels[-1]):
                order = np.argpartition(vectors[part, np.argmax(high - low)], len(part) // 2)
                halves += [part[order[len(part) // 2 :]], part[order[: len(part) // 2]]]
            parts = halves
        self.leaves = [np.sort(p) for p in parts]

    def search(self, queries: np.ndarray, own: np.ndarray, names: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, rows) of the k best rows of each query; where there are fewer, rows are past the last one.

        own: the query's name, or -1. names: those of the rows; a query finds no row of its own
        name. least: a score that the query's k-th best is known to reach. Boxes whose bound stays
        below it are left with all that is in them.
        """
        many, kind = len(self.vectors), self.vectors.dtype
        none = -np.inf if kind.kind == "f" else NONE
        score, row = np.full((len(queries), k), none, kind), np.full((len(queries), k), many)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        open_boxes = np.array([0])
        for level, (low, high) in enumerate(self.levels):
            if level:
                open_boxes = np.concatenate([2 * open_boxes, 2 * open_boxes + 1])
            bounds = up @ high[open_boxes].T + down @ low[open_boxes].T
            needed = (bounds >= least[:, None]).any(axis=0)
            open_boxes, bounds = open_boxes[needed], bounds[:, needed]
        if not len(open_boxes):
            return score, row
        first = np.broadcast_to([self.leaves[b][0] for b in open_boxes], bounds.shape)
        order = np.lexsort((first, -bounds))
        rank = np.empty_like(order)
        np.put_along_axis(rank, order, np.arange(order.shape[1])[None, :], axis=1)
        # Each query's most promising leaf first, then groups of the next ones, four times as many each.
        done, upto = 0, 1
        while done < order.shape[1]:
            better = (bounds > score[:, -1:]) | (bounds == score[:, -1:]) & (first < row[:, -1:])
            due = (rank >= done) & (rank < upto) & better & (bounds >= least[:, None])
            for leaf in np.flatnonzero(due.any(axis=0)):
                who, rows = np.flatnonzero(due[:, leaf]), self.leaves[open_boxes[leaf]]
                found, place = queries[who] @ self.vectors[rows].T, np.broadcast_to(rows, (len(who), len(rows)))
                same = own[who][:, None] == names[rows]
                scores = np.concatenate([score[who], np.where(same, none, found)], axis=1)
                places = np.concatenate([row[who], np.where(same, many, place)], axis=1)
                best = np.lexsort((places, -scores if kind.kind == "f" else ~scores))[:, :k]
                score[who], row[who] = np.take_along_axis(scores, best, axis=1), np.take_along_axis(places, best, axis=1)
            done, upto = upto, 4 * upto
        return score, row


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that `is_query` selects, the k other rows with the highest inner product.

    Components count as floor(scale * x). Returns query_id, rank, vec_id and score; ties go to
    the smaller id. Rows with the query's own id are no candidates. Vectors that are null or hold
    a null or non-finite component take no part; a shorter vector counts as filled up with zeros.
    Scores are exact as long as they fit 64 bits.

    Vectors are dealt to shards and queries to blocks, and each pair of them is one task. Every
    block visits one shard first; the k-th score found there bounds the search in all others.
    """
    whole = F.expr(f"forall(`{vector_col}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    rows = vectors.where(F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = stored(rows.dropDuplicates(["vec_id", "v"]), "vectors")
    id_type = rows.schema["vec_id"].dataType
    many, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("v"))).first()
    shards, blocks = max(1, math.ceil(many / SHARD_ROWS)), max(1, math.ceil((asking or 0) / BLOCK_ROWS))
    shard, block = (F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int") for salt, n in ((1, shards), (2, blocks)))
    result = T.StructType([T.StructField("query_id", id_type), T.StructField("vec_id", id_type), T.StructField("score", T.LongType())])

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        out, lists = np.zeros((len(column), width or 1), np.int64), column.combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        out[np.repeat(np.arange(len(out)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
        return out

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        empty = pa.table([pa.array([], f.type) for f in (asked.schema.field("vec_id"), asked.schema.field("vec_id"))] + [pa.array([], pa.int64())], names=result.names)
        if not asked.num_rows or not held.num_rows:
            return empty
        held = held.sort_by("vec_id")
        known: dict = {}
        names = np.array([known.setdefault(name, len(known)) for name in held.column("vec_id").to_pylist()])
        own = np.array([known.get(name, -1) for name in asked.column("vec_id").to_pylist()])
        queries, rows = matrix(asked.column("v")), matrix(held.column("v"))
        # Floats multiply much faster, and are exact up to 2**53.
        if len(rows[0]) * float(np.abs(queries).max()) * float(np.abs(rows).max()) < 2**53:
            queries, rows = queries.astype(float), rows.astype(float)
        score, row = KdTree(rows).search(queries, own, names, k, asked.column("least").to_numpy())
        query, at = np.nonzero(row < len(rows))
        columns = [asked.column("vec_id").take(pa.array(query)), held.column("vec_id").take(pa.array(row[query, at])), pa.array(score[query, at].astype(np.int64))]
        return pa.table(columns, names=result.names)

    def visit(asked: DataFrame, chosen: str) -> DataFrame:
        """Search, for each block, the shards that fulfil the condition `chosen`."""
        every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        sent = asked.withColumn("shard", every).where(chosen)
        each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        held = rows.select("vec_id", "v", shard.alias("shard"), each.alias("block")).where(chosen)
        return sent.groupBy("shard", "block").cogroup(held.groupBy("shard", "block")).applyInArrow(search, result)

    queries = stored(rows.where("is_query").select("vec_id", "v", block.alias("block")), "vector_queries")
    none = F.lit(NONE).cast("long")
    found = visit(queries.withColumn("least", none), f"shard = block % {shards}")
    if shards > 1:
        found = stored(found, "first_shard_scores")
        bound = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
        bounded = queries.join(bound.where(F.col("n") == k).drop("n"), "vec_id", "left").withColumn("least", F.coalesce("least", none))
        found = found.union(visit(bounded, f"shard <> block % {shards}"))
    # At most k rows from each shard for a query.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score"))

