"""Near-duplicate texts by SimHash: fingerprints that differ in few bits belong together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.llm.storage import stored
from skylag.operators.network import connected_components

SEED = 42
#: Fingerprints that share a segment variant are compared pair by pair up to this many.
COMPARED = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """64 majority bits of the hashes of a text's word shingles; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row; a null text has no words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("string").cast("binary").alias("text"))
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("fingerprint", T.LongType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(prints, pa.int64())], names=schema.names)

    return rows.mapInArrow(scan, schema)


def close_pairs(prints: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Links (src, dst) that join all distinct fingerprints differing in at most 2 bits.

    Of two 32-bit halves of such a pair, one differs in at most one bit. Each half is indexed
    under its 32 variants with one bit blanked out, equal variants are joined, and the whole
    fingerprints compared. Where more than `compared` fingerprints share a variant, they are
    grouped around each point within one bit of them instead: two fingerprints within 2 bits
    share such a point, and all that share one are within 2 bits. A point has 65 neighbours at
    most, so neither way makes all pairs of a large group.
    """
    key, fp = F.col("variant"), F.col("fingerprint")
    # Bit 32 of a half tells which one it is; a variant holds its blanked bit's number above bit 32.
    both = F.array(F.shiftrightunsigned(fp, 32), fp.bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(1 << 32))
    halves = prints.select("fingerprint", F.explode(both).alias("half"))
    blanked = F.expr("(half & 4294967295L & ~shiftleft(1L, bit)) + shiftleft(shiftright(half, 32) * 32 + bit, 32)")
    variants = halves.select("half", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("bit")).select(blanked.alias("variant"))
    shared = stored(variants.groupBy("variant").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_variants")

    # A variant stands for two halves. Looking these up moves each fingerprint twice, not once for each variant.
    bit_at = "CAST(shiftright(variant, 32) AS INT)"
    unset = f"(variant & 4294967295L) + shiftleft(CAST({bit_at} DIV 32 AS BIGINT), 32)"
    stands_for = F.explode(F.expr(f"array({unset}, {unset} + shiftleft(1L, {bit_at} % 32))")).alias("half")
    members = stored(shared.select("variant", "n", stands_for).join(halves, "half").select("variant", "fingerprint", "n"), "variant_members")
    few = members.where(F.col("n") <= compared).select("variant", "fingerprint")
    left, right = few.select(key, fp.alias("src")), few.select(key, fp.alias("dst"))
    # Equal halves share all 32 variants: the pair counts under bit 0, else under the bit that differs.
    differ = F.col("src").bitwiseXOR(F.col("dst"))
    once = F.expr(f"{bit_at} % 32 = 0 OR (shiftrightunsigned(src ^ dst, ({bit_at} + 32) % 64) & 1) = 1")
    pairs = left.join(right, "variant").where((F.col("src") < F.col("dst")) & (F.bit_count(differ) <= 2) & once).select("src", "dst")

    crowded = members.where(F.col("n") > compared).select("fingerprint").distinct()
    flips = F.expr("concat(array(fingerprint), transform(sequence(0, 63), b -> fingerprint ^ shiftleft(1L, b)))")
    around = crowded.select("fingerprint", F.explode(flips).alias("point"))
    centre = F.min("fingerprint").over(Window.partitionBy("point"))
    stars = around.select(fp.alias("src"), centre.alias("dst")).where("src != dst")
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, compared: int = COMPARED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's group: doc_id, text_hash, fingerprint, group and component_id.

    Rows belong together when a chain of fingerprints, each within 2 bits of the next, joins
    them. `group` is the group's smallest fingerprint, component_id its smallest id (null if the
    group has none). Texts without words have fingerprint 0 and are grouped like others.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    links = close_pairs(distinct.select("fingerprint"), compared)
    parts = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(parts, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    grouped = stored(grouped.select("fingerprint", "least_id", "group"), "fingerprint_groups")
    least = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return prints.join(grouped.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs`, with all their columns, that stand for their group: one of each group.

    It is the row with the smallest id, null ids last, and of equal ids the one with the smaller
    text hash.
    """
    groups = near_duplicate_groups(docs, shingle, id_col=id_col, text_col=text_col)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    kept = groups.groupBy("group").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = groups.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("_copies"))
    kept = kept.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    kept = stored(kept.join(copies, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash"))).select("_id", "_hash", "_copies"), "kept_documents")

    def rows_of(keys: DataFrame) -> DataFrame:
        same = docs[id_col].eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text_col]) == keys["_hash"])
        return docs.join(keys, same, "left_semi")

    once, again = rows_of(kept.where("_copies = 1")), kept.where("_copies > 1")
    if again.isEmpty():
        return once
    # Rows that repeat both id and text: only they need their columns compared.
    return once.union(rows_of(again).dropDuplicates([id_col, text_col]))
