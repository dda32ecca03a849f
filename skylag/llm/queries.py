"""Jobs over a folder of corpus tables (`<folder>/<table>.parquet`), one for each operation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import packing, token_store
from skylag.llm.decontamination import mark_benchmark_text
from skylag.llm.language_id import learn_languages, predict_languages
from skylag.llm.line_dedup import remove_repeated_lines
from skylag.llm.lm_scoring import score_documents, train_network, with_token_ids
from skylag.llm.near_duplicates import near_duplicate_groups
from skylag.llm.phrases import collocations
from skylag.llm.storage import new_path, stored
from skylag.llm.token_counts import count_tokens
from skylag.llm.toxicity import learn_toxicity, score_toxicity
from skylag.llm.vector_search import top_k
from skylag.llm.workers import share_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token blocks and report each document's place and checksum in them."""
    path = new_path(spark, "token_blocks")
    token_store.write_token_blocks(table(spark, folder, "documents"), path)
    return token_store.read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole corpus as sequences of 2,048 tokens and report each piece's place and checksum in them."""
    return packing.write_sequences(table(spark, folder, "documents"), new_path(spark, "sequences")).drop("ids")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the corpus into near-duplicates by SimHash over three-word shingles."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_benchmark_text(docs, table(spark, folder, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.to - s.from)")
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus without passages that stood in an earlier document or place."""
    return remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "offending")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return top_k(table(spark, folder, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document's tokens are from their neighbours, learned from the corpus."""
    docs = stored(with_token_ids(table(spark, folder, "documents").select("doc_id", "text")), "token_ids")
    return score_documents(docs, train_network(docs)).drop("text")


def token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """How many bytes and tokens each document has, and whether it exceeds a context of `limit` tokens."""
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations(table(spark, folder, "documents"))
