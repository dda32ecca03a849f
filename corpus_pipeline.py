"""Clean a corpus of documents and pack it into training sequences.

Each stage takes what the one before it kept. All but the last return documents with the columns
they came with; `n_chars` follows the text where a stage shortens it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import decontamination, language_id, line_dedup, near_duplicates, packing
from skylag.llm.queries import table
from skylag.llm.storage import new_path, stored
from skylag.llm.workers import share_package


def apart(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that adds columns, and return the documents with their own columns only.

    Columns of the documents that are called like added ones get another name meanwhile.
    """
    own = {name: f"_own_{name}" for name in added if name in docs.columns}
    done = step(docs.withColumnsRenamed(own)).drop(*added).withColumnsRenamed({v: k for k, v in own.items()})
    return done.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts that no learned language describes better than a guess."""
    share_package(spark)
    model = language_id.learn_languages(docs)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") < language_id.GUESS_BITS)
    return apart(docs, ["lang_pred", "score", "bits_per_byte"], lambda d: language_id.predict_languages(d, model).where(known))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stood earlier in the corpus; documents of which nothing is left go."""
    share_package(spark)
    some_left = (F.col("removed_lines") == 0) | (F.trim("text") != "")
    return apart(docs, ["removed_lines"], lambda d: line_dedup.remove_repeated_lines(d).where(some_left))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    share_package(spark)
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages; documents that hold nothing else go."""
    share_package(spark)
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.to - s.from)")

    def cut(own: DataFrame) -> DataFrame:
        marked = decontamination.mark_benchmark_text(own, table(spark, folder, "benchmark"))
        return decontamination.remove_marked_text(marked.where((hit == 0) | (hit < F.col("n_words"))))

    return apart(docs, ["n_words", "spans", "items"], cut)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left, write the training sequences, and return each piece's place and token ids in them."""
    share_package(spark)
    return packing.write_sequences(docs, new_path(spark, "sequences"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder. Each stage's result is stored."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
