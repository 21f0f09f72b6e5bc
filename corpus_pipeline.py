"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, pseudonymize and encode.

Each stage takes the Spark session, the previous stage's output, and the source table directory. Every stage except
the last returns documents with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from musterbook.llm import bpe
from musterbook.llm.decontamination import drop_contaminated
from musterbook.llm.frames import filter_with_evaluator
from musterbook.llm.near_duplicates import drop_near_duplicates
from musterbook.llm.pseudonyms import pseudonymize
from musterbook.llm.quality import drop_low_quality
from musterbook.llm.queries import get_pseudonym_key, read_table
from musterbook.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or outliers within their source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping one row per cluster.

    The row with the smallest id is kept. Rows with a null id or no words are not clustered and pass through.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize personal numbers, dates and email addresses, preserving all rows and the length of each text."""
    return filter_with_evaluator(
        docs, ["text"], lambda df: pseudonymize(df, get_pseudonym_key()), lit(True)
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text) and flag whether they decode back to the original."""
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pseudonyms", pseudonyms),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
