"""Queries that run the corpus operators on a directory of Parquet tables and return one summary row per document."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    col,
    crc32,
    sha2,
    size,
    sort_array,
)

from musterbook.llm import bpe
from musterbook.llm.decontamination import find_contamination
from musterbook.llm.licenses import scan_licenses
from musterbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from musterbook.llm.pseudonyms import pseudonymize
from musterbook.llm.quality import fit_estimates, evaluate_quality
from musterbook.llm.text_statistics import STATISTICS, add_text_statistics
from musterbook.llm.token_counts import count_tokens
from musterbook.llm.token_store import read_tokens, write_tokens
from musterbook.sources.scratch import materialize, scratch_folder

PSEUDONYM_KEY_ENV_VAR = "MUSTERBOOK_PSEUDONYM_KEY"
INSECURE_DEMO_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def get_pseudonym_key() -> str:
    """Read the key from ``PSEUDONYM_KEY_ENV_VAR``, falling back to a publicly known demo key that offers no protection."""
    if not (key := os.environ.get(PSEUDONYM_KEY_ENV_VAR)):
        logging.getLogger(__name__).warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_ENV_VAR
        )
    return key or INSECURE_DEMO_KEY


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's declared licenses, match count and highest containment score."""
    return scan_licenses(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        size("license_matches").cast("bigint").alias("n_matches"),
        array_max("license_matches.containment").alias("best_containment"),
    )


def quality_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality checks for its language and source."""
    docs_with_stats = add_text_statistics(read_table(spark, source, "documents"))
    statistics = materialize(
        docs_with_stats.select("doc_id", "lang", "source", *STATISTICS)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(statistics, fit_estimates(statistics)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def pii_pseudonyms(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's pseudonymized text, with the number and kinds of PII values replaced."""
    return pseudonymize(
        read_table(spark, source, "documents"), get_pseudonym_key()
    ).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def minhash_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with at least 80% Jaccard similarity on two-word shingles, and flag each cluster's minimum id."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and the number of items matched."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def addressable_token_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read back each document's start offset, token count and checksum."""
    output_dir = target or scratch_folder(spark)
    write_tokens(read_table(spark, source, "documents"), output_dir)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, source, "documents")).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, source: str, max_tokens: int = 512) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``max_tokens`` tokens."""
    counts = count_tokens(read_table(spark, source, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )
