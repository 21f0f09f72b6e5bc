"""Detect cadet keys that may belong to the same person, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sequence,
    trim,
    upper,
    when,
    xxhash64,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.text import blank_to_null, extract_digits
from musterbook.operators.aggregates import summarize
from musterbook.operators.graph import connected_components
from musterbook.operators.joins import attach_aggregates, lookup
from musterbook.operators.shaping import explode_variants, labelled_union
from musterbook.operators.similarity import edit_distance_join
from musterbook.plans.lineage import TableResolver
from musterbook.sources.scratch import materialize

MAX_NAME_EDITS = 2

# Identifiers shared by more cadets than this are placeholders (e.g. 0000000000) and are excluded from matching.
PLACEHOLDER_CADET_THRESHOLD = 20

# Cadets with the same name and birth date are split into blocks of about this size for pair generation.
MAX_BLOCK_SIZE = 500


def near_duplicate_registrations(spark: SparkSession, source: str) -> DataFrame:
    """Find every pair of cadet keys with the same birth date and names at most two edits apart.

    Only distinct names are compared. Matching names are then joined back to their cadets, who are paired with a
    salted join so that a heavily skewed name is spread across many tasks.
    """
    registration_df = TableResolver(spark, source)[s.REGISTRATION]
    cadets_df = registration_df.select(
        "date_of_birth", lower("full_name").alias("name"), "dli_number", "pincode"
    )
    cadets_df = materialize(
        cadets_df.filter(isnotnull("date_of_birth") & (col("name") != ""))
    )
    other_cadets_df = cadets_df.toDF(
        "date_of_birth", "other_name", "other_key", "other_pincode"
    )

    left_keys = ["date_of_birth", "name"]
    right_keys = ["date_of_birth", "other_name"]
    names_df = summarize(cadets_df, left_keys, blocks=ceil(count("*") / MAX_BLOCK_SIZE))
    is_ordered = col("name") <= col("other_name")
    other_names_df = names_df.toDF(*right_keys, "other_blocks")
    matches_df = edit_distance_join(
        names_df,
        other_names_df,
        "name",
        "other_name",
        ["date_of_birth"],
        MAX_NAME_EDITS,
        is_ordered,
    )
    matches_df = materialize(matches_df)
    salted_keys = [*left_keys, "other_name", "edits", "block", "other_block"]

    def salt_and_repartition(
        df: DataFrame, key_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, pmod(xxhash64(key_col), col(f"{salt_col}s"))
        )
        salted_df = salted_df.withColumn(
            other_salt_col, explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
        )
        # Use an explicit partition count, or AQE would coalesce by input size just before the join multiplies the rows.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return salted_df.drop("blocks", "other_blocks").repartition(
            num_partitions, *salted_keys
        )

    left_df = salt_and_repartition(
        lookup(cadets_df, matches_df, left_keys, "inner"),
        "dli_number",
        "block",
        "other_block",
    )
    right_df = salt_and_repartition(
        lookup(other_cadets_df, matches_df, right_keys, "inner"),
        "other_key",
        "other_block",
        "block",
    )
    pairs_df = left_df.join(right_df.hint("merge"), salted_keys)
    return pairs_df.filter(
        (col("edits") > 0) | (col("dli_number") < col("other_key"))
    ).select(
        least("dli_number", "other_key").alias("first_key"),
        greatest("dli_number", "other_key").alias("second_key"),
        "edits",
        coalesce(col("pincode") == col("other_pincode"), lit(False)).alias(
            "same_pincode"
        ),
    )


def extract_identifiers(registration_df: DataFrame) -> DataFrame:
    """Unpivot each cadet's well-formed national ID, email and phone numbers into ``kind`` and ``identifier``."""
    national_id = extract_digits("aadhaar_number")
    email = col("email")
    phones = (col("mobile_number"), col("alternate_mobile_number"))
    candidates = [
        (
            "national_id",
            when(length(national_id) == rules.NATIONAL_ID_DIGITS, national_id),
        ),
        ("email", when(email.contains("@"), email)),
        *(
            ("phone", when(length(phone) == rules.PHONE_DIGITS, phone))
            for phone in phones
        ),
    ]
    exploded = explode_variants(
        *({"kind": lit(kind), "identifier": value} for kind, value in candidates)
    )
    return (
        registration_df.select("dli_number", exploded)
        .filter(isnotnull("identifier"))
        .distinct()
    )


def _count_cadets_per_identifier(identifiers_df: DataFrame) -> DataFrame:
    return summarize(
        identifiers_df,
        ["kind", "identifier"],
        holders=count("*"),
        first_holder=F.min("dli_number"),
    )


def find_shared_identifiers(registration_df: DataFrame) -> DataFrame:
    """Return each cadet's shared, non-placeholder identifiers, with the lowest key using each as ``first_holder``."""
    identifiers_df = extract_identifiers(registration_df)
    shared_df = (
        _count_cadets_per_identifier(identifiers_df)
        .filter(col("holders").between(2, PLACEHOLDER_CADET_THRESHOLD))
        .drop("holders")
    )
    return lookup(identifiers_df, shared_df, ["kind", "identifier"], "inner")


def placeholder_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """List the national IDs, emails and phone numbers that matching ignores because too many cadets share them."""
    counts_df = _count_cadets_per_identifier(
        extract_identifiers(TableResolver(spark, source)[s.REGISTRATION])
    )
    return counts_df.filter(col("holders") > PLACEHOLDER_CADET_THRESHOLD).drop(
        "first_holder"
    )


def orphan_key_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a registered key for each orphan key that differs from it only in case or non-alphanumeric characters.

    ``child_rows`` counts the raw rows that the repair would relink to their cadet. Keys that match multiple
    registered keys get no suggestion.
    """
    tables = TableResolver(spark, source)
    keys_by_feed = {
        feed.name: tables[feed].select(trim("dli_number").alias("dli_number"))
        for feed in s.FEEDS
    }
    counts_df = summarize(
        labelled_union(keys_by_feed, "table_name"),
        ["table_name", "dli_number"],
        child_rows=count("*"),
    )
    counts_df = materialize(
        counts_df.withColumn(
            "core", blank_to_null(regexp_replace(upper("dli_number"), "[^A-Z0-9]", ""))
        )
    )

    registered_df = counts_df.filter(col("table_name") == s.RAW_REGISTRATION.name)
    normalized_keys_df = summarize(
        registered_df, ["core"], keys=count("*"), registered_key=F.min("dli_number")
    )
    is_orphan = col("dli_number") != col("registered_key")
    repairs_df = lookup(
        counts_df,
        normalized_keys_df.filter(col("keys") == 1),
        "core",
        "inner",
        where=is_orphan,
    )
    return repairs_df.select("table_name", "dli_number", "registered_key", "child_rows")


def linked_cadet_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster cadet keys that are transitively linked by shared national IDs, emails or phone numbers."""
    registration_df = TableResolver(spark, source)[s.REGISTRATION]
    edges_df = (
        find_shared_identifiers(registration_df)
        .select("dli_number", "first_holder")
        .toDF("node", "neighbour")
    )
    members_df = connected_components(
        registration_df.select("dli_number"), "dli_number", edges_df, "cluster_key"
    )
    return attach_aggregates(
        members_df, members_df, "cluster_key", cluster_size=count("*")
    )
