"""Golden records: one merged registration per person, linked to the facts from all of their keys.

Two keys resolve to the same person only when two independent attributes match:

* the same national ID, or a key that differs only in case, and the same name, birth date or mother;
* the same email, which families share, and either names at most two edits apart, or the same birth date with no
  conflicting name;
* the same phone and the same name, since friends share phones too; or
* the same birth date, the same mother or father, and names at most two edits apart.

Name comparison ignores case, accents, nicknames and word order. Siblings and twins with different names are not
merged. Identifiers shared by many distinct names are treated as placeholders and ignored. Matches are transitive.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    forall,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    split,
    struct,
    unix_date,
    upper,
    when,
)

from musterbook import schemas as s
from musterbook.functions.text import blank_to_null, tokenize_name
from musterbook.matching.duplicates import MAX_NAME_EDITS, extract_identifiers
from musterbook.operators.aggregates import summarize
from musterbook.operators.graph import connected_components, build_shared_value_edges
from musterbook.operators.joins import attach_aggregates, enrich, lookup
from musterbook.operators.shaping import melt, union_all
from musterbook.operators.sieve import sparse_lookup
from musterbook.operators.similarity import edit_distance_join
from musterbook.plans.lineage import TableResolver
from musterbook.schemas import Table
from musterbook.session import run_concurrently
from musterbook.sources.layers import LoadTransaction, Warehouse
from musterbook.sources.scratch import materialize

# Identifiers shared by more distinct names than this are treated as placeholders.
PLACEHOLDER_NAME_THRESHOLD = 20

CROSSWALK = Table(
    "key_crosswalk", "dli_number string, surviving_key string", key=("dli_number",)
)
GOLDEN_RECORDS = Table(
    "golden_records", f"{s.REGISTRATION.ddl}, merged_keys bigint", key=("dli_number",)
)

# Fact tables to re-key, by output count column. Each row keeps its original key in booked_key.
FACT_TABLES_BY_COUNT_COLUMN = {
    "attendance_records": s.ATTENDANCE,
    "rank_records": s.RANKS,
    "camp_records": s.CAMPS,
    "certificate_records": s.CERTIFICATES,
}
REKEYED_FACT_TABLES = {
    table: replace(table, ddl=f"{table.ddl}, booked_key string")
    for table in FACT_TABLES_BY_COUNT_COLUMN.values()
}


def _name_key(column: str) -> Column:
    without_nickname = regexp_replace(column, '"[^"]*"', " ")
    return blank_to_null(array_join(array_sort(tokenize_name(without_nickname)), " "))


def _personal_identifiers(
    registration_df: DataFrame, cadets_df: DataFrame
) -> DataFrame:
    """Return non-placeholder identifiers shared by multiple keys, with each cadet's ``name`` and ``born``."""
    identifiers_df = extract_identifiers(registration_df).join(
        cadets_df.select("dli_number", "name", "born"), "dli_number"
    )
    identifier_cols = ["kind", "identifier"]
    name_or_key = coalesce("name", "dli_number")
    counts_df = summarize(
        identifiers_df,
        identifier_cols,
        keys=count("*"),
        names=count_distinct(name_or_key),
    )
    shared_df = counts_df.filter(
        (col("keys") > 1) & (col("names") <= PLACEHOLDER_NAME_THRESHOLD)
    )
    return materialize(lookup(identifiers_df, shared_df, identifier_cols, "left_semi"))


def _drop_name_conflict_groups(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Drop every group that contains conflicting names.

    Names in different scripts cannot be compared. Within a script, each name must be at most ``MAX_NAME_EDITS`` edits
    from the longest name or be an abbreviation of it, such as one with initials.
    """
    is_latin = col("name").rlike("[a-z]")
    named_df = df.filter(isnotnull("name")).withColumn("is_latin", is_latin)
    longest_name = F.max(struct(length("name"), "name"))["name"]
    with_longest_df = attach_aggregates(
        named_df, named_df, [*group_cols, "is_latin"], longest=longest_name
    )

    tokens = split("name", " ")
    longest_tokens = split("longest", " ")
    unmatched_tokens = array_except(longest_tokens, tokens)
    is_abbreviation = forall(
        array_except(tokens, longest_tokens),
        lambda prefix: exists(unmatched_tokens, lambda token: token.startswith(prefix)),
    )
    conflicts_df = with_longest_df.filter(
        (levenshtein("name", "longest", MAX_NAME_EDITS) < 0) & ~is_abbreviation
    )
    return lookup(
        df, conflicts_df.select(*group_cols).distinct(), group_cols, "left_anti"
    )


def _build_match_edges(registration_df: DataFrame) -> DataFrame:
    """Build edges between keys that satisfy a match rule. Exact matches produce one edge per key, not per pair."""
    cadets_df = registration_df.select(
        "dli_number",
        col("date_of_birth").cast("string").alias("born"),
        _name_key("full_name").alias("name"),
        _name_key("mother_name").alias("mother"),
        _name_key("father_name").alias("father"),
    )
    cadets_df = materialize(cadets_df)

    def unpivot_attributes(value_cols: list[str], id_cols: list[str]) -> DataFrame:
        return melt(
            cadets_df, {name: col(name) for name in value_cols}, id_cols
        ).dropna()

    keys_df = cadets_df.select(
        "dli_number", lit("key").alias("kind"), upper("dli_number").alias("identifier")
    )
    shared_df = _personal_identifiers(registration_df, cadets_df)
    is_email = col("kind") == "email"
    identifiers_df = keys_df.unionByName(
        shared_df.filter(~is_email).select(*keys_df.columns)
    )
    match_keys_df = identifiers_df.join(
        unpivot_attributes(["name", "born", "mother"], ["dli_number"]), "dli_number"
    )
    match_keys_df = match_keys_df.filter(
        (col("kind") != "phone") | (col("column_name") == "name")
    )

    # Fuzzy name matching uses two blocking keys: parent name plus birth date, and email alone.
    blocking_cols = ["born", "column_name", "value"]
    email_cols = ["identifier", "born"]
    emails_df = shared_df.filter(is_email)
    candidates_df = unpivot_attributes(
        ["mother", "father"], ["dli_number", "born", "name"]
    )
    candidates_df = candidates_df.union(
        emails_df.select(
            "dli_number", lit("any day"), "name", "kind", "identifier"
        ).dropna()
    )
    names_df = summarize(
        candidates_df, [*blocking_cols, "name"], node=F.min("dli_number")
    )
    other_names_df = names_df.withColumnsRenamed(
        {"name": "other_name", "node": "neighbour"}
    )
    is_ordered = col("name") < col("other_name")
    fuzzy_matches_df = edit_distance_join(
        names_df,
        other_names_df,
        "name",
        "other_name",
        blocking_cols,
        MAX_NAME_EDITS,
        is_ordered,
    )

    return union_all(
        [
            build_shared_value_edges(
                match_keys_df,
                "dli_number",
                ["kind", "identifier", "column_name", "value"],
            ),
            build_shared_value_edges(
                candidates_df, "dli_number", [*blocking_cols, "name"]
            ),
            build_shared_value_edges(
                _drop_name_conflict_groups(emails_df, email_cols),
                "dli_number",
                email_cols,
            ),
            fuzzy_matches_df.select("node", "neighbour"),
        ]
    )


def _assign_surviving_keys(
    registration_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Add each registration's ``precedence`` (latest joining date first) and its cluster's ``surviving_key``."""
    members_df = connected_components(
        registration_df, "dli_number", _build_match_edges(registration_df), "person"
    )
    members_df = enrich(
        members_df, "dli_number", postings_df.select("dli_number", "joining_date")
    )
    precedence = struct(
        isnull("joining_date").alias("undated"),
        (-unix_date("joining_date")).alias("age"),
        "dli_number",
    )
    members_df = members_df.withColumn("precedence", precedence)
    return attach_aggregates(
        members_df,
        members_df,
        "person",
        surviving_key=F.min("precedence")["dli_number"],
    )


def _merge(members_df: DataFrame) -> DataFrame:
    """Merge registrations into one row per person, taking each column's first non-empty value by precedence."""

    def first_non_empty(column: str) -> Column:
        return min_by(column, when(col(column).cast("string") != "", col("precedence")))

    attributes = {
        column: first_non_empty(column) for column in s.REGISTRATION.columns[1:]
    }
    return summarize(
        members_df,
        [col("surviving_key").alias("dli_number")],
        **attributes,
        merged_keys=count("*"),
    )


def _rekey_facts(
    load: LoadTransaction, tables: TableResolver, table: Table, retired: DataFrame
) -> DataFrame:
    facts_df = tables.reuse(table)
    key_exprs = {
        "booked_key": col("dli_number"),
        "dli_number": coalesce("surviving_key", "dli_number"),
    }
    return load.replace(
        REKEYED_FACT_TABLES[table],
        sparse_lookup(facts_df, retired, ["dli_number"]).withColumns(key_exprs),
    )


def cadet_golden_records(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Resolve cadet keys to people, merge their registrations and re-key their facts to the surviving key.

    The key of the latest enrolment survives. The golden records, the crosswalk from every key to its surviving key
    and the four re-keyed fact tables are written to a mart; the silver layer is not modified. Returns one row per
    person, with counts of merged keys and fact rows.

    Fact rows are otherwise unchanged. Each enrolment restarts at the lowest rank, so partition promotion timelines
    by ``booked_key``; combining a person's keys shows repeated ranks and apparent demotions.
    """
    tables = TableResolver(spark, source)
    registration_df = tables.reuse(s.REGISTRATION)
    postings_df = tables.reuse(s.POSTINGS)
    members_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(_assign_surviving_keys(registration_df, postings_df)),
            partial(tables.reuse, s.ATTENDANCE),
        ],
    )
    with Warehouse(spark, target).mart("golden_records").load() as load:
        retired_df = load.replace(CROSSWALK, members_df).filter(
            col("dli_number") != col("surviving_key")
        )
        rekey_tasks = (
            partial(_rekey_facts, load, tables, table, retired_df)
            for table in FACT_TABLES_BY_COUNT_COLUMN.values()
        )
        golden_df, *fact_dfs = run_concurrently(
            spark,
            [partial(load.replace, GOLDEN_RECORDS, _merge(members_df)), *rekey_tasks],
        )
    count_dfs = (
        summarize(df, ["dli_number"], **{name: count("*")})
        for name, df in zip(FACT_TABLES_BY_COUNT_COLUMN, fact_dfs)
    )
    return enrich(golden_df, "dli_number", *count_dfs).fillna(
        0, list(FACT_TABLES_BY_COUNT_COLUMN)
    )
