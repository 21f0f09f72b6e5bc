"""Fuzzy matching of college and place names. Rows are aggregated first, so only distinct spellings are compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    left,
    lit,
    regexp_extract,
    replace,
    sequence,
    split,
    transform,
    trim,
    when,
)

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.labels import normalize_label, map_synonyms
from musterbook.functions.literals import map_lookup
from musterbook.functions.text import blank_to_null, tokenize_name
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.operators.dedup import dedup_by_order
from musterbook.operators.joins import attach_aggregates, lookup
from musterbook.operators.shaping import melt, union_all
from musterbook.operators.similarity import edit_distance_join
from musterbook.plans import silver
from musterbook.plans.lineage import TableResolver
from musterbook.sources.scratch import materialize

FREE_TEXT_COLUMNS = {
    s.RAW_REGISTRATION: ("college", "city", "state"),
    s.RAW_CAMPS: ("camp_location",),
}

MAX_TYPO_EDITS = 2

# Shorter spellings are too likely to be within two edits of an unrelated value.
MIN_SPELLING_LENGTH = 5

# A suggestion must be at least this many times as common as the spelling it corrects.
SUGGESTION_RATIO = 5

# Distinct colleges can be two edits apart, so automatic merging uses a stricter rule: a typo's count must not exceed
# TYPO_COUNT_THRESHOLD plus TYPO_RATIO_THRESHOLD times the correct spelling's count.
TYPO_COUNT_THRESHOLD = 2
TYPO_RATIO_THRESHOLD = 0.02

# Common abbreviations in college names.
ABBREVIATIONS = {
    "coll": "college",
    "engg": "engineering",
    "govt": "government",
    "inst": "institute",
    "sci": "science",
    "tech": "technology",
    "univ": "university",
}

# Words omitted from acronyms.
STOP_WORDS = ("and", "for", "of", "the")


def suggest_spellings(
    counts_df: DataFrame, blocking_cols: list[str], is_candidate: Column
) -> DataFrame:
    """Return the best ``suggestion`` for each ``spelling``: lowest edit distance, then highest ``spelling_rows``."""
    repeated_df = counts_df.filter(col("spelling_rows") > 1)
    candidates_df = repeated_df.withColumnsRenamed(
        {"spelling": "suggestion", "spelling_rows": "suggestion_rows"}
    )
    pairs_df = edit_distance_join(
        counts_df,
        candidates_df,
        "spelling",
        "suggestion",
        blocking_cols,
        MAX_TYPO_EDITS,
        is_candidate,
    )
    return dedup_by_order(
        pairs_df,
        [*blocking_cols, "spelling"],
        ["edits", desc("suggestion_rows"), "suggestion"],
    )


def spelling_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Propose new typo rules by matching rare spellings of colleges and places to much more common ones."""
    tables = TableResolver(spark, source)
    values_df = union_all(
        melt(tables[feed], {name: normalize_label(name) for name in columns})
        for feed, columns in FREE_TEXT_COLUMNS.items()
    )
    values_df = values_df.filter(
        F.length("value") >= MIN_SPELLING_LENGTH
    ).withColumnRenamed("value", "spelling")
    counts_df = materialize(
        summarize(values_df, ["column_name", "spelling"], spelling_rows=count("*"))
    )
    meets_frequency_ratio = col("suggestion_rows") >= SUGGESTION_RATIO * col(
        "spelling_rows"
    )
    suggestions_df = suggest_spellings(
        counts_df, ["column_name"], meets_frequency_ratio
    )
    return suggestions_df.select(
        "column_name",
        "spelling",
        "suggestion",
        "edits",
        "spelling_rows",
        "suggestion_rows",
    )


def _expand_abbreviations(text: Column) -> Column:
    """Normalize a name's case, strip punctuation and expand known abbreviations."""
    tokens = tokenize_name(replace(text, lit("&"), lit(" and ")))
    return array_join(
        transform(tokens, lambda word: coalesce(map_lookup(word, ABBREVIATIONS), word)),
        " ",
    )


def _initials(name: Column) -> Column:
    content_words = F.filter(split(name, " "), lambda word: ~word.isin(*STOP_WORDS))
    return array_join(transform(content_words, lambda word: word.substr(1, 1)), "")


def _add_normalized_spellings(colleges_df: DataFrame) -> DataFrame:
    """Add each college's normalized ``spelling`` and its ``qualifier``, the text after an opening parenthesis.

    A qualifier such as "(Girls)" identifies a separate college. It is dropped only if it is the name's acronym, or if
    it is the base name's only qualifier and is rare enough relative to the unqualified name to count as a typo.
    """
    base_name, qualifier = (
        _expand_abbreviations(regexp_extract("college", r"(?s)^(.[^(]*)(.*)", group))
        for group in (1, 2)
    )
    parsed_df = colleges_df.withColumns(
        {"bare": coalesce(blank_to_null(base_name), "college"), "qualifier": qualifier}
    )
    is_acronym = replace("qualifier", lit(" ")) == _initials(col("bare"))
    parsed_df = materialize(
        parsed_df.withColumn(
            "qualifier", when(is_acronym, "").otherwise(col("qualifier"))
        )
    )

    is_unqualified = col("qualifier") == ""
    qualifier_or_null = blank_to_null(col("qualifier"))
    counts = {
        "bare_rows": sum_if(is_unqualified, "cadets"),
        "qualified_rows": sum_if(~is_unqualified, "cadets"),
    }
    stats_df = attach_aggregates(
        parsed_df,
        parsed_df,
        "bare",
        has_one=F.min(qualifier_or_null) == F.max(qualifier_or_null),
        **counts,
    )
    is_spurious = col("has_one") & _is_likely_typo("qualified_rows", "bare_rows")
    stats_df = stats_df.withColumn(
        "qualifier", when(is_spurious, "").otherwise(col("qualifier"))
    )
    return stats_df.select(
        *colleges_df.columns,
        concat_ws(" ", "bare", qualifier_or_null).alias("spelling"),
        "qualifier",
    )


def _filter_unambiguous_links(links_df: DataFrame, match_kind: str) -> DataFrame:
    """Keep only the links whose ``spelling`` maps to exactly one ``full_form``."""
    counts_df = summarize(
        links_df, ["spelling"], options=count("*"), full_form=F.min("full_form")
    )
    return counts_df.filter(col("options") == 1).select(
        "spelling", "full_form", lit(match_kind).alias("shortening")
    )


def _match_abbreviated_names(names_df: DataFrame) -> DataFrame:
    """Match names that are a prefix or acronym of exactly one complete name."""
    full_form = col("full_form")
    length = F.length("full_form")
    candidates_df = names_df.toDF("full_form", "full_rows")

    prefixes_df = candidates_df.withColumn("cut", explode(sequence(lit(1), length)))
    prefixes_df = prefixes_df.filter(
        col("cut").between(MIN_SPELLING_LENGTH, length - 1)
    )
    prefix_matches_df = lookup(
        prefixes_df.withColumn("spelling", left(full_form, col("cut"))),
        names_df,
        "spelling",
        "inner",
    )
    # Treat "North College" as distinct from "North College of Arts" unless it is rare enough to be a typo.
    is_word_boundary = full_form.substr(col("cut") + 1, lit(1)) == " "
    prefix_matches_df = materialize(
        prefix_matches_df.filter(
            ~is_word_boundary | _is_likely_typo("spelling_rows", "full_rows")
        )
    )

    full_names_df = lookup(
        candidates_df,
        prefix_matches_df.select(col("spelling").alias("full_form")).distinct(),
        "full_form",
        "left_anti",
    )
    acronyms_df = full_names_df.withColumn("spelling", _initials(full_form)).filter(
        F.length("spelling") > 1
    )
    truncations_df = _filter_unambiguous_links(
        lookup(prefix_matches_df, full_names_df, "full_form", "left_semi"), "truncation"
    )
    abbreviations_df = _filter_unambiguous_links(
        lookup(acronyms_df, names_df, "spelling", "left_semi"), "abbreviation"
    )
    return dedup_by_order(
        truncations_df.unionByName(abbreviations_df), ["spelling"], ["shortening"]
    )


def _is_likely_typo(count_col: str, reference_count_col: str) -> Column:
    is_rare = col(count_col) <= TYPO_COUNT_THRESHOLD + TYPO_RATIO_THRESHOLD * col(
        reference_count_col
    )
    return is_rare & (col(count_col) * 2 < col(reference_count_col))


def canonical_college_names(spark: SparkSession, source: str) -> DataFrame:
    """Map every spelling of a college to a canonical name, resolving typos, truncations and abbreviations.

    Returns each trimmed ``college`` spelling with its ``canonical_name``, the ``match_kind`` that links them and
    its number of ``cadets``. The canonical name is the most frequent spelling of the full form, unless a manual
    rule overrides it. Abbreviations that match multiple colleges are left unchanged.
    """
    registration_df = silver.winners(
        TableResolver(spark, source)[s.RAW_REGISTRATION], s.RAW_REGISTRATION
    )
    colleges_df = summarize(
        registration_df, [trim("college").alias("college")], cadets=count("*")
    )
    colleges_df = materialize(
        _add_normalized_spellings(colleges_df.filter(col("college") != ""))
    )

    spellings_df = summarize(
        colleges_df,
        ["spelling"],
        spelling_rows=F.sum("cadets"),
        qualifier=F.max("qualifier"),
    )
    eligible_df = spellings_df.filter(F.length("spelling") >= MIN_SPELLING_LENGTH)
    typos_df = suggest_spellings(
        eligible_df, ["qualifier"], _is_likely_typo("spelling_rows", "suggestion_rows")
    )
    typos_df = materialize(typos_df.select("spelling", "suggestion"))
    abbreviations_df = _match_abbreviated_names(
        lookup(spellings_df.drop("qualifier"), typos_df, "spelling", "left_anti")
    )
    most_frequent_df = dedup_by_order(
        colleges_df, ["spelling"], [desc("cadets"), "college"]
    )

    corrected_df = lookup(colleges_df, typos_df, "spelling").withColumn(
        "spelling", coalesce("suggestion", "spelling")
    )
    expanded_df = lookup(corrected_df, abbreviations_df, "spelling").withColumn(
        "spelling", coalesce("full_form", "spelling")
    )
    resolved_df = lookup(
        expanded_df,
        most_frequent_df.select("spelling", col("college").alias("commonest")),
        "spelling",
    )

    canonical = map_synonyms(
        "college", rules.COLLEGES, fallback=map_synonyms("commonest", rules.COLLEGES)
    )
    match_kind = (
        when(col("college") == canonical, "canonical")
        .when(isnotnull("suggestion"), "typo")
        .otherwise(coalesce("shortening", lit("variant")))
    )
    return resolved_df.select(
        "college",
        canonical.alias("canonical_name"),
        match_kind.alias("match_kind"),
        "cadets",
    )
