"""License detection with MinHash LSH over sliding windows, using only built-in Spark SQL functions.

A license is a small part of its document, so templates are compared with windows of similar length rather than with
whole documents. Templates are bucketed by window width (4, 8, 16, ... shingles), leaving room for inserted words, and
a window may start at any word. Any passage up to that width therefore fits in one window, and if it contains the
required fraction of the template's shingles, the Jaccard similarity of window and template has a known lower bound.
Each width uses enough LSH bands to make a collision almost certain at that bound. Candidates are then verified by
exact shingle comparison.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    element_at,
    exists,
    explode,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    log2,
    lower,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from musterbook.llm.frames import column, let, text_column
from musterbook.llm.joins import enrich_from_lookup
from musterbook.llm.license_templates import TEMPLATES, LicenseTemplate
from musterbook.llm.minhash import bands_needed
from musterbook.operators.shaping import create_literal_df

ROWS_PER_BAND = 2

# Limit the total template size, because templates are embedded in the query plan and their band keys are broadcast.
MAX_TEMPLATE_CHARACTERS = 2**20


@dataclass(frozen=True)
class WindowPlan:
    """Window and LSH parameters for the templates that share a window width.

    Attributes:
        width: the number of shingles per window.
        vocabulary: the distinct shingles of these templates.
        least_shared: the minimum number of shingles a window must share with one of these templates to match it.
        least_similarity: the minimum Jaccard similarity between a matching window and template.
        bands: the number of LSH bands needed to retrieve a template at that similarity.
    """

    width: int
    vocabulary: tuple[str, ...]
    least_shared: int
    least_similarity: float
    bands: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    percent: int = 80,
    false_negative_rate: float = 1e-6,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and ``licenses`` to every document.

    Words are lowercased runs of letters and digits, and shingles are word bigrams. ``license_matches`` holds the best
    passage for each matching template, with ties broken by shortest and then earliest. Its fields are ``first_word``
    and ``last_word`` (zero-based), ``license``, ``containment`` and the number of ``shared`` shingles.

    ``licenses`` holds the sorted names of the matched licenses. To avoid also reporting similar licenses from the
    same family, a match is suppressed if an overlapping match contains most of its shingles and ranks higher by
    containment and then by shared shingle count. Tied matches are all reported.

    A passage can start anywhere and be as long as its template's window. The window fits as many single-word
    insertions as ``percent`` tolerates, plus at least another third of that length for inserted phrases.

    Texts of any length are scanned in full, and null or empty texts produce two empty arrays. Rows with a null or
    duplicate id are evaluated on their own text, and empty input produces empty output. Existing columns with the
    same names as the output columns are replaced; all others pass through.

    Args:
        percent: the minimum percentage of a template's distinct shingles that a window must contain.
        false_negative_rate: the maximum probability that LSH fails to retrieve a matching passage.
    """
    templates_df = _prepare_templates(documents, templates, percent)
    plans = plan_windows(templates_df.collect(), false_negative_rate)
    num_bands = create_map(
        *(lit(value) for plan in plans for value in (plan.width, plan.bands))
    )[col("width")]
    band_key = explode(_band_keys(col("shingles"), col("width"), num_bands)).alias(
        "band"
    )

    doc_keys = {"id": column(doc_id), "fingerprint": xxhash64(text_column(text))}
    windows_col = let(
        _shingles(text_column(text)),
        lambda shingles: _candidate_windows(shingles, plans),
    )
    windows = documents.select(
        *(expr.alias(name) for name, expr in doc_keys.items()),
        windows_col.alias("windows"),
    )
    windows = windows.select(*doc_keys, inline_outer("windows")).filter(
        isnotnull("width")
    )

    collisions = windows.select("*", band_key).join(
        broadcast(templates_df.select("template", band_key)), "band"
    )
    template_shingles = templates_df.select(
        "template", "license", "needed", col("shingles").alias("wanted")
    )
    candidates = (
        collisions.drop("band", "width")
        .distinct()
        .join(broadcast(template_shingles), "template")
    )
    matches_df = _select_best_matches(candidates, list(doc_keys))

    output_cols = {
        "license_matches": coalesce("matches", array()),
        "licenses": coalesce("names", array()),
    }
    return enrich_from_lookup(documents, matches_df, doc_keys, output_cols)


def plan_windows(
    templates: Sequence[Row], false_negative_rate: float
) -> list[WindowPlan]:
    """Build one plan per ``width`` from each template's ``shingles`` and required shingle count, ``needed``."""
    if not all(template.shingles for template in templates):
        raise ValueError("a template needs at least two words")
    plans = []
    for width in sorted({template.width for template in templates}):
        bucket = [template for template in templates if template.width == width]
        min_similarity = min(
            t.needed / (width + len(t.shingles) - t.needed) for t in bucket
        )
        num_bands = bands_needed(min_similarity, ROWS_PER_BAND, false_negative_rate)
        vocabulary = tuple(
            sorted({shingle for template in bucket for shingle in template.shingles})
        )
        plans.append(
            WindowPlan(
                width,
                vocabulary,
                min(t.needed for t in bucket),
                min_similarity,
                num_bands,
            )
        )
    return plans


def _prepare_templates(
    documents: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_CHARACTERS} characters"
        )
    if not 0 < percent <= 100:
        raise ValueError("the percentage must be above 0 and at most 100")
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    df = create_literal_df(
        documents.sparkSession, "template int, license string, text string", rows
    )
    df = df.withColumn("all", _shingles(col("text"))).withColumn(
        "shingles", array_distinct("all")
    )
    min_shared = ceil(size("shingles") * percent / 100)
    # An inserted word breaks one shingle and lengthens the passage by one, so each shingle above the minimum
    # allows one insertion.
    max_length = 2 * size("all") - min_shared
    width = F.pow(2, ceil(log2(greatest(max_length * 4 / 3, lit(3.0))) - 1e-9)).cast(
        "int"
    )
    return df.select(
        "template",
        "license",
        "shingles",
        width.alias("width"),
        min_shared.alias("needed"),
    )


def _shingles(text: Column) -> Column:
    def build_bigrams(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(size(words) - 1, lit(0)))
        return transform(
            first_words, lambda word, pos: concat(word, lit(" "), words[pos + 1])
        )

    return let(
        array_remove(split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{N}]+"), ""),
        build_bigrams,
    )


def _candidate_windows(shingles: Column, plans: Sequence[WindowPlan]) -> Column:
    """Return the windows (``width``, ``start``, ``shingles``) to compute MinHash signatures for.

    Only shingles in a plan's vocabulary can match, so windows start at those. A window is pruned if it has too few of
    them to pass verification, or adds none beyond the previous window. Neither rule loses a match.
    """

    def build_plan_windows(plan: WindowPlan, positions: Column) -> Column:
        def is_candidate(start: Column, index: Column) -> Column:
            end = start + plan.width
            previous_end = get(positions, index - 1) + plan.width
            has_enough = get(positions, index + plan.least_shared - 1) < end
            has_new = exists(
                F.slice(positions, index + 1, plan.width),
                lambda pos: pos.between(previous_end, end - 1),
            )
            return has_enough & ((index == 0) | has_new)

        def build_window(start: Column) -> Column:
            window_shingles = F.slice(shingles, start + 1, plan.width)
            return struct(
                lit(plan.width).alias("width"),
                start.alias("start"),
                window_shingles.alias("shingles"),
            )

        return transform(F.filter(positions, is_candidate), build_window)

    def build_all_windows(vocabulary_positions: Column) -> Column:
        def get_plan_positions(plan: WindowPlan) -> Column:
            return F.filter(
                vocabulary_positions, lambda pos: shingles[pos].isin(*plan.vocabulary)
            )

        return concat(
            *(
                let(get_plan_positions(plan), partial(build_plan_windows, plan))
                for plan in plans
            )
        )

    vocabulary = sorted({shingle for plan in plans for shingle in plan.vocabulary})
    positions = transform(
        shingles, lambda shingle, pos: when(shingle.isin(*vocabulary), pos)
    )
    return let(array_compact(positions), build_all_windows)


def _band_keys(shingles: Column, width: Column, num_bands: Column) -> Column:
    def hash_all_bands(hashes: Column) -> Column:
        def compute_minhash(band: Column, row: int) -> Column:
            return array_min(
                transform(
                    hashes, lambda value: xxhash64(value, band * ROWS_PER_BAND + row)
                )
            )

        def hash_band(band: Column) -> Column:
            return xxhash64(
                width,
                band,
                *(compute_minhash(band, row) for row in range(ROWS_PER_BAND)),
            )

        return transform(sequence(lit(1), num_bands), hash_band)

    return let(transform(shingles, lambda shingle: xxhash64(shingle)), hash_all_bands)


def _select_best_matches(candidates: DataFrame, doc_keys: list[str]) -> DataFrame:
    """Verify the candidates and return each document's ``matches`` (at most one per template) and license ``names``."""
    shared = array_intersect("shingles", "wanted")
    verified = candidates.filter(size(shared) >= col("needed"))
    # A window may begin with words from an adjacent notice, so try each shared shingle as the start of the passage.
    exploded = verified.select("*", posexplode("shingles").alias("skipped", "opening"))
    suffix = F.slice("shingles", col("skipped") + 1, size("shingles"))
    passages = exploded.filter(array_contains("wanted", col("opening"))).withColumn(
        "shingles", suffix
    )
    length = array_position("shingles", element_at("common", -1))
    start = col("start") + col("skipped")
    sort_key = struct(
        (-size("common")).alias("fewer"),
        length.alias("length"),
        start.alias("first_word"),
        "common",
    )
    template_cols = ["template", "license", size("wanted").alias("size")]
    best_df = (
        passages.withColumn("common", shared)
        .groupBy(*doc_keys, *template_cols)
        .agg(F.min(sort_key).alias("best"))
    )

    shared_count = -col("best.fewer")
    last_word = col("best.first_word") + col("best.length")
    metrics = (shared_count / col("size")).alias("containment"), shared_count.alias(
        "shared"
    )
    match = struct(
        "best.first_word",
        last_word.alias("last_word"),
        "license",
        *metrics,
        "best.common",
    )
    grouped_df = best_df.groupBy(*doc_keys).agg(
        sort_array(collect_list(match)).alias("all")
    )
    matches = transform("all", lambda m: m.dropFields("common"))
    return grouped_df.select(
        *doc_keys,
        matches.alias("matches"),
        _best_license_names(col("all")).alias("names"),
    )


def _best_license_names(matches: Column) -> Column:
    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        # Span overlap is not enough: a notice nested inside another overlaps it but matches different words.
        shares_most_shingles = (
            2 * size(array_intersect(match["common"], other["common"]))
            > match["shared"]
        )
        match_score, other_score = (
            array(m["containment"], m["shared"]) for m in (match, other)
        )
        return overlaps & shares_most_shingles & (other_score > match_score)

    best_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: suppresses(other, match))
    )
    return sort_array(array_distinct(best_matches["license"]))
