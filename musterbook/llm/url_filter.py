"""Point-in-time URL filtering against the blocklists and allowlists in effect when each capture was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    min_by,
    regexp_replace,
    rtrim,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    transform,
    trim,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from musterbook.llm import urls
from musterbook.llm.frames import column, let, to_epoch_micros, text_column
from musterbook.llm.joins import enrich_from_lookup, as_of_join
from musterbook.operators.joins import lookup
from musterbook.sources.scratch import materialize

# In ascending priority order; the highest priority wins a tie.
ACTIONS = ("remove", "allow", "block")

_ENTRY_KEY_COLUMNS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert effective-dated entries to ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Each entry has ``list_name``, ``pattern``, ``action``, ``effective_at`` and, optionally, ``expires_at``. A pattern
    is a domain, which also matches its subdomains, with an optional prefix of path segments. An entry is valid from
    ``effective_at`` (inclusive) until it expires or is superseded by the next entry for the same list and pattern
    (exclusive); ``valid_to`` is null if neither happens. A ``remove`` only closes the previous interval.

    Entries with the same key and timestamp are deduplicated by highest-priority action, then latest expiry. Entries
    with a missing or invalid pattern, action or effective date are dropped. A null list name is treated as "". Other
    columns are ignored.
    """
    pattern = text_column("pattern")
    has_expiry = "expires_at" in map(str.lower, entries.columns)
    domain = regexp_replace(urls.extract_host(pattern), r"^\*?\.", "")
    expiry = (
        to_epoch_micros(col("expires_at")) if has_expiry else lit(None).cast("bigint")
    )
    parsed_entries = entries.select(
        coalesce(text_column("list_name"), lit("")).alias("list_name"),
        concat(
            domain,
            rtrim(regexp_replace(urls.extract_path(pattern), "/+", "/"), lit("/")),
        ).alias("pattern"),
        to_epoch_micros(col("effective_at")).alias("since"),
        array_position(lit(list(ACTIONS)), lower(trim(text_column("action")))).alias(
            "strength"
        ),
        expiry.alias("expiry"),
    )
    valid_entries = parsed_entries.dropna(subset=["pattern", "since"]).filter(
        col("strength") > 0
    )
    top_entry = F.max(
        struct("strength", isnull("expiry").alias("lasts"), "expiry")
    ).alias("entry")
    events = materialize(
        valid_entries.groupBy(*_ENTRY_KEY_COLUMNS, "since")
        .agg(top_entry)
        .select(*_ENTRY_KEY_COLUMNS, "since", "entry.*")
    )

    # Negate the timestamps so the as-of join finds the next entry instead of the previous one.
    reversed_events = events.withColumn("time", -col("since"))
    successors = reversed_events.select(
        *_ENTRY_KEY_COLUMNS, "time", struct("since").alias("version")
    )
    with_successor = as_of_join(
        reversed_events, successors, _ENTRY_KEY_COLUMNS, strict=True
    )
    intervals = with_successor.select(
        *_ENTRY_KEY_COLUMNS,
        lit(list(ACTIONS))[col("strength") - 1].alias("action"),
        timestamp_micros("since").alias("valid_from"),
        timestamp_micros(least("version.since", "expiry")).alias("valid_to"),
    )
    is_nonempty = isnull("valid_to") | (col("valid_to") > col("valid_from"))
    return intervals.filter((col("action") != "remove") & is_nonempty)


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, ``n_active_entries`` and ``deciding_entry`` to every capture.

    Among the entries that match the URL and were valid at fetch time, the most specific takes precedence: longest
    domain, then longest path. Ties between lists prefer ``block`` over ``allow``, then the list name that sorts first.

    A capture with a null or unparseable URL or timestamp matches nothing and is not blocked. Empty lists block
    nothing. Duplicate rows are kept and get the same result, and empty input produces empty output. Existing columns
    with the output names are replaced; all others pass through.

    Args:
        entries: effective-dated list entries; see ``build_validity_intervals`` for the schema.
    """
    intervals = materialize(build_validity_intervals(entries))
    n_labels, n_segments = _specificity(col("pattern"))
    max_depths = intervals.agg(F.max(n_labels), F.max(n_segments)).first()

    # Each capture fans out by pattern and list, so keep rows narrow: just the timestamp and a 96-bit URL hash.
    url_hash = unhex(substring(sha2(text_column(url), 256), 1, 24))
    join_keys = {"address": url_hash, "time": to_epoch_micros(column(fetched_at))}
    keyed_urls = captures.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        text_column(url).alias("url"),
    )
    patterns = _covering_patterns(col("url"), max_depths[0] or 1, max_depths[1] or 0)
    candidates = (
        keyed_urls.distinct()
        .dropna()
        .select(*join_keys, explode(patterns).alias("pattern"))
    )
    matches = lookup(
        candidates, intervals.select(*_ENTRY_KEY_COLUMNS).distinct(), "pattern", "inner"
    )

    version = struct("action", "valid_from", "valid_to").alias("version")
    versions = intervals.select(
        *_ENTRY_KEY_COLUMNS, unix_micros("valid_from").alias("time"), version
    )
    latest = as_of_join(matches, versions, _ENTRY_KEY_COLUMNS, strict=False).select(
        *matches.columns, "version.*"
    )
    active = latest.filter(
        isnotnull("action") & coalesce(col("time") < unix_micros("valid_to"), lit(True))
    )

    precedence = struct(-n_labels, -n_segments, col("action") != "block", "list_name")
    deciding_entry = min_by(
        struct(*_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to"), precedence
    )
    decisions = active.groupBy(*join_keys).agg(
        count("*").alias("count"), deciding_entry.alias("entry")
    )
    output_columns = {
        "blocked": col("entry.action").eqNullSafe("block"),
        "n_active_entries": zeroifnull("count"),
        "deciding_entry": col("entry"),
    }
    return enrich_from_lookup(captures, decisions, join_keys, output_columns)


def _specificity(pattern: Column) -> tuple[Column, Column]:
    """Return the number of domain labels and the number of path segments in a pattern."""
    return (
        size(split(substring_index(pattern, "/", 1), r"\.")),
        size(split(pattern, "/")) - 1,
    )


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return all patterns that match the URL, up to the given depth limits. IP addresses have no parent domains."""

    def domain_suffixes(host: Column) -> Column:
        suffixes = transform(
            sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels))),
            lambda depth: call_function("substring_index", host, lit("."), -depth),
        )
        return when(host.rlike(r"^(?:[\d.]+|\[.*)$"), array(host)).when(
            host.isNotNull(), suffixes
        )

    def path_prefixes(segments: Column) -> Column:
        depths = sequence(lit(0), least(array_size(segments), lit(max_segments)))
        return transform(depths, lambda depth: F.slice(segments, 1, depth))

    def build_patterns(paths: Column) -> Column:
        def append_paths(domain: Column) -> Column:
            return transform(paths, lambda segments: concat_ws("/", domain, segments))

        return flatten(
            transform(let(urls.extract_host(url), domain_suffixes), append_paths)
        )

    return let(
        let(array_remove(split(urls.extract_path(url), "/"), ""), path_prefixes),
        build_patterns,
    )
