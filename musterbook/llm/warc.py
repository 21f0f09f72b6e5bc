"""Parse WARC records and resolve "server not modified" revisits to their original responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    inline,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring_index,
    timestamp_micros,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from musterbook.llm.frames import column, let, to_epoch_micros, columns_except
from musterbook.llm.joins import as_of_join
from musterbook.llm.urls import canonicalize_url
from musterbook.operators.joins import lookup
from musterbook.sources.scratch import materialize

# Connection-specific headers, which are not part of a stored response (RFC 9110, section 7.6.1).
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
# These headers are needed to interpret the stored payload, so a 304 must not overwrite them (RFC 9111, section 3.2).
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "trailer",
    "transfer-encoding",
)

_HEADER_TERMINATOR = "\r\n\r\n"


def extract_header(headers: Column, name: str) -> Column:
    """Return the first value of the named header in a header block, or null if it is missing or empty."""
    value = regexp_extract(
        concat(lit("\n"), headers), rf"\n(?i:{name}):[ \t]*+([^\r\n]*+)", 1
    )
    return nullif(rtrim(value, lit(" \t")), lit(""))


def parse_records(records: DataFrame, *, record: str = "record") -> DataFrame:
    """Parse a column holding one uncompressed WARC record per row, replacing it with the record's fields.

    The WARC fields are ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``, ``refers_to``,
    ``payload_digest`` and ``is_complete`` (not truncated, segmented or shorter than declared). The HTTP message in the
    content block provides ``status``, ``http_headers`` (header lines) and ``payload`` (bytes). Missing or unparseable
    fields are null, as are all fields of a null record. Existing columns with the output names are replaced; all
    others pass through.
    """
    record_bytes = column(record).cast("binary")
    raw_warc_headers = _extract_header_block(record_bytes)
    warc_headers = when(
        raw_warc_headers.startswith("WARC/"), make_valid_utf8(raw_warc_headers)
    )
    content_length = extract_header(warc_headers, "Content-Length").try_cast("int")
    content = substr(record_bytes, octet_length(raw_warc_headers) + 5, content_length)
    raw_http_headers = _extract_header_block(content)
    http_headers = when(
        raw_http_headers.startswith("HTTP/"),
        decode(raw_http_headers.cast("binary"), "ISO-8859-1"),
    )
    is_partial = warc_headers.rlike(r"\n(?i:WARC-Truncated|WARC-Segment-Number):")
    parsed = {
        "record_id": extract_header(warc_headers, "WARC-Record-ID"),
        "record_type": lower(extract_header(warc_headers, "WARC-Type")),
        "url": btrim(extract_header(warc_headers, "WARC-Target-URI"), lit("<>")),
        "fetched_at": extract_header(warc_headers, "WARC-Date").try_cast("timestamp"),
        "profile": extract_header(warc_headers, "WARC-Profile"),
        "refers_to": extract_header(warc_headers, "WARC-Refers-To"),
        "payload_digest": extract_header(warc_headers, "WARC-Payload-Digest"),
        "is_complete": ~is_partial
        & (
            octet_length(record_bytes) - octet_length(raw_warc_headers) - 4
            >= content_length
        ),
        "status": regexp_extract(http_headers, r"^HTTP/[\d.]+ +(\d{3})\b", 1).try_cast(
            "int"
        ),
        "http_headers": rtrim(
            regexp_replace(http_headers, r"^[^\n]*+\n?", ""), lit("\r\n")
        ),
        "payload": when(
            http_headers.isNotNull(),
            substr(content, octet_length(raw_http_headers) + 5),
        ).otherwise(content),
    }
    return records.select(
        *columns_except(records, [record, *parsed]),
        *(expr.alias(name) for name, expr in parsed.items()),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed records, joined to its original response.

    The original is the latest complete 200 response for the same canonical URL that strictly precedes the revisit;
    timestamp ties go to the greatest record id. The output contains the revisit's ``record_id``, ``url``,
    ``canonical_url`` and ``fetched_at``, the response's ``original_id`` and ``original_fetched_at``, and a
    ``resolution``:

    - ``resolved``: at least one validator matches and none differ. Only then are ``http_headers`` and ``payload`` set.
    - ``validator_mismatch``: ETag, Last-Modified or payload digest differs, or the revisit refers to another record.
    - ``no_validator``: the records have no validator in common, so the payload cannot be verified.
    - ``no_earlier_response``: no original was found, or the revisit's URL or timestamp is null or unparseable.

    The revisit's headers are merged into the response's, dropping ``HOP_BY_HOP_HEADERS`` and leaving
    ``PAYLOAD_HEADERS`` unchanged. Records are deduplicated. Other record types and columns are ignored, so the output
    is empty if there are no revisits. Only headers go through the as-of join; payloads are joined last.
    """
    is_full_response = (
        (col("record_type") == "response") & (col("status") == 200) & col("is_complete")
    )
    is_not_modified = coalesce(
        col("profile").contains("server-not-modified"), col("status") == 304
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified
    payload_key = unhex(md5(concat_ws(" ", "record_id", xxhash64("payload"))))

    metadata = records.select(
        when(is_full_response, "full").when(is_revisit, "revisit").alias("role"),
        to_epoch_micros(col("fetched_at")).alias("time"),
        when(is_full_response, payload_key).alias("payload_key"),
        *("record_id", "url", "refers_to", "payload_digest", "http_headers"),
    )
    metadata = materialize(metadata)
    matched = _match_originals(
        metadata.withColumn("canonical_url", canonicalize_url(col("url")))
    )

    # Drop the other records with inline() instead of filter(): predicate pushdown would parse each record again.
    payloads = records.select(
        inline(
            when(
                is_full_response,
                array(struct(payload_key.alias("payload_key"), "payload")),
            )
        )
    )
    if (
        not metadata.dropna(subset="payload_key")
        .groupBy("payload_key")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        payloads = payloads.distinct()
    return lookup(matched, payloads, "payload_key").drop("payload_key")


def _extract_header_block(data: Column) -> Column:
    """Return the header block as a string, skipping UTF-8 validation to preserve its byte length."""
    return substring_index(data.cast("string"), _HEADER_TERMINATOR, 1)


def _match_originals(metadata: DataFrame) -> DataFrame:
    original = struct(
        "record_id", "time", "payload_key", "payload_digest", "http_headers"
    ).alias("version")
    responses = (
        metadata.filter(col("role") == "full")
        .select("canonical_url", "time", original)
        .distinct()
        .dropna()
    )
    revisits = (
        metadata.filter(col("role") == "revisit").drop("role", "payload_key").distinct()
    )
    joined = as_of_join(revisits, responses, ["canonical_url"], strict=True)

    def classify_match(checks: Column) -> Column:
        mismatch = when(array_contains(checks, False), "validator_mismatch")
        return mismatch.when(array_contains(checks, True), "resolved").otherwise(
            "no_validator"
        )

    resolution = when(isnull("version"), "no_earlier_response").otherwise(
        let(_validator_checks(), classify_match)
    )
    is_resolved = col("resolution") == "resolved"
    return joined.withColumn("resolution", resolution).select(
        "record_id",
        "url",
        "canonical_url",
        timestamp_micros("time").alias("fetched_at"),
        "resolution",
        col("version.record_id").alias("original_id"),
        timestamp_micros("version.time").alias("original_fetched_at"),
        when(
            is_resolved,
            _merge_headers(col("version.http_headers"), col("http_headers")),
        ).alias("http_headers"),
        when(is_resolved, col("version.payload_key")).alias("payload_key"),
    )


def _validator_checks() -> Column:
    """Return one boolean per validator: whether the revisit matches its ``version``, or null if either lacks it."""
    revisit_headers = col("http_headers")
    stored_headers = col("version.http_headers")
    # A strong ETag matches only the same strong ETag; a weak one matches either form (RFC 9111, section 4.3.4).
    etag = extract_header(revisit_headers, "ETag")
    stored_etag = extract_header(stored_headers, "ETag")
    digest = lower("payload_digest")
    stored_digest = lower("version.payload_digest")
    same_algorithm = substring_index(digest, ":", 1) == substring_index(
        stored_digest, ":", 1
    )
    return array(
        etag.isin(stored_etag, concat(lit("W/"), stored_etag)),
        extract_header(revisit_headers, "Last-Modified")
        == extract_header(stored_headers, "Last-Modified"),
        when(same_algorithm, digest == stored_digest),
        col("refers_to") == col("version.record_id"),
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    def header_name(line: Column) -> Column:
        return lower(trim(substring_index(line, ":", 1)))

    def drop_hop_by_hop(headers: Column) -> Column:
        """Return header lines, excluding hop-by-hop headers and any named in ``Connection``. Keeps folded lines intact."""
        lines = split(coalesce(headers, lit("")), r"\r?\n(?![ \t])")
        connection_options = split(
            lower(coalesce(extract_header(headers, "Connection"), lit(""))), r"\s*,\s*"
        )
        excluded = concat(connection_options, lit(["", *HOP_BY_HOP_HEADERS]))
        return let(
            excluded,
            lambda names: F.filter(
                lines, lambda line: ~array_contains(names, header_name(line))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        def drop_overridden(names: Column) -> Column:
            return F.filter(
                drop_hop_by_hop(stored_headers),
                lambda line: ~array_contains(names, header_name(line)),
            )

        return array_join(
            concat(let(transform(updates, header_name), drop_overridden), updates),
            "\r\n",
        )

    return let(
        F.filter(
            drop_hop_by_hop(revisit_headers),
            lambda line: ~header_name(line).isin(*PAYLOAD_HEADERS),
        ),
        apply_updates,
    )
