"""Column expressions for parsing and canonicalizing URLs. All return null if the input has no host."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    decode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    trim,
    unhex,
    upper,
    when,
)

# Capture groups: scheme, host, port, path and query. The scheme is optional because blocklists omit it.
_URL_PATTERN = (
    r"(?is)^\s*+(?:(https?|ftp)://(?:[^/?#]*@)?|//)?([^\s/?#:@\[\]]++|\[[0-9a-f:.]++\])(?::(\d*+)(?<!:(?=//)))?"
    r"(/[^?#]*+)?(?:\?([^#]*+))?(?:#.*+)?\s*+$"
)
_DEFAULT_PORTS = ("http:80", "https:443", "ftp:21", ":80", ":443")
# Query parameters that identify the traffic source rather than the requested resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|$)"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(trim(url), _URL_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without a trailing dot."""
    return nullif(rtrim(lower(_extract_url_part(url, 2)), lit(".")), lit(""))


def extract_path(url: Column) -> Column:
    """Return the path (``/`` if empty) with dot segments resolved and percent-encoding normalized."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    raw_path = _extract_url_part(url, 4)
    segments = split(
        regexp_replace(_normalize_percent_encoding(raw_path), r"(/\.\.?)$", "$1/"), "/"
    )
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )
    normalized = when(url.rlike(r"(?i)/(?:\.|%2e)"), resolved).otherwise(
        _normalize_percent_encoding(raw_path)
    )
    return when(url.rlike(_URL_PATTERN), concat(lit("/"), substr(normalized, lit(2))))


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, so that URLs for the same resource compare equal.

    Following web archive conventions, this drops the scheme, credentials, leading ``www.``, default port, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    is_default_port = (_extract_url_part(url, 3) == "") | concat_ws(
        ":", lower(_extract_url_part(url, 1)), _extract_url_part(url, 3)
    ).isin(*_DEFAULT_PORTS)
    port = when(is_default_port, "").otherwise(
        concat(lit(":"), _extract_url_part(url, 3))
    )
    params = F.filter(
        split(_normalize_percent_encoding(_extract_url_part(url, 5)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(params), "&"), r"(?s)^(?=.)", "?")
    return concat(
        regexp_replace(extract_host(url), r"^www\d*\.(?=.*\.)", ""),
        port,
        extract_path(url),
        query,
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Percent-decode unreserved characters (letters, digits and ``-._~``) and uppercase all other escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_code = upper(substring(part, 2, 2))
        rest = substr(part, lit(4))
        char = decode(unhex(hex_code), "ISO-8859-1")
        normalized = when(char.rlike(r"[\w.~-]"), char).otherwise(
            concat(lit("%"), hex_code)
        )
        return when(part.rlike("^%[0-9A-Fa-f]{2}"), concat(normalized, rest)).otherwise(
            part
        )

    return when(
        text.contains("%"),
        array_join(transform(split(text, "(?=%)"), normalize_escape), ""),
    ).otherwise(text)
