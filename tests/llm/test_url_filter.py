"""Tests for URL canonicalization, as-of joins and point-in-time URL lists (checked by replaying entries). All hosts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from musterbook.llm.joins import as_of_join
from musterbook.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from musterbook.llm.urls import canonicalize_url
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user:pw@WWW.Site.Example.:443/a/./b/../C?z=1&utm_source=x&a=2#top": "site.example/a/C?a=2&z=1",
        " http://site.example ": "site.example/",
        "site.example:8080/x/..": "site.example:8080/",
        "http://site.example:443/?": "site.example:443/",
        "http://site.example/%7ea%2fb%zz/%2E%2e/c": "site.example/c",
        "http://site.example/%7ea%2fb%": "site.example/~a%2Fb%",
        "http://site.example/../../a//b?next=http://other.example/@x": "site.example/a//b?next=http://other.example/@x",
        "http://[2001:DB8::1]:80/": "[2001:db8::1]/",
        "//www.example/": "www.example/",
        **dict.fromkeys(
            [
                "",
                "not a url",
                "mailto:a@b.example",
                "gopher://site.example/",
                "http://",
                None,
            ]
        ),
    }
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    assert_rows_equal(
        urls_df.select("url", canonicalize_url(col("url"))), cases.items()
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_propagates_versions_across_hot_key_partitions(spark, strict):
    rng = random.Random(3)
    keys = ["hot"] * 9 + ["a", "z", None]
    times = [None, 50, 50, *range(9)]
    probes = [(rng.choice(keys), rng.choice(times), n) for n in range(400)]
    versions = [
        ("hot", 2, (1,)),
        ("hot", 2, (2,)),
        ("hot", 7, (3,)),
        ("hot", 50, (4,)),
        ("a", 0, (5,)),
        ("m", 0, (6,)),
    ]

    def get_latest_version(key, time):
        candidates = [
            v
            for v in versions
            if v[0] == key and time is not None and v[1] + strict <= time
        ]
        return max(candidates)[2][0] if candidates else None

    versions_df = create_df(
        spark, versions, "key string, time int, version struct<v:int>"
    )
    joined_df = as_of_join(
        create_df(spark, probes, "key string, time int, n int"),
        versions_df,
        ["key"],
        strict=strict,
    )
    assert_rows_equal(
        joined_df.select("n", "version.v"),
        [(n, get_latest_version(key, time)) for key, time, n in probes],
    )


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "*.A.example/", "block", day(1), None),
        ("spam", "a.example", "remove", day(3), None),
        ("spam", "http://a.example", " Allow ", day(5), day(9)),
        *[
            ("spam", "a.example", action, day(7), day(8))
            for action in ("allow", "block", "block")
        ],
        (None, "b.example//x/", "block", day(2), None),
        ("spam", "c.example", "block", day(2), day(1)),
        ("spam", None, "block", day(1), None),
        ("spam", "d.example", "ban", day(1), None),
        ("spam", "d.example", "block", None, None),
    ]
    expected = [
        ("block", day(1), day(3)),
        ("allow", day(5), day(7)),
        ("block", day(7), day(8)),
    ]
    expected = [("spam", "a.example", *row) for row in expected] + [
        ("", "b.example/x", "block", day(2), None)
    ]
    assert_rows_equal(
        build_validity_intervals(
            add_conflicting_columns(create_df(spark, entries, ENTRIES_SCHEMA))
        ),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
def test_captures_match_entries_active_at_fetch_time(spark):
    rng = random.Random(4)
    hosts = ["a.example", "m.a.example", "x.m.a.example", "ma.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice("KL"),
            rng.choice(hosts[:2]) + rng.choice(paths[:3]),
            rng.choice(ACTIONS),
            day(n),
            expires_at,
        )
        for n in rng.choices(range(20), k=50)
        for expires_at in [rng.choice([None, day(n + 3)])]
    ]
    captures = [
        (host, path, day(n)) for host in hosts for path in paths for n in range(-1, 22)
    ] * 2

    def replay_entries(host, path, fetched_at):
        state = {}
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), not entry[4])
        )
        for list_name, pattern, action, effective_at, expires_at in sorted_entries:
            domain, _, prefix = pattern.partition("/")
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"/{prefix}/" if prefix else ""
            )
            if is_match and effective_at <= fetched_at:
                state[list_name, domain, prefix] = (
                    "remove" if expires_at and expires_at <= fetched_at else action
                )
        active_entries = [
            (len(key[1]), len(key[2]), action)
            for key, action in state.items()
            if action != "remove"
        ]
        return bool(active_entries) and max(active_entries)[2] == "block", len(
            active_entries
        )

    rows = [
        (f"https://{host.upper()}{path}?x=/p", fetched_at)
        for host, path, fetched_at in captures
    ]
    result_df = filter_captures(
        create_df(spark, rows, CAPTURES_SCHEMA),
        create_df(spark, entries, ENTRIES_SCHEMA),
    )
    assert_rows_equal(
        result_df.drop("deciding_entry"),
        [(*row, *replay_entries(*capture)) for row, capture in zip(rows, captures)],
    )


def test_handles_edge_case_captures_and_empty_input(spark):
    long_url = "http://" + "a." * 20_000 + "example/" + "b/" * 50_000
    rows = [
        (long_url, day(1)),
        (None, day(1)),
        ("", day(1)),
        ("http://a.example", None),
        ("http://192.0.2.1", day(1)),
    ]
    captures_df = add_conflicting_columns(
        create_df(spark, rows, CAPTURES_SCHEMA),
        "Blocked",
        "pattern",
        "count",
        "address",
    )
    entries_df = create_df(
        spark,
        [("spam", pattern, "block", day(0), None) for pattern in ("a.example", "2.1")],
        ENTRIES_SCHEMA,
    )
    result_df = filter_captures(captures_df, entries_df.drop("expires_at"))
    assert_conflicting_columns_preserved(result_df)
    assert_rows_equal(
        result_df.select("url", "blocked"), [(url, url == long_url) for url, _ in rows]
    )
    assert_rows_equal(
        filter_captures(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)] * len(rows),
    )
    assert filter_captures(captures_df.limit(0), entries_df).collect() == []
