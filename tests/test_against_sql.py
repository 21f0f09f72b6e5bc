"""Test that every job with a reference SQL statement matches it exactly on sample, dirty and empty data."""

from __future__ import annotations

from functools import partial

import pytest

from musterbook import specs
from musterbook.cli import get_jobs
from musterbook.plans import gold
from musterbook.schemas import GOLD
from musterbook.session import run_concurrently
from tests.support import (
    assert_matches_sql,
    run_checks_concurrently,
    capture_query_plans,
)

SURROGATE_KEYS = {table.name: table.key[0] for table in GOLD}

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_source, messy_source, empty_source):
    def compare_to_sql(name: str, source: str) -> None:
        result_df = get_jobs()[name](spark, source)
        if surrogate_key := SURROGATE_KEYS.get(name):
            ids = sorted(row[0] for row in result_df.select(surrogate_key).collect())
            assert ids == list(range(1, len(ids) + 1))
            result_df = result_df.drop(surrogate_key, "cadet_id")
        assert_matches_sql(
            result_df,
            specs.get_statement(name),
            source,
            ordered_columns=not surrogate_key,
        )

    def check_job(name: str) -> None:
        get_plans = capture_query_plans(spark)
        run_concurrently(
            spark,
            (
                partial(compare_to_sql, name, source)
                for source in (messy_source, sample_source, empty_source)
            ),
        )
        assert not {
            operator
            for plan in get_plans()
            for operator in FORBIDDEN_OPERATORS
            if operator in plan
        }

    return run_checks_concurrently(request, check_job, threads=3)


def test_date_dimension_matches_reference_sql(spark, empty_source):
    assert_matches_sql(
        gold.build_date_dimension(spark), specs.get_statement("dim_date"), empty_source
    )
