"""Shared test helpers for writing small raw tables and comparing results against DuckDB."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from musterbook.schemas import (
    ATTENDANCE_UPDATES,
    FEED_LINES,
    FEEDS,
    POSTING_UPDATES,
    Table,
)

RAW_TABLES = (*FEEDS, ATTENDANCE_UPDATES, POSTING_UPDATES, FEED_LINES)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def sample_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def override_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def capture_query_plans(spark: SparkSession) -> Callable[[], list[str]]:
    """Return a function that lists the final physical plan of each query and write executed since this call."""

    def iter_executions_newest_first() -> object:
        spark._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions = iter_executions_newest_first()
    baseline_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )

    def get_plans() -> list[str]:
        executions = iter_executions_newest_first()
        plans = []
        while (
            executions.hasNext()
            and (execution := executions.next()).executionId() > baseline_id
        ):
            plans.append(execution.physicalPlanDescription())
        return plans

    return get_plans


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None], threads: int
) -> dict[str, Future]:
    """Run ``check(name)`` for each selected test in the module with a ``name`` parameter and return futures by name.

    Small jobs are dominated by single-threaded query planning, so several run concurrently.
    """
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    )
    with ThreadPoolExecutor(threads) as pool:
        return {
            name: pool.submit(check, name)
            for name in (case.callspec.params["name"] for case in cases)
        }


def make_posting(
    key: str | None, joined: str = "2023-07-01", **columns: object
) -> dict[str, object]:
    return {"dli_number": key, "joining_date": joined, **columns}


def to_csv_line(row: Iterable[object]) -> str:
    """Serialize a row in the feeds' CSV format, without a line terminator."""
    fields = ("\\N" if value is None else str(value) for value in row)
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def write_feeds(folder: Path, **tables: Iterable[Sequence | str]) -> str:
    """Write the six CSV feeds. Each row is a sequence of values or a raw CSV line. Omitted feeds get only a header."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        rows = [feed.columns, *tables.get(feed.name, [])]
        text = "".join(
            f"{row if isinstance(row, str) else to_csv_line(row)}\r\n" for row in rows
        )
        (folder / f"{feed.name}.csv").write_bytes(text.encode())
    return str(folder)


def write_rows(path: Path, table: Table, rows: Iterable[Mapping | Sequence]) -> None:
    """Write one Parquet file. Each row is a dict or a sequence of leading column values. Omitted columns are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_source(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every raw table to a source folder as Parquet. Omitted tables are written empty."""
    assert set(tables) <= {table.name for table in RAW_TABLES}
    for table in RAW_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, []))
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def assert_matches_sql(
    actual: DataFrame, sql: str, source: str, ordered_columns: bool = True
) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` on the raw tables in DuckDB."""
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            conn.execute(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        result = conn.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        expected = result.fetchall()
    assert (
        actual.dtypes == columns
        if ordered_columns
        else sorted(actual.dtypes) == sorted(columns)
    )
    assert_rows_equal(actual.select(*(name for name, _ in columns)), expected)
