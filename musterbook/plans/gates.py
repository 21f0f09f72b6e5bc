"""Data quality checks that run after a load writes its tables and before it publishes them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
)

from musterbook.operators.aggregates import summarize
from musterbook.operators.constraints import (
    ConstraintCheck,
    IntegrityError,
    describe_violations,
    filter_invalid_rows,
    find_gapless_keys,
    count_key_violations,
    referential_integrity_counts,
    not_null_checks,
    max_length_checks,
)
from musterbook.operators.dedup import find_duplicate_keys
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import labelled_union, create_literal_df, union_all
from musterbook.schemas import (
    DIM_CADET,
    FINDINGS,
    SILVER,
    STAR_FOREIGN_KEYS,
    COLUMN_WIDTHS,
    Link,
    Table,
)
from musterbook.session import run_concurrently
from musterbook.sources.layers import PARTITION_COLUMN, LoadTransaction, Snapshot

log = logging.getLogger(__name__)


def validate_tables(load: LoadTransaction, tables: Sequence[Table]) -> None:
    """Raise on key violations or invalid cadet references, and record other data quality issues as findings."""
    checks = [
        partial(validate_keys, load, tables),
        partial(record_findings, load, tables),
    ]
    if dependent_tables := [
        fk.table
        for fk in STAR_FOREIGN_KEYS
        if fk.parent is DIM_CADET and fk.table in tables
    ]:
        checks.append(partial(validate_cadet_ids, load, dependent_tables))
    run_concurrently(load.spark, checks)


def validate_keys(layer: Snapshot, tables: Sequence[Table]) -> None:
    """Raise if any primary key is null or duplicated, or any natural key is duplicated.

    Surrogate keys that form a gapless sequence starting at 1 are validated without a shuffle.
    """
    table_dfs = layer.read_all(tables)
    surrogate_tables = [table for table in tables if table.surrogate_key]

    def select_labelled_key(
        table: Table, key_columns: Sequence[str]
    ) -> tuple[str, DataFrame]:
        return f"{table.name}({', '.join(key_columns)})", table_dfs[table.name].select(
            *key_columns
        )

    def find_surrogate_violations() -> list[Row]:
        key_dfs = dict(
            select_labelled_key(table, table.key) for table in surrogate_tables
        )
        unverified_dfs = {
            name: key_dfs[name] for name in key_dfs.keys() - find_gapless_keys(key_dfs)
        }
        return count_key_violations(unverified_dfs).collect() if unverified_dfs else []

    def find_identity_violations() -> list[Row]:
        natural_key_dfs = dict(
            select_labelled_key(table, table.natural_key) for table in surrogate_tables
        )
        return count_key_violations(
            dict(select_labelled_key(table, table.identity) for table in tables),
            nullable=natural_key_dfs,
        ).collect()

    if violations := sum(
        run_concurrently(
            layer.spark, [find_surrogate_violations, find_identity_violations]
        ),
        [],
    ):
        details = "; ".join(f"{key}: {count}" for key, count in sorted(violations))
        raise IntegrityError(f"null or repeated key values in {details}")


def validate_cadet_ids(layer: Snapshot, tables: Sequence[Table]) -> None:
    """Raise unless each ``cadet_id`` matches the dimension's ID for its ``dli_number``, or is null if there is none."""
    key_columns = ["dli_number", "cadet_id"]
    references_df = labelled_union(
        {table.name: layer.read(table).select(*key_columns) for table in tables},
        "table_name",
    )
    expected_ids_df = layer.read(DIM_CADET).select(
        "dli_number", col("cadet_id").alias("own_id")
    )
    joined_df = lookup(
        summarize(references_df, ["table_name", *key_columns], rows=F.count("*")),
        expected_ids_df,
        "dli_number",
    )
    mismatched_df = joined_df.filter(~col("cadet_id").eqNullSafe(col("own_id")))
    if violations := summarize(
        mismatched_df, ["table_name"], rows=F.sum("rows")
    ).collect():
        details = "; ".join(
            f"{name}.cadet_id: {count}" for name, count in sorted(violations)
        )
        raise IntegrityError(f"rows that do not point to their own cadet in {details}")


def validate_partition_layout(layer: Snapshot, tables: Sequence[Table]) -> None:
    """Raise if a row is stored in the wrong partition, or if reading one partition lists files from another."""
    misplaced_df = labelled_union(
        {table.name: layer.misplaced_rows(table).select() for table in tables},
        "table_name",
    )
    invalid_tables = {row.table_name for row in misplaced_df.distinct().collect()}
    for table in tables:
        partition = max(layer.slices(table) - {None}, default=0)
        if any(
            f"/{PARTITION_COLUMN}={partition}/" not in path
            for path in layer.read(table, slices=[partition]).inputFiles()
        ):
            invalid_tables.add(table.name)
    if invalid_tables:
        raise IntegrityError(f"slices are mixed in {', '.join(sorted(invalid_tables))}")


def validate_foreign_keys(layer: Snapshot, foreign_keys: Sequence[Link]) -> DataFrame:
    """Count null and orphaned rows per foreign key. Orphans raise if the key is enforced and log a warning otherwise."""

    def count_references(fk: Link) -> DataFrame:
        counts_df = referential_integrity_counts(
            layer.read(fk.table), fk.column, layer.read(fk.parent), *fk.parent.key
        )
        return counts_df.select(
            lit(fk.table.name).alias("table_name"),
            lit(fk.column).alias("column_name"),
            lit(fk.parent.name).alias("parent_table"),
            lit(fk.enforced).alias("enforced"),
            "*",
        )

    report_df = union_all(map(count_references, foreign_keys))
    results = report_df.collect()
    for result in results:
        if result.dangling_rows:
            message = (
                f"{result.dangling_rows} rows of {result.table_name}.{result.column_name} "
                f"point to nothing in {result.parent_table}"
            )
            if result.enforced:
                raise IntegrityError(message)
            log.warning(message)
    return create_literal_df(layer.spark, report_df.schema.toDDL(), results)


def _warning_checks(table: Table) -> list[ConstraintCheck]:
    # Gold copies its strings from silver, so check lengths only in silver to avoid duplicate findings.
    length_checks = (
        max_length_checks(table.columns, COLUMN_WIDTHS) if table in SILVER else []
    )
    return [
        *length_checks,
        *not_null_checks(table.required, "missing"),
        *not_null_checks(table.bounded, "out_of_range"),
    ]


def collect_findings(df: DataFrame, table: Table) -> DataFrame:
    """Return one finding per value that is too long, missing or out of range, with the key of the affected row."""

    def build_finding(check: ConstraintCheck) -> Column:
        length = lit(None) if check.max_length is None else F.length(check.column)
        fields = (
            lit(check.column),
            lit(check.problem),
            lit(check.max_length).cast("int"),
            length.cast("int"),
        )
        return struct(*fields)

    checks = _warning_checks(table)
    row_key = concat_ws("/", *(table.key[:1] if table in SILVER else table.identity))
    findings_df = filter_invalid_rows(df, checks).select(
        lit(table.name), row_key, inline(describe_violations(checks, build_finding))
    )
    return findings_df.toDF(*FINDINGS.columns)


def record_findings(load: LoadTransaction, tables: Sequence[Table]) -> None:
    """Replace the given tables' rows in the layer's ``findings`` table and log warnings for any findings."""
    is_checked_table = col("table_name").isin([table.name for table in tables])
    new_findings_dfs = [
        collect_findings(load.read(table), table)
        for table in tables
        if _warning_checks(table)
    ]
    stored_df = load.replace(
        FINDINGS,
        union_all([load.read(FINDINGS).filter(~is_checked_table), *new_findings_dfs]),
    )
    counts_df = (
        stored_df.filter(is_checked_table)
        .groupBy("table_name", "column_name", "problem")
        .count()
    )
    for table_name, column, problem, count in sorted(counts_df.collect()):
        log.warning(
            "%s.%s: %d values %s, see %s",
            table_name,
            column,
            count,
            problem,
            FINDINGS.name,
        )


def find_strict_violations(df: DataFrame, table: Table) -> DataFrame:
    """Find rows with a null or duplicate key (the first column), or a value that exceeds its maximum length.

    Each row is returned as JSON, along with the ``reasons`` it failed validation.
    """
    key = table.columns[0]
    with_counts_df = lookup(df, find_duplicate_keys(df, [key]), key)
    checks = [
        *not_null_checks([key], "missing"),
        ConstraintCheck(key, "repeated", isnotnull("row_count")),
        *max_length_checks(table.columns, COLUMN_WIDTHS),
    ]
    reasons = describe_violations(
        checks, lambda check: f"{check.column} {check.problem}"
    )
    return filter_invalid_rows(with_counts_df, checks).select(
        lit(table.name).alias("table_name"),
        col(key).alias("row_key"),
        reasons.alias("reasons"),
        to_json(struct(*table.columns)).alias("row"),
    )
