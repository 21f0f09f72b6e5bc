"""Full refresh jobs for the warehouse layers.

Each layer is written, validated and then published atomically, so readers see either the old tables or the new
ones, and an interrupted run can be restarted. ``target`` is the warehouse directory; if it is omitted, the job
writes to a scratch warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from musterbook import rules
from musterbook import schemas as s
from musterbook.functions.literals import map_lookup
from musterbook.operators.aggregates import row_count_report
from musterbook.operators.grid import CELL_COLUMN, GridPartitioner
from musterbook.operators.joins import enrich
from musterbook.operators.shaping import labelled_union, union_all
from musterbook.plans import bronze, gates, gold, silver
from musterbook.plans.lineage import TableResolver
from musterbook.schemas import Table
from musterbook.session import run_concurrently
from musterbook.sources.layers import (
    LoadTransaction,
    Snapshot,
    Warehouse,
    load_atomically,
)
from musterbook.sources.scratch import materialize

VIOLATIONS = Table(
    "violations", "table_name string, row_key string, reasons array<string>, row string"
)

# Gold metadata key that lists the silver attendance folders already loaded into the attendance fact table.
PROCESSED_ATTENDANCE_FOLDERS_KEY = "attendance_folders"


def run_in_silver_dependency_order(
    spark: SparkSession, step: Callable[[Table], object]
) -> None:
    """Run ``step`` for each silver table in dependency order, processing independent tables concurrently."""

    def run_sequentially(*tables: Table) -> None:
        for table in tables:
            step(table)

    def run_postings_and_dependents() -> None:
        step(s.POSTINGS)
        run_concurrently(
            spark,
            [
                partial(run_sequentially, s.ATTENDANCE, s.CERTIFICATES),
                partial(run_sequentially, s.RANKS),
            ],
        )

    run_concurrently(
        spark,
        [
            run_postings_and_dependents,
            partial(run_sequentially, s.REGISTRATION),
            partial(run_sequentially, s.CAMPS),
        ],
    )


def write_silver(
    load: LoadTransaction, tables: TableResolver, chosen: Sequence[Table] = s.SILVER
) -> None:
    """Write silver tables. ``tables`` must read from ``load`` so that each table uses its persisted dependencies."""
    run_in_silver_dependency_order(
        load.spark,
        lambda table: table in chosen and load.replace(table, tables.derive(table)),
    )


def write_gold_table(
    load: LoadTransaction, tables: TableResolver, table: Table, cadet_ids: DataFrame
) -> DataFrame:
    """Build one gold table, assign its surrogate keys and write it.

    Key assignment reads its input twice, so results that require a large shuffle are materialized first.
    """
    if table is s.FCT_ATTENDANCE:
        return load.replace_gathered(
            table,
            gold.assign_surrogate_keys(
                _build_keyed_attendance_facts(tables, cadet_ids), table, cadet_ids
            ),
        )
    df = (
        materialize(tables.derive(table))
        if table in s.SUMMARIES
        else tables.derive(table)
    )
    return load.replace(table, gold.assign_surrogate_keys(df, table, cadet_ids))


def _build_keyed_attendance_facts(
    tables: TableResolver, cadet_ids: DataFrame
) -> DataFrame:
    """Build attendance facts with their surrogate key and cadet ID. The cadet join also clusters them by month."""
    if tables.is_stored(s.ATTENDANCE):
        facts = tables.derive(s.FCT_ATTENDANCE)
        partitioner = GridPartitioner(
            facts, "dli_number", "parade_date", cadet_ids.count()
        )
        facts = partitioner.lookup(facts, cadet_ids, "dli_number")
    else:
        # Cleaning already joins to postings, so pick up cadet_id in the same join.
        postings = materialize(
            enrich(
                tables[s.POSTINGS].select("dli_number", "joining_date"),
                "dli_number",
                cadet_ids,
            )
        )
        raw = tables[s.RAW_ATTENDANCE]
        partitioner = GridPartitioner(
            silver.standardize_attendance(raw),
            "dli_number",
            "parade_date",
            postings.count(),
        )
        facts = gold.build_attendance_facts(
            silver.clean_attendance(
                raw, postings, "cadet_id", CELL_COLUMN, join=partitioner.lookup
            )
        )
    return partitioner.number(
        facts, s.FCT_ATTENDANCE.surrogate_key, s.FCT_ATTENDANCE.natural_key
    )


def write_gold(
    load: LoadTransaction,
    tables: TableResolver,
    grade: Callable[[], object] = lambda: None,
) -> None:
    """Write the eleven gold tables from the persisted silver tables.

    Args:
        grade: Callback that writes the silver certificates table, if pending. It can reuse gold's attendance counts.
    """
    cadet_ids = materialize(gold.generate_cadet_ids(tables[s.REGISTRATION]))
    certificate_dependents = (s.DIM_CADET, s.FCT_CERTIFICATES)

    def build_write_tasks(chosen: Iterable[Table]) -> list[Callable[[], object]]:
        return [
            partial(write_gold_table, load, tables, table, cadet_ids)
            for table in chosen
        ]

    def write_certificates_and_dependents() -> None:
        grade()
        run_concurrently(load.spark, build_write_tasks(certificate_dependents))

    def write_annual_attendance_and_dependents() -> None:
        tables.provide(
            s.ANNUAL_ATTENDANCE,
            load.replace(s.FCT_ATTENDANCE_ANNUAL, tables[s.ANNUAL_ATTENDANCE]),
        )
        run_concurrently(
            load.spark,
            [write_certificates_and_dependents, *build_write_tasks(s.SUMMARIES)],
        )

    independent_tables = (
        table
        for table in s.GOLD
        if table not in (*certificate_dependents, *s.SUMMARIES)
    )
    run_concurrently(
        load.spark,
        [
            write_annual_attendance_and_dependents,
            *build_write_tasks(independent_tables),
        ],
    )
    load.marks[PROCESSED_ATTENDANCE_FOLDERS_KEY] = tables.folders(s.ATTENDANCE)


def rebuild_silver_and_gold(
    tables: TableResolver,
    silver_load: LoadTransaction,
    gold_load: LoadTransaction,
    chosen: Sequence[Table] = s.SILVER,
) -> None:
    """Write the ``chosen`` silver tables and all of gold, then validate both. ``tables`` must read ``silver_load``."""
    non_certificate_tables = [t for t in chosen if t is not s.CERTIFICATES]
    certificate_tables = [t for t in chosen if t is s.CERTIFICATES]
    write_silver(silver_load, tables, non_certificate_tables)
    write_gold(
        gold_load,
        tables,
        grade=partial(write_silver, silver_load, tables, certificate_tables),
    )
    run_concurrently(
        tables.spark,
        [
            partial(gates.validate_tables, silver_load, s.SILVER),
            partial(gates.validate_tables, gold_load, s.GOLD),
        ],
    )


def ensure_silver_tables(spark: SparkSession, source: str) -> str:
    """Return ``source`` if it has all silver tables; otherwise build them in a scratch warehouse and return its path."""
    if all(map(TableResolver(spark, source).is_stored, s.SILVER)):
        return source
    scratch = Warehouse(spark)
    with scratch.silver.load() as load:
        write_silver(load, TableResolver(spark, source, silver=load))
    return scratch.folder


def count_layer_records(layers: Iterable[Snapshot]) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``record_count`` for each table in the given layers."""
    counts = {
        snapshot.layer.name: row_count_report(
            snapshot.read_all(s.LAYERS[snapshot.layer.name])
        )
        for snapshot in layers
    }
    return labelled_union(counts, "layer")


def bronze_load(
    spark: SparkSession, feed_folder: str, target: str | None = None
) -> DataFrame:
    """Ingest the six CSV feeds into bronze without cleaning, and report row, null and text statistics per table."""
    with Warehouse(spark, target).bronze.load() as load:
        bronze.land_files(load, feed_folder)
    return bronze.load_report(load)


def csv_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed bronze tables, quarantine malformed lines, and return the loaded cell values."""
    with Warehouse(spark, target).bronze.load() as load:
        bronze.land_lines(TableResolver(spark, source)[s.FEED_LINES], load.replace)
    return bronze.landed_cells(load)


def silver_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the six silver tables from the raw tables and report their row counts.

    A primary key violation fails the load. Values that exceed their column width are kept and logged in ``findings``.
    """
    with Warehouse(spark, target).silver.load() as load:
        write_silver(load, TableResolver(spark, source, silver=load))
        gates.validate_tables(load, s.SILVER)
    return row_count_report(load.read_all(s.SILVER))


def silver_strict_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild silver, but publish only the tables with no key or column width violations.

    A rejected table keeps its previous version, and the offending rows are written to ``violations``.
    """
    with Warehouse(spark, target).silver.load() as load:
        write_silver(load, TableResolver(spark, source, silver=load))
        candidates = load.read_all(s.SILVER)
        violations = union_all(
            gates.find_strict_violations(candidates[table.name], table)
            for table in s.SILVER
        )
        violation_counts = dict(
            load.replace(VIOLATIONS, violations).groupBy("table_name").count().collect()
        )
        for table in s.SILVER:
            if table.name in violation_counts:
                load.withdraw(table)

    violating_rows = map_lookup(
        col("table_name"), dict.fromkeys(candidates, 0) | violation_counts, "bigint"
    )
    candidate_counts = row_count_report(candidates).toDF("table_name", "candidate_rows")
    visible_counts = row_count_report(load.read_all(s.SILVER)).toDF(
        "table_name", "visible_rows"
    )
    publish_status = candidate_counts.withColumns(
        {"violating_rows": violating_rows, "published": violating_rows == 0}
    )
    return publish_status.join(visible_counts, "table_name")


def gold_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = rules.AS_OF,
) -> DataFrame:
    """Rebuild the star schema of five dimensions, four facts and two summaries, and report its row counts.

    Key violations or invalid cadet foreign keys fail the load. Missing names and out-of-range percentages are
    logged in the layer's ``findings``.
    """
    with Warehouse(spark, target).gold.load() as load:
        write_gold(
            load, TableResolver(spark, ensure_silver_tables(spark, source), as_of)
        )
        gates.validate_tables(load, s.GOLD)
    counts = {
        group: row_count_report(load.read_all(tables))
        for group, tables in s.GOLD_GROUPS.items()
    }
    return labelled_union(counts, "table_group").withColumnRenamed(
        "record_count", "count"
    )


def warehouse_refresh(
    spark: SparkSession,
    feed_folder: str,
    target: str | None = None,
    as_of: date = rules.AS_OF,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild all 23 bronze, silver and gold tables from the CSV feeds and report their row counts.

    Bronze is published first, then silver and gold in one transaction. A rerun with the same ``run_id`` skips the
    layers it has already published. Without a ``run_id``, a rerun rebuilds them idempotently.
    """
    warehouse = Warehouse(spark, target)
    bronze_layer, silver_layer, gold_layer = warehouse.snapshots()
    bronze_published, gold_published = (
        run_id and layer.marks.get("run_id") == run_id
        for layer in (bronze_layer, gold_layer)
    )
    if not bronze_published:
        with warehouse.bronze.load() as bronze_layer:
            bronze.land_files(bronze_layer, feed_folder)
            bronze_layer.marks["run_id"] = run_id
    if not (bronze_published and gold_published):
        with load_atomically(warehouse.silver, warehouse.gold) as (
            silver_layer,
            gold_layer,
        ):
            rebuild_silver_and_gold(
                TableResolver(spark, warehouse.folder, as_of, silver=silver_layer),
                silver_layer,
                gold_layer,
            )
            gold_layer.marks["run_id"] = run_id
    return count_layer_records([bronze_layer, silver_layer, gold_layer])
