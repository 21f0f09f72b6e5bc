"""Test that full loads are deterministic, restartable and validated before publishing."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, input_file_name, lit

from musterbook import plans, reports
from musterbook import schemas as s
from musterbook.operators.constraints import IntegrityError
from musterbook.plans import gates, refresh, silver
from musterbook.sources.layers import Warehouse
from tests.support import assert_rows_equal, to_multiset, write_feeds, write_source


@pytest.fixture(scope="module")
def feed_rows(messy_tables):
    """Return the dirty feed rows without line breaks or literal null markers, which do not round-trip through CSV."""

    def sanitize_for_csv(value):
        return (
            None
            if value in ("\\N", "NULL")
            else value.replace("\r", "") if isinstance(value, str) else value
        )

    return {
        feed.name: [
            tuple(map(sanitize_for_csv, row)) for row in messy_tables[feed.name]
        ]
        for feed in s.FEEDS
    }


@pytest.fixture(scope="module")
def raw_source(tmp_path_factory, feed_rows):
    return write_source(tmp_path_factory.mktemp("raw"), **feed_rows)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory, feed_rows):
    folder = tmp_path_factory.mktemp("loaded")
    plans.warehouse_refresh(
        spark, write_feeds(folder / "feeds", **feed_rows), str(folder)
    )
    return Warehouse(spark, str(folder))


def read_warehouse_tables(warehouse):
    layers = {"bronze": s.FEEDS, "silver": s.SILVER, "gold": s.GOLD}
    return {
        (name, t.name): to_multiset(getattr(warehouse, name).read(t))
        for name, tables in layers.items()
        for t in tables
    }


def test_resumed_run_on_reordered_feeds_produces_same_rows_and_keys(
    spark, tmp_path, feed_rows, loaded
):
    reordered = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in feed_rows.items()
    }
    feeds = write_feeds(tmp_path / "feeds", **reordered)
    warehouse = Warehouse(spark, str(tmp_path))

    def fail_after_first_table(load, tables, grade):
        load.replace(s.DIM_RANK, loaded.gold.read(s.DIM_RANK))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "write_gold", fail_after_first_table)
        plans.warehouse_refresh(spark, feeds, warehouse.folder, run_id="night")
    assert not warehouse.gold.snapshot().has(s.DIM_RANK)

    report_df = plans.warehouse_refresh(spark, feeds, warehouse.folder, run_id="night")
    expected = read_warehouse_tables(loaded)
    assert read_warehouse_tables(warehouse) == expected
    assert_rows_equal(
        report_df, [(*table, rows.total()) for table, rows in expected.items()]
    )
    assert len(expected) == 23
    assert [snapshot.version for snapshot in warehouse.snapshots()] == [1, 1, 1]


def test_fact_foreign_keys_and_row_counts_match_dim_cadet(loaded):
    cadets = {row.dli_number: row for row in loaded.gold.read(s.DIM_CADET).collect()}
    for table in (*s.FACTS, s.ANNUAL_METRICS):
        for key, cadet_id in (
            loaded.gold.read(table).select("dli_number", "cadet_id").collect()
        ):
            assert cadet_id == (cadets[key].cadet_id if key in cadets else None)
    for table, count_col in (
        (s.FCT_ATTENDANCE, "total_attendance_records"),
        (s.FCT_CAMPS, "total_camp_count"),
    ):
        counts = to_multiset(loaded.gold.read(table).select("cadet_id"))
        assert all(
            cadet[count_col] == counts[(cadet.cadet_id,)] for cadet in cadets.values()
        )


def test_single_table_load_assigns_same_keys_as_full_load(spark, raw_source, loaded):
    assert_rows_equal(
        plans.fct_camp_participation(spark, raw_source), loaded.gold.read(s.FCT_CAMPS)
    )


def test_tables_in_layer_share_one_load_timestamp(loaded):
    for layer, tables in (
        (loaded.silver, s.SILVER),
        (loaded.gold, (s.DIM_CADET, *s.FACTS, *s.SUMMARIES)),
    ):
        rows = [
            row
            for table in tables
            for row in layer.read(table, stamps=True).select(*table.stamps).collect()
        ]
        (loaded_at,) = {timestamp for row in rows for timestamp in row}
        assert loaded_at is not None


@pytest.mark.parametrize("job", [reports.certificate_funnel, reports.summary_dashboard])
def test_yearly_reports_do_not_scan_attendance_files(spark, loaded, job):
    assert not [
        file
        for file in job(spark, loaded.folder).inputFiles()
        if re.search("/(fct_)?attendance/", file)
    ]


def test_unit_summary_is_built_from_stored_annual_metrics(
    spark, loaded, executed_plans
):
    assert_rows_equal(
        plans.agg_unit_summary(spark, loaded.folder), loaded.gold.read(s.UNIT_SUMMARY)
    )
    assert not [plan for plan in executed_plans() if "parade_date" in plan]


@pytest.mark.parametrize(
    "broken", ["least(camp_participation_id, 2)", "nullif(camp_participation_id, 2)"]
)
def test_duplicate_or_null_surrogate_key_fails_load(loaded, broken):
    with pytest.raises(
        IntegrityError, match=r"\(camp_participation_id\): 1"
    ), loaded.gold.load() as load:
        load.replace(
            s.FCT_CAMPS,
            load.read(s.FCT_CAMPS).withColumn("camp_participation_id", expr(broken)),
        )
        gates.validate_keys(load, s.GOLD)


def test_mismatched_cadet_id_fails_load(loaded):
    with pytest.raises(
        IntegrityError, match="own cadet in fct_camp_participation"
    ), loaded.gold.load() as load:
        load.replace(s.FCT_CAMPS, load.read(s.FCT_CAMPS).withColumn("cadet_id", lit(1)))
        gates.validate_cadet_ids(load, s.FACTS)


def test_duplicate_primary_key_fails_load(spark, tmp_path, monkeypatch):
    source = write_source(tmp_path, camp_details=[("C1", "K1"), ("C1", "K2")])
    monkeypatch.setattr(silver, "clean_camps", lambda raw_df: raw_df)
    with pytest.raises(IntegrityError, match=r"camp_details\(camp_id\): 1"):
        plans.silver_refresh(spark, source, source)
    assert Warehouse(spark, source).silver.snapshot().version == 0


def test_orphaned_foreign_key_fails_load(loaded):
    version = loaded.gold.snapshot().version
    with pytest.raises(
        IntegrityError, match="fct_camp_participation.cadet_id"
    ), loaded.gold.load() as load:
        load.replace(
            s.FCT_CAMPS, load.read(s.FCT_CAMPS).withColumn("cadet_id", lit(-1))
        )
        gates.validate_foreign_keys(load, s.STAR_FOREIGN_KEYS)
    assert loaded.gold.snapshot().version == version


def test_rejected_table_keeps_previous_version(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    plans.silver_camps(
        spark,
        write_source(tmp_path / "good", camp_details=[("C1", "K1", "NIC")]),
        target,
    )
    camps = [("C2", "K1", "T" * 51, "L" * 101), ("C3", "K1", "T" * 50)]
    source = write_source(
        tmp_path / "bad", camp_details=camps, registration=[("K1", "Made Up")]
    )
    report_df = plans.silver_strict_publish(spark, source, target)

    expected = [("camp_details", 2, 1, False, 1), ("registration", 1, 0, True, 1)]
    assert_rows_equal(report_df.filter("candidate_rows > 0"), expected)
    layer = Warehouse(spark, target).silver
    assert_rows_equal(layer.read(s.CAMPS).select("camp_id"), [("C1",)])
    (violation,) = layer.read(refresh.VIOLATIONS).collect()
    assert (violation.row_key, violation.reasons) == (
        "C2",
        ["camp_type too_long", "camp_location too_long"],
    )


def test_age_uses_as_of_date_for_cadets_without_posting(spark, tmp_path):
    source = write_source(
        tmp_path, registration=[("K1", "Made Up", None, "2005-06-01")]
    )
    cadet = plans.dim_cadet(spark, source, as_of=date(2030, 1, 1)).first()
    assert (cadet.age_at_enrollment, cadet.current_rank, cadet.is_active) == (
        25,
        "CDT",
        1,
    )


def test_published_files_are_partitioned_and_sorted_by_cadet(loaded):
    for layer, tables in (
        (loaded.silver, s.SILVER),
        (loaded.gold, (s.DIM_CADET, *s.FACTS, s.ANNUAL_METRICS)),
    ):
        for table in tables:
            rows_by_file = {}
            for file, key, *day in (
                layer.read(table).select(input_file_name(), *table.order_by).collect()
            ):
                assert not day or f"/slice={day[0].year * 100 + day[0].month}/" in file
                rows_by_file.setdefault(file, []).append(
                    (key is not None, key or "", day)
                )
            assert rows_by_file and all(
                rows == sorted(rows) for rows in rows_by_file.values()
            )


def test_range_filter_prunes_partitions(loaded):
    facts_df = loaded.gold.read(s.FCT_ATTENDANCE)
    day = facts_df.first().parade_date
    month_df = loaded.gold.read(s.FCT_ATTENDANCE, between=(day.replace(day=1), day))
    assert_rows_equal(
        month_df, facts_df.filter(col("parade_date").between(day.replace(day=1), day))
    )
    scan = month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "slice" in scan.partitionFilters().toString()
        and scan.metrics().apply("numPartitions").value() == 1
    )

    attempts_df = loaded.gold.read(s.FCT_CERTIFICATES)
    for (certificate_type,) in (
        attempts_df.select("certificate_type").dropna().distinct().collect()
    ):
        filtered_df = loaded.gold.read(
            s.FCT_CERTIFICATES, between=(certificate_type, certificate_type)
        )
        assert_rows_equal(
            filtered_df, attempts_df.filter(col("certificate_type") == certificate_type)
        )
