"""Test layer commits, merges and scratch storage."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pytest

from musterbook.functions.slices import partition_by_value
from musterbook.operators.shaping import create_literal_df
from musterbook.schemas import Table
from musterbook.session import run_concurrently
from musterbook.sources.layers import Layer, Warehouse, load_atomically
from musterbook.sources.scratch import materialize, scratch_scope
from tests.support import assert_rows_equal

PRICES = Table("prices", "item string, price int", key=("item",), stamps=("loaded",))
STOCK = Table("stock", "item string, price int", key=("item",))
SHELVES = Table(
    "shelves",
    "item string, price int",
    key=("item",),
    slicing=partition_by_value("price"),
    order_by=("item",),
)
PRICE_NOTES = Table("prices.notes", "item string, price int")


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, PRICES.ddl, values)


def folders(df):
    return {Path(file.removeprefix("file://")).parent for file in df.inputFiles()}


def test_unwritten_table_reads_as_empty(layer):
    assert not layer.snapshot().has(PRICES)
    assert layer.read(PRICES).dtypes == [("item", "string"), ("price", "int")]
    assert_rows_equal(layer.read(PRICES), [])


def test_readers_do_not_see_uncommitted_writes(layer, rows):
    with layer.load() as load:
        load.replace(PRICES, rows(("a", 1)))
    previous_snapshot = layer.snapshot()
    with layer.load() as load:
        load.replace(PRICES, rows(("b", 2)))
        load.replace(STOCK, rows(("b", 3)))
        assert_rows_equal(load.read(PRICES), [("b", 2)])
        assert_rows_equal(layer.read(PRICES), [("a", 1)])
        assert not layer.snapshot().has(STOCK)
    assert_rows_equal(layer.read(PRICES), [("b", 2)])
    assert_rows_equal(previous_snapshot.read(PRICES), [("a", 1)])


def test_layer_is_readable_with_only_latest_manifest(spark, tmp_path, layer, rows):
    for price in range(11):
        with layer.load() as load:
            load.replace(PRICES, rows(("a", price)))
    ignore_old_manifests = shutil.ignore_patterns(
        "00000000000?.json", "000000000010.json"
    )
    pruned_layer = Layer(
        spark,
        str(
            shutil.copytree(
                layer.folder, tmp_path / "pruned", ignore=ignore_old_manifests
            )
        ),
    )
    assert pruned_layer.snapshot().version == layer.snapshot().version == 11
    assert_rows_equal(pruned_layer.read(PRICES), [("a", 10)])


def test_failed_load_is_not_committed(layer, rows):
    with pytest.raises(ZeroDivisionError), layer.load() as load:
        load.replace(PRICES, rows(("a", 1)))
        load.marks["batch"] = 1 // 0
    assert layer.snapshot().version == 0


def test_second_commit_of_concurrent_loads_is_rejected(layer, rows):
    with pytest.raises(FileExistsError), layer.load() as outer_load:
        outer_load.replace(PRICES, rows(("slow", 1)))
        with layer.load() as inner_load:
            inner_load.replace(PRICES, rows(("quick", 2)))
    assert_rows_equal(layer.read(PRICES), [("quick", 2)])


def test_multi_layer_commit_is_atomic_and_independent_of_other_layers(
    spark, tmp_path, rows
):
    warehouse = Warehouse(spark, str(tmp_path))
    with load_atomically(warehouse.silver, warehouse.gold) as loads:
        for load in loads:
            load.replace(PRICES, rows(("a", 1)))
        with warehouse.bronze.load() as bronze_load:
            bronze_load.replace(PRICES, rows(("raw", 0)))
        assert [snapshot.has(PRICES) for snapshot in warehouse.snapshots()] == [
            True,
            False,
            False,
        ]
    assert [snapshot.has(PRICES) for snapshot in warehouse.snapshots()] == [True] * 3
    assert len(list(tmp_path.glob("_manifests/*.json"))) == 2


@pytest.mark.parametrize("table", [PRICES, SHELVES], ids=lambda table: table.name)
def test_merge_applies_upserts_and_deletes_without_join_on_read(layer, rows, table):
    rng, expected = random.Random(2), {"kept": 0, "a": 0, None: 0}
    with layer.load() as load:
        load.replace(table, rows(*expected.items()))
    for _ in range(6):
        changes = {
            item: rng.choice([0, 1, None, -1])
            for item in rng.sample(["a", "b", "c", "", None], 3)
        }
        old_rows = [pair for pair in expected.items() if pair[0] in changes]
        with layer.load() as load:
            load.merge(
                table,
                rows(*(pair for pair in changes.items() if pair[1] != -1)),
                removed=rows(*old_rows),
            )
        expected = {
            item: price for item, price in (expected | changes).items() if price != -1
        }
        assert_rows_equal(layer.read(table), expected.items())
    assert (
        "Join" not in layer.read(table)._jdf.queryExecution().executedPlan().toString()
    )


def test_merge_does_not_read_or_rewrite_unaffected_partitions(layer, rows):
    with layer.load() as load:
        load.replace(SHELVES, rows(("a", 1), ("b", 2)))
    (unaffected_file,) = Path(layer.folder).glob("shelves/*/slice=2/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    # Corrupt the file for the duration of the merge so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    with layer.load() as load:
        load.merge(SHELVES, rows(("c", 1)))
    assert_rows_equal(layer.read(SHELVES, between=(0, 1)), [("a", 1), ("c", 1)])
    unaffected_file.write_bytes(original_bytes)
    assert unaffected_file.parent in folders(layer.read(SHELVES))
    assert_rows_equal(layer.read(SHELVES), [("a", 1), ("b", 2), ("c", 1)])


def test_append_keeps_duplicate_rows(layer, rows):
    with layer.load() as load:
        for _ in range(3):
            assert_rows_equal(load.append(SHELVES, rows(("a", 1))), [("a", 1)])
    assert_rows_equal(layer.read(SHELVES), [("a", 1)] * 3)


def test_replace_removes_dependent_tables_from_manifest(layer, rows):
    with layer.load() as load:
        load.replace(PRICE_NOTES, rows(("a", 1)))
        load.replace(PRICES, rows(("a", 1)))
    with layer.load() as load:
        load.merge(PRICES, rows(("a", 2)))
    assert layer.snapshot().has(PRICE_NOTES)
    with layer.load() as load:
        load.replace(PRICES, rows(("refused", 2)))
        load.withdraw(PRICES)
    assert layer.snapshot().has(PRICE_NOTES)
    with layer.load() as load:
        load.replace(PRICES, rows(("b", 2)))
    assert not layer.snapshot().has(PRICE_NOTES)


def test_scratch_tables_are_written_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    assert_rows_equal(materialized_df, [("a", 1)])
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    unscoped_df = materialize(rows(("a", 1)))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(rows(("b", 2)))])
    assert [
        folder.exists() for df in (unscoped_df, scoped_df) for folder in folders(df)
    ] == [True, False]
