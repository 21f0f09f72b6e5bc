"""Jobs that apply posting updates. Each update replaces a cadet's entire posting record as of its effective time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct

from musterbook import schemas as s
from musterbook.functions.slices import partition_by_key_range
from musterbook.operators.dedup import dedup_by_order
from musterbook.operators.shaping import drop_null_keys, union_all
from musterbook.operators.windows import (
    RangePartitionedWindow,
    lead_value,
    lag_value,
    running_total,
)
from musterbook.plans import silver
from musterbook.plans.lineage import TableResolver
from musterbook.schemas import Table
from musterbook.sources.layers import LoadTransaction, Warehouse
from musterbook.sources.scratch import materialize

ROSTER = Table(
    "unit_roster",
    f"{s.POSTINGS.ddl}, update_id bigint, changed_at timestamp_ntz",
    key=("dli_number",),
    defaults={"update_id": None, "changed_at": None},
    stamps=("updated_date",),
    slicing=partition_by_key_range("dli_number"),
    order_by=("dli_number",),
)
HISTORY = Table(
    "unit_history",
    "dli_number string, version_no int, unit string, directorate string, squadron string, "
    "enrollment_status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    key=("dli_number", "version_no"),
    stamps=("created_date",),
)

# An update creates a new history version only if it changes one of these columns.
TRACKED_COLUMNS = ("unit", "directorate", "squadron", "enrollment_status")


def _clean_updates(updates_df: DataFrame) -> DataFrame:
    return silver.standardize_postings(drop_null_keys(updates_df, ["dli_number"]))


def _update_sort_key() -> Column:
    """Return a key that sorts updates oldest first. Postings from the feed have nulls in both fields and sort first."""
    return struct("changed_at", "update_id")


def upsert_roster(txn: LoadTransaction, updates_df: DataFrame) -> None:
    """Upsert each cadet's latest update into the roster, skipping stale or already applied updates."""
    updates_df = _clean_updates(updates_df)
    latest_df = dedup_by_order(updates_df, ["dli_number"], [_update_sort_key().desc()])
    applied_df = txn.read_near(ROSTER, updates_df).select(
        "dli_number", _update_sort_key().alias("applied")
    )
    joined_df = latest_df.join(applied_df, "dli_number", "left")
    txn.merge(
        ROSTER,
        materialize(
            joined_df.filter(isnull("applied") | (_update_sort_key() > col("applied")))
        ),
    )


def _split_into_batches(updates_df: DataFrame, batches: int) -> list[DataFrame]:
    """Split the updates into at most ``batches`` contiguous ``update_id`` ranges."""
    min_id, max_id = updates_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    boundaries = [
        min_id + (max_id + 1 - min_id) * batch // batches
        for batch in range(batches + 1)
    ]
    id_ranges = [
        (start, stop - 1)
        for start, stop in zip(boundaries, boundaries[1:])
        if start < stop
    ]
    return [
        updates_df.filter(col("update_id").between(*id_range)) for id_range in id_ranges
    ]


def unit_roster_upsert(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert posting updates into the roster table, keeping the latest posting for each cadet.

    The first run initializes the roster from the feed. Updates are committed in up to ``batches`` transactions.
    The upsert is idempotent and order-independent, so an interrupted run can be safely retried.
    """
    tables = TableResolver(spark, source)
    mart = Warehouse(spark, target).mart("roster")
    if not mart.snapshot().has(ROSTER):
        with mart.load() as txn:
            txn.replace(ROSTER, tables[s.POSTINGS])
    for updates_df in _split_into_batches(tables[s.POSTING_UPDATES], batches):
        with mart.load() as txn:
            upsert_roster(txn, updates_df)
    return mart.read(ROSTER)


def build_posting_history(postings_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Build each cadet's SCD Type 2 posting history, with contiguous, non-overlapping validity periods.

    The number of updates per cadet is unbounded, so the windows are range-partitioned to handle skew.
    """
    deduped_df = dedup_by_order(
        _clean_updates(updates_df), ["dli_number", "changed_at"], [desc("update_id")]
    )
    candidates_df = union_all([postings_df, deduped_df]).select(
        "dli_number", *TRACKED_COLUMNS, col("changed_at").alias("valid_from")
    )

    window = RangePartitionedWindow(["dli_number"], ["valid_from"])
    state = struct(*TRACKED_COLUMNS)
    changed_df = window.apply(
        window.split(candidates_df), before=lag_value(state)
    ).filter(~state.eqNullSafe(col("before")))
    versions_df = window.apply(
        changed_df,
        version_no=running_total(lit(1)),
        valid_to=lead_value(col("valid_from")),
    )
    return versions_df.withColumn("is_current", isnull("valid_to")).select(
        *HISTORY.columns
    )


def unit_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 posting history table from the feed and the posting updates."""
    tables = TableResolver(spark, source)
    with Warehouse(spark, target).mart("posting_history").load() as txn:
        return txn.replace(
            HISTORY,
            build_posting_history(tables[s.POSTINGS], tables[s.POSTING_UPDATES]),
        )
