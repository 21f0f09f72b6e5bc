"""Grid partitioning by date and key, so that a join, surrogate key assignment and write share one full-row shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from musterbook.functions.dates import month_number
from musterbook.functions.labels import indicator
from musterbook.operators.keys import (
    key_bucket,
    surrogate_key_order,
    add_surrogate_keys,
)

CELL_COLUMN = "_cell"

ROWS_PER_CELL = 1_000_000

# More periods produce fewer, larger files, but the lookup table is replicated once per period.
_NUM_PERIODS = 8
_SAMPLES_PER_CELL = 1_000

# A key is hot if its row count exceeds this fraction of ROWS_PER_CELL.
_SKEW_THRESHOLD = 0.25

# Rows are matched to their surrogate keys per hash bucket, so that no window partition holds an entire cell.
_PAIRING_BITS = 12


class GridPartitioner:
    """Assigns rows to partitions (cells), each covering a range of months (a period) and one hash shard of the keys.

    Each cell can be joined and written without another shuffle. Cells are sized from a sample, as in Spark's range
    partitioning; sampling affects only row placement, never the result. Rows with a hot or null key are salted
    across all cells of their period.

    Args:
        rows: a DataFrame that is cheap to read and approximates the key and date distribution of the data to partition.
        table_rows: the row count of the lookup table.
    """

    def __init__(self, rows: DataFrame, key: str, day: str, table_rows: int):
        self._month = zeroifnull(month_number(day))
        fraction = min(_SAMPLES_PER_CELL / ROWS_PER_CELL, 1.0)
        sample_df = rows.sample(fraction, seed=0).select(
            self._month.alias("month"), col(key).alias("key")
        )
        is_month_or_hot_key = isnotnull("month") | (
            col("count") > _SKEW_THRESHOLD * ROWS_PER_CELL * fraction
        )
        counts = (
            sample_df.groupingSets([["month"], ["key"]], "month", "key")
            .count()
            .filter(is_month_or_hot_key)
            .collect()
        )

        periods = _split_into_periods(
            {month: count for month, _, count in counts if month is not None}
        )
        self._hot_keys = [value for _, value, _ in counts if value is not None]
        self._later_starts = sorted(periods)[1:]
        self._shares = ceil(
            max(1, table_rows, *(count / fraction for count in periods.values()))
            / ROWS_PER_CELL
        )
        self._cells = (len(self._later_starts) + 1) * self._shares

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        on: str,
        how: str = "left",
        *,
        where: Column | None = None,
    ) -> DataFrame:
        """Run a ``left`` or ``inner`` join on the grid's key. The result is partitioned by an added ``CELL_COLUMN``."""
        is_hot = col(on).isin(self._hot_keys)
        shard = pmod(xxhash64(on), lit(self._shares))
        salted_shard = pmod(xxhash64(*rows.columns), lit(self._shares))
        period = sum(indicator(self._month >= start) for start in self._later_starts)
        cell_id = period * self._shares + when(
            is_hot | isnull(on), salted_shard
        ).otherwise(shard)
        partitioned_df = self._deal_once(rows, cell_id.cast("int"))

        last_cell = lit(self._cells - 1)
        target_cells = when(is_hot, sequence(lit(0), last_cell)).otherwise(
            sequence(shard, last_cell, lit(self._shares))
        )
        replicated_df = self._deal_once(
            lookup_df, explode(target_cells.cast("array<int>"))
        )
        replicated_df = replicated_df.withColumnsRenamed(
            {CELL_COLUMN: "_their_cell", on: "_their_key"}
        )
        conditions = [
            col(CELL_COLUMN) == col("_their_cell"),
            col(on) == col("_their_key"),
        ]
        if where is not None:
            conditions.append(where)
        return partitioned_df.join(
            replicated_df.hint("shuffle_hash"), conditions, how
        ).drop("_their_cell", "_their_key")

    def number(
        self, rows: DataFrame, name: str, natural_key: Sequence[str]
    ) -> DataFrame:
        """Add surrogate keys to the output of :meth:`lookup`, using :func:`add_surrogate_keys`.

        Only the natural and surrogate keys are shuffled. Surrogate keys increase in :func:`surrogate_key_order`, so
        within each cell and bucket the nth natural key is matched to the nth surrogate key.
        """
        bucket = (
            key_bucket(natural_key, _PAIRING_BITS).cast("smallint").alias("_bucket")
        )
        keys_df = add_surrogate_keys(
            rows.select(CELL_COLUMN, *natural_key), name, natural_key
        )
        keys_df = self._deal(keys_df.select(CELL_COLUMN, bucket, name))

        def add_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
            return df.withColumn(
                "_turn",
                row_number().over(
                    Window.partitionBy("_bucket", CELL_COLUMN).orderBy(*order)
                ),
            )

        join_keys = [CELL_COLUMN, "_bucket", "_turn"]
        numbered_df = add_row_number(
            rows.select("*", bucket), surrogate_key_order(natural_key)
        )
        return numbered_df.join(
            add_row_number(keys_df, [name]).hint("shuffle_hash"), join_keys, "left"
        ).drop(*join_keys)

    def _deal(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._cells, CELL_COLUMN)

    def _deal_once(self, rows: DataFrame, cell_id: Column) -> DataFrame:
        # observe() prevents column pruning, so all consumers reuse one shuffle regardless of the columns they select.
        return self._deal(rows.withColumn(CELL_COLUMN, cell_id)).observe(
            f"cells_{uuid4().hex}", *map(first, rows.columns)
        )


def _split_into_periods(month_counts: Mapping[int, int]) -> Counter[int]:
    """Split the months into ranges with similar row counts, and return each range's count keyed by its first month."""
    start_months = {}
    period_counts = Counter()
    cumulative = 0
    total = sum(month_counts.values())
    for month, count in sorted(month_counts.items()):
        period_counts[
            start_months.setdefault(cumulative * _NUM_PERIODS // total, month)
        ] += count
        cumulative += count
    return period_counts
