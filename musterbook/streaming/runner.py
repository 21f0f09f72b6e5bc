"""Streams that incrementally update published tables, applying each micro-batch exactly once.

Late data must never be dropped, so there is no watermark and state is never evicted. State is therefore kept
in the layer's tables instead of a state store, so its size is limited by storage rather than by executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from musterbook.operators.aggregates import summarize
from musterbook.operators.shaping import union_all
from musterbook.schemas import Table
from musterbook.sources.files import Folder
from musterbook.sources.layers import Layer, LoadTransaction
from musterbook.sources.retention import free_storage
from musterbook.sources.scratch import materialize, scratch_scope

# Versions that a running stream retains for readers, and the number of batches between cleanups of its older writes.
RETAINED_VERSIONS = 32


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_incremental_stream(
    stream_df: DataFrame,
    layer: Layer,
    name: str,
    batch_handler: Callable[[LoadTransaction, DataFrame], object],
    every: str | None = None,
) -> None:
    """Apply each micro-batch to the layer in one transaction, resuming from the checkpoint for ``name``.

    The batch ID is published atomically with the batch's writes. On restart Spark replays the last batch, which is
    then either applied in full or skipped as already published.

    Args:
        every: a trigger interval such as ``"5 minutes"`` to keep the stream running. By default the call returns
            once all available data is processed.
    """
    checkpoint = f"{layer.folder}/_streams/{name}"
    if name in layer.snapshot().marks and not Folder(layer.spark, checkpoint).last_name(
        "*"
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches could not be told from applied ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > layer.snapshot().marks.get(name, -1):
            with scratch_scope(), layer.load() as load:
                batch_handler(load, batch_df)
                load.marks[name] = batch_id
        if (batch_id + 1) % RETAINED_VERSIONS == 0:
            free_storage([layer], RETAINED_VERSIONS)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()


def upsert_aggregates(
    load: LoadTransaction,
    table: Table,
    increments_df: DataFrame,
    size: str,
    peaks: tuple[str, ...] = (),
) -> None:
    """Merge one batch's aggregates into a summary table, and delete groups whose ``size`` column drops to zero.

    Non-key columns are summed, except for those in ``peaks``, which keep their maximum.
    """
    increments_df = materialize(increments_df)
    measure_columns = [column for column in table.columns if column not in table.key]
    agg_exprs = {
        column: F.max(column) if column in peaks else F.sum(column)
        for column in measure_columns
    }
    combined_df = union_all(
        [
            load.read_near(table, increments_df),
            increments_df.withColumn("in_batch", lit(True)),
        ]
    )
    updated_df = materialize(
        summarize(
            combined_df, table.key, in_batch=bool_or("in_batch"), **agg_exprs
        ).filter("in_batch")
    )
    load.merge(
        table,
        updated_df.filter(col(size) != 0),
        removed=updated_df.filter(col(size) == 0),
    )
