"""Temporary storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from musterbook.sources.files import Folder, write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Sets the scratch root in local mode when there is no checkpoint directory. Defaults to the SQL warehouse directory.
LOCAL_FOLDER_VARIABLE = "MUSTERBOOK_LOCAL_SCRATCH"

_scope: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted when the application or ``scratch_scope`` exits."""
    root = _checkpoint_root(spark)
    folder = Folder(spark, root)
    name = folder.create_temporary("musterbook")
    if (created_folders := _scope.get()) is not None:
        created_folders.append((folder, name))
    return f"{root}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. DataFrames that read them must not outlive it."""
    created_folders: list[tuple[Folder, str]] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder, name in created_folders:
            folder.remove_own(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
