"""Layers of Parquet tables that follow the write-audit-publish pattern.

Every write goes to a new directory, ``<layer>/<table>/load=<id>``, with a ``slice=<n>`` subdirectory per partition if
the table is partitioned. A numbered manifest in ``_manifests`` lists each table's directories, and readers use the
latest one. Creating that one small file publishes all tables of a load atomically, so an interrupted load is invisible
to readers and is safe to retry. Merges are copy-on-write: they rewrite the affected partitions, so a read is always a
plain scan. A layer supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from musterbook.operators.joins import lookup
from musterbook.operators.shaping import conform_to_schema, create_literal_df, union_all
from musterbook.operators.sieve import BloomFilter
from musterbook.schemas import Table
from musterbook.session import cap_task_sizes, tune_shuffle_partitions
from musterbook.sources.files import Folder, write_parquet
from musterbook.sources.scratch import scratch_folder

PARTITION_COLUMN = "slice"

PartitionValues = Collection[int | None]

# A merge compacts partitions once they exceed _FILES_PER_WRITER files per writer, plus one file per _BYTES_PER_FILE.
_FILES_PER_WRITER = 3
_BYTES_PER_FILE = 2**20


class ManifestStore:
    """The published versions of the layers under one root. A manifest maps each layer's name to its state."""

    # Held while a thread of this run publishes or acts on the published state.
    lock = Lock()

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, f"{root}/_manifests")

    def names(self) -> list[str]:
        """Return the manifest file names, oldest first."""
        return self.folder.names("*.json")

    def read(self, name: str | None) -> dict[str, dict]:
        return json.loads(self.folder.read_text(name)) if name else {}

    def newest(self) -> dict[str, dict]:
        return self.read(self.folder.last_name("*.json"))

    def publish(self, states: dict[str, dict]) -> None:
        """Write the next manifest. Raises ``FileExistsError`` if a given layer was published since it was read."""
        with self.lock:
            latest_name = self.folder.last_name("*.json")
            manifest = self.read(latest_name)
            for layer, state in states.items():
                if manifest.get(layer, {}).get("version", 0) >= state["version"]:
                    raise FileExistsError(
                        f"another load has published version {state['version']} of {layer}"
                    )
            next_number = (
                int(latest_name.removesuffix(".json")) + 1 if latest_name else 1
            )
            self.folder.create_text(
                f"{next_number:012d}.json", json.dumps(manifest | states, indent=1)
            )


def _parse_partition_value(folder: str) -> int | None:
    value = folder.partition(f"/{PARTITION_COLUMN}=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


class Snapshot:
    """A point-in-time view of a layer's published tables.

    Attributes:
        version: the number of loads published so far.
        marks: small metadata values published with the tables, such as a stream's last batch ID.
    """

    def __init__(self, layer: Layer, manifest: dict[str, dict]):
        self.spark = layer.spark
        self.layer = layer
        state = manifest.get(layer.name, {})
        self.version: int = state.get("version", 0)
        self.marks: dict[str, object] = dict(state.get("marks", {}))
        self._folders: dict[str, list[str]] = dict(state.get("tables", {}))
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def folders(self, table: Table) -> list[str]:
        """Return the table's immutable data directories, relative to its base path."""
        return self._folders.get(table.name, [])

    def slices(
        self, table: Table, changed_since: Sequence[str] = ()
    ) -> set[int | None]:
        """Return the table's partition values, or only those changed since an earlier result of ``folders``."""
        return set(
            map(
                _parse_partition_value,
                set(self.folders(table)).symmetric_difference(changed_since),
            )
        )

    def read(
        self,
        table: Table,
        *,
        stamps: bool = False,
        between: tuple[object, object] | None = None,
        slices: PartitionValues | None = None,
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written.

        Args:
            stamps: whether to include the load timestamp columns.
            between: inclusive lower and upper bounds on the column that the table is partitioned by. Partitions
                outside this range are pruned.
            slices: the partitions to read. An unpartitioned table has the single partition ``None``.
        """
        df = self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if slices is None or _parse_partition_value(folder) in slices
            ],
        )
        if between:
            in_range = col(table.slicing.column).between(*between)
            df = df.filter(
                table.slicing.may_hold(col(PARTITION_COLUMN), *between) & in_range
            )
        return df.drop("load", PARTITION_COLUMN, *(() if stamps else table.stamps))

    def read_near(
        self, table: Table, df: DataFrame, *, stamps: bool = False
    ) -> DataFrame:
        """Read only the table partitions that the rows of ``df`` map to."""
        return self.read(
            table,
            stamps=stamps,
            slices=_get_partition_values(table, df) if self.folders(table) else None,
        )

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def misplaced_rows(self, table: Table) -> DataFrame:
        """Return the rows stored in the wrong partition directory."""
        return self._scan(table, self.folders(table)).filter(
            ~col(PARTITION_COLUMN).eqNullSafe(table.slicing.of_row())
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Return a scan of the given directories, memoized because file listing is expensive."""
        ddl = f"{table.stored_ddl}, load string, {PARTITION_COLUMN} int"
        base_path = f"{self.layer.folder}/{table.name}"
        if not folders:
            return create_literal_df(self.spark, ddl)
        if (cache_key := (ddl, *folders)) not in self._scans:
            reader = self.spark.read.schema(ddl).option("basePath", base_path)
            self._scans[cache_key] = tune_shuffle_partitions(
                reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
            )
        return self._scans[cache_key]


def _get_partition_values(table: Table, df: DataFrame) -> set[int | None]:
    """Return the distinct partition values that the rows of ``df`` map to."""
    partition_expr = table.slicing.of_row() if table.slicing else lit(None).cast("int")
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def _is_clustered_by_partition(table: Table, df: DataFrame) -> bool:
    """Return whether writing ``df`` without a shuffle would stay within the file count limit."""
    if not table.slicing:
        return False
    partition_tasks_df = df.select(
        table.slicing.of_row().alias(PARTITION_COLUMN), spark_partition_id()
    ).distinct()
    file_counts = [
        count
        for _, count in partition_tasks_df.groupBy(PARTITION_COLUMN).count().collect()
    ]
    return sum(file_counts) <= _FILES_PER_WRITER * table.slicing.writers * len(
        file_counts
    )


def _split_by_shuffle_need(
    table: Table, df: DataFrame, bulk: DataFrame | None
) -> tuple[DataFrame, list[DataFrame]]:
    if bulk is None:
        return df, []
    return (
        (df, [bulk])
        if _is_clustered_by_partition(table, bulk)
        else (df.unionByName(bulk), [])
    )


def _repartition_and_sort(
    df: DataFrame, table: Table, clustered_dfs: Iterable[DataFrame] = ()
) -> DataFrame:
    """Shuffle each table partition into as few tasks as its size allows, and sort within each task.

    ``clustered_dfs`` hold additional rows that are already clustered by partition, e.g. read from the table's files.
    """
    if not table.slicing:
        return df.sortWithinPartitions(*table.order_by) if table.order_by else df
    writer_id = table.slicing.writer_of_row()
    rebalanced_df = df.withColumns(
        {PARTITION_COLUMN: table.slicing.of_row(), "_writer": writer_id}
    ).hint("rebalance", PARTITION_COLUMN, "_writer")
    unshuffled_dfs = (
        part_df.withColumn(PARTITION_COLUMN, table.slicing.of_row())
        for part_df in clustered_dfs
    )
    return union_all(
        [rebalanced_df.drop("_writer"), *unshuffled_dfs]
    ).sortWithinPartitions(PARTITION_COLUMN, *table.order_by)


class LoadTransaction(Snapshot):
    """A set of writes that is published atomically. Until then, they are visible only to this transaction.

    Different tables may be written from different threads.
    """

    def __init__(self, layer: Layer, manifest: dict[str, dict], loaded_at: datetime):
        super().__init__(layer, manifest)
        self.loaded_at = loaded_at
        self.before = Snapshot(layer, manifest)
        self._replaced: set[str] = set()
        self._written: list[str] = []
        self._merged: dict[tuple[str, ...], list[DataFrame]] = {
            (name, *folders): [] for name, folders in self._folders.items()
        }

    def replace(
        self, table: Table, df: DataFrame, bulk: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite the table and return the stored rows, so that downstream steps do not recompute them.

        Tables named ``<table>.<anything>`` describe the old rows, so they are dropped unless this load replaces them.

        Args:
            bulk: additional rows that are cheap to read twice. They skip the shuffle if already clustered by partition.
        """
        self._folders[table.name] = self._write(
            table, *_split_by_shuffle_need(table, df, bulk)
        )
        self._replaced.add(table.name)
        return self.read(table)

    def replace_gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Like :meth:`replace` without the shuffle, for a partitioned table whose input has few partitions per task."""
        self._folders[table.name] = self._write(
            table, self.read(table, slices=()), [df]
        )
        self._replaced.add(table.name)
        return self.read(table)

    def replace_slices(
        self, table: Table, slices: PartitionValues, df: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the files of all other partitions unchanged."""
        self._relist(table, slices, self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as stored."""
        new_folders = self._write(table, df)
        self._folders[table.name] = [*self.folders(table), *new_folders]
        return self._scan(table, new_folders).select(*table.columns)

    def merge(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert one row per key by rewriting the affected partitions. Both inputs are read multiple times.

        Args:
            removed: the stored rows, or their key and partitioning column, that are deleted or change partition.
        """
        self.swap(table, df, df if removed is None else union_all([df, removed]))

    def swap(
        self,
        table: Table,
        df: DataFrame,
        removed: DataFrame,
        bulk: DataFrame | None = None,
    ) -> None:
        """Like :meth:`merge`, but ``removed`` must also include every stored row that is overwritten.

        Unchanged rows are copied without a shuffle, until their partitions have too many files and need compaction.
        For ``bulk`` see :meth:`replace`.
        """
        change_dfs = [df, removed] if bulk is None else [df, removed, bulk]
        previous_change_dfs = self._merged.get(
            (table.name, *self._folders.setdefault(table.name, []))
        )
        if affected_partitions := _get_partition_values(table, union_all(change_dfs)):
            existing_df = self.read(table, stamps=True, slices=affected_partitions)
            removed_keys_df = removed.select(*table.key)
            df, clustered_dfs = _split_by_shuffle_need(table, df, bulk)
            if self._is_gathered(table, affected_partitions):
                existing_df, unchanged_df = BloomFilter(removed_keys_df).split(
                    existing_df, table.key
                )
                clustered_dfs.append(unchanged_df)
            retained_df = lookup(
                existing_df, removed_keys_df, table.key, "left_anti", null_safe=True
            )
            to_shuffle_df = retained_df.unionByName(
                conform_to_schema(df, table, self.loaded_at)
            )
            self._relist(
                table,
                affected_partitions,
                self._write(table, to_shuffle_df, clustered_dfs),
            )
            if previous_change_dfs is not None:
                self._merged[(table.name, *self.folders(table))] = [
                    *previous_change_dfs,
                    *change_dfs,
                ]

    def merged_keys(self, table: Table) -> DataFrame | None:
        """Return the ``identity`` of each row this load upserted or deleted, or ``None`` after a non-merge write."""
        change_dfs = self._merged.get((table.name, *self.folders(table)))
        if change_dfs is None or not all(
            set(table.identity) <= set(df.columns) for df in change_dfs
        ):
            return None
        return union_all(
            df.select(*table.identity)
            for df in (self.read(table, slices=()), *change_dfs)
        )

    def drop(self, table: Table) -> None:
        self._folders.pop(table.name, None)

    def withdraw(self, table: Table) -> None:
        """Roll back this load's writes to the table, so that they are not published."""
        self.drop(table)
        self._replaced.discard(table.name)
        if self.before.has(table):
            self._folders[table.name] = self.before.folders(table)

    def publish(self, *other_loads: LoadTransaction) -> None:
        """Atomically publish this load together with the given loads on other layers of the warehouse."""
        ManifestStore(self.spark, self.layer.root).publish(
            {load.layer.name: load._state() for load in (self, *other_loads)}
        )

    def close(self) -> None:
        """Make this load's output eligible for cleanup when no manifest references it."""
        folder = Folder(self.spark, self.layer.folder)
        for name in self._written:
            folder.record_as_own(name)

    def _state(self) -> dict[str, object]:
        stale_tables = {
            name for name in self._folders if name.rpartition(".")[0] in self._replaced
        } - self._replaced
        tables = {
            name: folders
            for name, folders in self._folders.items()
            if name not in stale_tables
        }
        state = {"version": self.version + 1, "loaded_at": self.loaded_at.isoformat()}
        return state | {"marks": self.marks, "tables": tables}

    def _is_gathered(self, table: Table, slices: PartitionValues) -> bool:
        """Return whether the given partitions have stored data and are within the compaction threshold."""
        partition_folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) in slices
        ]
        if not (table.slicing and partition_folders):
            return False
        file_count, total_bytes = map(
            sum,
            zip(
                *map(
                    Folder(self.spark, f"{self.layer.folder}/{table.name}").usage,
                    partition_folders,
                )
            ),
        )
        return (
            file_count
            <= _FILES_PER_WRITER * table.slicing.writers * len(partition_folders)
            + total_bytes // _BYTES_PER_FILE
        )

    def _relist(
        self, table: Table, slices: PartitionValues, new_folders: list[str]
    ) -> None:
        retained_folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in slices
        ]
        self._folders[table.name] = [*retained_folders, *new_folders]

    def _write(
        self, table: Table, df: DataFrame, clustered_dfs: Iterable[DataFrame] = ()
    ) -> list[str]:
        load_folder = f"load={uuid4().hex}"
        path = f"{self.layer.folder}/{table.name}/{load_folder}"
        self._written.append(f"{table.name}/{load_folder}")
        df, *clustered_dfs = (
            conform_to_schema(part_df, table, self.loaded_at)
            for part_df in (df, *clustered_dfs)
        )
        write_parquet(
            _repartition_and_sort(df, table, clustered_dfs),
            path,
            [PARTITION_COLUMN] if table.slicing else [],
        )
        return (
            [
                f"{load_folder}/{partition}"
                for partition in Folder(self.spark, path).names(f"{PARTITION_COLUMN}=*")
            ]
            if table.slicing
            else [load_folder]
        )


@dataclass(frozen=True)
class Layer:
    """A directory of tables, created by its first load. Layers with the same ``root`` share their manifests."""

    spark: SparkSession
    root: str
    name: str = "."

    @property
    def folder(self) -> str:
        return self.root if self.name == "." else f"{self.root}/{self.name}"

    def snapshot(self) -> Snapshot:
        """Return a consistent view of all tables, isolated from later loads."""
        return Snapshot(self, ManifestStore(self.spark, self.root).newest())

    def read(self, table: Table, **options: object) -> DataFrame:
        """See :meth:`Snapshot.read`."""
        return self.snapshot().read(table, **options)

    @contextmanager
    def load(self, loaded_at: datetime | None = None) -> Iterator[LoadTransaction]:
        """Open a load transaction, which is published when the block exits without an error."""
        with load_atomically(self, loaded_at=loaded_at) as (load,):
            yield load


@contextmanager
def load_atomically(
    *layers: Layer, loaded_at: datetime | None = None
) -> Iterator[list[LoadTransaction]]:
    """Open a load transaction on each layer and publish them atomically. The layers must share a root."""
    (root,) = {layer.root for layer in layers}
    manifest, loaded_at = ManifestStore(
        layers[0].spark, root
    ).newest(), loaded_at or datetime.now(timezone.utc)
    loads = [LoadTransaction(layer, manifest, loaded_at) for layer in layers]
    try:
        yield loads
        loads[0].publish(*loads[1:])
    finally:
        for load in loads:
            load.close()


class Warehouse:
    """The layers under one root directory. Defaults to a scratch directory, which suits a trial run.

    Opening a warehouse lowers the session's task sizes to what its tables need; see ``session.cap_task_sizes``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        cap_task_sizes(spark)
        self.spark = spark
        self.folder = folder or scratch_folder(spark)
        self.layers = [
            Layer(spark, self.folder, name) for name in ("bronze", "silver", "gold")
        ]
        self.bronze, self.silver, self.gold = self.layers

    def snapshots(self) -> list[Snapshot]:
        """Return snapshots of bronze, silver and gold at the same point in time."""
        manifest = ManifestStore(self.spark, self.folder).newest()
        return [Snapshot(layer, manifest) for layer in self.layers]

    def mart(self, name: str) -> Layer:
        """Return a data mart: a layer for one job's tables, with its own manifests."""
        return Layer(self.spark, f"{self.folder}/marts/{name}")

    def marts(self) -> list[Layer]:
        return [
            self.mart(name) for name in Folder(self.spark, self.folder).names("marts/*")
        ]
