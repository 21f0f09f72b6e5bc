"""Table resolution for jobs: read published tables from storage and derive the rest from upstream tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from musterbook import rules
from musterbook import schemas as s
from musterbook.operators.joins import lookup
from musterbook.plans import certificates, gold, silver
from musterbook.schemas import Table
from musterbook.session import tune_shuffle_partitions
from musterbook.sources.layers import Snapshot, Warehouse
from musterbook.sources.scratch import materialize


class TableResolver:
    """Resolves warehouse tables by reading or deriving them from a source directory.

    The directory can contain a warehouse, raw tables stored as ``<name>.parquet``, or both. ``resolver[ATTENDANCE]``
    reads the published silver table if it exists, and otherwise cleans the raw table on the fly, so the same job
    can run against a loaded warehouse or explore raw data. Gold tables derived on the fly have no surrogate keys.
    Reading a large table increases the session's shuffle partitions; see ``session.tune_shuffle_partitions``.

    Args:
        bronze, silver, gold: Snapshots or open load transactions that override the directory's layers.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: date = rules.AS_OF,
        *,
        bronze: Snapshot | None = None,
        silver: Snapshot | None = None,
        gold: Snapshot | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self._folder = source_dir
        layer_sources = zip(
            (bronze, silver, gold),
            Warehouse(spark, source_dir).snapshots(),
            s.LAYERS.values(),
        )
        self._layers = {
            table: override or default
            for override, default, tables in layer_sources
            for table in tables
        }
        self._layers[s.FCT_ATTENDANCE_ANNUAL] = self._layers[s.FCT_ATTENDANCE]
        self._derived: dict[Table, DataFrame] = {}
        self._reused: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if self.is_stored(table):
            return self._layers[table].read(table)
        if table not in self._derived:
            self._derived[table] = self.derive(table)
        return self._derived[table]

    def is_stored(self, table: Table) -> bool:
        return table in self._layers and self._layers[table].has(table)

    def folders(self, table: Table) -> list[str]:
        """Return the storage directories of a table that belongs to a layer."""
        return self._layers[table].folders(table)

    def provide(self, table: Table, df: DataFrame) -> None:
        """Register a DataFrame to use instead of deriving the table."""
        self._derived[table] = df

    def derive(self, table: Table) -> DataFrame:
        """Rebuild a table from its upstream tables. Raw tables are read from the source directory."""
        if table in _DERIVATIONS:
            return _DERIVATIONS[table](self)
        return tune_shuffle_partitions(
            self.spark.read.schema(table.ddl).parquet(
                f"{self._folder}/{table.name}.parquet"
            )
        )

    def reuse(self, table: Table) -> DataFrame:
        """Return the table, materializing it once if it is derived so that repeated reads do not recompute it."""
        if not self.is_stored(table) and self[table] is not self._reused.get(table):
            self._derived[table] = self._reused[table] = materialize(self[table])
        return self[table]

    def posted_attendance(self, *posting_columns: str) -> DataFrame:
        """Return silver attendance joined with the given columns from each cadet's posting."""
        postings_df = self[s.POSTINGS]
        if self.is_stored(s.ATTENDANCE):
            return lookup(
                self[s.ATTENDANCE],
                postings_df.select("dli_number", *posting_columns),
                "dli_number",
            )
        return silver.clean_attendance(
            self[s.RAW_ATTENDANCE], postings_df, *posting_columns
        )

    def registered_keys(self) -> DataFrame:
        """Return the ``dli_number`` of each cadet in the dimension, for jobs that need only the natural key."""
        return self[
            s.DIM_CADET if self.is_stored(s.DIM_CADET) else s.REGISTRATION
        ].select("dli_number")

    def certificate_types(self) -> DataFrame:
        """Return the cadet key and certificate type of each attempt, without computing grades."""
        is_stored = self.is_stored(s.CERTIFICATES)
        attempts_df = (
            self[s.CERTIFICATES]
            if is_stored
            else certificates.deduplicate_attempts(self[s.RAW_CERTIFICATES])
        )
        return attempts_df.select("dli_number", "certificate_type")


def _derive_cadets(resolver: TableResolver) -> DataFrame:
    return gold.build_cadet_profiles(
        resolver[s.REGISTRATION], resolver[s.POSTINGS], resolver.as_of
    )


# Gold tables do not depend on each other, so they can be loaded concurrently.
_DERIVATIONS: dict[Table, Callable[[TableResolver], DataFrame]] = {
    s.REGISTRATION: lambda resolver: silver.clean_registration(
        resolver[s.RAW_REGISTRATION]
    ),
    s.POSTINGS: lambda resolver: silver.clean_postings(resolver[s.RAW_POSTINGS]),
    s.CAMPS: lambda resolver: silver.clean_camps(resolver[s.RAW_CAMPS]),
    s.ATTENDANCE: lambda resolver: silver.clean_attendance(
        resolver[s.RAW_ATTENDANCE], resolver[s.POSTINGS]
    ),
    s.RANKS: lambda resolver: silver.clean_ranks(
        resolver[s.RAW_RANKS], resolver[s.POSTINGS]
    ),
    s.ANNUAL_ATTENDANCE: lambda resolver: gold.aggregate_annual_attendance(
        resolver[s.ATTENDANCE]
    ),
    s.FCT_ATTENDANCE_ANNUAL: lambda resolver: (
        gold.aggregate_annual_attendance(resolver[s.FCT_ATTENDANCE])
        if resolver.is_stored(s.FCT_ATTENDANCE)
        else resolver[s.ANNUAL_ATTENDANCE]
    ),
    s.CERTIFICATES: lambda resolver: certificates.clean_certificates(
        resolver[s.RAW_CERTIFICATES],
        resolver[s.POSTINGS],
        resolver[s.ANNUAL_ATTENDANCE],
    ),
    s.CADETS: lambda resolver: (
        resolver[s.DIM_CADET].select(*s.CADETS.columns)
        if resolver.is_stored(s.DIM_CADET)
        else _derive_cadets(resolver)
    ),
    s.DIM_CADET: lambda resolver: gold.build_cadet_dimension(
        _derive_cadets(resolver),
        resolver[s.RANKS],
        resolver.certificate_types(),
        resolver[s.CAMPS],
        resolver[s.ANNUAL_ATTENDANCE],
    ),
    s.DIM_DATE: lambda resolver: gold.build_date_dimension(resolver.spark),
    s.DIM_RANK: lambda resolver: gold.build_rank_dimension(resolver.spark),
    s.DIM_CERTIFICATE: lambda resolver: gold.build_certificate_dimension(
        resolver.spark
    ),
    s.DIM_CAMP: lambda resolver: gold.build_camp_dimension(resolver.spark),
    s.FCT_ATTENDANCE: lambda resolver: gold.build_attendance_facts(
        resolver[s.ATTENDANCE]
    ),
    s.FCT_CAMPS: lambda resolver: gold.build_camp_facts(resolver[s.CAMPS]),
    s.FCT_RANKS: lambda resolver: gold.build_rank_facts(resolver[s.RANKS]),
    s.FCT_CERTIFICATES: lambda resolver: gold.build_certificate_facts(
        resolver[s.CERTIFICATES]
    ),
    s.ANNUAL_METRICS: lambda resolver: gold.build_annual_metrics(
        resolver[s.ANNUAL_ATTENDANCE],
        resolver[s.REGISTRATION],
        resolver[s.CAMPS],
        resolver[s.RANKS],
    ),
    s.UNIT_SUMMARY: lambda resolver: gold.build_unit_summary(
        _derive_cadets(resolver), resolver[s.ANNUAL_ATTENDANCE], resolver[s.RANKS]
    ),
}
