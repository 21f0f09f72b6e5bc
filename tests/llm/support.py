"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "_row",
    "id",
    "key",
    "time",
    "version",
    "digest",
    "size",
    "_our_hash",
    "a.b",
    "x`y",
)

_SYLLABLES = "ka lo mi ne su ra ti vo pe du ch ang er ül é on is th".split()
_COMMON_WORDS = "the of and to a in is it".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of synthetic words mixed with a few stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        generate_word() + ("\n" if rng.random() < 0.05 else " ")
        for _ in range(num_words)
    ).strip()


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with at most two partitions, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def create_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``extra_columns`` and all ``CONFLICTING_COLUMNS``, each set to the sentinel value "mine"."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*extra_columns, *CONFLICTING_COLUMNS)),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )
