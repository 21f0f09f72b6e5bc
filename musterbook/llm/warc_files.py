"""Read WARC files into a DataFrame with one row per record."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from musterbook.llm.frames import BLOCK_SIZE
from musterbook.llm.task_files import resolve_filesystem

_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
_MAX_HEADER_BYTES = 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain, ``.gz`` or ``.zst`` WARC files into ``file`` and ``record`` columns, one row per record.

    Spark assigns files to partitions by size. Each file is streamed, so a task holds only one batch of records in
    memory. A record truncated by the end of its file is returned as is. Any other malformed content fails the job.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, file_path = resolve_filesystem(uri)
            with filesystem.open_input_stream(file_path) as stream:
                for records in _batch_records(
                    _split_records(io.BufferedReader(stream), uri)
                ):
                    yield pa.record_batch(
                        {"file": [uri] * len(records), "record": records}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path")
    return files_df.mapInArrow(read_files, "file string, record binary")


def _split_records(stream: BinaryIO, uri: str) -> Iterator[bytes]:
    header = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        header = (header + line).lstrip()
        is_complete = header.endswith(b"\r\n\r\n")
        if is_complete and (length_match := _CONTENT_LENGTH_PATTERN.search(header)):
            yield header + stream.read(int(length_match[1]))
            header = b""
        elif (
            is_complete
            or len(header) > _MAX_HEADER_BYTES
            or not b"WARC/".startswith(header[:5])
        ):
            raise ValueError(
                f"{uri} holds something that is no WARC record: {header[:60]!r}"
            )
    if header:
        yield header


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= BLOCK_SIZE:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
