"""Binary storage for token ids with random access to individual tokens.

    <folder>/codes/<shard>-<attempt>.dac   token ids for one range of documents, as a sequence of segments
    <folder>/index/                        a Parquet table with one row per segment

A segment contains whole documents. Its layout is: magic bytes, an int64 document count, int64 document ids, one null
flag byte per document (1 if its id is null), int64 token offsets, and the tokens encoded with ``addressable_codes``.
Shards, segments and documents are all sorted by ascending document id.

Each task attempt writes its own file, and only the attempt that Spark commits is added to the index. A lost executor
can therefore leave an orphaned file, but readers never see a partial or duplicate one. The folder must be accessible
to both Spark and ``pyarrow.fs`` from every executor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    make_valid_utf8,
    sequence,
    xxhash64,
)
from tokenizers import Tokenizer

from musterbook.llm.addressable_codes import (
    CHUNK_WIDTHS,
    AddressableCodes,
    AlignedArrayReader,
    serialize_aligned,
    validate_chunk_widths,
    pack,
)
from musterbook.llm.frames import BLOCK_SIZE, iter_block_slices, column, text_column
from musterbook.llm.pretokens import PreTokenMap
from musterbook.llm.ragged import RaggedArray, bounded_slices, lengths_to_offsets
from musterbook.llm.task_files import resolve_filesystem
from musterbook.llm.vocabulary import (
    load_vocabulary,
    read_tokenizer_json,
    bytes_to_token_string,
)
from musterbook.operators.joins import lookup
from musterbook.sources.files import Folder
from musterbook.sources.scratch import materialize

_MAGIC = b"TOKDAC01"
_SEGMENT_INDEX_SCHEMA = "shard int, file string, byte_offset bigint, n_bytes bigint, start bigint, n_tokens bigint"

# Bin size, in tokens, for the range join of requested positions to segments. Also caps the group size in a task.
_DECODE_CHUNK_SIZE = 2**20


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    widths: Sequence[int] = CHUNK_WIDTHS,
    segment_tokens: int = 2**21,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text with ``tokenizers``, append ``end_id``, and write the tokens in document id order.

    A null or empty text is stored as just ``end_id``. Rows are not deduplicated: null ids sort first, and ties on id
    are broken by a hash of the text. Empty input produces an empty store. Other columns are ignored. Raises
    ``FileExistsError`` if the folder already contains a store.

    Args:
        tokenizer_path: path to a byte-level BPE file; see ``vocabulary.read_tokenizer_json`` for the default.
        widths: chunk width in bits for each level of the encoding.
        segment_tokens: token count at which a segment is flushed. Each task buffers one segment at a time.
    """
    validate_chunk_widths(widths)
    store_dir = Folder(documents.sparkSession, folder)
    if store_dir.names("index"):
        raise FileExistsError(f"a token store exists in {folder}")
    encoder = _load_library_encoder(tokenizer_path)
    codes_uri = store_dir.address("codes")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block_slice]
            for batch in batches
            for block_slice in iter_block_slices(batch["text"])
        )
        encoded = (
            (block["doc_id"], _append_end_token(encoder(block["text"]), end_id))
            for block in blocks
        )
        return _write_file(codes_uri, _iter_segments(encoded, segment_tokens), widths)

    texts = documents.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        make_valid_utf8(text_column(text)).alias("text"),
    ).withColumn("tie", xxhash64("text"))
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    segments = materialize(sorted_texts.mapInArrow(write_shard, _SEGMENT_INDEX_SCHEMA))

    # The unpartitioned window and the broadcast only process one row per shard, i.e. one per task.
    sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("earlier"),
    )
    index = segments.join(broadcast(offsets), "shard").withColumn(
        "start", col("start") + col("earlier")
    )
    index.drop("earlier").write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with columns ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` is the document's global token offset. ``tokens`` holds the token ids, including the end token, as
    little-endian unsigned 32-bit integers that can be read with ``numpy.frombuffer``.
    """
    codes_uri = Folder(spark, folder).address("codes")

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, offsets, codes = _open_segment(codes_uri, entry)
            for doc_slice in bounded_slices(np.diff(offsets), BLOCK_SIZE // 4):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                token_bytes = (
                    codes.between(bounds[0], bounds[-1])
                    .astype("<u4", copy=False)
                    .view(np.uint8)
                )
                tokens = (
                    RaggedArray(token_bytes, 4 * (bounds - bounds[0]))
                    .to_binaries()
                    .cast(pa.binary())
                )
                columns = [
                    doc_ids[doc_slice],
                    bounds[:-1] + entry["start"],
                    np.diff(bounds),
                    tokens,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "tokens"]
                )

    # Each tiny index row expands to a whole segment, so set the partition count rather than derive it from input size.
    index = _read_index(spark, folder).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return index.mapInArrow(
        read_segments, "doc_id bigint, start bigint, n_tokens bigint, tokens binary"
    )


def read_tokens_at(
    positions: DataFrame, folder: str, *, position: str = "position"
) -> DataFrame:
    """Return ``position`` and ``token_id`` for each distinct requested position (a zero-based global token offset).

    Only the requested tokens are decoded. Null and out-of-range positions are dropped.
    """
    codes_uri = Folder(positions.sparkSession, folder).address("codes")

    def read_positions(group: pa.Table) -> pa.Table:
        entry = group.slice(0, 1).to_pylist()[0]
        _, _, codes = _open_segment(codes_uri, entry)
        token_ids = codes.at(group["position"].to_numpy() - entry["start"])
        return pa.table(
            {"position": group["position"], "token_id": token_ids.astype(np.int64)}
        )

    first_bin = expr(f"start div {_DECODE_CHUNK_SIZE}")
    last_bin = expr(f"(start + n_tokens - 1) div {_DECODE_CHUNK_SIZE}")
    index = _read_index(positions.sparkSession, folder).withColumn(
        "stretch", explode(sequence(first_bin, last_bin))
    )
    requested = positions.select(
        column(position).cast("bigint").alias("position")
    ).distinct()
    requested = requested.withColumn(
        "stretch", expr(f"position div {_DECODE_CHUNK_SIZE}")
    )
    in_segment = col("position").between(
        col("start"), col("start") + col("n_tokens") - 1
    )
    matched = lookup(requested, index, "stretch", "inner", where=in_segment)
    return matched.groupBy("start", "stretch").applyInArrow(
        read_positions, "position bigint, token_id bigint"
    )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_INDEX_SCHEMA).parquet(f"{folder}/index")


def _load_library_encoder(path: str | None) -> PreTokenMap:
    """Load a ``tokenizers`` encoder. Pre-tokens are independent, so each distinct one is encoded only once."""
    vocabulary = load_vocabulary(path)
    specials = {
        bytes_to_token_string(content): [token_id]
        for content, token_id in vocabulary.specials.items()
    }
    return PreTokenMap(
        vocabulary,
        partial(
            _encode_pieces, Tokenizer.from_str(read_tokenizer_json(path)), specials
        ),
    )


def _encode_pieces(
    library: Tokenizer, specials: dict[str, list[int]], pieces: RaggedArray
) -> RaggedArray:
    """Encode pre-tokens directly with the BPE model; repeating pre-tokenization and alignment would cost more."""
    tokenize = library.model.tokenize
    mapped_text = bytes_to_token_string(pieces.values.tobytes())
    pretokens = (
        mapped_text[start:stop] for start, stop in pairwise(pieces.offsets.tolist())
    )
    ids = [
        specials.get(pretoken) or [token.id for token in tokenize(pretoken)]
        for pretoken in pretokens
    ]
    return RaggedArray(
        np.fromiter(chain.from_iterable(ids), np.int32),
        lengths_to_offsets(list(map(len, ids))),
    )


def _append_end_token(token_ids: RaggedArray, end_id: int) -> RaggedArray:
    values = np.insert(token_ids.values.view(np.uint32), token_ids.offsets[1:], end_id)
    return RaggedArray(values, token_ids.offsets + np.arange(len(token_ids) + 1))


def _iter_segments(
    encoded: Iterable[tuple[pa.Array, RaggedArray]], segment_tokens: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    doc_ids, tokens, n_buffered = [], [], 0
    for block_doc_ids, block_tokens in encoded:
        doc_ids.append(block_doc_ids)
        tokens.append(block_tokens)
        n_buffered += len(block_tokens.values)
        if n_buffered >= segment_tokens:
            yield pa.concat_arrays(doc_ids), RaggedArray.concatenate(tokens)
            doc_ids, tokens, n_buffered = [], [], 0
    if doc_ids:
        yield pa.concat_arrays(doc_ids), RaggedArray.concatenate(tokens)


def _write_file(
    codes_uri: str,
    segments: Iterator[tuple[pa.Array, RaggedArray]],
    widths: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Write a task's segments, if any, and yield their index entries once the file is complete."""
    if (first_segment := next(segments, None)) is None:
        return
    fs, codes_dir = resolve_filesystem(codes_uri)
    fs.create_dir(codes_dir)
    shard = TaskContext.get().partitionId()
    filename = f"{shard:07d}-{uuid4().hex}.dac"
    entries = []
    start = 0
    with fs.open_output_stream(f"{codes_dir}/{filename}") as file:
        for doc_ids, tokens in chain([first_segment], segments):
            count_and_ids = np.append(len(doc_ids), doc_ids.fill_null(0)).astype("<i8")
            header = serialize_aligned(
                [
                    count_and_ids,
                    doc_ids.is_null().to_numpy(zero_copy_only=False),
                    tokens.offsets.astype("<i8"),
                ]
            )
            segment = _MAGIC + header + pack(tokens.values, widths)
            location = {
                "shard": np.int32(shard),
                "file": filename,
                "byte_offset": file.tell(),
                "n_bytes": len(segment),
            }
            entries.append(location | {"start": start, "n_tokens": len(tokens.values)})
            file.write(segment)
            start += len(tokens.values)
    yield pa.RecordBatch.from_pylist(entries)


def _open_segment(
    codes_uri: str, entry: dict
) -> tuple[pa.Array, np.ndarray, AddressableCodes]:
    """Return a segment's document ids, token offsets and encoded tokens. Local files are memory-mapped."""
    fs, path = resolve_filesystem(f"{codes_uri}/{entry['file']}")
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        file.seek(entry["byte_offset"])
        reader = AlignedArrayReader(memoryview(file.read_buffer(entry["n_bytes"])))
    if reader.array("u1", len(_MAGIC)).tobytes() != _MAGIC:
        raise ValueError(f"{path} has no token segment at byte {entry['byte_offset']}")
    n_docs = int(reader.array("<i8", 1)[0])
    doc_ids = pa.array(reader.array("<i8", n_docs), mask=reader.array("?", n_docs))
    return doc_ids, reader.array("<i8", n_docs + 1), AddressableCodes(reader)
