"""Near-duplicate document clustering using circulant MinHash LSH and exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first, so each exact duplicate adds only one edge. The rest are
candidates if they share an LSH band. Only connectivity matters, so a bucket is never expanded into all of its pairs:

1. Compare each member with the bucket's minimum id. This connects a near-duplicate cluster with one edge per member.
2. Prune hot buckets, which still contain many components, usually because of a shared template. Members with too many
   shingles that occur in no other component are dropped, at a cost linear in their text length.
3. Prefilter the remaining cross-component pairs by parity bits, in tiles of bounded size. Each member emits its few
   nearest candidates, and emits more only while unchecked candidates remain in other components.

Neither filter produces false negatives, and every edge is verified against both full texts. The result is therefore
the same as verifying every pair that shares a band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_zip,
    bit_count,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    when,
    xxhash64,
)

from musterbook.llm.components import label_components
from musterbook.llm.frames import broadcast_if_small, column, derive, text_column
from musterbook.llm.minhash import (
    PARITY_WORDS,
    CirculantMinHash,
    Shingles,
    bands_needed,
    parity_bits,
    set_digest,
)
from musterbook.llm.ragged import RaggedArray
from musterbook.operators.dedup import dedup_by_order
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import union_all
from musterbook.sources.scratch import materialize

# Buckets are split into blocks of roughly this many members. A comparison tile pairs two blocks.
_MEMBERS_PER_BLOCK = 128
# A bucket is hot if it has more than this many blocks outside its largest component. Affects performance only.
_HOT_BUCKET_BLOCKS = 8
# Maximum candidates per member per tile on each pass. The last pass is unlimited.
_CANDIDATE_LIMITS = (2, 16, None)
_MAX_BANDS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace, and only A-Z is lowercased.
        percent: Minimum Jaccard similarity of the two shingle sets, as a percentage.
        miss: Maximum probability that a pair exactly at the threshold shares no band. Drops sharply above the threshold.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def hasher(self) -> CirculantMinHash:
        """Build a hasher with the longest (most selective) bands that satisfy ``miss`` with a moderate band count."""
        bands_by_rows = {
            rows: bands_needed(self.percent / 100, rows, self.miss)
            for rows in range(1, 17)
        }
        rows_per_band = max(
            (rows for rows in bands_by_rows if bands_by_rows[rows] <= _MAX_BANDS),
            default=1,
        )
        return CirculantMinHash(bands_by_rows[rows_per_band], rows_per_band, self.seed)

    def allows(
        self, diff_size: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two sets meet the threshold, given their symmetric difference size and their summed sizes."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id count as one document,
    which can match through any of their texts. A row with a null id cannot be part of an edge, so it gets a null
    component and is kept. Empty input returns an empty result. Other columns are ignored.
    """
    texts = documents.select(
        column(doc_id).cast("bigint").alias("id"), text_column(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    valid_sketches = sketches.filter(isnotnull("id") & (col("size") > 0))
    sketch_aggs = (any_value(name).alias(name) for name in ("size", "bands", "parity"))
    unique_sketches = materialize(
        valid_sketches.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )

    canonical_ids = unique_sketches.select("digest", col("id").alias("low"))
    exact_edges = lookup(
        valid_sketches.select("digest", col("id").alias("high")),
        canonical_ids,
        "digest",
        "inner",
    )
    exact_edges = materialize(
        exact_edges.filter(col("low") != col("high")).select("low", "high")
    )
    components = label_components(
        sketches.select("id", "size"),
        union_all(
            [exact_edges, _find_similarity_edges(unique_sketches, texts, config)]
        ),
    )
    return components.select(
        col("id").alias(doc_id),
        col("size").alias("n_shingles"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group, plus all rows with a null id. Columns are unchanged.

    If several rows share the minimum id, the one with the smallest content hash is kept.
    """
    groups = find_near_duplicate_groups(documents, config, doc_id=doc_id, text=text)
    counts = (
        groups.groupBy(column(doc_id).alias("id"), "kept")
        .count()
        .filter(isnotnull("id"))
    )
    duplicate_ids = materialize(
        counts.filter(~col("kept") | (col("count") > 1)).select("id", "kept")
    )

    rows = documents.select(
        column(doc_id).cast("bigint").alias("id"), struct("*").alias("row")
    )
    deduplicated = lookup(
        rows,
        broadcast_if_small(duplicate_ids, duplicate_ids.count(), 32),
        "id",
        "left_anti",
    )
    if not (tied_ids := duplicate_ids.filter("kept")).isEmpty():
        tied_rows = lookup(rows, tied_ids, "id", "left_semi")
        deduplicated = deduplicated.unionByName(
            dedup_by_order(tied_rows, ["id"], [md5(to_json("row"))])
        )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = config.hasher()

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = Shingles(batch, config.shingle_words).hashed_sets()
        matrices = hasher.band_keys(shingle_sets), np.stack(
            [parity_bits(hashes) for hashes in shingle_sets]
        )
        list_arrays = (
            RaggedArray(
                matrix.ravel(), np.arange(len(shingle_sets) + 1) * matrix.shape[1]
            ).to_lists()
            for matrix in matrices
        )
        return [
            pa.array(map(len, shingle_sets)),
            pa.array(map(set_digest, shingle_sets)),
            *list_arrays,
        ]

    ddl = "size bigint, digest binary, bands array<bigint>, parity array<bigint>"
    return derive(texts, [col("text")], ddl, sketch_batch).drop("text")


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (``low``, ``high``) to connect all similar shingle sets that share a band."""
    banded = sketches.select("id", explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.min("id").alias("smallest"), count("*").alias("n"))
        .filter("n > 1")
    )
    members = materialize(lookup(banded, buckets.drop("n"), "bucket", "inner"))
    parity_sketches = materialize(
        _filter_by_ids(sketches.select("id", "size", "parity"), members.select("id"))
    )
    non_min_members = members.filter(col("id") != col("smallest"))

    min_id_pairs = non_min_members.select(
        col("smallest").alias("low"), col("id").alias("high")
    ).distinct()
    checked_pairs = materialize(_prefilter_pairs(min_id_pairs, parity_sketches, config))
    edges = _verify_pairs(checked_pairs, texts, config)
    pending_members = _prune_hot_buckets(
        label_components(non_min_members.select("bucket", "id"), edges), texts, config
    )
    for candidate_limit in _CANDIDATE_LIMITS:
        candidates = materialize(
            _generate_candidate_pairs(
                _build_comparison_tiles(pending_members, parity_sketches),
                config,
                candidate_limit,
            )
        )
        new_pairs = materialize(
            candidates.select("low", "high").join(
                checked_pairs, ["low", "high"], "left_anti"
            )
        )
        if not new_pairs.isEmpty():
            edges = edges.union(_verify_pairs(new_pairs, texts, config))
            checked_pairs = checked_pairs.union(new_pairs)
        if candidates.filter("more").isEmpty():
            break
        pending_members = label_components(pending_members.drop("component"), edges)
    return edges


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    distinct_ids = materialize(ids.distinct())
    return lookup(
        df,
        broadcast_if_small(distinct_ids, distinct_ids.count(), 32),
        "id",
        "left_semi",
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join attributes onto both sides of each pair, as ``low_<name>`` and ``high_<name>``."""
    for side in ("low", "high"):
        renamed = attributes.toDF(
            *(side if name == "id" else f"{side}_{name}" for name in attributes.columns)
        )
        pairs = lookup(pairs, renamed, side, "inner")
    return pairs


def _prefilter_pairs(
    pairs: DataFrame, parity_sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop pairs whose set sizes or parity bits show that they cannot meet the similarity threshold."""
    hamming_distance = sum(
        bit_count(col("low_parity")[i].bitwiseXOR(col("high_parity")[i]))
        for i in range(PARITY_WORDS)
    )
    low_size = col("low_size")
    high_size = col("high_size")
    is_candidate = config.allows(
        greatest(hamming_distance, F.abs(low_size - high_size)), low_size + high_size
    )
    return (
        _join_pair_attributes(pairs, parity_sketches)
        .filter(is_candidate)
        .select("low", "high")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold on exact shingle sets recomputed from their texts."""

    def verify_batch(low_texts: pa.Array, high_texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = Shingles(
            pa.concat_arrays([low_texts, high_texts]), config.shingle_words
        ).exact_sets()
        set_pairs = list(
            zip(shingle_sets[: len(low_texts)], shingle_sets[len(low_texts) :])
        )
        diff_sizes = np.array(
            [len(np.setxor1d(low, high, assume_unique=True)) for low, high in set_pairs]
        )
        return [
            config.allows(
                diff_sizes, np.array([len(low) + len(high) for low, high in set_pairs])
            )
        ]

    pair_texts = _filter_by_ids(
        texts, pairs.select(explode(array("low", "high")).alias("id"))
    ).distinct()
    comparisons = derive(
        _join_pair_attributes(pairs, pair_texts),
        [col("low_text"), col("high_text")],
        "linked boolean",
        verify_batch,
    )
    return materialize(comparisons.filter("linked").select("low", "high"))


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the ``largest`` component and block counts inside and outside it."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        ceil(largest["count"] / _MEMBERS_PER_BLOCK).alias("inside"),
        ceil((F.sum("count") - largest["count"]) / _MEMBERS_PER_BLOCK).alias("outside"),
    )
    return lookup(members, bucket_stats.filter("outside > 0"), "bucket", "inner")


def _prune_hot_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still connect two components in their bucket.

    An edge requires ``percent`` of a text's shingles to occur in the other text. For a hot-bucket member, at least
    that share must therefore occur in other components of the hot buckets.
    """
    is_hot = (col("outside") > _HOT_BUCKET_BLOCKS).alias("is_crowded")
    flagged_members = materialize(
        _find_multi_component_buckets(members).select(*members.columns, is_hot)
    )
    hot_members, other_members = (
        flagged_members.filter(condition).drop("is_crowded")
        for condition in ("is_crowded", "not is_crowded")
    )
    if hot_members.isEmpty():
        return other_members

    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in Shingles(batch, config.shingle_words).hashed_sets()
                ]
            )
        ]

    hot_docs = hot_members.select("id", "component").distinct()
    hot_texts = lookup(
        _filter_by_ids(texts, hot_docs.select("id")).distinct(), hot_docs, "id", "inner"
    )
    shingle_sets = derive(
        hot_texts, [col("text")], "shingles array<bigint>", hash_shingles
    ).withColumn("text", xxhash64("text"))
    doc_shingles = materialize(shingle_sets).select(
        "id", "text", "component", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("shared"))
        .filter("shared")
    )
    has_min_overlap = 100 * count("shared") >= config.percent * count("*")
    candidates = (
        lookup(doc_shingles, shared_shingles, "shingle")
        .groupBy("id", "text")
        .agg(has_min_overlap.alias("enough"))
        .filter("enough")
    )
    return materialize(
        other_members.union(
            lookup(hot_members, candidates.select("id"), "id", "left_semi")
        )
    )


def _build_comparison_tiles(
    members: DataFrame, parity_sketches: DataFrame
) -> DataFrame:
    """Build tiles that together cover every cross-component pair in each bucket.

    The largest component gets its own blocks, which are paired with the other blocks but not with each other. A tile is
    a flat array of each member's id, component, size, side and parity bits. Side is 0 for a block paired with itself.
    """
    member_sketches = lookup(
        _find_multi_component_buckets(members), parity_sketches, "id", "inner"
    )
    inside_blocks = col("inside")
    outside_blocks = col("outside")
    is_outside = col("component") != col("largest")
    block_id = when(is_outside, pmod(xxhash64("id"), outside_blocks)).otherwise(
        outside_blocks + pmod(xxhash64("id"), inside_blocks)
    )
    paired_block_ids = sequence(
        lit(0),
        when(is_outside, outside_blocks + inside_blocks).otherwise(outside_blocks) - 1,
    )
    replicated = member_sketches.withColumn("block", block_id).withColumn(
        "partner", explode(paired_block_ids)
    )
    side = signum(col("block") - col("partner")).cast("bigint")
    packed_members = flatten(
        collect_list(concat(array("id", "component", "size", side), "parity"))
    )
    tile_keys = ["bucket", least("block", "partner"), greatest("block", "partner")]
    return (
        replicated.groupBy(tile_keys)
        .agg(packed_members.alias("members"))
        .select("members")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, config: SimilarityConfig, candidate_limit: int | None
) -> DataFrame:
    """Return distinct prefiltered pairs (``low``, ``high``). ``more`` flags pairs from tiles truncated by the limit."""

    def find_nearest_pairs(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        tile = tile[np.argsort(tile[:, 0])]
        left = tile[tile[:, 3] <= 0, None]
        right = tile[None, tile[:, 3] >= 0]
        hamming_distances = np.bitwise_count(
            (left[..., 4:] ^ right[..., 4:]).view(np.uint64)
        ).sum(axis=2, dtype=np.int64)
        min_diff_sizes = np.maximum(
            hamming_distances, abs(left[..., 2] - right[..., 2])
        )
        is_candidate = config.allows(min_diff_sizes, left[..., 2] + right[..., 2]) & (
            left[..., 1] != right[..., 1]
        )
        nearest = np.lexsort((min_diff_sizes, ~is_candidate))[:, :candidate_limit]
        rows, ranks = np.nonzero(np.take_along_axis(is_candidate, nearest, axis=1))
        return (
            left[rows, 0, 0],
            right[0, nearest[rows, ranks], 0],
            len(rows) < is_candidate.sum(),
        )

    def find_batch_candidates(batch: pa.Array) -> list[pa.Array]:
        results = (
            find_nearest_pairs(tile.values.to_numpy().reshape(-1, 4 + PARITY_WORDS))
            for tile in batch
        )
        return [pa.array(values) for values in zip(*results)]

    tile_candidates = derive(
        tiles,
        [col("members")],
        "one array<bigint>, other array<bigint>, more boolean",
        find_batch_candidates,
    )
    pairs = tile_candidates.select(inline(arrays_zip("one", "other")), "more")
    pair_keys = least("one", "other").alias("low"), greatest("one", "other").alias(
        "high"
    )
    return pairs.groupBy(*pair_keys).agg(bool_or("more").alias("more"))
