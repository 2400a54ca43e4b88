"""Near-duplicate detection using SimHash and bit-sliced Hamming distances.

Texts are read once; after that only fingerprints are shuffled, and they are deduplicated before
comparison. Two fingerprints within the distance threshold match on some blocks of bits, so they
share a bucket (Manku et al., "Detecting near-duplicates for web crawling", WWW 2007). Oversized
buckets are split into slices that are compared pairwise, which bounds task size without missing
any edge. Each task emits a spanning forest of the edges it finds instead of every matching pair.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgersift.llm import arrays
from ledgersift.llm.columns import blockwise_udf, map_blocks, clean_text
from ledgersift.llm.components import DisjointSets, connected_components
from ledgersift.operators.skew import broadcast_if_small, salted_left_join
from ledgersift.session import get_min_parallelism
from ledgersift.sources import storage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SLICE_SIZE = 4096

# One comparison checks a fingerprint against the 64 packed into one word of each bit plane.
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a long holding the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and ties resolve to 0. A text shorter than ``shingle_words`` words is a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    fingerprint_udf = blockwise_udf(
        partial(_compute_fingerprints, shingle_words), "long"
    )
    return docs.withColumn("fingerprint", fingerprint_udf(clean_text().cast("binary")))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the ``group_fingerprints`` columns for each document.

    Null texts and texts with no words share a fingerprint, so they are duplicates of each other.
    """
    fingerprints = with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    return group_fingerprints(
        storage.materialise(fingerprints, "fingerprints"), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add ``component_id`` and ``kept`` to materialised rows of ``doc_id`` and ``fingerprint``.

    ``component_id`` is the smallest id reachable through edges with a Hamming distance of at most
    ``max_distance``. Rows with a null id are grouped normally; ``component_id`` is null only if all
    ids in the group are null. ``kept`` flags the row with that id and its exact duplicates. If the
    id has several fingerprints in the group, the smallest fingerprint breaks the tie.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    with storage.temporary_copy(min_ids, "distinct-fingerprints") as distinct:
        edges = _find_edges(distinct.select("fingerprint"), max_distance, slice_size)
        roots = connected_components(edges).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
        with_roots = storage.materialise(with_roots, "fingerprint-groups")
    sort_key = struct(col("first_id").isNull(), "first_id", "fingerprint")
    labels = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        min_by("fingerprint", sort_key).alias("keeper"),
    )
    labelled = salted_left_join(
        with_roots.drop("first_id"), labels, "root", col("fingerprint")
    ).drop("root")
    grouped = salted_left_join(fingerprints, labelled, "fingerprint", col("doc_id"))
    is_canonical = expr("doc_id <=> component_id AND fingerprint = keeper")
    return grouped.withColumn("kept", is_canonical).drop("keeper")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Returns exactly one row per group, even if several rows share that id or all ids are null.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("n"), bool_or("kept").alias("kept")
    )
    affected_ids = storage.materialise(
        id_stats.filter("n > 1 OR NOT kept"), "duplicates"
    )

    def filter_docs_by_id(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    # Filtering by id is enough for unique ids; rows sharing an id need fingerprints recomputed.
    shared_ids = affected_ids.filter("kept")
    if shared_ids.isEmpty():
        return filter_docs_by_id(affected_ids, "left_anti")
    candidates = filter_docs_by_id(shared_ids, "left_semi").select(
        "doc_id", "text", struct("*").alias("row")
    )
    key = struct("doc_id", "fingerprint").alias("key")
    deduplicated = (
        with_fingerprint(candidates, shingle_words)
        .groupBy(key)
        .agg(first("row").alias("row"))
    )
    canonical_docs = deduplicated.join(
        groups.filter("kept").select(key), "key", "left_semi"
    ).select("row.*")
    return filter_docs_by_id(affected_ids, "left_anti").union(canonical_docs)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        digests = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(42))
        hashes = np.fromiter(digests, np.uint64)
        majority_bits[row] = (
            _unpack_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def build_key_masks(
    max_distance: int, n_fingerprints: int, bucket_size: int
) -> list[int]:
    """Build bitmasks such that fingerprints within ``max_distance`` match under at least one.

    With ``max_distance + k`` blocks, at least k must match, so each combination of k gets a mask.
    Larger inputs need longer keys, and thus more masks, to keep a typical bucket within its size.
    """
    for n_key_blocks in range(1, 4):
        n_blocks = max_distance + n_key_blocks
        if n_fingerprints <= bucket_size << (
            FINGERPRINT_BITS // n_blocks * n_key_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _find_edges(distinct: DataFrame, max_distance: int, slice_size: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all near-duplicate pairs."""
    masks = build_key_masks(max_distance, distinct.count(), slice_size // 2)
    bucket_keys = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    entries = distinct.select(
        "fingerprint", posexplode(bucket_keys).alias("mask", "key")
    )
    slice_counts = entries.groupBy("mask", "key").agg(
        ceil(count("*") / slice_size).alias("slices")
    )
    oversized_buckets = storage.materialise(
        slice_counts.filter("slices > 1"), "crowded-buckets"
    )

    n_slices = coalesce("slices", lit(1))
    slice_pairs = entries.join(
        broadcast_if_small(oversized_buckets), ["mask", "key"], "left"
    ).select(
        *entries.columns,
        pmod(xxhash64("fingerprint"), n_slices).alias("own"),
        explode(sequence(lit(0), n_slices - 1)).alias("other"),
    )
    tile_keys = ["mask", "key", "low", "high"]
    tiles = (
        slice_pairs.withColumns(
            {"low": least("own", "other"), "high": greatest("own", "other")}
        )
        .select(*tile_keys, "fingerprint", (col("own") == col("low")).alias("stays"))
        .repartition(get_min_parallelism(distinct.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .agg(
            collect_list(when(col("stays"), col("fingerprint"))).alias("hosts"),
            collect_list(when(~col("stays"), col("fingerprint"))).alias("guests"),
        )
        .filter(size("hosts") + size("guests") > 1)
    )
    compare_tiles = partial(_find_tile_edges, max_distance)
    return map_blocks(tiles.select("hosts", "guests"), compare_tiles, "a long, b long")


def _find_tile_edges(max_distance: int, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Find edges between each tile's two slices, or within the left one if the right is empty."""
    left, right = (column.flatten().to_numpy() for column in tiles.columns)
    left_offsets, right_offsets = map(arrays.list_offsets, tiles.columns)
    left_tile_idx = arrays.owners(left_offsets)
    right_tile_idx = arrays.owners(right_offsets)
    is_self_join = np.diff(right_offsets)[left_tile_idx] == 0
    starts = left_offsets[np.append(left_tile_idx, right_tile_idx)]
    ends = np.append(
        np.arange(len(left)) * is_self_join, left_offsets[right_tile_idx + 1]
    )

    fingerprints = np.append(left, right)
    planes = BitPlanes(left)
    sets = DisjointSets(len(fingerprints))
    n_words = np.where(
        ends > starts,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    for batch in arrays.iter_batch_slices(n_words, _COMPARISONS_PER_BATCH):
        query_idx = np.repeat(np.arange(batch.start, batch.stop), n_words[batch])
        word_idx = arrays.concat_ranges(
            starts[batch] // FINGERPRINT_BITS, n_words[batch]
        )
        start = starts[query_idx] - FINGERPRINT_BITS * word_idx
        end = ends[query_idx] - FINGERPRINT_BITS * word_idx
        lane_masks = _lane_mask_from(start) ^ _lane_mask_from(end)
        match_idx, left_idx = planes.within(
            fingerprints[query_idx], word_idx, lane_masks, max_distance
        )
        sets.join(query_idx[match_idx], left_idx)
    non_root_idx = np.flatnonzero(sets.roots != np.arange(len(fingerprints)))
    return pa.record_batch(
        {"a": fingerprints[non_root_idx], "b": fingerprints[sets.roots[non_root_idx]]}
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < FINGERPRINT_BITS, -1 << first_lane.clip(0, FINGERPRINT_BITS - 1), 0
    )


class BitPlanes:
    """Bit-sliced fingerprints: word w of plane p holds bit p of fingerprints 64w to 64w + 63."""

    def __init__(self, fingerprints: np.ndarray):
        bits = _unpack_bits(
            np.pad(fingerprints, (0, -len(fingerprints) % FINGERPRINT_BITS))
        )
        self._planes = np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<i8")

    def within(
        self,
        queries: np.ndarray,
        word_idx: np.ndarray,
        lane_masks: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each query with selected lanes of one word and return matching index pairs.

        All 64 Hamming distances for a word accumulate in parallel in a bit-sliced counter. The
        counter is initialised to overflow as soon as a distance exceeds ``max_distance``, and a
        word is pruned once all its lanes have overflowed.
        """
        width = max(max_distance.bit_length(), 1)
        initial_value = (1 << width) - 1 - max_distance
        counter = [
            np.full(len(queries), -(initial_value >> bit & 1)) for bit in range(width)
        ]
        query_idx = np.arange(len(queries))
        for plane in range(0, FINGERPRINT_BITS, 2):
            diff_a, diff_b = (
                self._planes[p][word_idx] ^ -(queries >> p & 1)
                for p in (plane, plane + 1)
            )
            # A carry-save adder sums both planes at once and produces a single carry.
            partial_sum = diff_a ^ diff_b
            carry, counter[0] = (
                diff_a & diff_b | counter[0] & partial_sum,
                counter[0] ^ partial_sum,
            )
            for bit in range(1, width):
                carry, counter[bit] = counter[bit] & carry, counter[bit] ^ carry
            lane_masks = lane_masks & ~carry
            if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
                active = np.flatnonzero(lane_masks)
                query_idx, queries, word_idx, lane_masks, *counter = (
                    values[active]
                    for values in (query_idx, queries, word_idx, lane_masks, *counter)
                )
        row, lane = np.nonzero(_unpack_bits(lane_masks))
        return query_idx[row], word_idx[row] * FINGERPRINT_BITS + lane
