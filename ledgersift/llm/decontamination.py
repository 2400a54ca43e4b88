"""Detect benchmark contamination in training text, allowing for word substitutions.

A document overlaps a benchmark item if a window of their words matches in all but a few positions.
A spaced seed is a hash of the words selected by a fixed mask that skips some positions. The masks
are chosen so that at least one avoids the substituted words wherever they occur (Kucherov et al.,
"Multiseed lossless filtration", 2005), so the search has no false negatives.

Documents and items are joined on their seeds, and each hit is verified by comparing the
surrounding words. Document seeds are prefiltered map-side with a Bloom filter of benchmark seeds.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from ledgersift.llm import arrays
from ledgersift.llm.bloom import BloomFilter
from ledgersift.llm.columns import map_blocks, clean_text
from ledgersift.llm.words import TokenizedWords
from ledgersift.operators.skew import broadcast_if_small, salted_left_join
from ledgersift.sources import storage

# About 50 MB in total, including the context word hashes stored with each seed.
MAX_BROADCAST_SEEDS = 200_000


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for an overlap. Case, whitespace and punctuation are always ignored.

    Attributes:
        window, substitutions: An overlap is ``window`` consecutive words with at most
            ``substitutions`` mismatches. Items too short for that must match in full, and items
            shorter than every mask are skipped.
        masks: Spaced seed patterns, where '#' marks a hashed word and '.' a skipped word.

    Raises:
        ValueError: If the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##.####", "##..#.###")

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
            if mask[0] == mask[-1] == "#"
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask fits a window with the words {replaced} replaced"
                )

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to a seed's start, spanning every window that can contain it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per overlapping (``doc_id``, ``item_id``) pair.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``n_seeds`` counts the verified hits,
    and ``start`` and ``end`` are the code point offsets in the document that span them. Null and
    empty texts never match. Rows with the same id are aggregated together.
    """
    seeds = _extract_seeds(benchmark, "item_id", overlap).select(
        "item_id", "seed", "n_words", col("words").alias("item_words")
    )
    seeds = storage.materialise(seeds.distinct(), "benchmark-seeds")
    seed_count = seeds.count()
    bloom_filter = BloomFilter(seeds.select("seed"), seed_count)
    hits = _extract_seeds(docs, "doc_id", overlap, bloom_filter).drop("n_words")
    if seed_count <= max_broadcast_seeds:
        joined = hits.join(broadcast(seeds), "seed")
    else:
        materialised_hits = storage.materialise(hits, "seed-hits")
        joined = salted_left_join(
            materialised_hits, seeds, "seed", struct("doc_id", "start")
        )

    min_matches = least("n_words", lit(overlap.window - overlap.substitutions))
    verified = joined.filter(
        _has_matching_window(col("words"), col("item_words"), min_matches, overlap)
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.count("*").alias("n_seeds"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated``, ``n_items`` and largest overlap, if any.

    Overlaps are ranked by ``n_seeds``, with ties broken by the highest ``item_id``.
    """
    largest = F.max(struct("n_seeds", "item_id", "start", "end")).alias("largest")
    grouped = find_overlaps(docs, benchmark, overlap).groupBy(
        col("doc_id").alias("found_id")
    )
    doc_stats = grouped.agg(F.count("*").alias("n_items"), largest)
    join_condition = col("doc_id").eqNullSafe(col("found_id"))
    joined = docs.select("doc_id").join(doc_stats, join_condition, "left")
    return joined.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "largest.item_id",
        "largest.start",
        "largest.end",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop every row whose ``doc_id`` has a benchmark overlap, preserving all columns."""
    overlap_ids = find_overlaps(docs, benchmark, overlap).select("doc_id").distinct()
    contaminated_ids = broadcast_if_small(
        storage.materialise(overlap_ids, "contaminated")
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _extract_seeds(
    df: DataFrame,
    id_column: str,
    overlap: OverlapConfig,
    wanted: BloomFilter | None = None,
) -> DataFrame:
    id_type = df.schema[id_column].dataType.simpleString()
    seed_schema = "seed long, start long, end long, n_words long, words array<long>"
    texts = df.select(id_column, clean_text().alias("text"))
    extract = partial(_extract_block_seeds, overlap, wanted)
    return map_blocks(texts, extract, f"{id_column} {id_type}, {seed_schema}")


def _extract_block_seeds(
    overlap: OverlapConfig, wanted: BloomFilter | None, block: pa.RecordBatch
) -> pa.RecordBatch:
    words = TokenizedWords(block["text"])
    mask_results = []
    for mask_idx, mask in enumerate(overlap.masks):
        positions, count = _mask_positions(mask), max(len(words) - len(mask) + 1, 0)
        factors = arrays.splitmix64(
            np.add(positions, mask_idx * overlap.window)
        ) | np.uint64(1)
        terms = (
            words.hashes[pos : pos + count] * factor
            for pos, factor in zip(positions, factors)
        )
        seeds = arrays.splitmix64(sum(terms)).view(np.int64)
        first_idx = wanted.passing(seeds) if wanted else np.arange(count)
        first_idx = first_idx[
            words.owners[first_idx] == words.owners[first_idx + len(mask) - 1]
        ]
        mask_results.append((seeds[first_idx], first_idx, first_idx + len(mask) - 1))

    seeds, first_idx, last_idx = map(np.concatenate, zip(*mask_results))
    row_idx, (start, end) = words.owners[first_idx], words.spans(first_idx, last_idx)
    context_idx = first_idx[:, None] + overlap.surroundings
    out_of_bounds = (context_idx < words.offsets[row_idx, None]) | (
        context_idx >= words.offsets[row_idx + 1, None]
    )
    hashes = words.hashes.take(context_idx.ravel(), mode="clip").view(np.int64)
    return pa.record_batch(
        {
            block.column_names[0]: block.column(0).take(row_idx),
            "seed": seeds,
            "start": start,
            "end": end,
            "n_words": np.diff(words.offsets)[row_idx],
            "words": arrays.list_array(
                pa.array(hashes, mask=out_of_bounds.ravel()),
                np.arange(len(first_idx) + 1) * context_idx.shape[1],
            ),
        }
    )


def _has_matching_window(
    words: Column, item_words: Column, min_matches: Column, overlap: OverlapConfig
) -> Column:
    """Check whether any window around a hit has enough matching words. Nulls never match."""
    width = len(overlap.surroundings)
    match_bits = sum(
        when(words[pos] == item_words[pos], 1 << pos).otherwise(0)
        for pos in range(width)
    )
    window_masks = [
        ((1 << overlap.window) - 1) << pos for pos in range(width - overlap.window + 1)
    ]
    return (
        greatest(
            lit(0), *(bit_count(match_bits.bitwiseAND(mask)) for mask in window_masks)
        )
        >= min_matches
    )
