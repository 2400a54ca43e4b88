"""Vectorised forest scoring and Shapley values, computed on Arrow batches of transactions.

A decision tree leaf is defined by a set of transaction types and one interval per numeric feature.
Only the leaves that vote for fraud matter. Each feature value maps to a bitset of the leaves that
accept it, so a transaction's vote count is the popcount of the bitwise AND of its six bitsets
(based on Lucchese et al., "QuickScorer", SIGIR 2015).
"""

import sys
from collections.abc import Iterator, Sequence
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURE_COUNT = 6

# A pattern is a bitmask with one bit per feature, set if the leaf accepts the transaction's value.
PATTERN_COUNT = 1 << FEATURE_COUNT

# Leaves are indexed in blocks, which keeps the index linear in the size of the forest. Rows are
# processed in chunks whose bitsets fit in the CPU cache.
_LEAVES_PER_BLOCK = 4096
_ROWS_PER_CHUNK = 256

_BIT_MASKS = np.uint8(128) >> np.arange(8, dtype=np.uint8)[:, None]


class _LeafBlock:
    """A block of leaves, indexed by one bitset per category and per interval between bounds."""

    def __init__(self, types: np.ndarray, lower: np.ndarray, upper: np.ndarray):
        self._size = len(types)
        self._types = types.any(axis=0)
        bounds = list(zip(lower.T, upper.T))
        self._cuts = [_unique_bounds(low, high) for low, high in bounds]
        self._bit_sets = [_pack_bits(types.T)]
        for cuts, (low, high) in zip(self._cuts, bounds):
            start, end = (
                cuts.searchsorted(bound, "right").astype(np.int16)
                for bound in (low, high)
            )
            interval = np.arange(len(cuts), dtype=np.int16)[:, None]
            self._bit_sets.append(_pack_bits((start <= interval) & (interval < end)))

    def votes(
        self, type_codes: np.ndarray, value_lookups: Sequence[tuple]
    ) -> np.ndarray:
        """Count the leaves each row reaches, given lookups from ``_build_value_lookup``."""
        row_indices = np.flatnonzero(self._types[type_codes])
        votes = np.zeros(len(type_codes))
        lookup_values, lookup_indices = zip(*value_lookups)
        type_lookup, *numeric_lookups = self._places(
            type_codes[row_indices], lookup_values
        )
        bitset_lookups = [
            type_lookup,
            *(
                (bitsets, indices[lookup_idx[row_indices]])
                for (bitsets, indices), lookup_idx in zip(
                    numeric_lookups, lookup_indices
                )
            ),
        ]
        for start in range(0, len(row_indices), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            intersection, *remaining = (
                bitsets.take(indices[chunk], axis=0)
                for bitsets, indices in bitset_lookups
            )
            for bits in remaining:
                intersection &= bits
            votes[row_indices[chunk]] = np.bitwise_count(intersection).sum(
                axis=1, dtype=np.uint16
            )
        return votes

    def patterns(
        self, type_codes: np.ndarray, scaled_values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield one array per leaf with the pattern of every row."""
        bitset_lookups = self._places(type_codes, scaled_values)
        for first_leaf in range(0, self._size, 8):
            leaf_patterns = np.uint8(0)
            for bitsets, indices in reversed(bitset_lookups):
                accepted = (
                    bitsets.view(np.uint8)[:, first_leaf // 8].take(indices)
                    & _BIT_MASKS
                ) != 0
                leaf_patterns = leaf_patterns + leaf_patterns + accepted.view(np.uint8)
            yield from leaf_patterns[: self._size - first_leaf]

    def _places(
        self, type_codes: np.ndarray, scaled_values: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each feature's bitsets, paired with every row's index into them."""
        return list(
            zip(
                self._bit_sets,
                [type_codes, *map(np.searchsorted, self._cuts, scaled_values)],
            )
        )


class FraudLeaves:
    """The fraud leaves of a forest. Methods take a struct array of the six features, type first.

    Args:
        types: Per leaf, whether it accepts each category. The last column is for unknown types.
        lower: Per leaf, the exclusive lower bound of each scaled numeric feature.
        upper: Per leaf, the inclusive upper bound of each scaled numeric feature.
    """

    def __init__(
        self,
        tree_count: int,
        categories: Sequence[str],
        centers: Sequence[float],
        spreads: Sequence[float],
        types: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
    ):
        self.tree_count = tree_count
        self.leaf_count = len(types)
        self._categories = list(categories)
        self._centers = np.array(centers)[:, None]
        self._spreads = np.array(spreads)[:, None]
        self._blocks = [
            _LeafBlock(types[indices], lower[indices], upper[indices])
            for indices in _group_leaves_by_type(types)
        ]
        self._cuts = [_unique_bounds(low, high) for low, high in zip(lower.T, upper.T)]

    def scores(self, features: pa.StructArray) -> pa.Array:
        """Return the fraction of trees voting for fraud; null if a numeric feature is missing."""
        type_codes, scaled_values, missing_mask = self._encode(features)
        value_lookups = list(map(_build_value_lookup, self._cuts, scaled_values))
        votes = sum(
            (block.votes(type_codes, value_lookups) for block in self._blocks),
            np.zeros(len(type_codes)),
        )
        return pa.array(votes / self.tree_count, mask=missing_mask)

    def pattern_counts(self, features: pa.StructArray) -> np.ndarray:
        """Count rows by leaf and pattern. Rows must have no missing features."""
        counts = [
            np.bincount(patterns, minlength=PATTERN_COUNT)
            for patterns in self._patterns(features)
        ]
        return np.array(counts, dtype=np.int64).reshape(-1, PATTERN_COUNT)

    def shapley_values(
        self, features: pa.StructArray, background_freqs: np.ndarray
    ) -> np.ndarray:
        """Compute Shapley values per row and feature from the background's pattern frequencies.

        Rows must have no missing features.
        """
        values = np.zeros((len(features), FEATURE_COUNT))
        pairwise_values = _compute_pairwise_shapley_values().reshape(PATTERN_COUNT, -1)
        for leaf_freqs, patterns in zip(background_freqs, self._patterns(features)):
            values_by_pattern = (leaf_freqs @ pairwise_values).reshape(
                PATTERN_COUNT, FEATURE_COUNT
            )
            values += values_by_pattern.take(patterns, axis=0)
        return values / self.tree_count

    def _patterns(self, features: pa.StructArray) -> Iterator[np.ndarray]:
        type_codes, scaled_values, _ = self._encode(features)
        for block in self._blocks:
            yield from block.patterns(type_codes, scaled_values)

    def _encode(
        self, features: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        types, *numeric_columns = features.flatten()
        category_indices = pc.index_in(
            types, value_set=pa.array(self._categories, types.type)
        )
        type_codes = category_indices.fill_null(len(self._categories)).to_numpy()
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in numeric_columns], float
        )
        scaled_values = np.nan_to_num((values - self._centers) / self._spreads)
        return type_codes, scaled_values, np.isnan(values).any(axis=0)


def _group_leaves_by_type(types: np.ndarray) -> list[np.ndarray]:
    """Group leaves that accept similar types into blocks, so rows of other types can skip them."""
    if not len(types):
        return []
    order = np.lexsort(
        types.T[np.argsort(-abs(types.mean(axis=0) - 0.5), kind="stable")]
    )
    starts = range(0, len(order), _LEAVES_PER_BLOCK)
    return [np.sort(order[start : start + _LEAVES_PER_BLOCK]) for start in starts]


def _unique_bounds(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    return np.union1d(lower, np.append(upper, np.inf))


def _build_value_lookup(
    cuts: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values for the blocks to look up, and each input's index among them.

    Uses the shorter of ``cuts`` and ``values``. Each input maps to an entry in the same interval.
    """
    if len(cuts) < len(values):
        return cuts, cuts.searchsorted(values)
    return values, np.arange(len(values))


def _pack_bits(mask: np.ndarray) -> np.ndarray:
    packed = np.packbits(mask, axis=1)
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    ).view(np.uint64)


def _compute_pairwise_shapley_values() -> np.ndarray:
    """Compute one leaf's Shapley values for each pair of background and explained row patterns.

    A hybrid of the two rows reaches the leaf if it takes from the explained row every feature that
    only that row satisfies, and none that only the background row satisfies (Lundberg et al.,
    "From local explanations to global understanding with explainable AI for trees", 2020).
    """
    bits = ((np.arange(PATTERN_COUNT)[:, None] >> np.arange(FEATURE_COUNT)) & 1) == 1
    background = bits[:, None]
    explained = bits[None, :]
    is_positive = explained & ~background
    is_negative = background & ~explained
    positive_count = is_positive.sum(axis=2, keepdims=True)
    negative_count = is_negative.sum(axis=2, keepdims=True)
    factorials = np.array([factorial(n) for n in range(FEATURE_COUNT + 1)])
    permutation_weights = (
        factorials[positive_count]
        * factorials[negative_count]
        / factorials[positive_count + negative_count]
    )
    feature_weights = is_positive / np.maximum(
        positive_count, 1
    ) - is_negative / np.maximum(negative_count, 1)
    return (
        (explained | background).all(axis=2, keepdims=True)
        * permutation_weights
        * feature_weights
    )
