"""Deterministic, exact-size sampling and train/test splits.

Randomness comes from a seeded hash of each row's unique key. Samples are therefore independent
of input order and partitioning, and a retried task selects the same rows.
"""

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from math import floor
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgersift.operators.labels import class_sizes, labelled_rows, require_both_classes
from ledgersift.operators.ordering import running_totals
from ledgersift.operators.skew import with_duplicate_index
from ledgersift.reporting import log
from ledgersift.session import get_target_task_count
from ledgersift.sources.storage import materialise

SEED = 42
SAMPLE_SIZE = 200_000
SAMPLE_CAP = 500_000
TEST_SHARE = 0.2
LEGIT_PER_FRAUD = 5
REPLAY_FRAUD_SHARE = 0.2

# Number of low hash bits dropped in each counting pass, giving at most 4096 buckets per pass.
_PASS_SHIFTS = (52, 40, 28, 16, 4, 0)


class RandomOrder:
    """A seeded random ordering within strata, used to select the first k rows with a filter.

    Input rows are never sorted or shuffled. The hash cutoff for a stratum's first k rows is
    found by counting rows per hash prefix, then repeating within the prefix that contains the
    k-th row. Each pass narrows the search 4096-fold, so a trillion rows take about four passes.

    Args:
        id_cols: Columns that uniquely identify a row.
        stratum: A non-null, low-cardinality column, such as the label.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_cols: Sequence[Column | str],
        seed: int,
        stratum: Column | None = None,
    ):
        self._rows = rows
        self._hash = _seeded_hash(seed, "order", *id_cols)
        self._stratum = lit(0) if stratum is None else stratum
        self._coarse = self._count_prefixes(lit(True), _PASS_SHIFTS[0])
        self.sizes = {
            stratum_key: sum(counts.values())
            for stratum_key, counts in self._coarse.items()
        }

    def first(self, sample_sizes: Mapping[Hashable, int]) -> Column:
        """Return a filter matching exactly the given number of rows per stratum (all, if fewer)."""
        return self.first_of_each([sample_sizes])[0]

    def first_of_each(self, draws: Sequence[Mapping[Hashable, int]]) -> list[Column]:
        """Return a ``first`` filter for each set of sample sizes, sharing the counting passes."""
        conditions = [lit(False)] * len(draws)
        # Each pending search is (draw index, stratum, target rank, lowest candidate hash).
        searches = [
            (
                draw_index,
                stratum_key,
                min(sample_size, self.sizes[stratum_key]),
                -(1 << 63),
            )
            for draw_index, sample_sizes in enumerate(draws)
            for stratum_key, sample_size in sample_sizes.items()
            if sample_size > 0 and stratum_key in self.sizes
        ]
        counts, pending_filters = self._coarse, []
        for shift in _PASS_SHIFTS:
            if pending_filters:
                counts = self._count_prefixes(reduce(or_, pending_filters), shift)
                pending_filters = []
            prefix = shiftright(self._hash, shift)
            next_searches = []
            for draw_index, stratum_key, rank, min_hash in searches:
                boundary, rank = _find_boundary_prefix(
                    counts[stratum_key], rank, min_hash >> shift
                )
                if rank == counts[stratum_key][boundary]:
                    conditions[draw_index] |= (self._stratum == stratum_key) & (
                        prefix <= boundary
                    )
                else:
                    next_searches.append(
                        (draw_index, stratum_key, rank, boundary << shift)
                    )
                    pending_filters.append(
                        (self._stratum == stratum_key) & (prefix == boundary)
                    )
            if not (searches := next_searches):
                return conditions
        raise ValueError(
            "cannot draw an exact number of rows: their identity is not unique"
        )

    def _count_prefixes(
        self, condition: Column, shift: int
    ) -> dict[Hashable, dict[int, int]]:
        key_cols = self._stratum.alias("stratum"), shiftright(self._hash, shift).alias(
            "prefix"
        )
        counts_df = (
            self._rows.filter(condition)
            .select(*key_cols)
            .groupBy("stratum", "prefix")
            .count()
        )
        counts = defaultdict(dict)
        for stratum_key, prefix, count in counts_df.collect():
            counts[stratum_key][prefix] = count
        return dict(counts)


def sample_rows(
    rows: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    max_share: float = 1.0,
    id_col: str = "row_id",
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, capped at ``max_share`` of the input."""
    order = RandomOrder(rows, [id_col], seed)
    max_rows = floor(max_share * sum(order.sizes.values()))
    return rows.filter(order.first({0: min(size, max_rows)}))


def cap_rows(rows: DataFrame, size: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """Return all rows, or a uniform sample of ``size`` rows if the input is larger."""
    return sample_rows(rows, size, seed)


def stratified_split(
    labelled: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with ``split``: 'test' for a fraction of each class, else 'train'."""
    rows, order = _order_by_class(labelled, seed)
    return rows.withColumn(
        "split",
        _split_label(order.first(_stratum_sample_sizes(order.sizes, test_fraction))),
    )


def undersample(
    labelled: DataFrame, legit_per_fraud: int = LEGIT_PER_FRAUD, seed: int = SEED
) -> DataFrame:
    """Keep all fraud rows and sample ``legit_per_fraud`` legitimate rows for each (all, if fewer)."""
    rows, order = _order_by_class(labelled, seed)
    return rows.filter(_undersample_condition(order, legit_per_fraud))


def with_undersampling(
    labelled: DataFrame, legit_per_fraud: int = LEGIT_PER_FRAUD, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with ``split``: 'train' if selected by ``undersample``, else 'unused'."""
    rows, order = _order_by_class(labelled, seed)
    is_sampled = _undersample_condition(order, legit_per_fraud)
    return rows.withColumn("split", when(is_sampled, "train").otherwise("unused"))


def undersampled_split(
    labelled: DataFrame,
    test_fraction: float = TEST_SHARE,
    legit_per_fraud: int = LEGIT_PER_FRAUD,
    seed: int = SEED,
) -> DataFrame:
    """Split like ``stratified_split`` and undersample the training set, marking the rest 'unused'.

    The test set keeps the original fraud ratio, so its metrics are representative of production.
    """
    rows, order = _order_by_class(labelled, seed)
    require_both_classes(order.sizes)
    test_sizes = _stratum_sample_sizes(order.sizes, test_fraction)
    fraud_count, legit_count = (
        order.sizes[label] - test_sizes[label] for label in (1, 0)
    )
    sampled_legit_count = min(legit_count, legit_per_fraud * fraud_count)
    log.info(
        "Before undersampling: %d frauds and %d legitimate rows",
        fraud_count,
        legit_count,
    )
    log.info(
        "After undersampling: %d frauds and %d legitimate rows",
        fraud_count,
        sampled_legit_count,
    )
    is_test, is_used = order.first_of_each(
        [test_sizes, {1: order.sizes[1], 0: test_sizes[0] + sampled_legit_count}]
    )
    return rows.withColumn(
        "split", when(is_used, _split_label(is_test)).otherwise("unused")
    )


def exact_split(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``, with exactly ``test_fraction`` of rows as 'test'. Requires no unique key."""
    indexed_df = materialise(with_duplicate_index(rows), "distinct-rows")
    order = RandomOrder(indexed_df, _row_hash_columns(indexed_df), seed)
    is_test = order.first(_stratum_sample_sizes(order.sizes, test_fraction))
    return indexed_df.withColumn("split", _split_label(is_test)).drop("copy_no")


def random_split(
    rows: DataFrame, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' with probability ``test_fraction``, else 'train'.

    Duplicates are assigned independently, so a heavily duplicated row cannot skew the split ratio.
    Assignments do not depend on the rest of the table, so adding rows never reassigns existing ones.
    """
    indexed_df = with_duplicate_index(rows)
    is_test = (
        _hash_to_uniform(_seeded_hash(seed, "split", *_row_hash_columns(indexed_df)))
        < test_fraction
    )
    return indexed_df.withColumn("split", _split_label(is_test)).drop("copy_no")


def sample_with_class_ratio(
    labelled: DataFrame,
    fraud_fraction: float = REPLAY_FRAUD_SHARE,
    draws: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample with replacement: fraud with probability ``fraud_fraction``, otherwise legitimate.

    Returns the sampled rows with a 0-based ``draw_no``. ``draws`` defaults to the labelled row
    count. Each draw picks a class and an index within it, and is joined to the row at that index.
    """
    spark = labelled.sparkSession
    rows = labelled_rows(labelled)
    sizes = class_sizes(rows)
    require_both_classes(sizes)
    class_size = when(col("is_fraud") == 1, sizes[1]).otherwise(sizes[0])
    # Replicate any class with fewer rows than tasks so that its draws do not skew the join.
    replication_factor = ceil(get_target_task_count(spark) / class_size)

    population_df = _with_index_in_class(rows).withColumn(
        "copy", explode(sequence(lit(0), replication_factor - 1))
    )
    is_fraud = _hash_to_uniform(_seeded_hash(seed, "class", "draw_no")) < fraud_fraction
    draws_df = (
        spark.range(sizes[0] + sizes[1] if draws is None else draws)
        .toDF("draw_no")
        .withColumn("is_fraud", is_fraud.cast("int"))
        .withColumn("place", pmod(_seeded_hash(seed, "row", "draw_no"), class_size))
        .withColumn("copy", col("draw_no") % replication_factor)
    )
    return draws_df.join(population_df, ["is_fraud", "place", "copy"]).select(
        "draw_no", *rows.columns
    )


def _undersample_condition(order: RandomOrder, legit_per_fraud: int) -> Column:
    fraud_count = order.sizes.get(1, 0)
    return order.first({1: fraud_count, 0: legit_per_fraud * fraud_count})


def _row_hash_columns(rows: DataFrame) -> list[Column]:
    """Return all columns and their null flags as hash inputs.

    Hashing skips nulls, so ('a', null) and (null, 'a') would collide without the flags.
    """
    return [*map(col, rows.columns), *map(isnull, rows.columns)]


def _with_index_in_class(rows: DataFrame) -> DataFrame:
    class_flags_df = rows.withColumn("is_legit", 1 - col("is_fraud"))
    counted_df = running_totals(class_flags_df, col("row_id"), ["is_fraud", "is_legit"])
    running_frauds = col("running_is_fraud")
    running_legit = col("running_is_legit")
    index_in_class = (
        when(col("is_fraud") == 1, running_frauds).otherwise(running_legit) - 1
    )
    return counted_df.select(*rows.columns, index_in_class.alias("place"))


def _order_by_class(labelled: DataFrame, seed: int) -> tuple[DataFrame, RandomOrder]:
    rows = labelled_rows(labelled)
    return rows, RandomOrder(rows, ["row_id"], seed, col("is_fraud"))


def _find_boundary_prefix(
    counts: Mapping[int, int], rank: int, min_prefix: int
) -> tuple[int, int]:
    """Return the prefix containing ``rank``, counted from ``min_prefix``, and the rank within it."""
    for prefix in sorted(prefix for prefix in counts if prefix >= min_prefix):
        if rank <= counts[prefix]:
            return prefix, rank
        rank -= counts[prefix]
    raise RuntimeError("the input changed while it was being sampled")


def _stratum_sample_sizes(
    sizes: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    return {
        stratum_key: floor(size * fraction + 0.5) for stratum_key, size in sizes.items()
    }


def _split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def _seeded_hash(seed: int, namespace: str, *id_cols: Column | str) -> Column:
    return xxhash64(lit(f"{namespace}:{seed}"), *id_cols)


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
