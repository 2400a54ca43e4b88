"""Mitigate data skew caused by hot keys or heavily duplicated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgersift.operators.ordering import top_rows
from ledgersift.session import get_core_count, get_min_parallelism

ROWS_PER_SALT_BUCKET = 2_000
MAX_HOT_KEYS = 10_000

# Salt buckets are hash-partitioned, which balances the load only if each task gets many of them.
SALT_BUCKETS_PER_TASK = 16

# Assumes rows with an ID and one or two flags, giving a hash table of tens of megabytes.
MAX_BROADCAST_IDS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged for a shuffle join.
    """
    return broadcast(df) if df.count() <= max_rows else df


def salted_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    row_id: Column,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table that is unique on ``join_key``.

    Rows with a hot key are salted by hashing ``row_id``, and the matching lookup row is replicated
    to each salt bucket. Null keys never match but are salted too. Only the ``MAX_HOT_KEYS`` most
    frequent keys are broadcast; any other key is joined unsalted and accounts for less than
    ``1 / MAX_HOT_KEYS`` of the rows.
    """
    max_buckets = _max_salt_buckets(df)
    frequent_keys_df = (
        df.groupBy(join_key).count().filter(col("count") > rows_per_slice)
    )
    num_buckets = least(ceil(col("count") / rows_per_slice), lit(max_buckets))
    hot_keys_df = top_rows(
        frequent_keys_df, [desc("count"), asc(join_key)], MAX_HOT_KEYS
    )
    hot_keys_df = broadcast(hot_keys_df.select(join_key, num_buckets.alias("_slices")))

    key_bucket_count = coalesce("_slices", lit(1))
    row_bucket_count = when(col(join_key).isNull(), max_buckets).otherwise(
        key_bucket_count
    )
    salted_df = df.join(hot_keys_df, join_key, "left").select(
        *df.columns, pmod(xxhash64(row_id), row_bucket_count).alias("_slice")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_key, "left").select(
        *lookup_df.columns,
        explode(sequence(lit(0), key_bucket_count - 1)).alias("_slice"),
    )
    lookup_cols = [name for name in lookup_df.columns if name != join_key]
    return salted_df.join(replicated_df, [join_key, "_slice"], "left").select(
        *df.columns, *lookup_cols
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 0-based index within each group of duplicates, making every row unique.

    Duplicates are counted and then exploded back into rows. Small groups are exploded in their
    current partition, while large groups are salted across tasks. Only the salted groups are
    shuffled a second time.
    """
    duplicate_count = col("_copies")
    num_buckets = lit(_max_salt_buckets(df))
    counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    salted_df = counts_df.withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    large_groups_df = salted_df.filter(duplicate_count > num_buckets)
    repartitioned_df = large_groups_df.repartition(
        get_min_parallelism(df.sparkSession), *df.columns, "_slice"
    )

    def explode_duplicates(
        groups_df: DataFrame, start: Column, step: Column
    ) -> DataFrame:
        indices = explode(sequence(start, duplicate_count - 1, step))
        return groups_df.select(*df.columns, indices.alias("copy_no"))

    small_groups_df = explode_duplicates(
        counts_df.filter(duplicate_count <= num_buckets), lit(0), lit(1)
    )
    return small_groups_df.union(
        explode_duplicates(repartitioned_df, col("_slice"), num_buckets)
    )


def ensure_min_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition before expensive per-row work if the input has fewer partitions than cores.

    Large inputs already have enough partitions and are not shuffled.
    """
    num_cores = get_core_count(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, *partition_cols)
    )


def _max_salt_buckets(df: DataFrame) -> int:
    return SALT_BUCKETS_PER_TASK * get_min_parallelism(df.sparkSession)
