"""End-to-end latency from transaction time to alert storage."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log1p,
    signum,
    unix_micros,
    when,
)

from ledgersift.functions import times
from ledgersift.operators.performance import HOUR
from ledgersift.schema import TRANSACTION_KEY_COLUMNS

LATENCY_SLA_SECONDS = 5

_PERCENTILES = {"p50_s": 50, "p95_s": 95, "p99_s": 99, "max_s": 100}
# Each latency bucket is 0.1% wider than the previous one, which bounds the bucket count per hour.
_BUCKETS_PER_LOG_UNIT = 1000


def hourly_latency(
    alerts: DataFrame, sla_seconds: float = LATENCY_SLA_SECONDS
) -> DataFrame:
    """Compute alert counts, SLA compliance and exact latency percentiles per transaction hour.

    Duplicate alerts count once, at their earliest ``created_at``. To avoid sorting a whole hour in
    one task, counts per narrow latency bucket locate the buckets that contain the percentiles,
    and only those buckets are sorted.
    """
    counts = _count_latencies(alerts)
    micros, n = col("micros"), col("n")
    on_time_count = when(micros < sla_seconds * times.MICROS_PER_SECOND, n).otherwise(0)
    buckets = counts.groupBy("hour_start", "band").agg(
        F.sum(n).alias("n"), F.sum(on_time_count).alias("on_time")
    )
    hour_window = Window.partitionBy("hour_start")
    bucket_stats = buckets.withColumns(
        {
            "before": F.sum(n).over(hour_window.orderBy("band")) - n,
            "alerts": F.sum(n).over(hour_window),
            "on_time": F.sum("on_time").over(hour_window),
        }
    )
    offset = col("before")
    percents = _PERCENTILES.values()
    has_percentile = reduce(
        or_,
        (
            _reaches_percentile(offset + n, p) & ~_reaches_percentile(offset, p)
            for p in percents
        ),
    )

    cumulative_count = offset + F.sum(n).over(
        Window.partitionBy("hour_start", "band").orderBy(micros)
    )
    candidates = counts.join(
        bucket_stats.filter(has_percentile).drop("n"), ["hour_start", "band"]
    )
    percentiles = [
        (
            F.min(when(_reaches_percentile(col("so_far"), p), micros))
            / times.MICROS_PER_SECOND
        ).alias(name)
        for name, p in _PERCENTILES.items()
    ]
    per_hour = candidates.withColumn("so_far", cumulative_count).groupBy(
        "hour_start", "alerts", "on_time"
    )
    return per_hour.agg(expr("on_time / alerts AS on_time_share"), *percentiles)


def _count_latencies(alerts: DataFrame) -> DataFrame:
    txn_time = col("txn_time")
    deduped = (
        alerts.filter(txn_time.isNotNull())
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(F.min("created_at").alias("at"))
    )
    micros = unix_micros("at") - unix_micros(times.from_epoch_seconds(txn_time))
    bucket = floor(signum(micros) * log1p(F.abs(micros)) * _BUCKETS_PER_LOG_UNIT)
    hour_start = times.window_start(times.epoch_to_timestamp(txn_time), HOUR)
    grouped = deduped.groupBy(
        hour_start.alias("hour_start"), bucket.alias("band"), micros.alias("micros")
    )
    return grouped.agg(count("*").alias("n"))


def _reaches_percentile(cumulative_count: Column, percent: int) -> Column:
    return 100 * cumulative_count >= percent * col("alerts")
