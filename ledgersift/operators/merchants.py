"""Rule-based labels, rankings and live monitor metrics for shop payments and their alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from ledgersift.functions.generators import with_column_no_pushdown, explode_rows
from ledgersift.functions.times import (
    add_minutes,
    parse_time,
    seconds_between,
    window_start,
)
from ledgersift.operators.ordering import ranked_top_rows, top_rows
from ledgersift.session import get_min_parallelism, get_target_task_count
from ledgersift.sources.storage import materialise

# A payment is labelled as fraud if it exceeds this amount or comes from this device type.
SUSPICIOUS_AMOUNT = 3000.0
SUSPICIOUS_DEVICE = "Desktop"

TAIL_FILES = 80
RECENT_ROWS = 60
TOP_GROUPS = 10

# The error in the sketch's merchant counts is at most 3.5 / SKETCH_SIZE of the total payment count.
SKETCH_SIZE = 5_000

_MINUTES_PER_BLOCK = 10_000


def with_rule_label(payments: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    """Add a rule-based label: 1 for a large amount or a suspicious device, otherwise 0."""
    is_large = col("amount") > SUSPICIOUS_AMOUNT
    is_suspicious_device = col("device_type") == SUSPICIOUS_DEVICE
    return payments.withColumn(
        label_col, when(is_large | is_suspicious_device, 1).otherwise(0)
    )


def with_event_time(alerts: DataFrame) -> DataFrame:
    """Parse ``txn_time`` into ``event_time``, dropping alerts where it is missing or invalid."""
    parsed = with_column_no_pushdown(alerts, "event_time", parse_time(col("txn_time")))
    return parsed.filter(col("event_time").isNotNull())


def filter_last_files(alerts: DataFrame, num_files: int = TAIL_FILES) -> DataFrame:
    """Keep rows from the last ``num_files`` files by name, using Parquet predicate pushdown."""
    file_names = top_rows(
        alerts.select("file_name").distinct(), [desc("file_name")], num_files
    )
    return alerts.filter(
        col("file_name") >= file_names.agg(F.min("file_name")).scalar()
    )


def monitor_metrics(alerts: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return one row with total and last-minute alert counts, mean amount and latest alert age.

    ``as_of`` is the reference time; it defaults to the first minute boundary after the latest
    ``event_time``.
    """
    event_time = col("event_time")
    next_minute = alerts.agg(add_minutes(window_start(F.max(event_time)), 1))
    reference_time = next_minute.scalar() if as_of is None else lit(as_of)
    metrics = alerts.withColumn("since", add_minutes(reference_time, -1)).agg(
        count("*").alias("alerts_loaded"),
        count_if(event_time > col("since")).alias("alerts_last_minute"),
        avg("amount").alias("avg_amount"),
        F.max(event_time).alias("newest"),
    )
    age = seconds_between(col("newest"), col("as_of"))
    snapshot = metrics.select(reference_time.alias("as_of"), "*")
    return snapshot.withColumn("last_alert_age_s", age).drop("newest")


def recent_alerts(alerts: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the latest alerts by ``event_time``, breaking ties on the other output columns."""
    display_cols = [
        "transaction_id",
        "user_id",
        "amount",
        "merchant",
        "txn_location",
        "device_type",
        "rule_score",
    ]
    sort_order = [desc("event_time"), *map(asc_nulls_last, display_cols)]
    return ranked_top_rows(
        alerts.select("event_time", *display_cols), sort_order, limit
    )


def alerts_per_minute(alerts: DataFrame) -> DataFrame:
    """Count alerts with an id per minute across the ``event_time`` range, filling gaps with zero.

    A single outlier timestamp can extend the range to millions of minutes, so the minutes are
    generated in parallel.
    """
    minute_start = window_start(col("event_time")).alias("minute_start")
    aggregated = alerts.groupBy(minute_start).agg(
        count("transaction_id").alias("alerts")
    )
    counts = materialise(aggregated, "minute-counts")

    first_minute = F.min("minute_start")
    last_minute = F.max("minute_start")
    duration_minutes = (seconds_between(first_minute, last_minute) / 60).cast("long")
    time_range = counts.agg(
        first_minute.alias("first"), duration_minutes.alias("length")
    )
    block_starts = sequence(lit(0), "length", lit(_MINUTES_PER_BLOCK))
    offsets = sequence("start", least(col("start") + _MINUTES_PER_BLOCK - 1, "length"))
    time_spine = (
        time_range.withColumn("start", explode(block_starts))
        .repartition(get_min_parallelism(alerts.sparkSession), "start")
        .withColumn("offset", explode(offsets))
        .select(add_minutes(col("first"), col("offset")).alias("minute_start"))
    )
    return time_spine.join(counts, "minute_start", "left").fillna(0, "alerts")


def top_merchants_and_locations(
    alerts: DataFrame, limit: int = TOP_GROUPS
) -> DataFrame:
    """Return the top merchants and locations by number of alerts with an id, in a single scan."""
    dimensions = explode_rows(
        {"dimension": "merchant", "group_name": col("merchant")},
        {"dimension": "location", "group_name": col("txn_location")},
    )
    counts = (
        alerts.select(dimensions, "transaction_id")
        .filter(col("group_name").isNotNull())
        .groupBy("dimension", "group_name")
        .agg(count("transaction_id").alias("alerts"))
    )
    # Spark applies the rank limit in each task before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy("dimension").orderBy(desc("alerts"), "group_name")
    rank_no = row_number().over(rank_window).alias("rank_no")
    ranked = counts.select("dimension", rank_no, "group_name", "alerts")
    return ranked.filter(col("rank_no") <= limit)


def busiest_merchants(
    payments: DataFrame, limit: int = TOP_GROUPS, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Estimate the top merchants by payment count in one pass, using frequent-items sketches.

    Merchants are hash-partitioned across a fixed number of sketches, which are merged in parallel.
    A sketch omits merchants whose count is within its error bound, so each also provides one
    fallback merchant to fill the result when there are too few heavy hitters.
    """
    valid_payments = payments.filter(
        col("merchant").isNotNull() & col("transaction_id").isNotNull()
    )
    # Each task shuffles its own sketches, so keep the task count from growing with the input.
    valid_payments = valid_payments.coalesce(
        get_target_task_count(payments.sparkSession)
    )
    sketches = valid_payments.groupBy(pmod(xxhash64("merchant"), lit(limit))).agg(
        expr(f"approx_top_k(merchant, {sketch_size:d}, {sketch_size:d})").alias(
            "frequent"
        ),
        struct(F.min("merchant").alias("item"), lit(1).alias("count")).alias("filler"),
        count("*").alias("rows"),
    )
    candidates = when(size("frequent") > 0, col("frequent")).otherwise(array("filler"))
    sketches_with_total = sketches.withColumn(
        "total_payments", F.sum("rows").over(Window.partitionBy())
    )
    estimates = sketches_with_total.select(
        inline(candidates).alias("merchant", "payments"), "total_payments"
    )
    return ranked_top_rows(
        estimates, [desc("payments"), asc("merchant")], limit, "rank_no"
    )
