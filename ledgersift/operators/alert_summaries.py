"""Alert totals, histograms and time series for the overview metrics and charts.

All are low-cardinality aggregations. Those with a single aggregation also support streaming.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    grouping,
    least,
    lit,
    lower,
    rint,
    when,
)

from ledgersift.functions.display import format_decimal, money
from ledgersift.functions.numbers import total
from ledgersift.functions.risk import clean_severity, score_or_null
from ledgersift.functions.times import epoch_to_timestamp, window_start

HIGH_RISK_SCORE = 0.9
HISTOGRAM_BINS = 20
MAX_CHART_BINS = 30
MAX_RESOLUTION_BINS = 1_000_000


def headline(alerts: DataFrame) -> DataFrame:
    """Return a single row with alert counts, risk metrics and the total amount."""
    return alerts.agg(
        F.count("*").alias("total_alerts"),
        *_risk_and_amount_aggregates(),
        *_cause_aggregates(),
    )


def for_display(summary: DataFrame) -> DataFrame:
    """Format summary metrics for display: amounts in whole dollars, scores to three decimals."""
    amount_cols = [name for name in summary.columns if name.endswith("_amount")]
    score_cols = [name for name in summary.columns if name.endswith("_score")]
    return summary.withColumns(
        {
            **{name: money(col(name), decimals=0) for name in amount_cols},
            **{name: format_decimal(col(name), decimals=3) for name in score_cols},
        }
    )


def figures_by_severity(alerts: DataFrame) -> DataFrame:
    """Return summary metrics and the latest transaction time for each severity."""
    return alerts.groupBy(clean_severity().alias("severity")).agg(
        F.count("*").alias("alerts"),
        *_risk_and_amount_aggregates(),
        F.max("txn_time").alias("newest_txn_time"),
    )


def amount_stats(alerts: DataFrame) -> DataFrame:
    """Return a single row with the alert count and the total, mean and maximum amount."""
    return alerts.agg(
        F.count("*").alias("match_count"),
        total("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def counts_by_type(alerts: DataFrame) -> DataFrame:
    """Count alerts by transaction type and severity."""
    grouped = alerts.groupBy("txn_type", clean_severity().alias("severity"))
    return grouped.agg(F.count("*").alias("alerts"))


def score_histogram(alerts: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count scored alerts by severity and bin, using ``num_bins`` equal-width bins from 0 to 1."""
    counts = (
        alerts.filter(score_or_null().isNotNull())
        .groupBy(
            _bin_index(num_bins).alias("bin_no"), clean_severity().alias("severity")
        )
        .agg(F.count("*").alias("alerts"))
    )
    return _with_bin_edges(counts, num_bins)


def choose_bin_count(alerts: DataFrame, max_bins: int = MAX_CHART_BINS) -> int:
    """Choose ``num_bins`` for ``score_histogram`` based on the observed score range.

    The bin width is the smallest value of 1, 2 or 5 times a power of ten for which ``max_bins``
    bins cover the range.
    """
    score_range = (
        alerts.agg(F.max(score_or_null()) - F.min(score_or_null())).first()[0] or 1.0
    )
    best_num_bins = 1
    for num_bins in (digit * 10**power for power in count() for digit in (1, 2, 5)):
        if num_bins * score_range > max_bins or num_bins > MAX_RESOLUTION_BINS:
            break
        best_num_bins = num_bins
    return best_num_bins


def minute_rollup(alerts: DataFrame) -> DataFrame:
    """Count alerts with an id, confirmed frauds and model flags per minute of transaction time."""
    timestamped = alerts.filter(col("txn_time").isNotNull())
    return timestamped.groupBy(_minute_start().alias("minute_start")).agg(
        *_minute_aggregates()
    )


def minute_series(alerts: DataFrame) -> DataFrame:
    """Unpivot ``minute_rollup`` to one row per minute and series, for line charts."""
    return _unpivot_series(minute_rollup(alerts))


def aggregate_overview(alerts: DataFrame) -> DataFrame:
    """Compute the aggregates for ``build_overview_panels`` in a single pass over the alerts.

    Each alert is counted in two grouping sets: by type, severity and score bin, and by minute.
    Rows from the latter have ``per_minute`` set to true.
    """
    keys = {
        "level": clean_severity(),
        "bin_no": _bin_index(HISTOGRAM_BINS),
        "minute_start": _minute_start(),
    }
    category_cols = ["txn_type", "level", "bin_no"]
    minute_cols = ["minute_start"]
    grouped = alerts.withColumns(keys).groupingSets(
        [category_cols, minute_cols], *category_cols, *minute_cols
    )
    return grouped.agg(
        (grouping("minute_start") == 0).alias("per_minute"),
        F.count("*").alias("alerts"),
        F.count(score_or_null()).alias("scored"),
        F.count("txn_time").alias("timed"),
        *_risk_and_amount_aggregates(),
        *_cause_aggregates(),
        *_minute_aggregates(),
    )


def build_overview_panels(aggregates: DataFrame) -> dict[str, DataFrame]:
    """Build the overview panels from the output of ``aggregate_overview``.

    The panels match ``headline``, ``score_histogram``, ``counts_by_type`` and ``minute_series``.
    """
    per_category = aggregates.filter("NOT per_minute").withColumnRenamed(
        "level", "severity"
    )
    alert_count = F.sum("alerts").alias("alerts")
    additive_cols = (
        "high_risk_alerts",
        "total_amount",
        "critical_alerts",
        "rule_alerts",
    )
    summary = per_category.agg(
        total("alerts").alias("total_alerts"),
        expr("try_divide(sum(avg_score * scored), sum(scored))").alias("avg_score"),
        *(total(name).alias(name) for name in additive_cols),
    )
    per_bin = (
        per_category.filter("scored > 0").groupBy("bin_no", "severity").agg(alert_count)
    )
    return {
        "headline": summary,
        "score_histogram": _with_bin_edges(per_bin, HISTOGRAM_BINS),
        "by_type": per_category.groupBy("txn_type", "severity").agg(alert_count),
        "per_minute": _unpivot_series(aggregates.filter("per_minute AND timed > 0")),
    }


def _bin_index(num_bins: int) -> Column:
    score = score_or_null()
    # Compare with the nearest edge to stay exact despite floating-point error in score * num_bins.
    edge = rint(score * num_bins)
    index = least(
        when(score < edge / num_bins, edge - 1).otherwise(edge), lit(num_bins - 1)
    )
    return when(score.isNotNull(), index.cast("int"))


def _with_bin_edges(counts: DataFrame, num_bins: int) -> DataFrame:
    bin_no = col("bin_no")
    edges = (bin_no / num_bins).alias("bin_start"), ((bin_no + 1) / num_bins).alias(
        "bin_end"
    )
    return counts.select("bin_no", "severity", *edges, "alerts")


def _minute_start() -> Column:
    return window_start(epoch_to_timestamp(col("txn_time")))


def _minute_aggregates() -> list[Column]:
    return [
        F.count("transaction_id").alias("total_alerts"),
        total("is_fraud_true").alias("true_fraud"),
        total("is_fraud_ml").alias("ml_flagged"),
    ]


def _cause_aggregates() -> list[Column]:
    return [
        count_if(lower("severity") == "critical").alias("critical_alerts"),
        count_if(col("rule_flag") == 1).alias("rule_alerts"),
    ]


def _unpivot_series(minute_counts: DataFrame) -> DataFrame:
    series = minute_counts.unpivot(
        ["minute_start", "total_alerts"],
        ["true_fraud", "ml_flagged"],
        "series",
        "series_count",
    )
    return series.select("minute_start", "series", "series_count", "total_alerts")


def _risk_and_amount_aggregates() -> list[Column]:
    return [
        avg(score_or_null()).alias("avg_score"),
        count_if(score_or_null() >= HIGH_RISK_SCORE).alias("high_risk_alerts"),
        total("amount").alias("total_amount"),
    ]
