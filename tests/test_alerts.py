"""Tests for alert lists, summaries and performance metrics."""

import math

import pytest
from pyspark.sql.functions import col

from ledgersift.functions.times import epoch_to_timestamp
from ledgersift.jobs import dashboards, monitoring
from ledgersift.operators import alert_lists, alert_summaries, performance
from ledgersift.operators.alert_lists import SearchCriteria
from ledgersift.sources.outputs import get_latest_output_version
from ledgersift.sources.tables import ALERTS, PERFORMANCE, Table
from tests import made_up
from tests.support import assert_same_rows, collect_tuples, parse_utc, values


def create_outcomes_df(spark, *outcomes):
    """Create an alerts DataFrame from (prediction, label, time) tuples."""
    columns = ("is_fraud_ml", "is_fraud_true", "txn_time")
    return made_up.alerts(spark, *(dict(zip(columns, outcome)) for outcome in outcomes))


def test_latest_alerts_sort_null_times_last_and_break_ties_by_id(spark):
    txn_times = [None, 5.0, 9.0, 5.0, None]
    alerts_df = made_up.alerts(
        spark,
        *({"transaction_id": "t", "txn_time": txn_time} for txn_time in txn_times),
    )
    recent_rows = collect_tuples(alert_lists.recent(alerts_df, 4), "row_no", "alert_id")
    assert recent_rows == [(1, 3), (2, 2), (3, 4), (4, 1)]
    assert collect_tuples(
        alert_lists.detail_by_id(alerts_df), "alert_id", "alerts_with_id"
    ) == [(3, 5)]
    assert values(
        alert_lists.detail_by_id(alerts_df.filter("txn_time IS NULL")), "alert_id"
    ) == [1]


def test_deduplication_keeps_first_row_and_is_null_safe(spark):
    alerts_df = made_up.alerts(
        spark,
        {"ml_score": math.nan},
        {"ml_score": 0.5, "is_fraud_true": 1},
        {"transaction_id": "t", "txn_time": 1.0},
        {"transaction_id": "t", "txn_time": 2.0},
        {"transaction_id": "T", "txn_time": 1.0},
    )
    columns = ["alert_id", "ml_score", "is_fraud_true", "copies"]
    deduplicated_rows = collect_tuples(
        alert_lists.deduplicate_alerts(alerts_df), *columns
    )
    assert_same_rows(
        deduplicated_rows,
        [(1, None, None, 2), *((alert_id, None, None, 1) for alert_id in (3, 4, 5))],
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [
        (SearchCriteria(), [1, 2, 3, 4]),
        (SearchCriteria(id_pattern="^ü.*[0-9]$"), [2]),
        (SearchCriteria(min_score=0.5), [1]),
        (SearchCriteria(types=["TRANSFER", "DEBIT"]), [1, 4]),
        (SearchCriteria("TXN", 0.1, ["PAYMENT"]), []),
    ],
)
def test_search_criteria_are_optional(spark, search, found):
    alerts_df = made_up.alerts(
        spark,
        {"transaction_id": "txn_1", "ml_score": 0.5, "txn_type": "TRANSFER"},
        {"transaction_id": "Über_2", "ml_score": 0.4},
        {"transaction_id": "txn_3", "ml_score": math.nan},
        {"txn_type": "DEBIT"},
    )
    assert values(search.matches(alerts_df), "alert_id") == found
    results = collect_tuples(
        alert_lists.search_results(alerts_df, search, limit=1),
        "alert_id",
        "match_count",
    )
    assert results == [(alert_id, len(found)) for alert_id in found[:1]]


def test_explanation_policies_fall_back_independently(spark):
    rows = [(4.0, "low"), (3.0, "HIGH"), (2.0, " critical"), (None, None)]
    alerts_df = made_up.alerts(
        spark,
        *({"txn_time": txn_time, "severity": severity} for txn_time, severity in rows),
    )
    candidates_df = alert_lists.explanation_candidates(alerts_df, limit=2)
    assert_same_rows(
        collect_tuples(candidates_df, "policy", "alert_id", "is_fallback"),
        [
            ("model_or_critical", 3, True),
            ("model_or_critical", 4, True),
            ("model_or_severe", 2, False),
            ("model_only", 1, True),
            ("model_only", 2, True),
        ],
    )


def test_histogram_edges_are_exact(spark):
    edges = [step / 20 for step in range(1, 21)]
    scores = [0.0, *edges, *(math.nextafter(edge, 0) for edge in edges), math.nan, None]
    alerts_df = made_up.alerts(spark, *({"ml_score": score} for score in scores))
    counts = dict(
        collect_tuples(alert_summaries.score_histogram(alerts_df), "bin_no", "alerts")
    )
    assert counts == {**dict.fromkeys(range(19), 2), 19: 3}


@pytest.mark.parametrize(
    ("scores", "bins"),
    [((0.0, 1.0), 20), ((0.6, 1.0), 50), ((0.9, 0.92, math.nan), 1000), ((0.7,), 20)],
)
def test_bin_count_adapts_to_score_range(spark, scores, bins):
    alerts_df = made_up.alerts(spark, *({"ml_score": score} for score in scores))
    assert alert_summaries.choose_bin_count(alerts_df) == bins


def test_overview_refresh_reads_consistent_snapshot(spark, tmp_path):
    table = Table.ensure(spark, f"{tmp_path}/alerts", ALERTS)
    output_dir = f"{tmp_path}/overview"
    alert_df = made_up.alerts(
        spark, {"transaction_id": "t", "txn_time": 61.0, "ml_score": 0.95}
    )
    table.write(alert_df)
    snapshot_df = table.read()
    table.write(alert_df)

    output_version = dashboards.refresh_alert_overview(snapshot_df, output_dir)
    assert values(output_version.read("headline"), "total_alerts") == [1]
    assert output_version.read("latest_alerts").count() == 1
    for panel in ("score_histogram", "by_type"):
        assert values(output_version.read(panel), "alerts") == [1]
    assert values(output_version.read("per_minute"), "total_alerts") == [1, 1]

    dashboards.refresh_alert_overview(table.read(), output_dir)
    assert values(
        get_latest_output_version(spark, output_dir).read("headline"), "total_alerts"
    ) == [2]


@pytest.mark.parametrize(
    "chosen", ["true", "false", "ml_score IS NULL OR isnan(ml_score)"]
)
def test_single_pass_panels_match_separate_aggregations(spark, tiny_data, chosen):
    edge_cases_df = made_up.alerts(
        spark, {}, {"ml_score": math.nan, "txn_time": 5.0}, {"ml_score": 1.0}
    )
    sample_df = spark.read.parquet(f"{tiny_data}/fraud_alerts.parquet")
    alerts_df = sample_df.unionByName(edge_cases_df, allowMissingColumns=True).filter(
        chosen
    )
    expected_panels = {
        "headline": alert_summaries.headline(alerts_df),
        "score_histogram": alert_summaries.score_histogram(alerts_df),
        "by_type": alert_summaries.counts_by_type(alerts_df),
        "per_minute": alert_summaries.minute_series(alerts_df),
    }
    actual_panels = alert_summaries.build_overview_panels(
        alert_summaries.aggregate_overview(alerts_df)
    )
    for name, expected_df in expected_panels.items():
        assert actual_panels[name].dtypes == expected_df.dtypes
        assert_same_rows(
            collect_tuples(actual_panels[name]), collect_tuples(expected_df)
        )


@pytest.mark.parametrize(
    ("tp", "fp", "fn", "verdict"),
    [
        (7, 3, 3, "good"),
        (7, 3, 4, "acceptable"),
        (1, 1, 0, "acceptable"),
        (0, 0, 2, "retrain"),
    ],
)
def test_live_performance_verdict(spark, tp, fp, fn, verdict):
    alerts_df = create_outcomes_df(
        spark, *[(1, 1)] * tp, *[(1, 0)] * fp, *[(0, 1)] * fn, (None, 1), (1, None)
    )
    metrics_df = performance.live_performance(alerts_df)
    assert collect_tuples(metrics_df, "total_predictions", "verdict") == [
        (tp + fp + fn, verdict)
    ]


def test_format_performance_summary(spark):
    assert "no confirmed labels" in monitoring.format_performance_summary(
        create_outcomes_df(spark, (1, None))
    )
    summary = monitoring.format_performance_summary(
        create_outcomes_df(spark, (1, 1), (1, 0), (1, 0))
    )
    assert "precision_value: 33.3%" in summary and "verdict: retrain" in summary


def test_row_falls_in_twelve_end_exclusive_sliding_windows(spark):
    alerts_df = create_outcomes_df(
        spark, (1, 1, 299.999999), (0, 0, 300.0), (1, 1, None)
    )
    windows_df = performance.rolling_performance(
        alerts_df, epoch_to_timestamp(col("txn_time"))
    )
    counts = sorted(
        collect_tuples(windows_df, "window_end", "true_positives", "true_negatives")
    )
    assert counts[0] == (parse_utc("1970-01-01T00:05"), 1, 0)
    assert counts[-1] == (parse_utc("1970-01-01T01:05"), 0, 1)
    assert [row[1:] for row in counts[1:-1]] == [(1, 1)] * 11


def test_record_performance_upserts_window_and_preserves_id(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), PERFORMANCE)
    monitoring.record_performance(create_outcomes_df(spark, (1, 1, 10.0)), table)
    ids = dict(collect_tuples(table.read(), "window_minutes", "performance_id"))
    monitoring.record_performance(
        create_outcomes_df(spark, (1, 1, 10.0), (1, 0, 20.0)), table
    )
    stored_rows = collect_tuples(
        table.read(), "window_minutes", "performance_id", "total_predictions"
    )
    assert_same_rows(stored_rows, [(60, ids[60], 2), (1440, ids[1440], 2)])
    assert ids[60] != ids[1440] and all(values(table.read(), "recorded_at"))
