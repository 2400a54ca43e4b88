"""Live model performance queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import (
    HAS_PREDICTION_AND_LABEL,
    PERFORMANCE_METRICS,
    round_half_up,
    alert_window_start,
)

_VERDICT = """CASE WHEN precision_value >= 0.7 AND recall_value >= 0.7 THEN 'good'
    WHEN precision_value >= 0.5 THEN 'acceptable' ELSE 'retrain' END AS verdict"""

LIVE_PERFORMANCE_REPORT = f"""
    SELECT *, {_VERDICT} FROM (
        SELECT * REPLACE (
            {round_half_up("precision_value", 4)}::DOUBLE AS precision_value,
            {round_half_up("recall_value", 4)}::DOUBLE AS recall_value,
            {round_half_up("f1_score", 4)}::DOUBLE AS f1_score,
            {round_half_up("accuracy", 4)}::DOUBLE AS accuracy)
        FROM (SELECT {PERFORMANCE_METRICS} FROM fraud_alerts HAVING count(is_fraud_true) > 0))"""

WINDOWED_PERFORMANCE = f"""
    SELECT window_minutes, to_timestamp({alert_window_start("window_minutes")}) AS window_start,
        {PERFORMANCE_METRICS}
    FROM fraud_alerts, (VALUES (60), (1440)) sizes(window_minutes)
    WHERE txn_time IS NOT NULL AND {HAS_PREDICTION_AND_LABEL} GROUP BY 1, 2"""

ROLLING_PERFORMANCE = f"""
    SELECT to_timestamp({alert_window_start("5")} + 300 * step) AS window_end,
        {PERFORMANCE_METRICS}, {_VERDICT}
    FROM fraud_alerts, range(1, 13) steps(step)
    WHERE txn_time IS NOT NULL AND {HAS_PREDICTION_AND_LABEL} GROUP BY 1"""

_LATENCY_PERCENTILES = ", ".join(
    f"min(micros) FILTER (100 * place >= {percentile} * alerts) / 1e6 AS p{percentile}_s"
    for percentile in (50, 95, 99)
)

ALERT_LATENCY_REPORT = f"""
    WITH latencies AS (
        SELECT to_timestamp({alert_window_start("60")}) AS hour_start,
            epoch_us(min(created_at)) - floor(txn_time)::BIGINT * 1000000
                - round((txn_time - floor(txn_time)) * 1e6)::BIGINT AS micros
        FROM fraud_alerts WHERE txn_time IS NOT NULL GROUP BY transaction_id, txn_time),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY micros) AS place,
            count(*) OVER (PARTITION BY hour_start) AS alerts
        FROM latencies)
    SELECT hour_start, alerts, count(*) FILTER (micros < 5000000) AS on_time,
        on_time / alerts AS on_time_share, {_LATENCY_PERCENTILES}, max(micros) / 1e6 AS max_s
    FROM placed GROUP BY hour_start, alerts"""
