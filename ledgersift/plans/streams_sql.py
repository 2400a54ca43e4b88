"""DuckDB SQL reference queries for streaming sink contents, computed over the full input."""

from ledgersift.plans.alerts_sql import MINUTE_ROLLUP
from ledgersift.plans.messages_sql import QUARANTINE_MESSAGES
from ledgersift.plans.scoring_sql import DECIDED_MESSAGES, SCORE_MESSAGE_BACKLOG
from ledgersift.plans.shared_sql import (
    ALERTS,
    CLEAN_SEVERITY,
    HAS_PREDICTION_AND_LABEL,
    JSON_OBJECTS,
    PERFORMANCE_METRICS,
    count_where,
    build_decision_sql,
    json_number,
    json_text,
    scored,
    parse_epoch_micros,
)

STREAM_ALERTS_TO_CSV = f"""
    SELECT * REPLACE (nullif(transaction_id, '') AS transaction_id,
        nullif(txn_time, '') AS txn_time, nullif(txn_type, '') AS txn_type)
    FROM ({SCORE_MESSAGE_BACKLOG})"""

STREAM_ALERTS_TO_TABLE = f"""
    SELECT * REPLACE (({parse_epoch_micros("txn_time")}) / 1e6 AS txn_time,
        CASE is_fraud_true WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_fraud_true)
    FROM ({SCORE_MESSAGE_BACKLOG})"""

STREAM_MERCHANT_ARCHIVE = f"""
    SELECT message_id, body ->> 'transaction_id' AS transaction_id, body ->> 'user_id' AS user_id,
        {json_number("amount")} AS amount, body ->> 'location' AS txn_location,
        body ->> 'device_type' AS device_type, {json_text("merchant")} AS merchant,
        body ->> 'timestamp' AS txn_time,
        CASE WHEN ({json_number("is_fraud")}) % 1 = 0
            THEN try_cast({json_number("is_fraud")} AS INT) END AS is_fraud
    FROM {JSON_OBJECTS} WHERE merchant IS NOT NULL"""

STREAM_QUARANTINE_MESSAGES = QUARANTINE_MESSAGES

STREAM_MINUTE_ROLLUP = MINUTE_ROLLUP

STREAM_ALERT_KPIS = f"""
    SELECT {CLEAN_SEVERITY} AS severity, count(*) AS alerts, avg(ml_score) AS avg_score,
        {count_where("ml_score >= 0.9")} AS high_risk_alerts,
        coalesce(sum(amount), 0) AS total_amount, max(txn_time) AS newest_txn_time
    FROM {ALERTS} GROUP BY 1"""

STREAM_WINDOWED_PERFORMANCE = f"""
    SELECT to_timestamp(floor(({parse_epoch_micros("txn_time")}) / 3600e6) * 3600) AS window_start,
        60 AS window_minutes, {PERFORMANCE_METRICS}
    FROM {DECIDED_MESSAGES} WHERE window_start IS NOT NULL AND {HAS_PREDICTION_AND_LABEL} GROUP BY 1"""

STREAM_EXPLANATION_UPSERTS = """
    SELECT transaction_id, explanation, shap_values, generated_at, update_id
    FROM (FROM cached_explanations UNION ALL BY NAME FROM explanation_updates)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY generated_at DESC, update_id DESC NULLS LAST) = 1"""

_SCORED_HISTORY = f"(SELECT *, model_score AS ml_score FROM {scored('labelled_transactions', 'row_id')})"

REPLAY_AND_RECONCILE = f"""
    SELECT row_id, 'txn_' || (row_number() OVER (ORDER BY row_id) - 1) AS transaction_id,
        coalesce(is_fraud_final, 0)::BIGINT AS stored_alerts,
        if(is_fraud_final = 1, ml_score, NULL) AS ml_score,
        if(is_fraud_final = 1, severity, NULL) AS severity,
        CASE is_fraud WHEN 1 THEN if(is_fraud_final = 1, 'caught', 'missed')
            WHEN 0 THEN if(is_fraud_final = 1, 'false_alarm', 'cleared')
            ELSE 'unlabelled' END AS outcome
    FROM {build_decision_sql(_SCORED_HISTORY)}"""
