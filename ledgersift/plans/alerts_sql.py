"""Alert table queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import (
    ALERT_COLUMNS,
    ALERT_TIMESTAMP,
    ALERTS,
    CLEAN_SEVERITY,
    NEWEST_FIRST,
    count_where,
    round_half_up,
    alert_window_start,
)

_ROW_NO = f"row_number() OVER (ORDER BY {NEWEST_FIRST})::INT AS row_no"

_MATCHES = f"""(SELECT * FROM {ALERTS}
    WHERE regexp_matches(transaction_id, 'TXN_[0-9]*[0-4]$', 'i')
        AND ml_score >= 0.5 AND txn_type IN ('TRANSFER', 'CASH_OUT'))"""


def _yes_no(flag: str) -> str:
    return f"CASE {flag} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'N/A' END"


def _histogram(relation: str, bin_count: str) -> str:
    return f"""
        SELECT bin_no, {CLEAN_SEVERITY} AS severity, bin_start, bin_end, count(*) AS alerts
        FROM (
            SELECT *, bin_no / bins AS bin_start, (bin_no + 1) / bins AS bin_end
            FROM (SELECT bins, unnest(range(bins))::INT AS bin_no FROM (SELECT {bin_count} AS bins)))
        JOIN {relation} ON ml_score >= bin_start AND (ml_score < bin_end OR bin_no = bins - 1)
        GROUP BY 1, 2, 3, 4"""


ALERT_TABLE_DASHBOARD = f"""
    SELECT count(*) AS total_alerts, avg(ml_score) AS avg_score,
        {count_where("ml_score >= 0.9")} AS high_risk_alerts,
        coalesce(sum(amount), 0) AS total_amount,
        {count_where("lower(severity) = 'critical'")} AS critical_alerts
    FROM {ALERTS}"""

DEDUP_ALERTS = f"""
    SELECT alert_id, {ALERT_COLUMNS}, count(*) OVER pair AS copies FROM {ALERTS}
    WINDOW pair AS (PARTITION BY transaction_id, txn_time)
    QUALIFY alert_id = min(alert_id) OVER pair"""

RECENT_ALERTS = (
    f"SELECT {_ROW_NO}, alert_id, {ALERT_COLUMNS} FROM {ALERTS} QUALIFY row_no <= 5000"
)

LATEST_ALERTS_DISPLAY = f"""
    SELECT {_ROW_NO}, transaction_id, {ALERT_TIMESTAMP} AS event_time, txn_type AS transaction_type,
        coalesce(format('${{:,.2f}}', {round_half_up("amount", 2)}::DOUBLE), 'N/A') AS amount_text,
        ml_score AS fraud_score,
        coalesce(upper(replace(severity, 'ß', 'ss')), 'UNKNOWN') AS risk_level,
        {_yes_no("is_fraud_ml")} AS ai_flagged, {_yes_no("rule_flag")} AS rule_triggered,
        {_yes_no("is_fraud_final")} AS fraud_alert, {_yes_no("is_fraud_true")} AS confirmed_fraud
    FROM {ALERTS} QUALIFY row_no <= 100"""

SCORE_TREND = f"""
    SELECT {_ROW_NO}, alert_id, {ALERT_TIMESTAMP} AS event_time, transaction_id, txn_type, amount,
        ml_score, {CLEAN_SEVERITY} AS severity
    FROM {ALERTS} WHERE txn_time IS NOT NULL QUALIFY row_no <= 300"""

SEARCH_ALERTS = f"""
    SELECT {_ROW_NO}, alert_id, transaction_id, {ALERT_TIMESTAMP} AS event_time, txn_type, amount,
        ml_score, coalesce(lower(severity), 'unknown') AS severity, is_fraud_ml, is_fraud_true,
        count(*) OVER () AS match_count
    FROM {_MATCHES} QUALIFY row_no <= 200"""

SEARCH_AMOUNT_STATS = f"""
    SELECT count(*) AS match_count, coalesce(sum(amount), 0) AS total_amount,
        avg(amount) AS avg_amount, max(amount) AS max_amount
    FROM {_MATCHES}"""

ALERT_DETAIL_BY_ID = f"""
    SELECT transaction_id, alert_id, txn_time, txn_type, amount, ml_score,
        coalesce(lower(severity), 'unknown') AS severity,
        CASE is_fraud_true WHEN 1 THEN 'FRAUD' WHEN 0 THEN 'LEGIT' ELSE 'N/A' END AS ground_truth,
        count(*) OVER (PARTITION BY transaction_id) AS alerts_with_id
    FROM {ALERTS} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {NEWEST_FIRST}) = 1"""

ALERT_TYPE_CHOICES = "SELECT DISTINCT txn_type FROM fraud_alerts"

SCORE_HISTOGRAM_BY_SEVERITY = _histogram(ALERTS, "20")

_FLAGGED = f"(SELECT * FROM {ALERTS} WHERE is_fraud_ml = 1)"
_ADAPTIVE_BIN_COUNT = f"""(
    SELECT max(digit * 10 ** power)::BIGINT
    FROM (VALUES (1), (2), (5)) digits(digit), range(7) powers(power),
        (SELECT coalesce(nullif(max(ml_score) - min(ml_score), 0), 1) AS span FROM {_FLAGGED})
    WHERE digit * 10 ** power * span <= 30 AND digit * 10 ** power <= 1e6)"""

FLAGGED_SCORE_HISTOGRAM = _histogram(_FLAGGED, _ADAPTIVE_BIN_COUNT)

ALERTS_BY_TYPE_SEVERITY = f"""
    SELECT txn_type, {CLEAN_SEVERITY} AS severity, count(*) AS alerts
    FROM fraud_alerts GROUP BY 1, 2"""

MINUTE_ROLLUP = f"""
    SELECT to_timestamp({alert_window_start("1")}) AS minute_start,
        count(transaction_id) AS total_alerts,
        coalesce(sum(is_fraud_true), 0)::BIGINT AS true_fraud,
        coalesce(sum(is_fraud_ml), 0)::BIGINT AS ml_flagged
    FROM fraud_alerts WHERE txn_time IS NOT NULL GROUP BY 1"""

ALERTS_PER_MINUTE = f"""
    SELECT minute_start, unnest(['true_fraud', 'ml_flagged']) AS series,
        unnest([true_fraud, ml_flagged]) AS series_count, total_alerts
    FROM ({MINUTE_ROLLUP})"""
