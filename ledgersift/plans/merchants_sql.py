"""Merchant payment queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import count_where, parse_epoch_micros

_EVENT_TIME_CTE = f"""timed AS (
    SELECT *, {parse_epoch_micros("txn_time")} AS micros, make_timestamptz(micros) AS event_time,
        floor(micros / 60e6)::BIGINT AS minute
    FROM merchant_alerts WHERE micros IS NOT NULL)"""

MERCHANT_RULE_LABELS = """
    SELECT transaction_id, user_id, amount, txn_location, device_type, merchant, txn_time,
        if(amount > 3000 OR device_type = 'Desktop', 1, 0) AS is_fraud
    FROM merchant_transactions"""

MERCHANT_ALERT_DASHBOARD = f"""
    WITH {_EVENT_TIME_CTE}
    SELECT make_timestamptz(max(now)) AS as_of, count(*) AS alerts_loaded,
        {count_where("micros > now - 60000000")} AS alerts_last_minute, avg(amount) AS avg_amount,
        min(now - micros) / 1e6 AS last_alert_age_s
    FROM timed, (SELECT (max(minute) + 1) * 60000000 AS now FROM timed)"""

MERCHANT_ALERT_TAIL = f"""
    WITH {_EVENT_TIME_CTE}
    SELECT file_name, transaction_id, user_id, amount, txn_location, device_type, merchant,
        event_time, rule_score
    FROM timed
    WHERE file_name IN (SELECT DISTINCT file_name FROM merchant_alerts ORDER BY 1 DESC LIMIT 80)"""

_DISPLAY_COLUMNS = (
    "transaction_id, user_id, amount, merchant, txn_location, device_type, rule_score"
)

RECENT_MERCHANT_ALERTS = f"""
    WITH {_EVENT_TIME_CTE}
    SELECT row_number() OVER (ORDER BY micros DESC, {_DISPLAY_COLUMNS})::INT AS row_no, event_time, {_DISPLAY_COLUMNS}
    FROM timed QUALIFY row_no <= 60"""

MERCHANT_ALERTS_PER_MINUTE = f"""
    WITH {_EVENT_TIME_CTE}
    SELECT to_timestamp(minute * 60) AS minute_start, count(transaction_id) AS alerts
    FROM (SELECT unnest(generate_series(min(minute), max(minute))) AS minute FROM timed)
    LEFT JOIN timed USING (minute) GROUP BY 1"""

TOP_MERCHANTS_LOCATIONS = f"""
    WITH {_EVENT_TIME_CTE}
    SELECT dimension,
        row_number() OVER (PARTITION BY dimension ORDER BY count(transaction_id) DESC, group_name)
            ::INT AS rank_no,
        group_name, count(transaction_id) AS alerts
    FROM (SELECT 'merchant' AS dimension, merchant AS group_name, transaction_id FROM timed
        UNION ALL SELECT 'location', txn_location, transaction_id FROM timed)
    WHERE group_name IS NOT NULL GROUP BY dimension, group_name QUALIFY rank_no <= 10"""
