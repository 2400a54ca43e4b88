"""Message queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import (
    HAS_NUMERIC_FEATURES,
    JSON_OBJECTS,
    TRANSACTIONS,
    json_text,
    parse_epoch_micros,
)

PARSE_MESSAGES = f"SELECT * FROM {TRANSACTIONS}"

QUARANTINE_MESSAGES = f"""
    SELECT message_id, broker_time,
        CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN is_object THEN 'missing_numbers' ELSE 'not_json_object' END AS reason,
        CASE WHEN is_object THEN list_where(
            ['amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest'],
            [amount IS NULL, oldbalanceorg IS NULL, newbalanceorig IS NULL,
                oldbalancedest IS NULL, newbalancedest IS NULL]) END AS missing_fields,
        payload
    FROM txn_messages LEFT JOIN (SELECT *, true AS is_object FROM {TRANSACTIONS}) USING (message_id)
    WHERE NOT ({HAS_NUMERIC_FEATURES})"""

MESSAGE_EVENT_TIMES = f"""
    SELECT message_id,
        CASE WHEN sent IS NULL THEN 'missing' WHEN micros IS NULL THEN 'invalid'
            WHEN contains(sent, 'T') THEN 'iso' ELSE 'epoch' END AS time_form,
        make_timestamptz(micros) AS event_time,
        to_timestamp(floor(micros / 60e6) * 60) AS minute_start,
        (epoch_us(broker_time) - micros) / 1e6 AS delay_s
    FROM (SELECT *, body ->> 'timestamp' AS sent, {parse_epoch_micros("sent")} AS micros
        FROM {JSON_OBJECTS})"""

REUSED_TRANSACTION_IDS = f"""
    SELECT {json_text("transaction_id")} AS transaction_id, count(*) AS messages,
        count(DISTINCT {json_text("timestamp")}) AS distinct_times,
        min(broker_time) AS first_arrival, max(broker_time) AS last_arrival,
        if(distinct_times >= 2, 'reused', 'resent') AS cause
    FROM {JSON_OBJECTS} WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING messages >= 2"""
