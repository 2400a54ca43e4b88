"""Pieces of DuckDB SQL that the ``*_sql`` modules have in common.

That SQL takes the plainest way to each result, not the fastest: it exists to check the queries.
"""

NUMERIC_FEATURES = (
    "amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest"
)
FEATURES = f"txn_type, {NUMERIC_FEATURES}"
HAS_NUMERIC_FEATURES = f"({NUMERIC_FEATURES.replace(',', ' +')}) IS NOT NULL"
ALERT_COLUMNS = f"""transaction_id, txn_time, {FEATURES}, ml_score, is_fraud_ml, high_amount_flag,
    zero_balance_mismatch, rule_flag, anomaly_score, severity, is_fraud_final, is_fraud_true"""

NEWEST_FIRST = "txn_time DESC NULLS LAST, alert_id"
ALERT_TIMESTAMP = (
    "make_timestamptz((txn_time::VARCHAR::DECIMAL(18, 6) * 1000000::HUGEINT)::BIGINT)"
)
CLEAN_SEVERITY = """CASE WHEN lower(severity) IN ('critical', 'high', 'medium', 'low', 'none')
    THEN lower(severity) ELSE 'unknown' END"""

AMOUNT_RULE = "(amount > 400000)"
ZERO_BALANCE_RULE = """(txn_type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceorg = 0 AND newbalanceorig = 0
    AND amount > 50000)"""

_NAN_AS_NULL = "* REPLACE (if(isnan(ml_score), NULL, ml_score) AS ml_score)"
ALERTS = f"(SELECT {_NAN_AS_NULL} FROM fraud_alerts)"
HOLDOUT = f"(SELECT {_NAN_AS_NULL} FROM holdout_scores)"

JSON_OBJECTS = """(SELECT message_id, broker_time, try_cast(payload AS JSON) AS body
    FROM txn_messages WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT')"""


def count_where(condition: str) -> str:
    """Aggregate: the rows that meet a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def safe_divide(numerator: str, denominator: str) -> str:
    """A quotient that is 0 where the denominator is."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def round_half_up(value: str, decimals: int) -> str:
    """A double as a decimal, rounded half up from its shortest spelling."""
    return f"({value})::VARCHAR::DECIMAL(38, {decimals})"


def risk_level(score: str) -> str:
    """The risk level of a score."""
    return f"""CASE WHEN {score} >= 0.9 THEN 'CRITICAL' WHEN {score} >= 0.7 THEN 'HIGH'
        WHEN {score} >= 0.5 THEN 'MEDIUM' WHEN {score} >= 0.3 THEN 'LOW' ELSE 'MINIMAL' END"""


def parse_epoch_micros(text: str) -> str:
    """The microseconds since the epoch that a time text spells, else null."""
    fraction = rf"rpad(regexp_extract({text}, '\.(\d+)', 1), 6, '0')::BIGINT"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{1,10}}(\.\d+)?')
        THEN split_part({text}, '.', 1)::BIGINT * 1000000 + {fraction}
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN epoch_us(try_strptime(
            left({text}, 19)
                || coalesce(nullif(regexp_extract({text}, '[+-]\d\d:\d\d$'), ''), '+00:00'),
            '%Y-%m-%dT%H:%M:%S%z')) + {fraction} END"""


def json_number(field: str) -> str:
    """The finite number in a top-level field of ``body``, else null."""
    number = f"try_cast(body ->> '{field}' AS DOUBLE)"
    return f"""CASE WHEN json_type(body, '{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND isfinite({number}) THEN {number} END"""


def json_text(field: str) -> str:
    """The text in a top-level field of ``body``; null for any other kind of value."""
    return (
        f"CASE WHEN json_type(body, '{field}') = 'VARCHAR' THEN body ->> '{field}' END"
    )


def alert_window_start(minutes: str) -> str:
    """The start, in epoch seconds, of the window of some minutes that holds an alert."""
    return f"(floor(txn_time)::BIGINT // (60 * {minutes}) * (60 * {minutes}))"


TRANSACTIONS = f"""(
    SELECT message_id, body ->> 'transaction_id' AS transaction_id,
        body ->> 'timestamp' AS txn_time, body ->> 'type' AS txn_type,
        {json_number("amount")} AS amount,
        {json_number("oldbalanceOrg")} AS oldbalanceorg,
        {json_number("newbalanceOrig")} AS newbalanceorig,
        {json_number("oldbalanceDest")} AS oldbalancedest,
        {json_number("newbalanceDest")} AS newbalancedest,
        {json_number("is_fraud_true")} AS is_fraud_true
    FROM {JSON_OBJECTS})"""

# The value that a transaction has for a row of model_features.
INPUT_VALUE = """CASE source_column
    WHEN 'txn_type' THEN coalesce(txn_type = category, false)::DOUBLE
    WHEN 'amount' THEN (amount - center) / spread
    WHEN 'oldbalanceorg' THEN (oldbalanceorg - center) / spread
    WHEN 'newbalanceorig' THEN (newbalanceorig - center) / spread
    WHEN 'oldbalancedest' THEN (oldbalancedest - center) / spread
    WHEN 'newbalancedest' THEN (newbalancedest - center) / spread END"""
CONTRIBUTION = round_half_up(f"importance * abs({INPUT_VALUE})", 4) + "::DOUBLE"


def scored(rows: str, key: str) -> str:
    """Rows with ``model_score``, found by walking down every tree; ``key`` tells them apart."""
    return f"""(
        WITH RECURSIVE given AS MATERIALIZED (SELECT {key} AS row_key, * FROM {rows}),
        inputs AS MATERIALIZED (
            SELECT row_key, feature, {INPUT_VALUE} AS input
            FROM given, model_features WHERE {HAS_NUMERIC_FEATURES}),
        nodes AS MATERIALIZED (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, recursive := true)
            FROM model_trees),
        walk AS (
            SELECT row_key, tree_id, 0 AS place FROM given, model_trees WHERE {HAS_NUMERIC_FEATURES}
            UNION ALL
            SELECT row_key, tree_id, if(input <= threshold, left_child, right_child)
            FROM walk JOIN nodes USING (tree_id, place) JOIN inputs USING (row_key, feature)),
        scores AS (
            SELECT row_key, sum(vote)::DOUBLE / count(vote) AS model_score
            FROM walk JOIN nodes USING (tree_id, place) GROUP BY row_key)
        SELECT * EXCLUDE (row_key) FROM given LEFT JOIN scores USING (row_key))"""


def build_decision_sql(rows: str, threshold: str = "0.6") -> str:
    """Scored rows with their flags, anomaly score and severity."""
    return f"""(
        SELECT *, (ml_score >= {threshold})::INT AS is_fraud_ml,
            {AMOUNT_RULE}::INT AS high_amount_flag, {ZERO_BALANCE_RULE}::INT AS zero_balance_mismatch,
            (high_amount_flag = 1 OR zero_balance_mismatch = 1)::INT AS rule_flag,
            ml_score + 0.3 * high_amount_flag + 0.2 * zero_balance_mismatch AS anomaly_score,
            (is_fraud_ml = 1 OR rule_flag = 1)::INT AS is_fraud_final,
            CASE WHEN is_fraud_final IS DISTINCT FROM 1 THEN 'none'
                WHEN ml_score >= 0.9 OR high_amount_flag = 1 THEN 'critical'
                WHEN ml_score >= 0.6 OR rule_flag = 1 THEN 'high'
                WHEN ml_score >= 0.4 THEN 'medium' ELSE 'low' END AS severity
        FROM {rows})"""


HAS_PREDICTION_AND_LABEL = "is_fraud_ml IN (0, 1) AND is_fraud_true IN (0, 1)"
PERFORMANCE_METRICS = f"""
    {count_where(HAS_PREDICTION_AND_LABEL)} AS total_predictions,
    {count_where("is_fraud_ml = 1 AND is_fraud_true = 1")} AS true_positives,
    {count_where("is_fraud_ml = 1 AND is_fraud_true = 0")} AS false_positives,
    {count_where("is_fraud_ml = 0 AND is_fraud_true = 0")} AS true_negatives,
    {count_where("is_fraud_ml = 0 AND is_fraud_true = 1")} AS false_negatives,
    {safe_divide("true_positives", "true_positives + false_positives")} AS precision_value,
    {safe_divide("true_positives", "true_positives + false_negatives")} AS recall_value,
    {safe_divide("2 * true_positives", "total_predictions + true_positives - true_negatives")}
        AS f1_score,
    {safe_divide("true_positives + true_negatives", "total_predictions")} AS accuracy"""
