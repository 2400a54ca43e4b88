"""DuckDB SQL equivalents of the CSV alert file queries."""

from ledgersift.plans.shared_sql import (
    ALERT_COLUMNS,
    CLEAN_SEVERITY,
    count_where,
    parse_epoch_micros,
)


def _cell(name: str) -> str:
    return f"nullif(cells[list_position(header, '{name}')], '')"


def _finite_number(name: str) -> str:
    expr = f"try_cast({_cell(name)} AS DOUBLE)"
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _exact_int(expr: str) -> str:
    return f"CASE WHEN ({expr}) % 1 = 0 THEN try_cast({expr} AS INT) END"


_CELLS = r"""list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
    lambda cell: if(cell LIKE '"%', replace(regexp_extract(cell, '^"(.*?)"?$', 1), '""', '"'), cell)
)"""

_LINES = rf"""
    WITH split AS (
        SELECT file_name, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
        FROM (SELECT file_name, regexp_split_to_array(file_text, '\r?\n') AS lines
            FROM alert_files WHERE strlen(file_text) >= 10)),
    headers AS (
        SELECT file_name,
            list_transform({_CELLS}, lambda name: lower(split_part(name, '/', -1))) AS header
        FROM split WHERE line_no = 0 AND list_contains(header, 'transaction_id')),
    lines AS (
        SELECT *, {_CELLS} AS cells, len(cells) = len(header) AS is_good
        FROM split JOIN headers USING (file_name) WHERE line_no > 0 AND line <> ''),
    alerts AS (
        SELECT file_name, line_no::INT AS line_no, {_cell("transaction_id")} AS transaction_id,
            {_cell("timestamp")} AS txn_time, {_cell("type")} AS txn_type,
            {_finite_number("amount")} AS amount,
            {_finite_number("oldbalanceorg")} AS oldbalanceorg,
            {_finite_number("newbalanceorig")} AS newbalanceorig,
            {_finite_number("oldbalancedest")} AS oldbalancedest,
            {_finite_number("newbalancedest")} AS newbalancedest,
            {_finite_number("ml_score")} AS ml_score,
            {_exact_int(_finite_number("is_fraud_ml"))} AS is_fraud_ml,
            {_exact_int(_finite_number("high_amount_flag"))} AS high_amount_flag,
            {_exact_int(_finite_number("zero_balance_mismatch"))} AS zero_balance_mismatch,
            {_exact_int(_finite_number("rule_flag"))} AS rule_flag,
            {_finite_number("anomaly_score")} AS anomaly_score, {_cell("severity")} AS severity,
            {_exact_int(_finite_number("is_fraud_final"))} AS is_fraud_final,
            {_finite_number("is_fraud_true")} AS is_fraud_true
        FROM lines WHERE is_good)"""

_IS_FIRST_COPY = """row_number() OVER (
    PARTITION BY transaction_id, txn_time ORDER BY file_name, line_no) = 1"""

READ_ALERT_FILES = (
    f"{_LINES} SELECT * REPLACE ({CLEAN_SEVERITY} AS severity) FROM alerts"
)

READ_SHOP_ALERT_FILES = f"""{_LINES}
    SELECT file_name, line_no::INT AS line_no, {_cell("transaction_id")} AS transaction_id,
        {_cell("user_id")} AS user_id, {_finite_number("amount")} AS amount,
        {_cell("location")} AS txn_location, {_cell("device_type")} AS device_type,
        {_cell("merchant")} AS merchant, {_cell("timestamp")} AS txn_time,
        {_exact_int(_finite_number("is_fraud"))} AS is_fraud, {_exact_int(_finite_number("rule_score"))} AS rule_score
    FROM lines WHERE is_good AND list_contains(header, 'merchant')"""

ALERT_FILE_INVENTORY = f"""{_LINES}
    SELECT file_name, any_value(strlen(file_text)) AS size_bytes,
        CASE WHEN size_bytes IS NULL THEN 'unreadable' WHEN size_bytes < 10 THEN 'tiny'
            WHEN count(headers.header) = 0 THEN 'no_header'
            WHEN count(line) = 0 THEN 'header_only' ELSE 'ok' END AS status,
        {count_where("is_good")} AS good_lines, {count_where("NOT is_good")} AS bad_lines
    FROM alert_files LEFT JOIN headers USING (file_name) LEFT JOIN lines USING (file_name)
    GROUP BY file_name"""

MIGRATE_ALERT_FILES = f"""{_LINES},
    typed AS (
        SELECT * REPLACE (({parse_epoch_micros("txn_time")}) / 1e6 AS txn_time,
            {_exact_int("is_fraud_true")} AS is_fraud_true)
        FROM alerts)
    SELECT {ALERT_COLUMNS} FROM typed
    WHERE NOT EXISTS (
        SELECT 1 FROM fraud_alerts held
        WHERE held.transaction_id IS NOT DISTINCT FROM typed.transaction_id
            AND held.txn_time IS NOT DISTINCT FROM typed.txn_time)
    QUALIFY {_IS_FIRST_COPY}"""

ALERT_FILES_DASHBOARD = f"""{_LINES}
    SELECT count(*) AS total_alerts, avg(ml_score) AS avg_score,
        {count_where("ml_score >= 0.9")} AS high_risk_alerts,
        {count_where("lower(severity) = 'critical'")} AS critical_alerts,
        {count_where("rule_flag = 1")} AS rule_alerts
    FROM (SELECT * FROM alerts QUALIFY {_IS_FIRST_COPY})"""
