"""DuckDB SQL reference queries for scoring requests."""

from ledgersift.plans.shared_sql import (
    CONTRIBUTION,
    count_where,
    round_half_up,
    risk_level,
    scored,
)

_ENTRIES = """(
    SELECT request_id, endpoint, (generate_subscripts(entries, 1) - 1)::INT AS entry_no,
        unnest(entries, recursive := true)
    FROM scoring_requests)"""

INVALID_REQUESTS = f"""
    SELECT *, count(*) OVER (PARTITION BY request_id)::INT AS request_errors
    FROM (
        SELECT request_id, entry_no,
            unnest(list_where(
                ['txn_type', 'amount', 'oldbalanceorg', 'newbalanceorig', 'oldbalancedest',
                    'newbalancedest'],
                [txn_type IS NULL, amount IS NULL, oldbalanceorg IS NULL, newbalanceorig IS NULL,
                    oldbalancedest IS NULL, newbalancedest IS NULL])) AS missing_field,
            endpoint
        FROM {_ENTRIES}
        UNION ALL
        SELECT request_id, -1, 'entries', endpoint FROM scoring_requests WHERE entries IS NULL)"""

_IS_VALID = f"request_id NOT IN (SELECT request_id FROM ({INVALID_REQUESTS}))"

_PREDICTIONS = f"""(
    SELECT *, {round_half_up("model_score", 4)}::DOUBLE AS fraud_probability,
        model_score >= 0.9 AS is_fraud, {risk_level("model_score")} AS risk_level
    FROM {scored(_ENTRIES, "[request_id, entry_no]")} WHERE {_IS_VALID})"""

SCORE_REQUEST_BATCHES = f"""
    WITH weightiest AS (
        SELECT request_id, entry_no,
            list(struct_pack(feature, contribution) ORDER BY contribution DESC, feature_no)[:6]
                AS top_features
        FROM (SELECT *, {CONTRIBUTION} AS contribution FROM {_ENTRIES}, model_features)
        GROUP BY ALL)
    SELECT request_id, entry_no, transaction_id, fraud_probability, is_fraud,
        0.9::DOUBLE AS threshold_used, risk_level, top_features,
        count(*) OVER request::INT AS total_scored,
        {count_where("is_fraud")} OVER request::INT AS total_flagged
    FROM {_PREDICTIONS} JOIN weightiest USING (request_id, entry_no)
    WHERE endpoint IN ('score', 'batch') WINDOW request AS (PARTITION BY request_id)"""

REQUEST_BATCH_RESPONSES = f"""
    WITH gathered AS (
        SELECT request_id, {count_where("is_fraud")} AS flagged,
            list(struct_pack(transaction_id, fraud_probability, is_fraud, risk_level)
                ORDER BY entry_no) AS answers
        FROM {_PREDICTIONS} GROUP BY request_id)
    SELECT request_id, if(is_valid, 'ok', 'rejected') AS status,
        CASE WHEN is_valid THEN coalesce(answers, []) END AS results,
        len(results)::INT AS total_scored,
        CASE WHEN is_valid THEN coalesce(flagged, 0)::INT END AS total_flagged
    FROM (SELECT *, {_IS_VALID} AS is_valid FROM scoring_requests WHERE endpoint = 'batch')
    LEFT JOIN gathered USING (request_id)"""
