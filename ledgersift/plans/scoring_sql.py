"""DuckDB SQL reference queries for transaction scoring."""

from ledgersift.plans.shared_sql import (
    ALERT_COLUMNS,
    ALERTS,
    AMOUNT_RULE,
    CONTRIBUTION,
    HAS_NUMERIC_FEATURES,
    HOLDOUT,
    TRANSACTIONS,
    ZERO_BALANCE_RULE,
    count_where,
    build_decision_sql,
    risk_level,
    scored,
)

_SCORED_MESSAGES = (
    f"(SELECT *, model_score AS ml_score FROM {scored(TRANSACTIONS, 'message_id')})"
)
DECIDED_MESSAGES = build_decision_sql(_SCORED_MESSAGES)

SCORE_MESSAGE_BACKLOG = (
    f"SELECT {ALERT_COLUMNS} FROM {DECIDED_MESSAGES} WHERE is_fraud_final = 1"
)

SCORE_TRANSACTIONS = f"""
    SELECT row_id, model_score AS ml_score, (model_score >= 0.5)::INT AS predicted,
        {risk_level("model_score")} AS risk_level
    FROM {scored("labelled_transactions", "row_id")}"""

FEATURE_CONTRIBUTIONS = f"""
    SELECT row_id,
        row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature_no)::INT
            AS feature_rank,
        feature, contribution
    FROM (SELECT *, {CONTRIBUTION} AS contribution FROM labelled_transactions, model_features)
    WHERE {HAS_NUMERIC_FEATURES} QUALIFY feature_rank <= 6"""

RESCORE_ALERT_HISTORY = f"""
    SELECT alert_id, ml_score AS old_score, model_score AS new_score,
        new_score - old_score AS score_change,
        CASE WHEN score_change IS NULL THEN 'unknown'
            WHEN old_score >= 0.6 THEN if(new_score >= 0.6, 'confirmed', 'dropped')
            ELSE if(new_score >= 0.6, 'raised', 'quiet') END AS outcome,
        is_fraud_true
    FROM {scored(ALERTS, "alert_id")}"""

HYBRID_DECISIONS = f"""
    SELECT holdout_id, is_fraud_ml, high_amount_flag, zero_balance_mismatch, rule_flag,
        anomaly_score, is_fraud_final, severity
    FROM {build_decision_sql(HOLDOUT)}"""

_HOLDOUT_BY_THRESHOLD = (
    f"(SELECT *, unnest([0.3, 0.5, 0.6, 0.9])::DOUBLE AS threshold FROM {HOLDOUT})"
)
SEVERITY_BY_THRESHOLD = f"""
    SELECT threshold, severity, count(*) AS txn_count, {count_where("is_fraud = 1")} AS frauds
    FROM {build_decision_sql(_HOLDOUT_BY_THRESHOLD, "threshold")} GROUP BY ALL"""

RULE_HITS_BY_TYPE = f"""
    SELECT txn_type, count(*) AS txn_count, {count_where(AMOUNT_RULE)} AS high_amount_hits,
        {count_where(ZERO_BALANCE_RULE)} AS zero_balance_hits, {count_where("fires")} AS rule_hits,
        {count_where("is_fraud = 1")} AS frauds,
        {count_where("is_fraud = 1 AND fires")} AS frauds_caught
    FROM (SELECT *, {AMOUNT_RULE} OR {ZERO_BALANCE_RULE} AS fires FROM labelled_transactions)
    GROUP BY txn_type"""

RISK_BAND_SUMMARY = f"""
    SELECT risk_level, count(holdout_id) AS txn_count, txn_count - count(ml_score) AS unscored,
        coalesce(sum(amount), 0) AS total_amount, {count_where("is_fraud = 1")} AS frauds,
        frauds / nullif({count_where("is_fraud IN (0, 1)")}, 0) AS fraud_rate
    FROM (SELECT unnest(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'MINIMAL']) AS risk_level)
    LEFT JOIN {HOLDOUT} ON risk_level = {risk_level("ml_score")}
    GROUP BY risk_level"""
