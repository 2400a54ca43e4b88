"""Alert explanation queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import (
    FEATURES,
    HAS_NUMERIC_FEATURES,
    NEWEST_FIRST,
    round_half_up,
)


def _candidates_for_policy(
    policy: str, condition: str, limit_clause: str, fallback_order: str
) -> str:
    select_list = f"'{policy}' AS policy, alert_id, transaction_id, txn_time"
    return f"""
        (SELECT {select_list}, false AS is_fallback FROM fraud_alerts WHERE {condition}
            ORDER BY {NEWEST_FIRST} {limit_clause})
        UNION ALL
        (SELECT {select_list}, true FROM fraud_alerts
            WHERE NOT EXISTS (SELECT 1 FROM fraud_alerts WHERE {condition})
            ORDER BY {fallback_order} LIMIT 100)"""


_CRITICAL = "is_fraud_ml = 1 OR lower(severity) = 'critical'"
_SEVERE = f"{_CRITICAL} OR lower(severity) = 'high'"

EXPLAIN_CANDIDATES = f"""
    {_candidates_for_policy("model_or_critical", _CRITICAL, "", "txn_time NULLS FIRST, alert_id DESC")}
    UNION ALL {_candidates_for_policy("model_or_severe", _SEVERE, "LIMIT 100", NEWEST_FIRST)}
    UNION ALL {_candidates_for_policy("model_only", "is_fraud_ml = 1", "LIMIT 100", NEWEST_FIRST)}"""

BACKGROUND_SAMPLE = f"""
    SELECT row_number() OVER (ORDER BY md5(alert_id::VARCHAR))::INT AS sample_no, alert_id,
        {FEATURES}
    FROM fraud_alerts WHERE txn_type IS NOT NULL AND {HAS_NUMERIC_FEATURES} QUALIFY sample_no <= 200"""

LOOKUP_EXPLANATIONS = """
    SELECT alert_id, transaction_id, explanation, generated_at,
        coalesce(explanation, '') <> '' AS cache_hit
    FROM fraud_alerts LEFT JOIN cached_explanations USING (transaction_id)"""

PENDING_EXPLANATIONS = f"""
    SELECT transaction_id, if(generated_at IS NULL, 'not_cached', 'blank') AS reason,
        count(*) AS flagged_alerts, first(alert_id ORDER BY {NEWEST_FIRST}) AS alert_id
    FROM fraud_alerts LEFT JOIN cached_explanations USING (transaction_id)
    WHERE is_fraud_ml = 1 AND transaction_id IS NOT NULL AND coalesce(explanation, '') = ''
    GROUP BY 1, 2"""

EXPLANATION_SENTENCES = f"""
    WITH entries AS (
        SELECT transaction_id, entry.key AS feature,
            CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(entry.value AS DOUBLE) END AS contribution
        FROM cached_explanations, json_each(try_cast(shap_values AS JSON)) entry
        WHERE json_type(try_cast(shap_values AS JSON)) = 'OBJECT'),
    worded AS (
        SELECT *, if(contribution > 0, 'increases', 'decreases') AS verb,
            {round_half_up("abs(contribution)", 4)}::VARCHAR AS size
        FROM entries WHERE isfinite(contribution))
    SELECT transaction_id,
        row_number() OVER (PARTITION BY transaction_id ORDER BY abs(contribution) DESC, feature)
            ::INT AS feature_rank,
        feature, contribution, concat(feature, ' ', verb, ' fraud risk by ', size) AS sentence,
        concat('  - ', feature, ': ', if(contribution < 0, '-', '+'), size, ' (', verb,
            ' fraud risk)') AS prompt_line
    FROM worded QUALIFY feature_rank <= 6"""
