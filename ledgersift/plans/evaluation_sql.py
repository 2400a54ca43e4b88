"""Model evaluation queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import (
    AMOUNT_RULE,
    HAS_NUMERIC_FEATURES,
    HOLDOUT,
    ZERO_BALANCE_RULE,
    count_where,
    safe_divide,
    scored,
)

_VALID_ROWS_CTE = f"used AS (SELECT * FROM {HOLDOUT} WHERE is_fraud IN (0, 1) AND ml_score IS NOT NULL)"

_QUALITY_METRICS = f"""{safe_divide("tp", "tp + fp")} AS precision_value,
    {safe_divide("tp", "tp + fn")} AS recall_value, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1_score"""

_CURVE_POINTS_CTES = f"""
    totals AS (
        SELECT {count_where("is_fraud = 1")} AS frauds, {count_where("is_fraud = 0")} AS legit
        FROM used),
    points AS (
        SELECT row_number() OVER down AS point_no, ml_score AS threshold,
            {count_where("is_fraud = 1")} AS new_tp, {count_where("is_fraud = 0")} AS new_fp,
            sum(new_tp) OVER down::BIGINT AS tp, sum(new_fp) OVER down::BIGINT AS fp
        FROM used GROUP BY ml_score WINDOW down AS (ORDER BY ml_score DESC))"""

_AREAS = """
    SELECT frauds + legit AS txn_count, frauds, frauds / nullif(txn_count, 0) AS prevalence,
        (SELECT sum(new_fp * (tp - new_tp / 2)) FROM points) / nullif(frauds * legit, 0) AS roc_auc,
        CASE WHEN frauds * legit > 0 THEN (SELECT sum(new_tp * tp / (tp + fp)) FROM points) / frauds
            END AS average_precision
    FROM totals"""


def _confusion_counts(
    group_expr: str, flag_condition: str = "ml_score >= threshold"
) -> str:
    return f"""(
        SELECT cases.*, {count_where(f"is_fraud = 1 AND {flag_condition}")} AS tp,
            {count_where(f"is_fraud = 0 AND {flag_condition}")} AS fp,
            {count_where("is_fraud = 1")} - tp AS fn, {count_where("is_fraud = 0")} - fp AS tn
        FROM (SELECT {group_expr}) cases LEFT JOIN used ON true GROUP BY 1)"""


_TUNED_THRESHOLD_COUNTS = _confusion_counts("0.9::DOUBLE AS threshold")

EVALUATE_STORED_MODEL = f"""
    WITH used AS (
        SELECT is_fraud, model_score AS ml_score FROM {scored("labelled_transactions", "row_id")}
        WHERE is_fraud IN (0, 1) AND {HAS_NUMERIC_FEATURES}),
    {_CURVE_POINTS_CTES}
    SELECT
        unnest(['ROC-AUC', 'Average Precision (PR-AUC)', 'Best Threshold', 'Accuracy',
            'Precision (Fraud)', 'Recall (Fraud)', 'F1 Score (Fraud)', 'True Positives',
            'False Positives', 'False Negatives (missed)', 'True Negatives']) AS metric,
        unnest([roc_auc, average_precision, threshold, {safe_divide("tp + tn", "txn_count")},
            precision_value, recall_value, f1_score, tp, fp, fn, tn]) AS metric_value
    FROM ({_AREAS}), (SELECT *, {_QUALITY_METRICS} FROM {_TUNED_THRESHOLD_COUNTS})"""

CONFUSION_MATRIX = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT actual, predicted, {count_where("(ml_score >= 0.9)::INT = predicted")} AS txn_count,
        {safe_divide("txn_count", "count(is_fraud)")} AS class_share
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
    LEFT JOIN used ON is_fraud = actual GROUP BY actual, predicted"""

BINARY_METRICS = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT *, {_QUALITY_METRICS}, {safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy,
        {safe_divide("fp", "fp + tn")} AS false_positive_rate,
        {safe_divide("fn", "fn + tp")} AS false_negative_rate
    FROM {_confusion_counts("unnest([0.5, 0.6, 0.9])::DOUBLE AS threshold")}"""

CLASSIFICATION_REPORT = f"""
    WITH {_VALID_ROWS_CTE}, counts AS {_TUNED_THRESHOLD_COUNTS},
    classes AS (
        SELECT report_row, {_QUALITY_METRICS}, tp + fn AS support
        FROM (SELECT 'Fraud' AS report_row, tp, fp, fn FROM counts
            UNION ALL SELECT 'Legit', tn, fn, fp FROM counts))
    SELECT * FROM classes
    UNION ALL
    SELECT 'accuracy', NULL, NULL, {safe_divide("tp + tn", "tp + fp + fn + tn")}, tp + fp + fn + tn
    FROM counts
    UNION ALL
    SELECT 'macro avg', avg(precision_value), avg(recall_value), avg(f1_score), sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'weighted avg', {safe_divide("sum(precision_value * support)", "sum(support)")},
        {safe_divide("sum(recall_value * support)", "sum(support)")},
        {safe_divide("sum(f1_score * support)", "sum(support)")}, sum(support)::BIGINT
    FROM classes"""

THRESHOLD_SWEEP = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT threshold, tp + fp AS flagged, tp, {_QUALITY_METRICS},
        row_number() OVER (ORDER BY f1_score DESC, threshold) = 1 AS is_best
    FROM {_confusion_counts("unnest(range(10, 100, 5)) / 100 AS threshold")}"""

BEST_THRESHOLD = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT *, {_QUALITY_METRICS} FROM {_confusion_counts("unnest(range(1, 10)) / 10 AS threshold")}
    ORDER BY f1_score DESC, threshold LIMIT 1"""

_STRATEGY_FLAGS = f"""((strategy <> 'Rules-Only' AND ml_score >= 0.9)
    OR (strategy <> 'ML-Only' AND ({AMOUNT_RULE} OR {ZERO_BALANCE_RULE})))"""

STRATEGY_COMPARISON = f"""
    WITH {_VALID_ROWS_CTE}
    SELECT strategy, tp + fp AS flagged, tp, tp + fn AS frauds, {_QUALITY_METRICS}
    FROM {_confusion_counts("unnest(['ML-Only', 'Rules-Only', 'Hybrid']) AS strategy", _STRATEGY_FLAGS)}"""

SCORE_DENSITY_BY_CLASS = f"""
    WITH {_VALID_ROWS_CTE},
    ranges AS (
        SELECT is_fraud, count(*) AS class_rows, if(min(ml_score) = max(ml_score), 0.5, 0) AS pad,
            min(ml_score) - pad AS lo, max(ml_score) + pad AS hi, (hi - lo) / 50 AS width
        FROM used GROUP BY is_fraud),
    counts AS (
        SELECT is_fraud, least(floor((ml_score - lo) * 50 / (hi - lo)), 49)::INT AS bin_no,
            count(*) AS found
        FROM used JOIN ranges USING (is_fraud) GROUP BY ALL)
    SELECT is_fraud, bin_no, lo + bin_no * width AS bin_start, bin_start + width AS bin_end,
        coalesce(found, 0) AS txn_count, txn_count / (class_rows * width) AS density
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
    LEFT JOIN counts USING (is_fraud, bin_no)"""

AUC_AVERAGE_PRECISION = f"WITH {_VALID_ROWS_CTE}, {_CURVE_POINTS_CTES} {_AREAS}"

ROC_CURVE = f"""
    WITH {_VALID_ROWS_CTE}, {_CURVE_POINTS_CTES}
    SELECT point_no, threshold, tp, fp, tp / nullif(frauds, 0) AS tpr, fp / nullif(legit, 0) AS fpr,
        point_no <= 1
            OR [new_tp, new_fp] IS DISTINCT FROM lead([new_tp, new_fp]) OVER (ORDER BY point_no)
            AS plotted
    FROM (SELECT * FROM points UNION ALL SELECT 0, NULL, 0, 0, 0, 0), totals"""

PRECISION_RECALL_CURVE = f"""
    WITH {_VALID_ROWS_CTE}, {_CURVE_POINTS_CTES}
    SELECT curve.*, frauds / nullif(frauds + legit, 0) AS prevalence
    FROM (
        SELECT point_no, threshold, tp + fp AS flagged, tp / flagged AS precision_value,
            tp / nullif(frauds, 0) AS recall_value
        FROM points, totals
        UNION ALL SELECT 0, NULL, 0, 1, 0) curve, totals"""

OPERATING_POINT = f"""
    WITH {_VALID_ROWS_CTE}, {_CURVE_POINTS_CTES},
    candidates AS (SELECT * FROM points, totals WHERE frauds > 0 AND legit > 0)
    (SELECT 'roc' AS curve, threshold, tp, fp, fp / legit AS x_value, tp / frauds AS y_value
        FROM candidates ORDER BY abs(threshold - 0.9), threshold DESC LIMIT 1)
    UNION ALL
    (SELECT 'pr', threshold, tp, fp, tp / frauds, tp / (tp + fp)
        FROM candidates ORDER BY abs(threshold - 0.9), threshold LIMIT 1)"""
