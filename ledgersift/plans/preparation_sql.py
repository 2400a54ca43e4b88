"""Data profiling and feature encoding queries in DuckDB SQL."""

from ledgersift.plans.shared_sql import count_where
from ledgersift.schema import LABELLED, NUMERIC_COLUMNS

LABELLED_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {index} AS column_no,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS total_rows,
        count({field.name}) AS non_null_rows, total_rows - non_null_rows AS null_rows
    FROM labelled_transactions""" for index, field in enumerate(LABELLED)
)

LABEL_DISTRIBUTION = f"""
    SELECT is_fraud, count(*) AS txn_count, labelled_rows, txn_count / labelled_rows AS label_share,
        frauds / labelled_rows AS fraud_ratio
    FROM labelled_transactions, (
        SELECT count(is_fraud) AS labelled_rows, {count_where("is_fraud = 1")} AS frauds
        FROM labelled_transactions)
    WHERE is_fraud IS NOT NULL GROUP BY is_fraud, labelled_rows, frauds"""

_STANDARDISED = ", ".join(f"""({name} - (SELECT avg({name}) FROM labelled_transactions))
        / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM labelled_transactions)
        AS z_{name}""" for name in NUMERIC_COLUMNS)

ENCODE_FEATURES = f"""
    SELECT holdout_id,
        list_transform(types, lambda known: (known IS NOT DISTINCT FROM txn_type)::INT)
            AS type_indicators,
        {_STANDARDISED}
    FROM holdout_scores, (
        SELECT coalesce(list(DISTINCT txn_type ORDER BY txn_type), []) AS types
        FROM labelled_transactions WHERE txn_type IS NOT NULL)"""
