"""Column names and schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()
VARIANT = VariantType()

NUMERIC_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
FEATURE_COLUMNS = ("txn_type", *NUMERIC_COLUMNS)

# Producers reuse IDs, so a transaction is identified by a composite key of ID and timestamp.
TRANSACTION_KEY_COLUMNS = ("transaction_id", "txn_time")

# Maps table columns to their names in JSON messages and CSV headers, where the two differ.
WIRE_NAMES = {
    "txn_type": "type",
    "txn_time": "timestamp",
    "txn_location": "location",
    "oldbalanceorg": "oldbalanceOrg",
    "newbalanceorig": "newbalanceOrig",
    "oldbalancedest": "oldbalanceDest",
    "newbalancedest": "newbalanceDest",
}


def get_wire_name(column: str) -> str:
    """Return the name used for a table column in JSON messages and CSV headers."""
    return WIRE_NAMES.get(column, column)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str = "input"
) -> None:
    """Raise a ValueError listing any missing required columns."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source} lacks the required columns: {', '.join(missing)}")


_FEATURE_TYPES = {"txn_type": TEXT, **dict.fromkeys(NUMERIC_COLUMNS, DOUBLE)}
_DECISION_TYPES = {
    "ml_score": DOUBLE,
    "is_fraud_ml": INT,
    "high_amount_flag": INT,
    "zero_balance_mismatch": INT,
    "rule_flag": INT,
    "anomaly_score": DOUBLE,
    "severity": TEXT,
    "is_fraud_final": INT,
}

MESSAGE = build_schema(
    message_id=LONG, message_key=TEXT, broker_time=TIME, payload=TEXT
)

QUARANTINED = build_schema(
    message_id=LONG,
    broker_time=TIME,
    reason=TEXT,
    missing_fields=ArrayType(TEXT),
    payload=TEXT,
)

TRANSACTION = build_schema(
    transaction_id=TEXT, txn_time=TEXT, **_FEATURE_TYPES, is_fraud_true=DOUBLE
)

LABELLED = build_schema(row_id=LONG, **_FEATURE_TYPES, is_fraud=INT)

HOLDOUT_SCORE = build_schema(
    holdout_id=LONG, **_FEATURE_TYPES, ml_score=DOUBLE, is_fraud=INT
)

SCORING_REQUEST = build_schema(
    request_id=LONG,
    received_at=TIME,
    endpoint=TEXT,
    entries=ArrayType(build_schema(transaction_id=TEXT, **_FEATURE_TYPES)),
)

TEXT_FILE = build_schema(file_name=TEXT, file_text=TEXT)

SHOP_PAYMENT = build_schema(
    transaction_id=TEXT,
    user_id=TEXT,
    amount=DOUBLE,
    txn_location=TEXT,
    device_type=TEXT,
    merchant=TEXT,
    txn_time=TEXT,
    is_fraud=INT,
)

ARCHIVED_PAYMENT = StructType([*SHOP_PAYMENT, *build_schema(file_name=TEXT)])

SHOP_ALERT = StructType([*SHOP_PAYMENT, *build_schema(rule_score=INT)])

FILED_SHOP_ALERT = StructType([*SHOP_ALERT, *build_schema(file_name=TEXT)])

# Scoring stream output schema: the timestamp and label are still in the producer's raw format.
ALERT = build_schema(
    transaction_id=TEXT,
    txn_time=TEXT,
    **_FEATURE_TYPES,
    **_DECISION_TYPES,
    is_fraud_true=DOUBLE,
)

# Alert table schema: the timestamp is in epoch seconds and the label is an integer.
STORED_ALERT = build_schema(
    alert_id=LONG,
    transaction_id=TEXT,
    txn_time=DOUBLE,
    created_at=TIME,
    **_FEATURE_TYPES,
    **_DECISION_TYPES,
    is_fraud_true=INT,
)

SCORE_LOG = build_schema(
    message_id=LONG, is_fraud_true=INT, ml_score=DOUBLE, is_fraud_ml=INT
)

PERFORMANCE = build_schema(
    performance_id=LONG,
    recorded_at=TIME,
    window_minutes=INT,
    window_start=TIME,
    total_predictions=LONG,
    true_positives=LONG,
    false_positives=LONG,
    true_negatives=LONG,
    false_negatives=LONG,
    precision_value=DOUBLE,
    recall_value=DOUBLE,
    f1_score=DOUBLE,
    accuracy=DOUBLE,
)

# A cached explanation. ``update_id`` identifies its source update and breaks ties in later upserts.
EXPLANATION = build_schema(
    transaction_id=TEXT,
    explanation_id=LONG,
    explanation=TEXT,
    shap_values=TEXT,
    generated_at=TIME,
    update_id=LONG,
)

EXPLANATION_UPDATE = build_schema(
    update_id=LONG,
    transaction_id=TEXT,
    explanation=TEXT,
    shap_values=TEXT,
    generated_at=TIME,
)

MINUTE_ROLLUP = build_schema(
    minute_start=TIME, total_alerts=LONG, true_fraud=LONG, ml_flagged=LONG
)

SEVERITY_KPIS = build_schema(
    severity=TEXT,
    alerts=LONG,
    avg_score=DOUBLE,
    high_risk_alerts=LONG,
    total_amount=DOUBLE,
    newest_txn_time=DOUBLE,
)
