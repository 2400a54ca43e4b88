"""Fraud score thresholds, risk levels and severities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

from ledgersift.functions.numbers import nan_to_null

# Minimum scores for classifying a transaction as fraud: the classifier default, the alert
# stream threshold, and the tuned threshold for scoring requests and evaluation.
DEFAULT_THRESHOLD = 0.5
STREAM_THRESHOLD = 0.6
TUNED_THRESHOLD = 0.9

# Minimum score for each risk level.
RISK_LEVELS = {"CRITICAL": 0.9, "HIGH": 0.7, "MEDIUM": 0.5, "LOW": 0.3, "MINIMAL": 0.0}

SEVERITIES = ("critical", "high", "medium", "low", "none")
UNKNOWN_SEVERITY = "unknown"


def score_or_null() -> Column:
    """Return the ``ml_score`` column with NaN replaced by null."""
    return nan_to_null("ml_score")


def risk_level(score: Column) -> Column:
    """Map a score to its risk level. Null and NaN map to MINIMAL."""
    clean_score = nan_to_null(score)
    cases = [
        when(clean_score >= min_score, level)
        for level, min_score in RISK_LEVELS.items()
    ]
    return coalesce(*cases, lit("MINIMAL"))


def normalize_severity() -> Column:
    """Lowercase the ``severity`` column, replacing null with 'unknown'."""
    return coalesce(lower("severity"), lit(UNKNOWN_SEVERITY))


def clean_severity() -> Column:
    """Lowercase the ``severity`` column, replacing values not in ``SEVERITIES`` with 'unknown'."""
    severity = lower("severity")
    return when(severity.isin(*SEVERITIES), severity).otherwise(UNKNOWN_SEVERITY)
