"""Batch processing of scoring requests, each holding an ``entries`` array of transactions.

A request is accepted or rejected as a whole. Its array is scored without being exploded, so
preserving entry order and computing request totals require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    flatten,
    forall,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ledgersift.functions.display import format_risk_sentence
from ledgersift.functions.numbers import all_not_null, round_half_up
from ledgersift.functions.risk import risk_level
from ledgersift.models.forest import Forest, top_features
from ledgersift.models.shapley import ranked_shapley_values
from ledgersift.schema import FEATURE_COLUMNS

SCORE = "score"
BATCH = "batch"
EXPLAIN = "explain"

REPORTED_DECIMALS = 4


def filter_by_endpoint(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests sent to any of the given endpoints."""
    return requests_df.filter(col("endpoint").isin(*endpoints))


def missing_fields(requests_df: DataFrame) -> DataFrame:
    """Return one row per missing feature of each entry.

    A null ``entries`` array is reported as entry -1 with the missing field 'entries'.
    """

    def build_error(entry_no: Column, field: str) -> Column:
        return struct(entry_no.alias("entry_no"), lit(field).alias("missing_field"))

    def find_entry_errors(entry: Column, entry_no: Column) -> Column:
        field_errors = [
            when(entry[name].isNull(), build_error(entry_no, name))
            for name in FEATURE_COLUMNS
        ]
        return array_compact(array(*field_errors))

    entry_errors = flatten(transform("entries", find_entry_errors))
    errors = coalesce(entry_errors, array(build_error(lit(-1), "entries")))
    return (
        requests_df.filter(~_is_valid())
        .withColumn("problems", errors)
        .withColumn("request_errors", size("problems"))
        .select("request_id", inline("problems"), "endpoint", "request_errors")
    )


def score_entries(
    requests_df: DataFrame, forest: Forest, threshold: float
) -> DataFrame:
    """Score valid requests, returning each entry's prediction, top features and request totals."""
    scored_df = _with_scores(
        requests_df.filter(_is_valid()), col("entries"), forest, threshold
    )
    total_cols = ["total_scored", "total_flagged"]
    pairs = posexplode(arrays_zip("entries", "scores")).alias("entry_no", "pair")
    entries_df = scored_df.select("request_id", *total_cols, pairs).select(
        "*", "pair.entries.*"
    )
    probability, is_fraud, level = _prediction_columns(col("pair.scores"), threshold)
    top_contributions = arrays_zip("top.feature", "top.contribution")
    return entries_df.withColumn("top", top_features(forest.inputs)).select(
        "request_id",
        "entry_no",
        "transaction_id",
        probability,
        is_fraud,
        lit(threshold).alias("threshold_used"),
        level,
        top_contributions.alias("top_features"),
        *total_cols,
    )


def build_responses(
    requests_df: DataFrame, forest: Forest, threshold: float
) -> DataFrame:
    """Build one response per request: 'ok' with ordered results and totals, or 'rejected'."""

    def build_result(entry: Column, score: Column) -> Column:
        transaction_id = entry["transaction_id"].alias("transaction_id")
        return struct(transaction_id, *_prediction_columns(score, threshold))

    scored_df = _with_scores(
        requests_df, when(_is_valid(), col("entries")), forest, threshold
    )
    return scored_df.select(
        "request_id",
        when(col("scores").isNull(), "rejected").otherwise("ok").alias("status"),
        zip_with("entries", "scores", build_result).alias("results"),
        "total_scored",
        "total_flagged",
    )


def explain_entries(
    requests_df: DataFrame, background_df: DataFrame, forest: Forest, threshold: float
) -> DataFrame:
    """Explain each entry of the valid requests.

    Returns six rows per entry, one per feature, with its Shapley value and a text explanation.
    """
    entries_df = (
        requests_df.filter(_is_valid())
        .select("request_id", posexplode("entries").alias("entry_no", "entry"))
        .select("request_id", "entry_no", "entry.*")
    )
    score = col("model_score")
    rounded_contribution = round_half_up(col("contribution"), REPORTED_DECIMALS)
    return ranked_shapley_values(entries_df, background_df, forest).select(
        "request_id",
        "entry_no",
        "feature",
        "transaction_id",
        "contribution",
        "base_value",
        score.alias("fraud_probability"),
        (score >= threshold).alias("is_fraud"),
        risk_level(score).alias("risk_level"),
        format_risk_sentence(col("feature"), rounded_contribution).alias("sentence"),
    )


def _is_valid() -> Column:
    has_all_features = forall(
        "entries",
        lambda entry: all_not_null(*(entry[name] for name in FEATURE_COLUMNS)),
    )
    return coalesce(has_all_features, lit(False))


def _with_scores(
    requests_df: DataFrame, entries: Column, forest: Forest, threshold: float
) -> DataFrame:
    flagged_scores = F.filter("scores", lambda score: score >= threshold)
    return requests_df.withColumn("scores", forest.score_lists(entries)).withColumns(
        {
            "total_scored": array_size("scores"),
            "total_flagged": array_size(flagged_scores),
        }
    )


def _prediction_columns(score: Column, threshold: float) -> list[Column]:
    return [
        round_half_up(score, REPORTED_DECIMALS).alias("fraud_probability"),
        (score >= threshold).alias("is_fraud"),
        risk_level(score).alias("risk_level"),
    ]
