"""Queries that validate scoring requests and build their responses."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.risk import TUNED_THRESHOLD
from ledgersift.jobs import answering
from ledgersift.models.forest import Forest
from ledgersift.operators import requests
from ledgersift.plans.inputs import read_table
from ledgersift.sources.storage import new_scratch_path


def invalid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields missing from each request."""
    return requests.missing_fields(read_table(spark, data_dir, "scoring_requests"))


def score_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probability, decision, risk level and top features per entry in valid requests."""
    return answering.score_requests(
        read_table(spark, data_dir, "scoring_requests"),
        Forest(spark, data_dir),
        new_scratch_path(spark, "rejected-requests"),
    )


def request_batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested response for each batch request."""
    batches_df = requests.filter_by_endpoint(
        read_table(spark, data_dir, "scoring_requests"), requests.BATCH
    )
    return requests.build_responses(
        batches_df, Forest(spark, data_dir), TUNED_THRESHOLD
    )


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score and exact per-feature Shapley values for valid explain requests."""
    return answering.explain_requests(
        read_table(spark, data_dir, "scoring_requests"),
        read_table(spark, data_dir, "fraud_alerts"),
        Forest(spark, data_dir),
        new_scratch_path(spark, "rejected-requests"),
    )
