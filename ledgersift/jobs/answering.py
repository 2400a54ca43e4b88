"""Batch processing of scoring requests. Rejected requests are stored and logged."""

from pyspark.sql import DataFrame

from ledgersift.functions.risk import TUNED_THRESHOLD
from ledgersift.models.forest import Forest
from ledgersift.models.shapley import SMALL_BACKGROUND_SIZE, background_sample
from ledgersift.operators import requests
from ledgersift.reporting import write_and_log_listing


def score_requests(
    requests_df: DataFrame,
    forest: Forest,
    rejects_path: str,
    threshold: float = TUNED_THRESHOLD,
) -> DataFrame:
    """Score every entry of the valid single and batch requests."""
    filtered_df = requests.filter_by_endpoint(
        requests_df, requests.SCORE, requests.BATCH
    )
    _report_rejected_requests(filtered_df, rejects_path)
    return requests.score_entries(filtered_df, forest, threshold)


def explain_requests(
    requests_df: DataFrame,
    alerts: DataFrame,
    forest: Forest,
    rejects_path: str,
    threshold: float = TUNED_THRESHOLD,
) -> DataFrame:
    """Explain every entry of the valid explain requests against a sample of past alerts."""
    filtered_df = requests.filter_by_endpoint(requests_df, requests.EXPLAIN)
    _report_rejected_requests(filtered_df, rejects_path)
    background = background_sample(alerts, SMALL_BACKGROUND_SIZE)
    return requests.explain_entries(filtered_df, background, forest, threshold)


def _report_rejected_requests(requests_df: DataFrame, path: str) -> None:
    write_and_log_listing(
        "Missing fields of rejected requests",
        requests.missing_fields(requests_df),
        path,
    )
