"""Tests for scoring request validation and responses."""

import pytest

from ledgersift.jobs import answering
from ledgersift.operators import requests
from ledgersift.schema import FEATURE_COLUMNS, SCORING_REQUEST
from tests import made_up
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_tuples,
    parse_utc,
)

MODEL = made_up.RandomModel(trees=7, depth=4)
ROWS = MODEL.transactions(40)
ENTRIES = [(f"t{index}", *row) for index, row in enumerate(ROWS)]
INCOMPLETE_ENTRY = (None, None, 1.0, 1.0, 1.0, 1.0, None)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    return MODEL.save(spark, tmp_path_factory.mktemp("model"))


@pytest.fixture
def received(spark):
    api_calls = [
        ("batch", ENTRIES),
        ("batch", None),
        ("batch", []),
        ("batch", [ENTRIES[0], INCOMPLETE_ENTRY]),
        ("score", ENTRIES[5:6]),
        ("explain", [None]),
        ("explain", ENTRIES[:1]),
        ("Batch", ENTRIES[:1]),
    ]
    rows = [
        (request_id, parse_utc("2025-03-11"), *call)
        for request_id, call in enumerate(api_calls)
    ]
    return create_df(spark, SCORING_REQUEST, rows).coalesce(1)


def test_every_missing_field_is_listed(received):
    assert collect_tuples(requests.missing_fields(received)) == [
        (1, -1, "entries", "batch", 1),
        (3, 1, "txn_type", "batch", 2),
        (3, 1, "newbalancedest", "batch", 2),
        *((5, 0, name, "explain", 6) for name in FEATURE_COLUMNS),
    ]


def test_entry_scores_are_independent_of_batch(spark, received, model, tmp_path):
    scored_df = answering.score_requests(
        received, model, str(tmp_path / "rejected"), threshold=0.5
    )
    scores = [MODEL.score(row) for row in ROWS]
    flagged_count = sum(score >= 0.5 for score in scores)
    predictions = [(round(score, 4), score >= 0.5) for score in scores]
    expected = [
        (0, entry_no, *prediction, 40, flagged_count)
        for entry_no, prediction in enumerate(predictions)
    ]
    expected.append((4, 0, *predictions[5], 1, int(scores[5] >= 0.5)))
    columns = ["request_id", "entry_no", "fraud_probability", "is_fraud"]
    assert_same_rows(
        collect_tuples(scored_df, *columns, "total_scored", "total_flagged"), expected
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert set(collect_tuples(rejected_df, "request_id")) == {(1,), (3,)}


def test_responses_preserve_order_and_reject_invalid_requests_entirely(received, model):
    responses = collect_dicts(
        requests.build_responses(
            requests.filter_by_endpoint(received, "batch"), model, 0.9
        )
    )
    assert [(row["status"], row["total_scored"]) for row in responses] == [
        ("ok", 40),
        ("rejected", None),
        ("ok", 0),
        ("rejected", None),
    ]
    results = [tuple(result.values())[:2] for result in responses[0]["results"]]
    assert results == [
        (entry[0], round(MODEL.score(entry[1:]), 4)) for entry in ENTRIES
    ]
    assert [row["results"] for row in responses[1:]] == [None, [], None]


def test_explanations_are_additive_and_describe_each_contribution(
    spark, received, model, tmp_path, reports
):
    alerts_df = made_up.alerts(
        spark, *(dict(zip(FEATURE_COLUMNS, row)) for row in ROWS)
    )
    explanations = collect_dicts(
        answering.explain_requests(received, alerts_df, model, str(tmp_path / "no"))
    )
    assert sorted(row["feature"] for row in explanations) == sorted(FEATURE_COLUMNS)
    base_value = sum(map(MODEL.score, ROWS)) / len(ROWS)
    total_contribution = sum(row["contribution"] for row in explanations)
    assert base_value + total_contribution == pytest.approx(MODEL.score(ROWS[0]))
    for row in explanations:
        direction = "increases" if round(row["contribution"], 4) > 0 else "decreases"
        magnitude = abs(row["contribution"])
        assert (
            row["sentence"]
            == f"{row['feature']} {direction} fraud risk by {magnitude:.4f}"
        )
    assert "oldbalancedest" in reports.text
