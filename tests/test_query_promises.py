"""Check catalog query contracts on the sample tables and against hand-computed results."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from ledgersift.jobs import explaining
from ledgersift.models.analysts import HostedAnalyst, TemplateAnalyst
from ledgersift.operators.labels import filter_usable_rows
from ledgersift.operators.latency import hourly_latency
from ledgersift.operators.prompts import SECTIONS
from ledgersift.plans.catalog import all_queries
from ledgersift.plans.inputs import read_table
from ledgersift.schema import (
    EXPLANATION,
    FEATURE_COLUMNS,
    HOLDOUT_SCORE,
    LABELLED,
    NUMERIC_COLUMNS,
)
from ledgersift.sources.tables import EXPLANATIONS, Table
from tests import made_up
from tests.support import (
    assert_same_rows,
    reference_auc,
    create_df,
    collect_dicts,
    settings,
    collect_tuples,
    parse_utc,
    values,
)

QUERIES = all_queries()


@pytest.fixture(scope="module")
def result(spark, small_data):
    def run_query(name, *key_columns):
        rows = collect_dicts(QUERIES[name](spark, small_data))
        assert not key_columns or len(
            {tuple(row[column] for column in key_columns) for row in rows}
        ) == len(rows)
        return rows

    return run_query


@pytest.fixture(scope="module")
def history(spark, small_data):
    return read_table(spark, small_data, "labelled_transactions")


def project_columns(rows, *columns):
    return [tuple(row[column] for column in columns) for row in rows]


def held_out(rows):
    return [row for row in rows if row["split"] == "test"]


@pytest.mark.parametrize("name", ["train_fraud_forest", "train_balanced_logistic"])
def test_fraud_models_hold_out_20_percent_and_meet_min_auc(result, history, name):
    rows = result(name, "row_id")
    class_counts = Counter(values(filter_usable_rows(history), "is_fraud"))
    test_counts = Counter(row["is_fraud"] for row in held_out(rows))
    assert len(rows) == class_counts.total() and test_counts == {
        y: round(n / 5) for y, n in class_counts.items()
    }
    threshold = rows[0].get("threshold", 0.5)
    assert all(row["predicted"] == (row["probability"] >= threshold) for row in rows)
    assert (
        reference_auc(project_columns(held_out(rows), "probability", "is_fraud"))
        >= 0.88
    )


def test_numeric_features_dominate_forest_feature_importance(result):
    importances = dict(
        project_columns(
            result("forest_feature_importance", "feature"), "feature", "importance"
        )
    )
    assert (
        sum(importances.values()) == pytest.approx(1)
        and sum(map(importances.get, NUMERIC_COLUMNS)) > 0.5
    )


def test_merchant_split_is_proportional_and_classifier_learns_rule_label(result):
    rows = result("merchant_split")
    for device, size in Counter(row["device_type"] for row in rows).items():
        holdout = sum(row["device_type"] == device for row in held_out(rows))
        assert abs(holdout - size / 5) <= 2.2 * math.sqrt(size) + 1
    holdout = held_out(result("train_merchant_classifier"))
    assert np.mean([row["predicted"] == row["rule_label"] for row in holdout]) >= 0.95


def test_labelled_samples_and_splits_have_expected_sizes(result, history):
    class_counts = Counter(values(history, "is_fraud"))
    assert 0 < len(result("sample_labelled", "row_id")) < class_counts.total()
    test_counts = Counter(
        row["is_fraud"] for row in held_out(result("stratified_split", "row_id"))
    )
    assert test_counts == {label: round(class_counts[label] / 5) for label in (0, 1)}
    sampled_counts = Counter(
        row["is_fraud"] for row in result("undersample_majority", "row_id")
    )
    assert sampled_counts == {1: class_counts[1], 0: 5 * class_counts[1]}


def test_published_and_replayed_messages_have_sequential_ids(result, history):
    published = result("publish_labelled_messages", "transaction_id")
    assert {row["transaction_id"] for row in published} == {
        f"txn_{index}" for index in range(history.count())
    }
    replayed = result("replay_class_mix", "draw_no")
    assert all(row["transaction_id"] == f"txn_{row['draw_no']}" for row in replayed)
    assert np.mean([row["is_fraud_true"] for row in replayed]) == pytest.approx(
        0.2, abs=0.02
    )


def test_approximate_queries_are_close_to_exact_results(spark, small_data, result):
    (exact,), (estimated,) = result("auc_average_precision"), result("approx_auc")
    for metric in ("roc_auc", "average_precision"):
        assert estimated[metric] == pytest.approx(exact[metric], abs=0.005)
    assert 2 <= len(result("approx_roc_curve", "point_no")) < len(result("roc_curve"))
    payments_df = read_table(spark, small_data, "merchant_transactions")
    counts = Counter(
        values(payments_df.dropna(subset=["merchant", "transaction_id"]), "merchant")
    )
    top_counts = dict(
        project_columns(
            result("approx_top_merchants", "rank_no"), "merchant", "payments"
        )
    )
    assert top_counts.items() <= counts.items()
    assert sorted(top_counts.values()) == sorted(counts.values())[-10:]


@pytest.mark.parametrize(
    "name", ["generate_analyst_reports", "generate_shapley_reports"]
)
def test_every_flagged_transaction_id_has_report(spark, small_data, result, name):
    flagged_df = read_table(spark, small_data, "fraud_alerts").filter("is_fraud_ml = 1")
    rows = result(name, "transaction_id")
    assert {row["transaction_id"] for row in rows} == {
        *values(flagged_df, "transaction_id")
    } - {None}
    assert {row["source"] for row in rows} == {"cache", "generated"}
    assert all(row["explanation"] for row in rows)


def test_request_contributions_sum_to_score_minus_base_value(result):
    residuals = Counter()
    for row in result("explain_requests", "request_id", "entry_no", "feature"):
        expected_mean = (row["fraud_probability"] - row["base_value"]) / len(
            FEATURE_COLUMNS
        )
        residuals[row["request_id"], row["entry_no"]] += (
            row["contribution"] - expected_mean
        )
    assert residuals and max(map(abs, residuals.values())) < 1e-3


def test_selected_alert_reports_cite_exact_shapley_values(result):
    shapley_rows = result("approx_shapley_all_alerts", "alert_id", "feature")
    expected = {
        (row["alert_id"], row["feature"]): row["contribution"] for row in shapley_rows
    }
    rows = result("report_chosen_alerts", "transaction_id")
    assert {row["source"] for row in rows} >= {"cache", "generated"}
    for row in rows:
        shap_values = [row[f"shap_{name}"] for name in FEATURE_COLUMNS]
        assert shap_values == pytest.approx(
            [expected.get((row["alert_id"], name)) for name in FEATURE_COLUMNS]
        )
        if row["source"] == "generated":
            report = row["explanation"]
            assert len(report.split()) < 150 and all(
                section in report for section in SECTIONS
            )
            assert None in shap_values or f"{max(map(abs, shap_values)):.4f}" in report


def test_generates_only_missing_reports_and_ignores_stale_shap_values(
    spark, forest, tmp_path
):
    alerts_df = made_up.alerts(
        spark,
        {"transaction_id": "known"},
        {
            "transaction_id": "rule only",
            "is_fraud_ml": 0,
            "amount": 9e5,
            "high_amount_flag": 1,
        },
        {"transaction_id": "incomplete", "is_fraud_ml": 1, "amount": None},
    )
    cache = Table.ensure(spark, str(tmp_path), EXPLANATIONS)
    stale_row = {
        "transaction_id": "incomplete",
        "explanation": "",
        "shap_values": '{"amount": 0.777}',
    }
    cached_row = {"transaction_id": "known", "explanation": "old"}
    cache.write(create_df(spark, EXPLANATION, [stale_row, cached_row]))
    transaction_ids = ["known", "rule only", "incomplete", "absent", "known", None]
    selected_df = create_df(spark, "transaction_id string", list(zip(transaction_ids)))

    def explain_and_get_sources(analyst):
        reports_df = explaining.explain_transactions(
            selected_df, alerts_df, cache, analyst, forest
        )
        return [
            source
            for _, source in sorted(
                collect_tuples(reports_df, "transaction_id", "source")
            )
        ]

    assert explain_and_get_sources(HostedAnalyst(int, attempts=1)) == [
        "no_alert",
        "failed",
        "cache",
        "failed",
    ]
    assert explain_and_get_sources(TemplateAnalyst()) == [
        "no_alert",
        "generated",
        "cache",
        "generated",
    ]
    assert explain_and_get_sources(TemplateAnalyst()) == [
        "no_alert",
        "cache",
        "cache",
        "cache",
    ]
    stored = {row["transaction_id"]: row for row in collect_dicts(cache.read())}
    assert cache.version == 2 and stored["known"]["explanation"] == "old"
    assert stored["incomplete"]["shap_values"] is None
    assert "0.777" not in stored["incomplete"]["explanation"]
    assert "does not flag" in stored["rule only"]["explanation"]
    assert list(json.loads(stored["rule only"]["shap_values"])) == list(FEATURE_COLUMNS)


def test_latency_uses_earliest_created_at_per_alert(spark):
    created_at = parse_utc("2025-03-10T00:30")
    alerts = [
        {"txn_time": created_at.timestamp() - n, "created_at": created_at}
        for n in range(-1, 99)
    ]
    duplicate = {**alerts[0], "created_at": parse_utc("2025-03-11T00:00")}
    latency_df = hourly_latency(
        made_up.alerts(spark, *alerts, duplicate, {"txn_time": None})
    )
    assert collect_tuples(latency_df) == [
        (parse_utc("2025-03-10T00:00"), 100, 6, 0.06, 48.0, 93.0, 97.0, 98.0)
    ]


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    """Write four transactions: one per rule, one exactly at the amount limit, and one with nulls."""
    data_dir = tmp_path_factory.mktemp("few")
    rows = [
        (1, "TRANSFER", 400_001.0, 5.0, 0.0, 0.0, 0.0, 0.95, 1),
        (2, "TRANSFER", 50_001.0, 0.0, 0.0, 0.0, 0.0, 0.5, 0),
        (3, "PAYMENT", 400_000.0, 0.0, 0.0, 0.0, 0.0, 0.9, 1),
        (4, None, None, 0.0, 0.0, 0.0, 0.0, math.nan, None),
    ]
    alerts = [
        {
            "transaction_id": f"txn_{row[0]}",
            **dict(zip([*FEATURE_COLUMNS, "ml_score"], row[1:])),
        }
        for row in rows
    ]
    tables = {
        "holdout_scores": create_df(spark, HOLDOUT_SCORE, rows),
        "labelled_transactions": create_df(
            spark, LABELLED, [(*row[:7], row[8]) for row in rows]
        ),
        "fraud_alerts": made_up.alerts(spark, *alerts),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


EXPECTED_RESULTS = {
    "rule_hits_by_type": [
        ("TRANSFER", 2, 1, 1, 2, 1, 1),
        ("PAYMENT", 1, 0, 0, 0, 1, 0),
        (None, 1, 0, 0, 0, 0, 0),
    ],
    "risk_band_summary": [
        ("CRITICAL", 2, 0, 800_001.0, 2, 1.0),
        ("HIGH", 0, 0, 0.0, 0, None),
        ("MEDIUM", 1, 0, 50_001.0, 0, 0.0),
        ("LOW", 0, 0, 0.0, 0, None),
        ("MINIMAL", 1, 1, 0.0, 0, None),
    ],
    "strategy_comparison": [
        ("ML-Only", 2, 2, 2, 1.0, 1.0, 1.0),
        ("Rules-Only", 2, 1, 2, 0.5, 0.5, 0.5),
        ("Hybrid", 3, 2, 2, 2 / 3, 1.0, 0.8),
    ],
    "labelled_profile": [
        ("row_id", 0, "bigint", 4, 4, 0),
        ("txn_type", 1, "string", 4, 3, 1),
        ("amount", 2, "double", 4, 3, 1),
        *(
            (name, position, "double", 4, 4, 0)
            for position, name in enumerate(NUMERIC_COLUMNS[1:], 3)
        ),
        ("is_fraud", 7, "int", 4, 3, 1),
    ],
    "label_distribution": [(0, 1, 3, 1 / 3, 2 / 3), (1, 2, 3, 2 / 3, 2 / 3)],
    "alert_type_choices": [("TRANSFER",), ("PAYMENT",), (None,)],
    "search_amount_stats": [(2, 450_002.0, 225_001.0, 400_001.0)],
    # The MD5 digests of 1, 2 and 3 begin with c4ca, c81e and eccb.
    "background_sample": [
        (1, 1, "TRANSFER", 400_001.0, 5.0, 0.0, 0.0, 0.0),
        (2, 2, "TRANSFER", 50_001.0, 0.0, 0.0, 0.0, 0.0),
        (3, 3, "PAYMENT", 400_000.0, 0.0, 0.0, 0.0, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, few_rows, name):
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, few_rows)), EXPECTED_RESULTS[name]
    )
