"""Tests for model deployment: deep trees, retraining, both logistic models and an end-to-end run."""

import json
from collections import Counter

import numpy as np
import pytest

from ledgersift.jobs import rehearsal, retraining
from ledgersift.models import serving
from ledgersift.models.forest_training import ForestParams
from ledgersift.models.logistic import LogisticModel
from ledgersift.operators import messages
from ledgersift.operators.labels import filter_usable_rows
from ledgersift.plans import training as plans
from ledgersift.plans.inputs import read_table
from ledgersift.schema import MESSAGE, NUMERIC_COLUMNS
from ledgersift.sources import tables
from tests import made_up
from tests.support import (
    assert_same_rows,
    reference_auc,
    collect_dicts,
    collect_tuples,
    values,
)

SMALL_FOREST = ForestParams(trees=15, max_depth=5)


def test_deep_trees_have_pure_leaves_and_consistent_node_counts(spark, small_data):
    node_rows = collect_dicts(plans.publish_deep_trees(spark, small_data))
    nodes = {(node["tree_id"], node["node_no"]): node for node in node_rows}
    assert len(nodes) == len(node_rows) and all(
        (tree_id, 0) in nodes for tree_id in range(200)
    )
    for (tree_id, _), node in nodes.items():
        if node["feature"] is not None:
            children = [
                nodes[tree_id, node[side]] for side in ("left_child", "right_child")
            ]
            assert all(
                sum(child[label] for child in children) == node[label]
                for label in ("frauds", "legitimate")
            )
    leaf_counts = np.array(
        [(n["frauds"], n["legitimate"]) for n in node_rows if n["feature"] is None]
    )
    assert leaf_counts.min(axis=1).sum() <= 0.005 * leaf_counts.sum()

    def predict_tree(tree_id, row):
        node = nodes[tree_id, 0]
        inputs = {**row, f"type_{row['txn_type']}": 1}
        while node["feature"] is not None:
            goes_left = inputs.get(node["feature"], 0) <= node["threshold"]
            node = nodes[tree_id, node["left_child" if goes_left else "right_child"]]
        return node["frauds"] > node["legitimate"]

    predictions_by_label = {0: [], 1: []}
    for row in collect_dicts(
        filter_usable_rows(read_table(spark, small_data, "labelled_transactions"))
    ):
        predictions_by_label[row["is_fraud"]].append(
            sum(predict_tree(tree_id, row) for tree_id in range(200)) > 100
        )
    assert (
        np.mean(predictions_by_label[1]) >= 0.95
        and np.mean(predictions_by_label[0]) <= 0.05
    )
    assert leaf_counts.sum() / 200 == pytest.approx(
        6 * len(predictions_by_label[1]), rel=0.02
    )


def test_retrained_forest_is_promoted_only_if_better(spark, tmp_path, reports):
    model_dir = str(tmp_path)
    labelled_df = made_up.labelled(spark, 600)
    previous_model = made_up.RandomModel(trees=5, depth=0).save(spark, tmp_path)
    holdout_df = made_up.labelled(spark, 300, seed=2).withColumnRenamed(
        "row_id", "holdout_id"
    )
    label_overrides = [{"is_fraud_true": label} for label in (1, 0, None)]
    alerts_df = made_up.alerts(
        spark, *label_overrides, {"transaction_id": "t", "is_fraud_true": 1}
    )

    result_df = retraining.retrain(
        labelled_df, alerts_df, holdout_df, model_dir, shape=SMALL_FOREST
    )
    assert set(values(result_df, "promoted")) == {True}
    confirmed_labels = collect_tuples(
        result_df.filter("source = 'alert'"), "source_id", "is_fraud"
    )
    assert sorted(confirmed_labels) == [(2, 0), (4, 1)]
    train_class_counts = Counter(
        values(result_df.filter("split = 'train'"), "is_fraud")
    )
    assert train_class_counts[0] == 5 * train_class_counts[1]
    for model, prefix in (
        (serving.load_model(spark, model_dir), "new"),
        (previous_model, "stored"),
    ):
        scored_rows = collect_tuples(
            model.score(holdout_df.dropna(subset=[*NUMERIC_COLUMNS, "is_fraud"]))
        )
        test_scores = collect_tuples(
            result_df.filter("split = 'test'"), "source_id", f"{prefix}_score"
        )
        assert dict(test_scores) == {row[0]: row[-1] for row in scored_rows}
    assert all(
        part in reports.text
        for part in ("Training rows", "f1_score", "ROC AUC went from")
    )

    rerun_df = retraining.retrain(
        labelled_df, alerts_df, holdout_df, model_dir, shape=SMALL_FOREST
    )
    assert set(values(rerun_df, "promoted")) == {False}
    assert serving.get_active_model_path(spark, model_dir) == f"{model_dir}/0000000000"
    assert serving.load_model(spark, f"{model_dir}/0000000001")


def test_retrained_forest_has_high_auc_on_sample_holdout(spark, small_data):
    result_df = plans.retrain_and_promote(spark, small_data)
    assert (
        result_df.count() == result_df.select("source", "source_id").distinct().count()
    )
    test_df = result_df.filter("split = 'test'")
    old_auc, new_auc = (
        reference_auc(collect_tuples(test_df, f"{s}_score", "is_fraud"))
        for s in ("stored", "new")
    )
    assert new_auc >= 0.9 and set(values(result_df, "promoted")) == {new_auc > old_auc}


def test_deployed_baseline_scores_use_fitted_coefficients(spark, small_data):
    coefficients = dict(
        collect_tuples(
            plans.logistic_coefficients(spark, small_data), "term", "coefficient"
        )
    )
    labelled_df = filter_usable_rows(
        read_table(spark, small_data, "labelled_transactions")
    )
    features = np.array(collect_tuples(labelled_df, *NUMERIC_COLUMNS))
    means = features.mean(axis=0)
    weights = [coefficients[name] for name in NUMERIC_COLUMNS] / features.std(axis=0)
    transactions_df = messages.transactions(
        read_table(spark, small_data, "txn_messages"), ["message_id"]
    )
    rows = collect_dicts(
        plans.deploy_logistic_baseline(spark, small_data).join(
            transactions_df, "message_id"
        )
    )
    assert len(rows) == transactions_df.count()
    for row in rows:
        row_features = np.array([row[name] for name in NUMERIC_COLUMNS], float)
        margin = coefficients["intercept"] + coefficients.get(
            f"type_{row['txn_type']}", 0
        )
        score = np.exp(
            -np.logaddexp(0, -np.nan_to_num(margin + (row_features - means) @ weights))
        )
        assert row["ml_score"] == pytest.approx(
            None if np.isnan(row_features).any() else score, abs=1e-6
        )
        assert row["is_alert"] == (row["rule_hit"] or (row["ml_score"] or 0) >= 0.6)


def test_deployed_merchant_classifier_agrees_with_rule_labels(spark, small_data):
    rows = collect_dicts(plans.flag_shop_payments(spark, small_data))
    assert all((row["amount"] is None) == (row["predicted"] is None) for row in rows)
    matches = [
        row["predicted"] == row["rule_label"]
        for row in rows
        if row["amount"] is not None
    ]
    assert len(matches) >= 300 and np.mean(matches) >= 0.95


def test_rehearsal_rerun_does_not_duplicate_alerts(spark, forest, tmp_path, reports):
    labelled_df = made_up.labelled(spark, 200)
    first_run, second_run = (
        collect_tuples(rehearsal.rehearse(labelled_df, forest, str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(first_run, second_run)
    assert len(first_run) == 200 and {row[2] for row in first_run} == {0, 1}
    assert all(
        title in reports.text
        for title in ("Headline", "Live performance", "unlabelled")
    )
