"""Check trees trained on binned rows against brute-force results, using synthetic transactions."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.jobs import retraining, training
from ledgersift.models import serving, tree_growth
from ledgersift.models.forest import read_node_table, read_inputs
from ledgersift.models.forest_training import FULL_DEPTH_PARAMS, ForestParams
from ledgersift.models.splits import CODES, Splitter
from ledgersift.schema import LABELLED
from tests import made_up
from tests.support import (
    fail_first_task_attempts,
    create_df,
    collect_dicts,
    collect_tuples,
)


def transactions(spark, overrides):
    rows = [
        {**made_up.LEGITIMATE_TRANSACTION, "row_id": row_id, **override}
        for row_id, override in enumerate(overrides)
    ]
    return create_df(spark, LABELLED, rows)


def train_deep_trees(labelled_df, model_dir, num_trees):
    params = replace(FULL_DEPTH_PARAMS, trees=num_trees)
    training.train_for_deployment(
        labelled_df, str(model_dir), shape=params, scaled=False
    )
    trees = defaultdict(dict)
    for node in collect_dicts(
        read_node_table(labelled_df.sparkSession, str(model_dir))
    ):
        trees[node["tree_id"]][node["node_no"]] = node
    return trees


def leaves(trees):
    return [
        node
        for tree in trees.values()
        for node in tree.values()
        if node["feature"] is None
    ]


def vote(tree, row):
    node = tree[0]
    features = {**row, f"type_{row['txn_type']}": 1}
    while node["feature"] is not None:
        goes_left = features.get(node["feature"], 0) <= node["threshold"]
        node = tree[node["left_child" if goes_left else "right_child"]]
    return node["frauds"] > node["legitimate"]


def test_leaves_are_pure_when_quantile_bins_cannot_separate_classes(spark, tmp_path):
    df = transactions(spark, [{"amount": n / 7, "is_fraud": n % 2} for n in range(600)])
    trees = train_deep_trees(df, tmp_path / "model", 4)
    assert all(min(leaf["frauds"], leaf["legitimate"]) == 0 for leaf in leaves(trees))
    for row in collect_dicts(serving.load_model(spark, f"{tmp_path}/model").score(df)):
        assert row["ml_score"] == sum(vote(tree, row) for tree in trees.values()) / 4
    importances = {
        entry.feature: entry.importance
        for entry in read_inputs(spark, tmp_path / "model")
    }
    assert importances["amount"] == sum(importances.values()) == 1


def test_distributed_training_builds_complete_deterministic_trees(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree_growth, "CELLS_PER_BLOCK", 100)
    monkeypatch.setattr(tree_growth, "CELLS_PER_SUBTREE", 90)
    overrides = [
        {
            "txn_type": ("TRANSFER", "DEBIT", None)[n % 3],
            "amount": float(n),
            "is_fraud": (n // 50 + (n % 3 == 0 and n < 200)) % 2,
        }
        for n in range(400)
    ]
    df = transactions(spark, overrides * 2)
    trees = train_deep_trees(df, tmp_path / "one", 15)
    assert trees == train_deep_trees(
        fail_first_task_attempts(df.repartition(3)), tmp_path / "other", 15
    )
    for tree in trees.values():
        internal_nodes = [node for node in tree.values() if node["feature"] is not None]
        assert len(tree) == 2 * len(internal_nodes) + 1
        for node in internal_nodes:
            left, right = tree[node["left_child"]], tree[node["right_child"]]
            assert all(
                left[column] + right[column] == node[column]
                for column in ("frauds", "legitimate")
            )
    sample_sizes = [
        tree[0]["frauds"] + tree[0]["legitimate"] for tree in trees.values()
    ]
    assert (
        np.mean(sample_sizes) == pytest.approx(800, rel=0.03)
        and len(set(sample_sizes)) > 5
    )
    for row in collect_dicts(df):
        assert (sum(vote(tree, row) for tree in trees.values()) > 7) == row["is_fraud"]


def test_identical_features_and_empty_samples_produce_single_leaf(spark, tmp_path):
    df = transactions(
        spark, [{"txn_type": None, "is_fraud": label} for label in (0, 1)]
    )
    trees = train_deep_trees(df, tmp_path / "model", 40)
    assert [list(trees[tree_id]) for tree_id in range(40)] == [[0]] * 40
    classes_per_leaf = {
        (leaf["frauds"] > 0) + (leaf["legitimate"] > 0) for leaf in leaves(trees)
    }
    assert classes_per_leaf == {0, 1, 2}
    fraud_vote_fraction = np.mean(
        [leaf["frauds"] > leaf["legitimate"] for leaf in leaves(trees)]
    )
    scored_df = serving.load_model(spark, f"{tmp_path}/model").score(df)
    assert collect_tuples(scored_df, "ml_score") == [(fraud_vote_fraction,)] * 2


def test_retraining_aggregates_duplicates_and_preserves_bootstrap_distribution(
    spark, tmp_path, monkeypatch
):
    cell_counts = []
    original_blocks = tree_growth._blocks

    def blocks_spy(cells_df):
        cell_counts.append(cells_df.count())
        return original_blocks(cells_df)

    monkeypatch.setattr(tree_growth, "_blocks", blocks_spy)
    legitimate_rows = [{"amount": float(n), "is_fraud": 0} for n in range(20)] * 100
    fraud_rows = [{"amount": float(n), "is_fraud": 1} for n in range(20, 70)] * 8
    df = transactions(spark, legitimate_rows + fraud_rows)
    made_up.RandomModel(trees=5, depth=0).save(spark, tmp_path)
    input_dfs = (
        df,
        made_up.alerts(spark, {}),
        df.withColumnRenamed("row_id", "holdout_id"),
    )
    scored_df = retraining.retrain(
        *input_dfs, str(tmp_path), shape=ForestParams(trees=100)
    )
    assert cell_counts == [ForestParams.bins]

    roots = collect_dicts(
        read_node_table(spark, serving.get_active_model_path(spark, tmp_path)).filter(
            "node_no = 0"
        )
    )
    for column, expected in (
        ("frauds", len(fraud_rows)),
        ("legitimate", len(legitimate_rows)),
    ):
        sample_sizes = [root[column] for root in roots]
        assert np.mean(sample_sizes) == pytest.approx(expected, rel=0.02)
        assert np.var(sample_sizes) == pytest.approx(expected, rel=0.5)
    amount_split_fraction = np.mean([root["feature"] == "amount" for root in roots])
    assert amount_split_fraction == pytest.approx(1 / 3, abs=0.15)
    assert set(collect_tuples(scored_df, "is_fraud", "new_score")) == {
        (0, 0.0),
        (1, amount_split_fraction),
    }


@pytest.mark.parametrize("bins", [6, 5000])
def test_every_split_minimises_gini_impurity(bins):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, [[4]] + [[bins]] * 5, (6, 300))
    is_fraud = rng.integers(0, 2, 300)
    weights = rng.integers(1, 5, 300)
    cells = pa.table(
        {**dict(zip(CODES, codes)), "is_fraud": is_fraud, "draws": weights}
    )
    splitter = Splitter(3, [np.arange(bins - 1) + 0.5] * 5, offered=8, max_depth=6)
    nodes = splitter.subtree(cells, 0, rng)
    features = np.array([*(codes[0] == category for category in range(3)), *codes[1:]])

    def compute_impurity(node_mask, left_mask):
        child_counts = [
            (weights @ mask, weights @ (mask * is_fraud))
            for mask in (node_mask & left_mask, node_mask & ~left_mask)
        ]
        return sum(
            frauds * (1 - frauds / total) for total, frauds in child_counts if total
        )

    queue = [(nodes[0], np.ones(300, bool), 0)]
    for node, node_mask, depth in queue:
        assert (node["draws"], node["frauds"]) == (
            weights @ node_mask,
            weights @ (node_mask * is_fraud),
        )
        if left_index := node["left"]:
            split_feature = features[
                node["column"] + 2 if node["column"] else node["code"]
            ]
            left_mask = split_feature <= node["threshold"]
            min_impurity = min(
                compute_impurity(node_mask, feature <= threshold)
                for feature in features
                for threshold in set(feature[node_mask])
            )
            assert compute_impurity(node_mask, left_mask) == pytest.approx(min_impurity)
            queue.append((nodes[left_index], node_mask & left_mask, depth + 1))
            queue.append((nodes[left_index + 1], node_mask & ~left_mask, depth + 1))
    assert len(queue) == len(nodes) and depth == 6
