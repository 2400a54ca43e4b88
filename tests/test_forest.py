"""Tests for a saved forest's scores and Shapley values against brute-force reference results."""

import subprocess
import sys
from itertools import combinations
from math import comb

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import collect_list, sort_array, struct

from ledgersift.jobs.explaining import explain_all_alerts
from ledgersift.models import forest as stored
from ledgersift.models import shapley
from ledgersift.plans import explanations
from ledgersift.schema import FEATURE_COLUMNS, LABELLED
from tests import made_up
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_tuples,
    values,
)

LEGIT_LEAF = (None, None, None, None, 0)
FRAUD_LEAF = (None, None, None, None, 1)


def create_numbered_transactions_df(spark, transactions):
    return create_df(
        spark,
        LABELLED,
        [(row_id, *row, None) for row_id, row in enumerate(transactions)],
    )


def reference_shapley_values(model, row, background):
    def compute_coalition_value(coalition):
        hybrid_rows = (
            [row[i] if i in coalition else baseline[i] for i in range(6)]
            for baseline in background
        )
        return sum(map(model.score, hybrid_rows)) / len(background)

    subsets = [
        frozenset(subset)
        for size in range(7)
        for subset in combinations(range(6), size)
    ]
    coalition_values = {subset: compute_coalition_value(subset) for subset in subsets}
    return [
        sum(
            (coalition_values[subset | {i}] - coalition_values[subset])
            / (6 * comb(5, len(subset)))
            for subset in subsets
            if i not in subset
        )
        for i in range(6)
    ]


@pytest.mark.parametrize(("trees", "depth"), [(1, 1), (30, 5), (40, 9)])
def test_scores_match_reference_tree_traversal(spark, tmp_path, trees, depth):
    model = made_up.RandomModel(trees, depth)
    rows = model.transactions(600)
    rows += [
        (None, *rows[0][1:]),
        (*rows[1][:3], None, *rows[1][4:]),
        ("PAYMENT", *[-1e300] * 5),
    ]
    scored_df = model.save(spark, tmp_path).score(
        create_numbered_transactions_df(spark, rows).coalesce(1)
    )
    assert values(scored_df, "ml_score") == [model.score(row) for row in rows]


@pytest.mark.parametrize(
    ("leaves", "score"), [([LEGIT_LEAF], 0.0), ([LEGIT_LEAF, FRAUD_LEAF], 0.5)]
)
def test_single_leaf_trees_have_zero_contributions(spark, tmp_path, leaves, score):
    model = made_up.RandomModel(1, 0)
    model.trees = [[leaf] for leaf in leaves]
    df = create_numbered_transactions_df(spark, model.transactions(2))
    shapley_df = shapley.with_shapley_values(df, df, model.save(spark, tmp_path))
    expected = (score, score, [0.0] * 6)
    assert (
        collect_tuples(shapley_df, "model_score", "base_value", "contributions")
        == [expected] * 2
    )


def test_scoring_skips_only_leaves_of_other_transaction_types(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgersift.models.leaves._LEAVES_PER_BLOCK", 16)
    model = made_up.RandomModel(20, 6)
    forest = model.save(spark, tmp_path)
    rows = model.transactions(400)
    for batch in (rows, rows[:3]):
        scored_df = forest.score(
            create_numbered_transactions_df(spark, batch).coalesce(1)
        )
        assert values(scored_df, "ml_score") == [model.score(row) for row in batch]


def test_rejects_model_exceeding_max_nodes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_NODES", 50)
    with pytest.raises(ValueError, match="50 nodes"):
        made_up.RandomModel(10, 5).save(spark, tmp_path)


def test_executors_can_unpickle_model_without_ledgersift(forest):
    script = "import pickle, sys; sys.modules['ledgersift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(forest.leaves),
        check=True,
    )


def test_scoring_error_lists_missing_features(spark, forest):
    with pytest.raises(ValueError, match="txn_type, amount"):
        forest.score(made_up.labelled(spark, 3).drop("txn_type", "amount"))


def test_top_features_include_zeros_and_break_ties_by_input_order(spark):
    inputs = list(made_up.RandomModel(1, 0).inputs.values())
    df = create_numbered_transactions_df(
        spark, [("PAYMENT", 10.0, 8.0, 10.0, 10.0, 18.0), ("PAYMENT", *[None] * 5)]
    )
    ranked_df = stored.rank_top_features(df, inputs)
    assert collect_tuples(ranked_df, "feature_rank", "feature", "contribution") == [
        (1, "newbalancedest", 0.5),
        (2, "type_PAYMENT", 0.0714),
        (3, "oldbalanceorg", 0.0714),
        (4, "type_TRANSFER", 0.0),
        (5, "amount", 0.0),
        (6, "newbalanceorig", 0.0),
    ]


@pytest.mark.parametrize(("trees", "depth"), [(12, 6), (40, 9)])
def test_shapley_values_match_brute_force_reference(spark, tmp_path, trees, depth):
    model = made_up.RandomModel(trees, depth)
    rows = model.transactions(6)
    background = model.transactions(9) * 2
    rows_with_nulls = [(None, *rows[0][1:]), (*rows[0][:5], None)]
    shapley_df = shapley.with_shapley_values(
        create_numbered_transactions_df(spark, rows + rows_with_nulls),
        create_numbered_transactions_df(spark, background + rows_with_nulls),
        model.save(spark, tmp_path),
    )
    base_value = sum(map(model.score, background)) / len(background)
    assert_same_rows(
        collect_tuples(
            shapley_df, "row_id", "model_score", "base_value", "contributions"
        ),
        [
            (
                row_id,
                model.score(row),
                base_value,
                reference_shapley_values(model, row, background),
            )
            for row_id, row in enumerate(rows)
        ],
    )


def test_empty_background_returns_no_shapley_values(spark, forest):
    df = made_up.labelled(spark, 5)
    assert shapley.ranked_shapley_values(df, df.limit(0), forest).isEmpty()


def test_explain_all_alerts_uses_all_alerts_as_background(spark, tmp_path):
    model = made_up.RandomModel(8, 5)
    rows = model.transactions(12)
    alerts_df = made_up.alerts(
        spark, *(dict(zip(FEATURE_COLUMNS, row)) for row in rows), {"amount": None}
    )
    explain_all_alerts(alerts_df, model.save(spark, tmp_path), str(tmp_path / "values"))
    output_df = spark.read.parquet(str(tmp_path / "values"))
    assert_same_rows(
        collect_tuples(output_df, "alert_id", "feature", "contribution"),
        [
            (alert_id, feature, value)
            for alert_id, row in enumerate(rows, 1)
            for feature, value in zip(
                FEATURE_COLUMNS, reference_shapley_values(model, row, rows)
            )
        ],
    )


def test_latest_alert_contributions_are_ranked_and_additive(spark, tiny_data):
    shapley_df = explanations.shapley_alert_candidates(spark, tiny_data)
    ranked_col = sort_array(collect_list(struct("feature_rank", "contribution"))).alias(
        "ranked"
    )
    per_alert_df = shapley_df.groupBy("alert_id", "base_value", "model_score").agg(
        ranked_col
    )
    assert per_alert_df.count() == 100
    for alert in collect_dicts(per_alert_df):
        ranks, contributions = zip(*(entry.values() for entry in alert["ranked"]))
        assert ranks == (1, 2, 3, 4, 5, 6)
        assert list(contributions) == sorted(contributions, key=abs, reverse=True)
        assert alert["base_value"] + sum(contributions) == pytest.approx(
            alert["model_score"]
        )
