"""Tests for feature encoding and training, using holdout metrics and a reference solver."""

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, unwrap_udt

from ledgersift.jobs import training
from ledgersift.models.encoding import FeatureEncoding
from ledgersift.models.forest import Forest
from ledgersift.models.forest_training import ForestParams, rank_feature_importances
from ledgersift.models.logistic import fit_logistic
from ledgersift.models.serving import load_model
from ledgersift.operators.labels import filter_usable_rows
from ledgersift.plans import training as training_plans
from ledgersift.schema import FEATURE_COLUMNS, LABELLED, NUMERIC_COLUMNS, SHOP_PAYMENT
from tests import made_up
from tests.support import (
    reference_auc,
    create_df,
    collect_dicts,
    collect_tuples,
    values,
)

SMALL_FOREST = ForestParams(trees=15, max_depth=5)


def compute_holdout_auc(predictions_df):
    return reference_auc(
        collect_tuples(
            predictions_df.filter("split = 'test'"), "probability", "is_fraud"
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return made_up.labelled(spark, 1500)


def test_encoding_uses_only_training_categories_and_statistics(spark):
    schema = "txn_type string, varied double, constant double, absent double"
    train_rows = [
        ("b", 1.0, 7.0, None),
        ("É", 3.0, 7.0, None),
        ("", None, 7.0, None),
        (None,) * 4,
    ]
    numeric_columns = ["varied", "constant", "absent"]
    encoding = FeatureEncoding.learn(
        create_df(spark, schema, train_rows), numerical=numeric_columns
    )
    unseen_df = create_df(
        spark, schema, [("É", 4.0, 9.0, 1.0), ("new", None, 7.0, 1.0), (None,) * 4]
    )
    assert collect_tuples(
        unseen_df, encoding.indicators("txn_type"), *encoding.standardised().values()
    ) == [
        ([0, 0, 1], 2.0, 2.0, None),
        ([0, 0, 0], None, 0.0, None),
        ([0, 0, 0], None, None, None),
    ]


def test_train_forest_tunes_threshold_saves_model_and_reports_metrics(
    spark, labelled, tmp_path, reports
):
    model_dir = tmp_path / "model"
    predictions_df = training.train_forest(labelled, str(model_dir), shape=SMALL_FOREST)
    rows = collect_dicts(predictions_df)
    assert compute_holdout_auc(predictions_df) > 0.95

    def compute_f1(threshold):
        test_rows = [row for row in rows if row["split"] == "test"]
        confusion = Counter(
            (row["probability"] >= threshold, row["is_fraud"]) for row in test_rows
        )
        return (
            2
            * confusion[True, 1]
            / (2 * confusion[True, 1] + confusion[True, 0] + confusion[False, 1])
        )

    best_threshold = max((step / 10 for step in range(1, 10)), key=compute_f1)
    assert all(
        row["predicted"] == (row["probability"] >= best_threshold) for row in rows
    )
    assert json.loads((model_dir / "config.json").read_text()) == {
        "features": list(FEATURE_COLUMNS),
        "categorical": ["txn_type"],
        "numerical": list(NUMERIC_COLUMNS),
        "threshold": best_threshold,
    }
    rescored_df = Forest(spark, str(model_dir)).score(filter_usable_rows(labelled))
    probabilities = {row["row_id"]: row["probability"] for row in rows}
    assert dict(collect_tuples(rescored_df, "row_id", "ml_score")) == probabilities
    expected_fragments = [
        "Before undersampling",
        "After undersampling",
        "roc_auc",
        "is_best",
        "macro avg",
    ]
    assert all(fragment in reports.text for fragment in expected_fragments)
    with pytest.raises(FileExistsError):
        training.train_forest(labelled, str(model_dir), shape=SMALL_FOREST)


def test_saved_forest_scores_match_fitted_tree_votes(spark, labelled, tmp_path):
    model = training.fit_undersampled_forest(
        labelled, shape=ForestParams(trees=4, max_depth=6)
    )
    model.save(str(tmp_path))
    unseen_df = made_up.labelled(spark, 300, seed=2).withColumn(
        "row_id", -col("row_id")
    )
    df = filter_usable_rows(labelled.union(unseen_df))
    scaled_columns = model.encoding.standardised().values()
    encoded_df = model.encoding.with_features(df, list(scaled_columns))
    votes = Counter()
    for tree in model.ensemble.trees:
        votes.update(
            dict(collect_tuples(tree.transform(encoded_df), "row_id", "prediction"))
        )
    scores = dict(
        collect_tuples(Forest(spark, str(tmp_path)).score(df), "row_id", "ml_score")
    )
    assert scores == {row_id: count / 4 for row_id, count in votes.items()}


@pytest.mark.parametrize(
    "train",
    [
        lambda df, model_dir: training.train_forest(
            df, model_dir, shape=ForestParams(2, 2)
        ).collect(),
        lambda df, model_dir: training.train_logistic_baseline(df).collect(),
    ],
    ids=["forest", "regression"],
)
def test_training_scans_input_at_most_five_times(spark, labelled, tmp_path, train):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    train(labelled.mapInArrow(count_rows, labelled.schema), f"{tmp_path}/model")
    assert 0 < rows_read.value <= 5 * labelled.count()


def test_forest_training_is_deterministic_across_partitionings(labelled):
    input_dfs = (labelled, labelled.repartition(3))
    params = ForestParams(trees=3, max_depth=4)
    expected_df, actual_df = (
        training.fit_undersampled_forest(df, shape=params).inputs() for df in input_dfs
    )
    assert values(expected_df, "importance") == pytest.approx(
        values(actual_df, "importance")
    )


def test_importances_cover_all_features_and_sum_to_one(labelled):
    model = training.fit_undersampled_forest(labelled, shape=SMALL_FOREST)
    ranked_features = collect_dicts(
        rank_feature_importances(model.inputs()).orderBy("importance_rank")
    )
    one_hot_features = [
        "type_",
        "type_ payment",
        "type_CASH_OUT",
        "type_PAYMENT",
        "type_TRANSFER",
    ]
    assert {row["feature"] for row in ranked_features} == {
        *one_hot_features,
        *NUMERIC_COLUMNS,
    }
    importances = [row["importance"] for row in ranked_features]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    upper_quartile = np.quantile(importances, 0.75)
    assert all(
        row["highlighted"] == (row["importance"] >= upper_quartile)
        for row in ranked_features
    )


def test_training_rejects_missing_columns_or_no_fraud_rows(labelled, tmp_path):
    with pytest.raises(ValueError, match="amount, is_fraud"):
        training.train_forest(
            labelled.drop("amount", "is_fraud"), str(tmp_path / "model")
        )
    with pytest.raises(ValueError, match="no fraud rows"):
        training.train_for_deployment(
            labelled.filter("is_fraud = 0"), str(tmp_path / "model")
        )
    assert not list(tmp_path.iterdir())


def test_logistic_objective_matches_newton_solver(labelled):
    terms = collect_dicts(training.fit_logistic_coefficients(labelled))
    rows = collect_tuples(filter_usable_rows(labelled))
    numeric = np.array([row[2:7] for row in rows])
    labels = np.array([row[7] for row in rows])
    features = dict(
        zip(NUMERIC_COLUMNS, ((numeric - numeric.mean(axis=0)) / numeric.std(axis=0)).T)
    )
    features["intercept"] = np.ones(len(rows))
    for txn_type in {row[1] for row in rows} - {None}:
        features[f"type_{txn_type}"] = np.array(
            [row[1] == txn_type for row in rows], dtype=float
        )
    assert {term["term"] for term in terms} == set(features)

    design = np.array([features[term["term"]] for term in terms]).T
    penalty_mask = np.array(
        [term["term"] != "intercept" for term in terms], dtype=float
    )
    weights = len(rows) / 2 / np.bincount(labels)[labels]

    def compute_objective(beta):
        margins = design @ beta
        return (
            weights @ (np.logaddexp(0, margins) - labels * margins)
            + penalty_mask @ beta**2 / 2
        )

    reference_beta = np.zeros(len(terms))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ reference_beta))
        hessian = (
            design.T * weights * probabilities * (1 - probabilities)
        ) @ design + np.diag(penalty_mask)
        gradient = (
            design.T @ (weights * (probabilities - labels))
            + penalty_mask * reference_beta
        )
        reference_beta -= np.linalg.solve(hessian, gradient)

    fitted_objective = compute_objective(
        np.array([term["coefficient"] for term in terms])
    )
    assert terms[0]["objective"] == pytest.approx(fitted_objective, rel=1e-9)
    assert fitted_objective == pytest.approx(
        compute_objective(reference_beta), rel=1e-4
    )


def test_single_class_input_returns_no_coefficients(labelled):
    assert training.fit_logistic_coefficients(labelled.filter("is_fraud = 1")).isEmpty()


def test_logistic_baseline_has_high_holdout_auc_and_recall(labelled, reports):
    predictions_df = training.train_logistic_baseline(labelled)
    assert compute_holdout_auc(predictions_df) > 0.95
    assert (
        np.mean(
            values(
                predictions_df.filter("split = 'test' AND is_fraud = 1"), "predicted"
            )
        )
        > 0.9
    )
    assert all(
        title in reports.text for title in ("fraud_ratio", "roc_auc", "macro avg")
    )


def test_high_cardinality_merchants_get_unique_feature_indices(spark):
    payments_df = spark.range(140_001).selectExpr(
        "concat('shop ', id) AS merchant", "0D AS amount"
    )
    encoding = FeatureEncoding.learn(
        payments_df.filter("merchant != 'shop 7'"), ["merchant"], ["amount"]
    )
    encoded_df = encoding.with_features(payments_df, [col("amount")])
    indices_by_merchant = dict(
        collect_tuples(encoded_df, "merchant", unwrap_udt("features")["indices"])
    )
    assert indices_by_merchant.pop("shop 7") == []
    assert sorted(indices_by_merchant.values()) == [[index] for index in range(140_000)]


def test_encoding_raises_when_max_categories_is_exceeded(labelled):
    assert len(FeatureEncoding.learn(labelled, max_categories=5).categories) == 5
    with pytest.raises(ValueError, match="txn_type: more than 4 categories"):
        FeatureEncoding.learn(labelled, max_categories=4)


def test_reloaded_logistic_model_matches_fitted_scores(
    spark, labelled, tmp_path, reports
):
    train_df = filter_usable_rows(labelled)
    model = fit_logistic(train_df, FeatureEncoding.learn(train_df), max_iterations=8)
    assert "not converged after 8 iterations" in reports.text
    model.save(spark, str(tmp_path), threshold=0.6)
    unseen_df = create_df(
        spark, LABELLED, [*made_up.labelled_rows(300, seed=2), {"row_id": -1}]
    )
    scored_df = load_model(spark, str(tmp_path)).score(unseen_df)
    assert set(collect_tuples(scored_df)) == set(collect_tuples(model.score(unseen_df)))
    assert (
        reference_auc(collect_tuples(scored_df.dropna(), "ml_score", "is_fraud")) > 0.95
    )
    assert values(scored_df.filter("row_id = -1"), "ml_score") == [None]


@pytest.mark.parametrize("rare_amount", [3000.0, 1e13])
def test_merchant_classifier_predicts_rule_labels(spark, reports, rare_amount):
    rng = random.Random(5)
    payments = [
        {
            "amount": rng.choice([None, rare_amount] + [rng.uniform(0, 6000)] * 30),
            "device_type": rng.choice(
                ["Mobile", "Tablet", "Desktop", "desktop", "", None]
            ),
            "merchant": rng.choice([None, "Desktop", f"shop {rng.randrange(200)}"]),
        }
        for _ in range(1500)
    ]
    rows = collect_dicts(
        training.train_merchant_classifier(create_df(spark, SHOP_PAYMENT, payments))
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert len(rows) == sum(payment["amount"] is not None for payment in payments)
    assert len(test_rows) == round(len(rows) / 5)
    assert np.mean([row["predicted"] == row["rule_label"] for row in test_rows]) > 0.95
    assert "rule_label" in reports.text and "macro avg" in reports.text


def test_deployed_forest_has_high_auc_on_live_messages(spark, small_data, reports):
    scored_df = training_plans.train_deploy_monitor(spark, small_data)
    assert reference_auc(collect_tuples(scored_df, "ml_score", "is_fraud_true")) > 0.9
    assert scored_df.filter(
        "is_fraud_ml != int(ml_score >= 0.6) OR ml_score IS NULL"
    ).isEmpty()
    assert "precision_value" in reports.text
