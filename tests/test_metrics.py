"""Check threshold metrics and exact and approximate curves against brute-force results."""

import math
import random

import numpy as np
import pytest

from ledgersift.jobs import evaluation
from ledgersift.models.config import read_threshold
from ledgersift.operators import curves, metrics, score_bins
from tests import made_up
from tests.support import (
    assert_same_rows,
    reference_auc,
    split_scores_by_class,
    create_df,
    collect_dicts,
    collect_tuples,
    values,
)

INVALID_PAIRS = [(None, 1), (math.nan, 1), (0.5, None), (0.5, 2)]

# Each function maps a label (1 = fraud, 0 = legitimate) and a uniform random number to a score.
SCORE_DISTRIBUTIONS = {
    "spread out": lambda label, u: u ** (0.4 if label else 3),
    "heavy ties": lambda label, u: round(u ** (0.5 if label else 2), 1),
    "crowded": lambda label, u: 0.5 + 1e-11 * u ** (0.3 if label else 2),
    "tiny": lambda label, u: 10 ** (-300 * u ** (3 if label else 1)),
    "inverted": lambda label, u: 0.7 + (-1e-6 if label else 1e-6) * (u - 0.01),
    "all equal": lambda label, u: 0.25,
}


def tally_pairs(spark, pairs):
    return metrics.to_tallies(
        create_df(spark, "ml_score double, is_fraud int", [*pairs, *INVALID_PAIRS])
    )


def generate_scored_pairs(distribution, count):
    rng = random.Random(3)
    labels = [int(rng.random() < 0.06) for _ in range(count)]
    return [
        (SCORE_DISTRIBUTIONS[distribution](label, rng.random()), label)
        for label in labels
    ]


def reference_curve_areas(pairs):
    fraud_scores, legit_scores = split_scores_by_class(pairs)
    tp, fp = (
        (scores >= fraud_scores[:, None]).sum(axis=1)
        for scores in (fraud_scores, legit_scores)
    )
    return reference_auc(pairs), float(np.mean(tp / (tp + fp)))


def test_binary_metrics_match_worked_example(spark):
    schema = "ml_score double, frauds long, legit long"
    tallies_df = create_df(spark, schema, [(0.9, 44, 19), (0.89, 10, 39927)])
    (row,) = collect_tuples(metrics.binary_metrics(tallies_df, [0.9]))
    assert row[:5] == (0.9, 44, 19, 10, 39927)
    assert row[5:] == pytest.approx(
        (0.6984, 0.8148, 0.7521, 0.9993, 0.0005, 0.1852), abs=5e-5
    )


def test_classification_report_and_confusion_matrix_handle_missing_class(spark):
    tallies_df = tally_pairs(spark, [(0.95, 0), (0.1, 0), (0.1, 0), (0.2, 0)])
    assert collect_tuples(metrics.confusion_matrix(tallies_df)) == [
        (0, 0, 3, 0.75),
        (0, 1, 1, 0.25),
        (1, 0, 0, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert_same_rows(
        collect_tuples(metrics.classification_report(tallies_df)),
        [
            ("Legit", 1.0, 0.75, 6 / 7, 4),
            ("Fraud", 0.0, 0.0, 0.0, 0),
            ("accuracy", None, None, 0.75, 4),
            ("macro avg", 0.5, 0.375, 3 / 7, 4),
            ("weighted avg", 1.0, 0.75, 6 / 7, 4),
        ],
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_yields_null_areas_and_no_curve_points(spark, label):
    tallies_df = tally_pairs(spark, [(0.2, label), (0.20001, label)])
    for areas_df in (
        curves.areas(curves.ranking(tallies_df)),
        score_bins.estimate_areas(tallies_df),
    ):
        assert collect_tuples(areas_df) == [(2, 2 * label, label, None, None)]
    assert curves.operating_points(tallies_df).isEmpty()
    assert score_bins.downsample_roc_points(tallies_df).isEmpty()


def test_threshold_is_inclusive_and_ties_select_lowest_threshold(spark, tmp_path):
    tallies_df = tally_pairs(spark, [(0.3, 0), (0.7, 1)])
    sweep = {
        row["threshold"]: row
        for row in collect_dicts(metrics.threshold_sweep(tallies_df))
    }
    assert [sweep[threshold]["flagged"] for threshold in (0.3, 0.35, 0.7, 0.75)] == [
        2,
        1,
        1,
        0,
    ]
    assert [threshold for threshold, row in sweep.items() if row["is_best"]] == [0.35]
    assert values(
        evaluation.tune_threshold(tallies_df, str(tmp_path)), "threshold"
    ) == [0.4]
    assert read_threshold(spark, str(tmp_path)) == 0.4


def test_roc_and_pr_operating_points_break_distance_ties_differently(spark):
    tallies_df = tally_pairs(spark, [(0.25, 1), (0.25, 0), (0.75, 1), (0.0, 0)])
    assert collect_tuples(curves.operating_points(tallies_df, target=0.5)) == [
        ("roc", 0.75, 1, 0, 0.0, 0.5),
        ("pr", 0.25, 2, 1, 1.0, 2 / 3),
    ]


@pytest.mark.parametrize("cuts", [[], [-0.75, -0.65, -0.64, -0.5, -0.1], None])
def test_intermediate_roc_points_are_not_plotted_for_any_partitioning(spark, cuts):
    pairs = [
        (0.9, 1),
        (0.8, 1),
        (0.7, 1),
        (0.6, 0),
        (0.5, 0),
        (0.4, 0),
        (0.4, 0),
        (0.0, 1),
    ]
    points_df = curves.roc_points(
        curves.ranking(tally_pairs(spark, pairs), cuts)
    ).orderBy("point_no")
    assert collect_tuples(points_df, "threshold", "tp", "fp", "plotted") == [
        (None, 0, 0, True),
        (0.9, 1, 0, True),
        (0.8, 2, 0, False),
        (0.7, 3, 0, True),
        (0.6, 3, 1, False),
        (0.5, 3, 2, True),
        (0.4, 3, 4, True),
        (0.0, 4, 4, True),
    ]


def test_densities_integrate_to_one_even_for_a_single_score(spark):
    tallies_df = tally_pairs(spark, [(0.3, 1), (0.0, 0), (0.1, 0), (1.0, 0)])
    bins = collect_dicts(metrics.score_density(tallies_df))
    for label in (0, 1):
        class_bins = [row for row in bins if row["is_fraud"] == label]
        area = sum(
            row["density"] * (row["bin_end"] - row["bin_start"]) for row in class_bins
        )
        assert len(class_bins) == 50 and area == pytest.approx(1)


@pytest.mark.parametrize("scoring", SCORE_DISTRIBUTIONS)
def test_exact_and_estimated_areas_match_reference(spark, scoring):
    pairs = generate_scored_pairs(scoring, 4000)
    tallies_df = tally_pairs(spark, pairs)
    expected = reference_curve_areas(pairs)
    exact_df = curves.areas(curves.ranking(tallies_df))
    estimated_df = score_bins.estimate_areas(tallies_df)
    assert collect_tuples(exact_df, "roc_auc", "average_precision") == [
        pytest.approx(expected, rel=1e-9)
    ]
    assert collect_tuples(estimated_df, "roc_auc", "average_precision") == [
        pytest.approx(expected, rel=0.005)
    ]


@pytest.mark.parametrize("scoring", SCORE_DISTRIBUTIONS)
def test_downsampled_roc_points_are_exact_and_cover_full_curve(spark, scoring):
    pairs = generate_scored_pairs(scoring, 4000)
    fraud_scores, legit_scores = split_scores_by_class(pairs)

    def compute_tpr_fpr(threshold):
        return (fraud_scores >= threshold).mean(), (legit_scores >= threshold).mean()

    origin, *points = sorted(
        collect_tuples(score_bins.downsample_roc_points(tally_pairs(spark, pairs)))
    )
    assert (
        origin == (0, None, 0.0, 0.0)
        and points[-1][2:] == (1.0, 1.0)
        and len(points) < 500
    )
    assert [point[0] for point in points] == list(range(1, len(points) + 1))
    assert all(point[2:] == compute_tpr_fpr(point[1]) for point in points)
    sampled_rates = np.array([point[2:] for point in (origin, *points)])
    assert (
        max(
            np.abs(sampled_rates - compute_tpr_fpr(score)).max(axis=1).min()
            for score, _ in pairs
        )
        <= 0.01
    )


def test_evaluate_model_publishes_data_for_every_chart(spark, tiny_data, tmp_path):
    snapshot = evaluation.evaluate_model(
        made_up.labelled(spark, 400), tiny_data, str(tmp_path), 0.5
    )
    summary = dict(collect_tuples(snapshot.read("summary")))
    summary_csv_df = snapshot.read("summary.csv")
    usable_rows = [row for row in made_up.labelled_rows(400) if None not in row[2:]]
    assert sum(values(snapshot.read("confusion_matrix"), "txn_count")) == len(
        usable_rows
    )
    assert summary_csv_df.columns == ["Metric", "Value"]
    assert collect_tuples(summary_csv_df)[0] == ("ROC-AUC", f"{summary['ROC-AUC']:.4f}")
    assert collect_tuples(summary_csv_df)[-1] == (
        "True Negatives",
        f"{summary['True Negatives']:.0f}",
    )
    expected_counts = {
        "class_report": 5,
        "operating_points": 2,
        "threshold_sweep": 18,
        "strategies": 3,
    }
    expected_counts |= {"feature_ranking": 10, "score_density": 100}
    assert {
        name: snapshot.read(name).count() for name in expected_counts
    } == expected_counts
    assert (
        snapshot.read("roc_curve").count()
        == snapshot.read("precision_recall_curve").count()
        > 2
    )
