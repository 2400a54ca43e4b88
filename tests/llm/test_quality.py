"""Tests for the label model (known accuracies) and the quality classifier (held-out labels)."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ledgersift.llm import quality, queries
from ledgersift.llm.weak_labels import fit_label_model
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
    words,
)
from tests.support import create_df, collect_dicts, collect_tuples, values


def generate_corrupted_text(seed):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(60, seed)
    variants = [
        "!! ".join(tokens).upper(),
        "$$$ ".join(tokens),
        " | ".join(tokens),
        f"{tokens[0]} " * 60,
    ]
    return variants[seed % 4]


def create_corpus_df(spark, first_seed):
    seeds = range(first_seed, first_seed + 200)
    return documents(
        spark,
        [
            generate_prose(80, seed) if seed % 5 else generate_corrupted_text(seed)
            for seed in seeds
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    return quality.fit_quality(
        create_corpus_df(spark, 0).union(documents(spark, EDGE_CASE_TEXTS))
    )


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.8, 0.7, 0.55, 0.55])
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)
    agreement = np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    vote_matrix = y_true[:, None] * agreement * (rng.random((20_000, 5)) < 0.8)
    votes_df = create_df(
        spark, "cast array<int>", [(row,) for row in vote_matrix.tolist()]
    )
    vote_cols = {f"rule_{i}": col("cast")[i] for i in range(5)}
    label_model = fit_label_model(votes_df, vote_cols)
    assert list(label_model.accuracies.values()) == pytest.approx(accuracies, abs=0.02)
    assert label_model.prior == pytest.approx(0.7, abs=0.02)
    y_pred = (
        np.array(
            values(votes_df.select(label_model.posterior(vote_cols).alias("p")), "p")
        )
        > 0.5
    )
    assert (
        np.mean(y_pred == (y_true > 0))
        > np.mean((vote_matrix.sum(axis=1) >= 0) == (y_true > 0)) + 0.03
    )


def test_text_statistics_match_hand_computed_values(spark):
    (row,) = collect_dicts(
        quality.with_text_statistics(documents(spark, ["We go go on, BUY 42 $ we go"]))
    )
    counts = {name: row[name] * row["n_words"] for name in quality.RATIO_COLUMNS}
    assert row["n_words"] == 8
    assert counts == {
        **dict.fromkeys(quality.RATIO_COLUMNS, 1),
        "flowing": 2,
        "short": 8,
    }


def test_keeps_unseen_prose_and_drops_corrupted_text(spark, model):
    docs = add_conflicting_columns(
        create_corpus_df(spark, 1000), "quality_score", "n_words"
    )
    filtered_df = model.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_by_doc_id(filtered_df, "doc_id") == [
        doc_id for doc_id in range(200) if doc_id % 5
    ]


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(300, 1) + generate_corrupted_text(1) * 300,
    ]
    scores = collect_by_doc_id(model.score(documents(spark, texts)), "quality_score")
    assert scores[:4] == [0] * 4 and scores[5] == scores[6] and scores[-1] < 0.5
    assert all(0 <= score <= 1 for score in scores)


def test_training_sample_is_independent_of_partitioning(spark):
    docs = create_corpus_df(spark, 0)
    model_a, model_b = (
        quality.fit_quality(df, max_training_rows=50)
        for df in (docs, docs.repartition(3))
    )
    assert (
        model_a.weights == pytest.approx(model_b.weights)
        and model_a.labels.n_rows == 200
    )


@pytest.mark.parametrize("texts", [[], [None, "?!"]])
def test_corpus_without_words_yields_neutral_model(spark, texts):
    neutral_model = quality.fit_quality(documents(spark, texts))
    assert values(neutral_model.score(documents(spark, ["a b"])), "quality_score") == [
        0.5
    ]


def test_query_agrees_with_sample_labels(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    scored_df = queries.quality_scores(spark, small_data).join(labels_df, "doc_id")
    keep_rates = dict(
        collect_tuples(scored_df.groupBy("quality").agg(avg(col("keep").cast("int"))))
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
