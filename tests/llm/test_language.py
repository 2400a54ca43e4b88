"""Tests for language identification using exhaustive segmentation and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm import language, queries
from ledgersift.llm.language import LanguageModel, Vocabulary
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
)
from tests.support import create_df, collect_dicts, collect_tuples

VOCABULARY = Vocabulary([b" a", b"ab", b"ba", b"aba", b" abab", "é".encode(), b"bb"])
PIECES = VOCABULARY.pieces.to_pylist()
LABELLED_SCHEMA = "lang string, text string"


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    model = LanguageModel(
        VOCABULARY, ["x", "y"], np.zeros(2), np.log(probs).astype(np.float32)
    )
    words = [" ababab", "", " é", " abba aba", " z"]
    expected = [
        np.log(
            sum(
                probs[piece_ids].prod(axis=0)
                for piece_ids in enumerate_segmentations(word.encode())
            )
        )
        for word in words
    ]
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_em_iteration_weights_piece_counts_by_segmentation_probability(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [("x", "Abab, abab! ba"), (None, "bb bb")])
    model = language.fit_language_model(docs, VOCABULARY, iterations=1)
    counts = np.full(len(PIECES), language.SMOOTHING)
    for word in (b" abab", b" abab", b" ba"):
        segmentations = enumerate_segmentations(word)
        weights = np.array(
            [float(len(PIECES)) ** -len(piece_ids) for piece_ids in segmentations]
        )
        for piece_ids, weight in zip(segmentations, weights / weights.sum()):
            np.add.at(counts, piece_ids, weight)
    assert np.exp(model.log_probabilities[:, 0]) == pytest.approx(
        counts / counts.sum(), rel=1e-4
    )


def test_predict_handles_edge_cases_ties_and_long_texts(spark):
    examples = [
        ("y", "abab ab"),
        ("x", "abab ab"),
        ("z", "qq qqq"),
        ("w", None),
        ("w", " "),
    ]
    model = language.fit_language_model(
        create_df(spark, LABELLED_SCHEMA, examples * 30), VOCABULARY
    )
    texts = ["abab", "abab " * 500 + "qq " * 50_000, "12 34", *EDGE_CASE_TEXTS]
    docs = add_conflicting_columns(
        documents(spark, texts), "score", "lang_pred", "lang"
    )
    rows = collect_by_doc_id(model.predict(docs))
    assert [row["lang_pred"] for row in rows[:7]] == ["x", "z", *["und"] * 5]
    assert rows[0]["score"] == pytest.approx(0.5, abs=0.01)
    assert all(row["lang_pred"] != "und" and 0 < row["score"] <= 1 for row in rows[7:])
    assert model.predict(docs.limit(0)).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    model = language.fit_language_model(
        create_df(spark, LABELLED_SCHEMA, []), VOCABULARY
    )
    assert collect_tuples(
        model.predict(documents(spark, ["abab"])), "lang_pred", "score"
    ) == [("und", 0)]


def test_fit_handles_training_texts_without_words(spark):
    model = language.fit_language_model(
        create_df(spark, LABELLED_SCHEMA, [("x", None)]), VOCABULARY
    )
    assert collect_tuples(
        model.predict(documents(spark, ["abab"])), "lang_pred", "score"
    ) == [("x", 1)]


def test_predicts_language_of_held_out_sample_documents(spark, small_data):
    docs = queries.read_documents(spark, small_data).selectExpr(
        "doc_id", "lang", "crc32(string(doc_id)) % 4 AS fold"
    )
    rows = collect_dicts(
        queries.language_predictions(spark, small_data).join(docs, "doc_id")
    )
    assert all(row["held_out"] == (row["fold"] == 2) for row in rows)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
