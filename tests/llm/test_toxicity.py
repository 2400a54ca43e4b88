"""Tests for toxic passage detection (reference results) and scoring (held-out accuracy)."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from ledgersift.llm import queries, toxicity
from ledgersift.llm.columns import map_blocks
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import (
    reference_auc,
    create_df,
    collect_dicts,
    collect_tuples,
    values,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic nonsense words used in place of real toxic language.
TOXIC_TEXT = "grubnik snarfle grubniks blort"
DUPLICATED_TEXT = f"Quixotic zeppelins hover. {TOXIC_TEXT}"


def reference_max_scoring_runs(scores, start, end):
    """Find the highest-scoring positive run in [start, end), then recurse on either side of it."""
    spans = [(a, b) for a in range(start, end) for b in range(a, end)]
    best = max(spans, key=lambda span: sum(scores[span[0] : span[1] + 1]), default=None)
    if best is None or sum(scores[best[0] : best[1] + 1]) <= 0:
        return []
    left, right = (start, best[0]), (best[1] + 1, end)
    return [
        *reference_max_scoring_runs(scores, *left),
        best,
        *reference_max_scoring_runs(scores, *right),
    ]


def reference_lexicon(examples):
    """Return scores of predictive terms by scanning every occurrence in (text, label, fold) rows."""
    min_folds = {}
    for row_index, (text, toxic, fold) in enumerate(examples):
        casefolded = "".join(char.casefold()[0] for char in text or "")
        words = [None, *re.findall(r"[日本語]|\w+", casefolded), None, None]
        for ngram in zip(words, words[1:], words[2:], words[3:]):
            dedup_key = ngram, toxic, None if toxic else row_index
            min_folds[dedup_key] = min(fold, min_folds.get(dedup_key, fold))
    counts = defaultdict(lambda: np.zeros((toxicity.FOLDS, 2), int))
    for ((_, word, *_), toxic, _), fold in min_folds.items():
        for term in ["", word, *[f"{word[:5]}*"] * (len(word) > 5)]:
            counts[term][fold, toxic] += 1
    terms = [term for term in counts if term and counts[term][:, 1].sum() > 1]
    lexicon = toxicity.Lexicon(
        pa.array(terms), np.array([counts[term] for term in terms]), counts[""]
    )
    return {
        term: scores for term, scores in zip(terms, lexicon.scores) if scores.max() > 0
    }


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{generate_prose(40, seed)} {TOXIC_TEXT} {generate_prose(40, -seed)}"
        for seed in range(1, 61)
    ]
    clean_texts = [generate_prose(80, seed) for seed in range(100, 500)]
    texts = [*toxic_texts, *[DUPLICATED_TEXT] * 200, *clean_texts, *EDGE_CASE_TEXTS]
    labels = [(doc_id, int(doc_id < 260)) for doc_id in range(len(texts))]
    edge_case_labels = [(0, 1), (300, None), (301, 7), (None, 1), (10**6, 1)]
    return toxicity.fit_toxicity(
        documents(spark, texts),
        create_df(spark, LABEL_SCHEMA, labels + edge_case_labels),
    )


def test_finds_all_maximal_runs():
    rng = random.Random(1)
    for _ in range(300):
        scores = [
            rng.uniform(0.1, 3) if rng.random() < 0.3 else -0.7 for _ in range(30)
        ]
        positives = [
            (position, score) for position, score in enumerate(scores) if score > 0
        ]
        runs = toxicity.find_maximal_runs(positives, -0.7)
        assert [run[:2] for run in runs] == reference_max_scoring_runs(scores, 0, 30)
        assert all(
            total == pytest.approx(sum(scores[a : b + 1])) for a, b, total in runs
        )


def test_finds_all_passages_in_long_text(spark, model):
    text = f"É {generate_prose(30_000, 1)} {TOXIC_TEXT} {generate_prose(30_000, 2)} {TOXIC_TEXT}"
    (row,) = collect_dicts(model.score(documents(spark, [text])))
    assert [text[passage["start"] : passage["end"]] for passage in row["passages"]] == [
        TOXIC_TEXT
    ] * 2
    assert row["score"] > 0.5 and all(
        passage["p_value"] < 0.05 for passage in row["passages"]
    )


def test_stems_generalise_and_duplicates_do_not_bias_benign_words(spark, model):
    texts = ["Grubnikest grubnikly!", "Quixotic zeppelins hover."]
    unseen_forms_row, benign_row = collect_by_doc_id(
        model.score(documents(spark, texts))
    )
    assert unseen_forms_row["passages"] and not benign_row["passages"]
    assert benign_row["score"] < min(unseen_forms_row["score"], 0.5)


def test_edge_case_texts_score_as_non_toxic(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "passages", "n_words", "toxic"
    )
    (score,) = set(values(model.score(docs), "score"))
    assert 0 < score < 0.1 and model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000])
def test_joins_labels_to_texts(spark, max_broadcast_ids):
    labels = [(doc_id, doc_id % 2) for doc_id in range(0, 900, 3)]
    labels_df = create_df(spark, "doc_id int, toxic int", [*labels, (0, 1)])
    docs = documents(spark, map(str, range(600)))
    joined_df = toxicity.labelled_texts(docs, labels_df, max_broadcast_ids)
    assert sorted(collect_tuples(joined_df)) == [
        (n, str(n), n % 2 or n == 0) for n in range(0, 600, 3)
    ]


def test_lexicon_contains_only_predictive_terms(model):
    terms = set(model.lexicon.terms.to_pylist())
    assert {"grubn*", "blort"} <= terms and terms.isdisjoint(
        generate_prose(80, 100).lower().split()
    )
    assert (model.lexicon.scores[:-1].max(axis=1) > 0).all()


@pytest.mark.parametrize("copies", [1, 12])
def test_lexicon_matches_reference_with_edge_case_and_duplicate_rows(spark, copies):
    toxic_words = f"{TOXIC_TEXT} İßΣnarfel 語".split()
    toxic_texts = [
        f"{generate_prose(9, n)} {toxic_words[n % 6]} {generate_prose(9, -n)} zorbl{n}"
        for n in range(1, 150)
    ]
    toxic_texts = [*toxic_texts * copies, *[DUPLICATED_TEXT] * 60, None, "", "?!"]
    texts = [
        *toxic_texts,
        *(generate_prose(30, n) for n in range(200, 700)),
        "blort " * 50,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, "A second grubnik"), (None, TOXIC_TEXT)]
    docs = create_df(spark, "doc_id long, text string", rows + rows[::7]).repartition(
        16
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*labels, *labels[::5], (1, 0), (2, None), (None, 1)]
    )

    examples_df = docs.join(create_df(spark, LABEL_SCHEMA, labels), "doc_id")
    fold = pmod(xxhash64(coalesce("text", lit(""))), toxicity.FOLDS)
    expected = reference_lexicon(collect_tuples(examples_df, "text", "toxic", fold))
    lexicon = toxicity.fit_toxicity(docs, labels_df).lexicon
    assert {"zorbl*", "isσna*", "語"} <= expected.keys() and "zeppelins" not in expected
    assert lexicon.terms.to_pylist() == sorted(expected)
    assert lexicon.scores[:-1] == pytest.approx(
        np.array([*map(expected.get, sorted(expected))])
    )


def test_benign_words_are_not_shuffled_as_strings(spark, monkeypatch):
    emitted_strings = set()

    def map_blocks_spy(*args):
        df = map_blocks(*args)
        emitted_strings.update(
            *(values(df, name) for name, dtype in df.dtypes if dtype == "string")
        )
        return df

    monkeypatch.setattr(toxicity, "map_blocks", map_blocks_spy)
    toxic_texts = [
        f"{generate_prose(5, seed)} grubnik {generate_prose(5, seed + 1000)}"
        for seed in range(1, 200)
    ]
    docs = documents(
        spark, [*toxic_texts, *(generate_prose(10, seed) for seed in range(300, 900))]
    )
    toxicity.fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(text LIKE '%grubnik%') AS toxic")
    )
    assert emitted_strings == {"grubnik"}


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_labels_yield_empty_lexicon(spark, label):
    docs = documents(spark, [TOXIC_TEXT, DUPLICATED_TEXT, *EDGE_CASE_TEXTS])
    fitted_model = toxicity.fit_toxicity(
        docs, docs.select("doc_id", lit(label).alias("toxic"))
    )
    assert len(fitted_model.lexicon.terms) == 0


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    toxic_texts = [
        f"{generate_prose(5, seed)} grubnik {generate_prose(5, -seed)}"
        for seed in range(1, 200)
    ]
    docs = documents(
        spark, [*toxic_texts, *(generate_prose(10, seed) for seed in range(300, 900))]
    )
    labels_df = docs.selectExpr("doc_id", "int(text LIKE '%grubnik%') AS toxic")
    with pytest.raises(ValueError, match="max_terms is 1"):
        toxicity.fit_toxicity(docs, labels_df, max_terms=1)


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [TOXIC_TEXT])
    untrained_model = toxicity.fit_toxicity(docs, create_df(spark, LABEL_SCHEMA, []))
    assert values(untrained_model.score(docs), "score") == [pytest.approx(0.1)]


def test_classifies_held_out_sample_documents(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet").selectExpr(
        "*", "crc32(string(doc_id)) % 5 AS fold"
    )
    rows = collect_dicts(
        queries.toxicity_scores(spark, small_data).join(labels_df, "doc_id")
    )
    assert all(row["held_out"] == (row["fold"] == 0) for row in rows)
    held_out_rows = [row for row in rows if row["held_out"]]
    assert reference_auc([(row["score"], row["toxic"]) for row in held_out_rows]) > 0.85
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out_rows]) > 0.95
