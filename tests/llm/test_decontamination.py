"""Tests for benchmark overlap detection against a brute-force alignment search."""

import random
import re
from itertools import combinations

import pytest

from ledgersift.llm import decontamination, queries
from ledgersift.llm.decontamination import OverlapConfig
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    add_conflicting_columns,
    words,
)
from tests.support import create_df, collect_tuples, values

BENCHMARK_ITEM = words(30, seed=1)


def create_benchmark_df(spark, texts):
    return create_df(spark, "item_id long, text string", list(enumerate(texts)))


def reference_overlap(document, item):
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + i < len(document) and document[shift + i] == word
            for i, word in enumerate(item)
        ]
        if max(sum(matches[i : i + 13]) for i in range(len(item))) >= min(
            11, len(item)
        ):
            return True
    return False


@pytest.mark.parametrize("max_broadcast_seeds", [0, 10**6])
def test_overlaps_match_reference(spark, max_broadcast_seeds):
    rng = random.Random(2)
    items = [words(length, seed=length) for length in (7, 9, 12, 13, 20, 40)]
    texts = []
    for i in range(300):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.4])
        noisy_copy = [
            "other" if rng.random() < substitution_rate else word
            for word in item[i % 3 :]
        ]
        texts.append(words(i % 4, i + 100) + noisy_copy + words(i % 5, i + 500))
    overlaps_df = decontamination.find_overlaps(
        documents(spark, map(" ".join, texts)),
        create_benchmark_df(spark, map(" ".join, items)),
        max_broadcast_seeds=max_broadcast_seeds,
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if reference_overlap(text, item)
    ]
    assert (
        sorted(collect_tuples(overlaps_df, "doc_id", "item_id")) == expected
        and 50 < len(expected) < 250
    )


def test_overlap_tolerates_two_substitutions_but_not_three(spark):
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in edit else BENCHMARK_ITEM[i] for i in range(13))
        for edit in edits
    ]
    report_df = decontamination.report_contamination(
        documents(spark, texts), create_benchmark_df(spark, [" ".join(BENCHMARK_ITEM)])
    )
    assert collect_by_doc_id(report_df, "contaminated") == [
        len(edit) == 2 for edit in edits
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    leaked_text = ",\n".join(BENCHMARK_ITEM).upper()
    partial_texts = [" ".join(BENCHMARK_ITEM[:7]), " ".join(BENCHMARK_ITEM[7:14])]
    docs = documents(
        spark, [f"Voilà: “{leaked_text}” indeed", *EDGE_CASE_TEXTS, *partial_texts]
    )
    null_id_df = create_df(spark, "doc_id long, text string", [(None, leaked_text)])
    docs = add_conflicting_columns(
        docs.union(docs).union(null_id_df), "seed", "item_id", "start"
    )
    benchmark_df = create_benchmark_df(
        spark, [" ".join(BENCHMARK_ITEM)] * 2 + [None, "", "same text twice"]
    )

    report_df = decontamination.report_contamination(docs, benchmark_df)
    assert (
        report_df.count() == docs.count()
        and report_df.filter("contaminated").count() == 3
    )
    assert (
        collect_tuples(report_df.filter("doc_id = 0"))
        == [(0, True, 2, 1, 8, 8 + len(leaked_text))] * 2
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - 3
    assert decontamination.find_overlaps(docs, benchmark_df.limit(0)).isEmpty()
    assert decontamination.report_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask fits"):
        OverlapConfig(masks=("######",))


def test_query_flags_sample_documents_containing_benchmark_items(spark, small_data):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = list(
        map(
            normalize,
            values(spark.read.parquet(f"{small_data}/benchmark.parquet"), "text"),
        )
    )
    texts = map(
        normalize, collect_by_doc_id(queries.read_documents(spark, small_data), "text")
    )
    expected = [any(item in text for item in items) for text in texts]
    assert (
        collect_by_doc_id(
            queries.benchmark_contamination(spark, small_data), "contaminated"
        )
        == expected
    )
    assert any(expected)
