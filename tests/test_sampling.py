"""Tests for samples and splits: exact sizes, uniformity and independence from input partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ledgersift.operators import sampling
from ledgersift.schema import LABELLED
from tests import made_up
from tests.support import fail_first_task_attempts, create_df, collect_tuples, values

ROWS = made_up.labelled_rows(20_000)
CLASS_COUNTS = Counter(row[-1] for row in ROWS)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labelled") / "rows")
    create_df(spark, LABELLED, ROWS).write.parquet(path)
    return spark.read.parquet(path)


def assert_uniformly_distributed(row_ids):
    bucket_counts = Counter(10 * row_id // (ROWS[-1][0] + 1) for row_id in row_ids)
    expected = len(row_ids) / 10
    assert all(
        abs(bucket_counts[bucket] - expected) < 4 * math.sqrt(expected)
        for bucket in range(10)
    )


def test_sample_has_exact_requested_size(labelled):
    sample = collect_tuples(sampling.sample_rows(labelled, 7001))
    assert len(set(sample)) == len(sample) == 7001 and set(sample) <= set(ROWS)
    assert_uniformly_distributed([row[0] for row in sample])


def test_sample_size_edge_cases(labelled):
    small_df = labelled.filter("row_id < 20")
    assert [sampling.sample_rows(small_df, size).count() for size in (0, 1, 5, 99)] == [
        0,
        1,
        5,
        5,
    ]
    assert sampling.sample_rows(small_df, max_share=0.5).count() == 2
    assert sampling.sample_rows(small_df.limit(0)).count() == 0
    assert [
        sampling.cap_rows(small_df).count(),
        sampling.cap_rows(small_df, 3).count(),
    ] == [5, 3]


def test_sample_rejects_duplicate_row_ids(labelled):
    with pytest.raises(ValueError, match="not unique"):
        sampling.sample_rows(labelled.withColumn("row_id", lit(1)), 10)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_rows(df, 500, seed),
        lambda df, seed: sampling.undersample(df, seed=seed),
        lambda df, seed: sampling.stratified_split(df, seed=seed).filter(
            "split = 'test'"
        ),
        lambda df, seed: sampling.exact_split(df, seed=seed).filter("split = 'test'"),
        lambda df, seed: sampling.random_split(df, seed=seed).filter("split = 'test'"),
        lambda df, seed: sampling.sample_with_class_ratio(df, draws=500, seed=seed),
    ],
    ids=["sample", "undersample", "stratified", "exact", "random", "class mix"],
)
def test_sampling_depends_on_seed_but_not_partitioning(labelled, draw):
    baseline_ids = sorted(values(draw(labelled, 42), "row_id"))
    assert (
        sorted(values(draw(labelled.repartition(3, "amount"), 42), "row_id"))
        == baseline_ids
    )
    assert sorted(values(draw(labelled, 43), "row_id")) != baseline_ids
    assert_uniformly_distributed(baseline_ids)


def test_undersampling_is_deterministic_across_task_retries(labelled):
    baseline_df, retried_df = map(
        sampling.undersample, (labelled, fail_first_task_attempts(labelled))
    )
    assert sorted(values(retried_df, "row_id")) == sorted(values(baseline_df, "row_id"))


def test_stratified_split_holds_out_20_percent_of_each_class(labelled):
    split_counts = Counter(
        collect_tuples(sampling.stratified_split(labelled), "is_fraud", "split")
    )
    for label in (0, 1):
        n_test = round(CLASS_COUNTS[label] / 5)
        assert (split_counts[label, "test"], split_counts[label, "train"]) == (
            n_test,
            CLASS_COUNTS[label] - n_test,
        )
    assert len(split_counts) == 4


def test_undersampling_keeps_five_legitimate_rows_per_fraud(labelled):
    sampled_counts = Counter(values(sampling.undersample(labelled), "is_fraud"))
    assert sampled_counts == {1: CLASS_COUNTS[1], 0: 5 * CLASS_COUNTS[1]}
    assert (
        sampling.undersample(labelled, legit_per_fraud=50).count()
        == CLASS_COUNTS[0] + CLASS_COUNTS[1]
    )
    assert sampling.undersample(labelled.filter("is_fraud = 0")).isEmpty()


def test_only_training_set_is_undersampled(labelled):
    split_df = sampling.undersampled_split(labelled)
    split_counts = Counter(collect_tuples(split_df, "is_fraud", "split"))
    assert (
        split_counts[0, "train"] == 5 * split_counts[1, "train"]
        and split_counts[1, "unused"] == 0
    )
    test_dfs = (
        df.filter("split = 'test'")
        for df in (split_df, sampling.stratified_split(labelled))
    )
    assert len({frozenset(values(df, "row_id")) for df in test_dfs}) == 1


def test_exact_split_handles_heavily_duplicated_rows(spark):
    rows = [("a", None)] * 900 + [(None, "a")] * 97 + [(None, None)] * 3
    split_rows = collect_tuples(
        sampling.exact_split(create_df(spark, "one string, other string", rows))
    )
    assert Counter(row[:2] for row in split_rows) == Counter(rows)
    assert Counter(row[2] for row in split_rows) == {"test": 200, "train": 800}


def test_random_split_holds_out_about_20_percent(labelled):
    split_counts = Counter(values(sampling.random_split(labelled), "split"))
    assert split_counts.total() == len(ROWS) and abs(
        split_counts["test"] - 4000
    ) < 2.2 * math.sqrt(len(ROWS))


def test_random_split_assignments_are_stable_when_rows_are_added(spark, labelled):
    extended_df = labelled.union(
        create_df(spark, LABELLED, [{"txn_type": "LOOP"}] * 10_000)
    )
    assert set(collect_tuples(sampling.random_split(labelled))) < set(
        collect_tuples(sampling.random_split(extended_df))
    )


def test_batched_cutoffs_select_each_requested_size(labelled):
    order = sampling.RandomOrder(labelled, ["row_id"], seed=1)
    sizes = [0, 1, 777, 778, 15_000, len(ROWS)]
    conditions = order.first_of_each([{0: size} for size in sizes])
    assert [labelled.filter(condition).count() for condition in conditions] == sizes


@pytest.mark.parametrize("crowd", [10_000, 300])
def test_duplicate_rows_do_not_bias_random_split(spark, labelled, crowd):
    df = labelled.union(create_df(spark, LABELLED, [{"txn_type": "LOOP"}] * crowd))
    row_counts = Counter(collect_tuples(sampling.random_split(df)))
    assert Counter(row[:-1] for row in row_counts.elements()) == Counter(
        collect_tuples(df)
    )
    test_counts = Counter(row[1] for row in row_counts.elements() if row[-1] == "test")
    for txn_type, size in Counter(values(df, "txn_type")).items():
        assert abs(test_counts[txn_type] - size / 5) < 2.2 * math.sqrt(size)
    repartitioned_df = df.repartition(3, "amount")
    assert (
        Counter(collect_tuples(sampling.random_split(repartitioned_df))) == row_counts
    )


def test_class_ratio_sampling_draws_with_replacement(labelled):
    sample = sorted(
        collect_tuples(sampling.sample_with_class_ratio(labelled)),
        key=lambda row: row[0],
    )
    assert [row[0] for row in sample] == list(range(CLASS_COUNTS[0] + CLASS_COUNTS[1]))
    assert {row[1:] for row in sample} <= set(ROWS)
    for start in range(0, 16_000, 4000):
        assert abs(
            sum(row[-1] for row in sample[start : start + 4000]) - 800
        ) < 2 * math.sqrt(4000)
    for label in (0, 1):
        sampled_ids = [row[1] for row in sample if row[-1] == label]
        class_size = CLASS_COUNTS[label]
        expected_distinct = class_size * (1 - math.exp(-len(sampled_ids) / class_size))
        assert abs(len(set(sampled_ids)) - expected_distinct) < 2 * math.sqrt(
            class_size
        )


def test_class_ratio_sampling_requires_at_least_one_fraud_row(labelled):
    with pytest.raises(ValueError, match="no fraud rows"):
        sampling.sample_with_class_ratio(labelled.filter("is_fraud = 0"))
    sample_df = sampling.sample_with_class_ratio(
        labelled.filter("row_id < 20"), draws=300
    )
    assert sample_df.count() == 300 and set(
        values(sample_df.filter("is_fraud = 1"), "row_id")
    ) == {5}
