"""Scalability tests for physical query plans and data skew handling."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgersift.operators import ordering, skew
from ledgersift.plans import alerts, evaluation, merchants, messages, requests, scoring
from tests.support import get_executed_plan, create_df, settings, collect_tuples, values


@pytest.mark.parametrize(
    "query",
    [
        messages.parse_messages,
        messages.message_event_times,
        scoring.score_message_backlog,
        scoring.score_transactions,
        scoring.feature_contributions,
        requests.invalid_requests,
        requests.score_request_batches,
        requests.request_batch_responses,
        alerts.recent_alerts,
    ],
)
def test_query_plan_has_no_shuffle(spark, tiny_data, query):
    assert "Exchange" not in get_executed_plan(query(spark, tiny_data))


def test_filters_do_not_repeat_parsing_or_scoring(spark, tiny_data):
    plan = get_executed_plan(scoring.score_message_backlog(spark, tiny_data))
    assert plan.count("ArrowEvalPython") == 1
    flat_schema = "StructField(transaction_id"
    array_schema = "ArrayType"
    tagged_schema = "StructField(:transaction_id"
    assert [
        plan.count(f"from_json({prefix}")
        for prefix in (flat_schema, array_schema, tagged_schema)
    ] == [1, 1, 1]


def test_random_split_partially_aggregates_duplicates_before_shuffle(spark, tiny_data):
    plan_lines = get_executed_plan(
        merchants.merchant_split(spark, tiny_data)
    ).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    ]
    assert scan_indices and all(
        "partial_count" in plan_lines[index - 2] for index in scan_indices
    )


def test_search_filters_are_pushed_down(spark, tiny_data):
    with settings(spark, maxMetadataStringLength="1000"):
        plan = get_executed_plan(alerts.search_amount_stats(spark, tiny_data))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "In(txn_type" in pushed_filters
        and "GreaterThanOrEqual(ml_score,0.5)" in pushed_filters
    )


def test_latest_alerts_time_cutoff_is_pushed_down(spark, tiny_data):
    plan = get_executed_plan(alerts.latest_alerts_display(spark, tiny_data))
    assert "GreaterThanOrEqual(txn_time," in plan.partition("PushedFilters")[2]


def test_threshold_sweep_reads_two_columns_in_single_scan(spark, tiny_data):
    plan = get_executed_plan(evaluation.threshold_sweep(spark, tiny_data))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<ml_score:double,is_fraud:int>"
    ]


def test_rankings_apply_window_group_limit_before_shuffle(spark, tiny_data):
    plan = get_executed_plan(merchants.top_merchants_locations(spark, tiny_data))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    keys = ["hot", None, "cold"] * 2000
    rows = [
        (row_no, f"cold {row_no % 700}" if key == "cold" else key)
        for row_no, key in enumerate(keys)
    ]
    lookup = {"hot": 1, "cold 2": 2, "unused": 3}
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive__enabled="false"):
        joined_df = skew.salted_left_join(
            create_df(spark, "row_no int, key string", rows),
            create_df(spark, "key string, detail int", [*lookup.items(), (None, 4)]),
            "key",
            col("row_no"),
            rows_per_slice=50,
        )
        actual = collect_tuples(joined_df, "*", spark_partition_id())
    assert sorted(row[:3] for row in actual) == [
        (*row, lookup.get(row[1])) for row in rows
    ]
    assert max(Counter(row[3] for row in actual).values()) < len(rows) / 5


def test_duplicate_index_spreads_rows_across_partitions(spark):
    df = create_df(spark, "name string", [("hot",)] * 1000 + [(None,)] * 2)
    indexed_df = skew.with_duplicate_index(df)
    assert sorted(values(indexed_df.filter("name = 'hot'"), "copy_no")) == list(
        range(1000)
    )
    assert sorted(values(indexed_df.filter("name IS NULL"), "copy_no")) == [0, 1]
    assert max(Counter(collect_tuples(indexed_df, spark_partition_id())).values()) < 333


def test_duplicate_index_handles_all_group_sizes_in_single_scan(spark, tmp_path):
    sizes = range(1, 300)
    create_df(
        spark, "size int", [(size,) for size in sizes for _ in range(size)]
    ).write.parquet(str(tmp_path / "rows"))
    indexed_df = skew.with_duplicate_index(spark.read.parquet(str(tmp_path / "rows")))
    assert sorted(collect_tuples(indexed_df)) == [
        (size, index) for size in sizes for index in range(size)
    ]
    assert get_executed_plan(indexed_df).count("FileScan") == 1


def test_running_totals_are_exact_and_range_partitions_are_balanced(spark):
    rng = random.Random(2)
    rows = sorted((rng.expovariate(1) ** 9, rng.randrange(5)) for _ in range(3000))
    df = create_df(spark, "position double, amount int", rng.sample(rows, len(rows)))
    totals_df = ordering.running_totals(df, col("position"), ["amount"]).orderBy(
        "position"
    )
    amounts = [amount for _, amount in rows]
    assert collect_tuples(
        totals_df, "running_amount", "next_amount", "total_amount"
    ) == [
        (running_total, next_amount, sum(amounts))
        for running_total, next_amount in zip(accumulate(amounts), [*amounts[1:], None])
    ]
    boundaries = ordering.compute_range_boundaries(df, col("position"))
    range_counts = Counter(
        values(ordering.with_range_index(df, col("position"), boundaries), "range_no")
    )
    assert max(range_counts.values()) < 2 * len(rows) / len(range_counts)
