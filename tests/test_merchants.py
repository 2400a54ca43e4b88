"""Tests for merchant payments and alerts."""

import random
from collections import Counter

import pytest

from ledgersift.jobs import dashboards
from ledgersift.operators import merchants
from ledgersift.schema import FILED_SHOP_ALERT
from tests.support import (
    assert_same_rows,
    create_df,
    collect_dicts,
    collect_tuples,
    parse_utc,
    values,
)


def create_shop_alerts_df(spark, *rows):
    defaults = {"transaction_id": "t", "txn_time": "2025-03-03T10:00:00"}
    return create_df(spark, FILED_SHOP_ALERT, [{**defaults, **row} for row in rows])


def create_alerts_at_times(spark, *timestamps):
    return merchants.with_event_time(
        create_shop_alerts_df(spark, *({"txn_time": ts} for ts in timestamps))
    )


def test_rule_label_uses_strict_comparisons_and_is_never_null(spark):
    cases = [
        (3000.0, "desktop"),
        (3000.01, None),
        (None, "Desktop"),
        (None, " Desktop"),
    ]
    payments_df = create_df(
        spark, "amount double, device_type string", [*cases, (None, None)]
    )
    assert values(merchants.with_rule_label(payments_df), "is_fraud") == [0, 1, 1, 0, 0]


def test_last_minute_window_excludes_lower_bound(spark):
    alerts_df = create_alerts_at_times(
        spark, "2025-03-03T10:00:00", "2025-03-03T12:00:59.75+02:00", "never"
    )
    assert collect_tuples(merchants.monitor_metrics(alerts_df)) == [
        (parse_utc("2025-03-03T10:01"), 2, 1, None, 0.25)
    ]
    as_of = parse_utc("2025-03-03T10:02")
    assert collect_tuples(merchants.monitor_metrics(alerts_df, as_of)) == [
        (as_of, 2, 0, None, 60.25)
    ]


def test_alerts_per_minute_fills_gaps_over_long_range(spark):
    timestamps = [
        "2025-01-01T00:00:30",
        "2025-01-31T01:00:00+01:00",
        "2025-01-31T00:00:59",
    ]
    counts = dict(
        collect_tuples(
            merchants.alerts_per_minute(create_alerts_at_times(spark, *timestamps))
        )
    )
    assert len(counts) == 30 * 1440 + 1
    nonzero_counts = {minute: count for minute, count in counts.items() if count}
    assert nonzero_counts == {parse_utc("2025-01-01"): 1, parse_utc("2025-01-31"): 2}


def test_filter_last_files_sorts_names_in_byte_order(spark):
    alerts_df = create_shop_alerts_df(
        spark, *({"file_name": name} for name in ("b", "Z", "é", "a", "é"))
    )
    assert sorted(values(merchants.filter_last_files(alerts_df, 2), "file_name")) == [
        "b",
        "é",
        "é",
    ]


def test_rankings_count_non_null_ids_and_break_ties_by_name(spark):
    rows = [{"merchant": name} for name in ("b", "b", "a", "B", None)]
    alerts_df = create_shop_alerts_df(
        spark, *rows, {"txn_location": "x", "transaction_id": None}
    )
    assert_same_rows(
        collect_tuples(merchants.top_merchants_and_locations(alerts_df, 2)),
        [("merchant", 1, "b", 2), ("merchant", 2, "B", 1), ("location", 1, "x", 0)],
    )


def test_merchant_monitor_publishes_panels(spark, tmp_path):
    rows = [{"merchant": "m"}, {"txn_time": "2025-03-03T10:02:00"}, {"txn_time": ""}]
    snapshot = dashboards.refresh_merchant_monitor(
        create_shop_alerts_df(spark, *rows), str(tmp_path)
    )
    expected_counts = {
        "headline": 1,
        "latest_alerts": 2,
        "per_minute": 3,
        "top_groups": 1,
    }
    assert {
        name: snapshot.read(name).count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    "merchant_of",
    [
        lambda rng: int(rng.paretovariate(0.1)),
        lambda rng: 0 if rng.random() < 0.3 else rng.random(),
        lambda rng: rng.randrange(4),
    ],
    ids=["long tail", "one giant among singles", "four merchants"],
)
def test_busiest_merchant_counts_are_within_error_bound(spark, merchant_of):
    rng = random.Random(7)
    names = [f"shop {merchant_of(rng)}" for _ in range(60_000)]
    rows = [("t", name) for name in names] + [(None, "shop 0"), ("t", None)]
    payments_df = create_df(spark, "transaction_id string, merchant string", rows)
    top_merchants = collect_dicts(merchants.busiest_merchants(payments_df))
    counts = Counter(names)

    assert [row["rank_no"] for row in top_merchants] == list(
        range(1, min(10, len(counts)) + 1)
    )
    assert all(row["total_payments"] == 60_000 for row in top_merchants)
    assert all(
        abs(row["payments"] - counts[row["merchant"]]) <= 60 for row in top_merchants
    )
    min_top_count = min(counts.pop(row["merchant"]) for row in top_merchants)
    assert max(counts.values(), default=0) <= min_top_count + 120


def test_busiest_merchants_is_empty_for_empty_input(spark):
    assert merchants.busiest_merchants(create_shop_alerts_df(spark)).isEmpty()
