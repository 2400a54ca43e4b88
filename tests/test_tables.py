"""Tests for transactional tables, versioned outputs and the shared scratch directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_distinct, lit, raise_error, when

from ledgersift.jobs.explaining import get_cache_changes, upsert_reports
from ledgersift.schema import EXPLANATION_UPDATE, INT, LONG, TEXT, build_schema
from ledgersift.sources import outputs, storage, tables
from ledgersift.sources.tables import TableSpec, MicroBatchId, Table, read_dataset
from tests import made_up
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    fail_first_task_attempts,
    create_df,
    collect_tuples,
    parse_utc,
    values,
)

COLUMNS = build_schema(id=LONG, name=TEXT, value=INT)
APPEND_ONLY_SPEC = TableSpec(COLUMNS, id_column="id", sort_columns=("value",))
KEYED_SPEC = TableSpec(COLUMNS, key=("name",), id_column="id")


def create_name_value_df(spark, **values_by_name):
    return create_df(spark, "name string, value int", list(values_by_name.items()))


def create_failing_df(spark):
    value = when(col("id") == 7, raise_error("made-up failure")).otherwise(1)
    return spark.range(8).select(lit("x").alias("name"), value.alias("value"))


def test_append_assigns_unique_ids_and_preserves_seed_files(spark, tmp_path):
    seed_path = tmp_path / "start"
    create_df(spark, COLUMNS, [(500, "given", 0)]).write.parquet(str(seed_path))
    seed_files = sorted(seed_path.iterdir())
    table = Table.ensure(
        spark, str(tmp_path / "table"), APPEND_ONLY_SPEC, str(seed_path)
    )
    for _ in range(2):
        table.write(
            spark.range(0, 300, 1, 40).selectExpr("'new' AS name", "int(id) AS value")
        )
    ids = values(read_dataset(spark, table.path), "id")
    assert len(set(ids)) == 601 and min(ids) == 500
    assert (
        table.read_appended().count() == 600
        and sorted(seed_path.iterdir()) == seed_files
    )


def test_append_only_table_reassigns_incoming_ids(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC)
    table.write(create_df(spark, COLUMNS, [(1, "a", 0), (1, "b", 0)]))
    assert len(set(values(table.read(), "id"))) == 2


def test_table_creation_fails_over_plain_parquet_files(spark, tmp_path):
    create_name_value_df(spark, a=1).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="plain files"):
        Table.ensure(spark, f"{tmp_path}/plain", APPEND_ONLY_SPEC)


def test_failed_or_empty_write_is_not_committed(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC)
    with pytest.raises(Exception, match="made-up failure"):
        table.write(create_failing_df(spark))
    assert table.write(create_name_value_df(spark)).row_count == 0
    reopened = Table(spark, table.path)
    assert reopened.version == 0 and reopened.read().isEmpty()


def test_retried_tasks_write_each_row_once(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC)
    df = spark.range(0, 50_000, 1, 2).selectExpr("'x' AS name", "int(id) AS value")
    assert table.write(fail_first_task_attempts(df)).row_count == 50_000
    distinct_counts_df = table.read().agg(count_distinct("id"), count_distinct("value"))
    assert collect_tuples(distinct_counts_df) == [(50_000, 50_000)]


def test_stale_writer_conflicts_until_refreshed(spark, tmp_path):
    first_writer, second_writer = (
        Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC) for _ in range(2)
    )
    first_writer.write(create_name_value_df(spark, first=1))
    with pytest.raises(FileExistsError):
        second_writer.write(create_name_value_df(spark, second=2))
    assert values(Table(spark, first_writer.path).read(), "name") == ["first"]
    second_writer.refresh()
    second_writer.write(create_name_value_df(spark, second=2))
    assert len(set(values(second_writer.read(), "id"))) == 2


def test_committed_batches_are_tracked_per_stream(spark, tmp_path):
    Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC).write(
        create_name_value_df(spark, a=1), MicroBatchId("one", 3)
    )
    table = Table(spark, str(tmp_path))
    batch_ids = [("one", 2), ("one", 3), ("one", 4), ("other", 0)]
    assert [table.has_batch(MicroBatchId(*batch_id)) for batch_id in batch_ids] == [
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("drop_replaced", [False, True])
def test_upsert_preserves_id_and_latest_value_across_compaction(
    spark, tmp_path, drop_replaced
):
    table = Table.ensure(spark, str(tmp_path), KEYED_SPEC)
    ids = dict(
        collect_tuples(
            table.write(create_name_value_df(spark, a=9, b=9)).rows, "name", "id"
        )
    )
    table.write(create_name_value_df(spark, a=2))
    assert_same_rows(
        collect_tuples(table.read()), [(ids["a"], "a", 2), (ids["b"], "b", 9)]
    )
    table.compact(drop_replaced)
    table.write(create_name_value_df(spark, b=3))
    assert_same_rows(
        collect_tuples(table.read()), [(ids["a"], "a", 2), (ids["b"], "b", 3)]
    )

    superseded = table.superseded_folders()
    assert len(superseded) == 2 and table.uncompacted_writes == (
        1 if drop_replaced else 2
    )
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


def test_compaction_rewrites_seed_rows_only_with_drop_replaced(spark, tmp_path):
    create_df(spark, COLUMNS, [(1, "a", 0), (2, "b", 0)]).write.parquet(
        f"{tmp_path}/start"
    )
    table = Table.ensure(spark, f"{tmp_path}/table", KEYED_SPEC, f"{tmp_path}/start")
    table.write(create_name_value_df(spark, a=1))
    for drop_replaced in (False, True):
        table.compact(drop_replaced)
        assert_same_rows(collect_tuples(table.read()), [(1, "a", 1), (2, "b", 0)])
        assert (
            any("/start/" in file for file in table.read().inputFiles())
            != drop_replaced
        )


def test_compacting_append_only_table_preserves_all_rows(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), APPEND_ONLY_SPEC)
    for value in range(3):
        table.write(create_name_value_df(spark, a=value, b=value))
        rows_before = collect_tuples(table.read())
        table.compact()
        assert_same_rows(collect_tuples(Table(spark, table.path).read()), rows_before)
    assert len(rows_before) == 6


def test_reading_recent_alerts_prunes_date_partitions(spark, tmp_path):
    table = Table.ensure(spark, str(tmp_path), tables.ALERTS)
    day = 86_400.0
    for txn_times in (
        [None, 1.0, day, 2 * day],
        [3 * day, 4 * day - 1, 9 * day],
        [5.0, 9 * day + 1],
    ):
        table.compact()
        table.write(
            made_up.alerts(spark, *({"txn_time": txn_time} for txn_time in txn_times))
        )
    recent_df = table.read_since(date(1970, 1, 4))
    assert sorted(values(recent_df, "txn_time")) == [
        3 * day,
        4 * day - 1,
        9 * day,
        9 * day + 1,
    ]
    assert "PartitionFilters: [isnotnull(utc_day" in get_executed_plan(recent_df)
    assert [table.read_newest(count).count() for count in (2, 3, 50)] == [2, 4, 9]


def test_merge_prunes_explanation_column_and_filters_keys_before_shuffle(
    spark, tmp_path
):
    def create_update_df(update_id, transaction_id):
        row = (
            update_id,
            transaction_id,
            f"report {update_id}",
            None,
            parse_utc("2025-03-11T12:00"),
        )
        return create_df(spark, EXPLANATION_UPDATE, [row])

    cache = Table.ensure(spark, str(tmp_path), tables.EXPLANATIONS)
    for update_id, transaction_id in enumerate("aba"):
        upsert_reports(create_update_df(update_id, transaction_id), cache)
    cache.compact()
    upsert_reports(create_update_df(5, "a"), cache)
    assert get_cache_changes(cache, create_update_df(4, "a")).isEmpty()

    plan_lines = get_executed_plan(
        get_cache_changes(cache, create_update_df(6, "a"))
    ).splitlines()
    scan_indices = [
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    ]
    assert scan_indices and not any(
        "explanation#" in plan_lines[index] for index in scan_indices
    )
    for scan_index in scan_indices:
        joins_and_shuffles = [
            line
            for line in plan_lines[:scan_index]
            if "LeftSemi" in line or " Exchange " in line
        ]
        assert "BroadcastHashJoin" in joins_and_shuffles[-1]


def test_output_version_is_published_atomically(spark, tmp_path):
    with pytest.raises(Exception, match="made-up failure"):
        outputs.publish(
            {"good": create_name_value_df(spark, a=1), "bad": create_failing_df(spark)},
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        outputs.get_latest_output_version(spark, str(tmp_path))


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = storage.materialise(create_name_value_df(spark, a=1), "test").inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with storage.temporary_copy(create_name_value_df(spark, a=1), "test") as temp_df:
        files = temp_df.inputFiles()
        assert collect_tuples(temp_df) == [("a", 1)]
    assert files and not any(storage.exists(spark, file) for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
