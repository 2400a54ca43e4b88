"""Streaming results are consistent across batch boundaries, restarts and replays."""

import json
import shutil

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from ledgersift.operators import alert_summaries
from ledgersift.schema import ALERT, EXPLANATION_UPDATE, MESSAGE, STORED_ALERT
from ledgersift.sources import tables
from ledgersift.sources.tables import Table, stream_dataset
from ledgersift.streaming import archives, live_tables
from ledgersift.streaming.runs import StreamRunner
from tests import made_up
from tests.made_up import payload
from tests.support import (
    assert_same_rows,
    create_df,
    run_stream_with_restart,
    create_messages_df,
    collect_tuples,
    parse_utc,
    values,
)

# Synthetic IDs that a CSV writer would corrupt without correct quoting, escaping and encoding.
EDGE_CASE_IDS = [
    " pad ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#hash",
    "家",
    "null",
]


@pytest.fixture
def batches(spark):
    high_value_payloads = [
        payload(transaction_id=txn_id, amount=5e5, is_fraud_true=0.5)
        for txn_id in EDGE_CASE_IDS
    ]
    first_batch = create_messages_df(
        spark,
        [
            *high_value_payloads,
            "broken",
            payload(),
            payload(amount=5e5, oldbalancedest=None),
        ],
    )
    return first_batch, create_messages_df(
        spark, [high_value_payloads[0], None, payload(amount=6e5, txn_time="soon")], 100
    )


def test_stream_started_after_cleanup_counts_all_alerts(spark, tmp_path):
    made_up.alerts(spark, {}).write.parquet(f"{tmp_path}/start")
    alerts_table = Table.ensure(
        spark, f"{tmp_path}/alerts", tables.ALERTS, f"{tmp_path}/start"
    )
    kpi_table = Table.ensure(spark, f"{tmp_path}/figures", tables.SEVERITY_KPIS)
    runner = StreamRunner(f"{tmp_path}/checkpoint", None)

    def append_alerts(count):
        alerts_table.write(
            made_up.alerts(spark, *({"txn_time": 1e9 + 1e3 * n} for n in range(count)))
        )

    def compact_and_vacuum():
        alerts_table.compact()
        for folder in alerts_table.superseded_folders():
            shutil.rmtree(folder)

    def run_and_count_alerts():
        stream_df = alerts_table.read_stream(runner.checkpoint)
        live_tables.track_severities(stream_df, kpi_table, runner).awaitTermination()
        return sum(values(kpi_table.read(), "alerts"))

    append_alerts(200)
    compact_and_vacuum()
    append_alerts(6)
    with pytest.raises(FileNotFoundError, match="are gone"):
        alerts_table.read_stream()
    assert run_and_count_alerts() == 207
    compact_and_vacuum()
    append_alerts(3)
    assert run_and_count_alerts() == 210 == alerts_table.read().count()


@pytest.mark.parametrize("files_read", [0, 1])
def test_resume_fails_if_unprocessed_files_were_deleted(spark, tmp_path, files_read):
    alerts_table = Table.ensure(spark, f"{tmp_path}/a b", tables.ALERTS)
    checkpoint = f"{tmp_path}/run"
    alerts_table.write(made_up.alerts(spark, {}))

    def run_stream(failing_batch_id):
        def simulate_outage(batch_df, batch_id):
            assert batch_id < failing_batch_id, "made-up outage"

        stream_df = alerts_table.read_stream(checkpoint, maxFilesPerTrigger="1")
        writer = stream_df.writeStream.foreachBatch(simulate_outage).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=checkpoint).awaitTermination()

    run_stream(1)
    alerts_table.write(made_up.alerts(spark, *[{}] * 9).coalesce(1).repartition(3))
    if files_read:
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run_stream(1 + files_read)
    alerts_table.compact()
    processed_dir, unprocessed_dir = alerts_table.superseded_folders()
    shutil.rmtree(processed_dir)
    assert alerts_table.read_stream(checkpoint).isStreaming
    shutil.rmtree(unprocessed_dir)
    with pytest.raises(FileNotFoundError, match="2/added was removed before"):
        alerts_table.read_stream(checkpoint)


def test_stream_with_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    table = Table.ensure(spark, f"{tmp_path}/alerts", tables.ALERTS)
    source_path = f"{tmp_path}/source"
    made_up.alerts(spark, {}, {}, {}).repartition(3).write.parquet(source_path)
    for checkpoint_name in ("one", "other"):
        stream_df = stream_dataset(
            spark, source_path, STORED_ALERT, maxFilesPerTrigger="1"
        )
        runner = StreamRunner(str(tmp_path / checkpoint_name), None)
        runner.to_table(stream_df, table, compact_every=2).awaitTermination()
    assert table.read().count() == 6 and table.uncompacted_writes < 2


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_dataset(spark, str(tmp_path / "absent.parquet"), MESSAGE)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (archives.archive_shop_payments, [0, 10]),
        (archives.quarantine_messages, [0, 2, 10]),
    ],
)
def test_payments_and_rejects_are_archived_exactly_once(spark, tmp_path, job, expected):
    shop_payload = json.dumps({"merchant": "M", "location": "Rome"})
    output_path = str(tmp_path / "archive")
    message_batches = create_messages_df(
        spark, [shop_payload, payload(), ""]
    ), create_messages_df(spark, [shop_payload], 10)
    run_stream_with_restart(
        spark,
        tmp_path,
        MESSAGE,
        *message_batches,
        lambda stream_df, runner: job(stream_df, output_path, runner),
    )
    assert sorted(values(spark.read.parquet(output_path), "message_id")) == expected


def test_deduplicates_messages_across_restart(spark, tmp_path):
    first_batch = create_messages_df(
        spark, [payload(txn_time="1")] * 50 + [payload(txn_time=2), "broken"]
    )
    second_batch = create_messages_df(
        spark, [payload(txn_time="1", amount=9.0), payload(txn_time="1.0")], 100
    )
    output_path = str(tmp_path / "unique")

    def start_query(stream_df, runner):
        return archives.deduplicate_messages(stream_df, output_path, runner)

    run_stream_with_restart(
        spark, tmp_path, MESSAGE, first_batch, second_batch, start_query
    )
    deduplicated_rows = collect_tuples(
        spark.read.parquet(output_path), "txn_time", "amount"
    )
    assert_same_rows(deduplicated_rows, [("1", 25.0), ("1.0", 25.0)])
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_deduplicates_messages_within_watermark(spark, tmp_path):
    source_path = str(tmp_path / "source")
    output_path = str(tmp_path / "unique")
    create_messages_df(spark, [payload()] * 9).write.parquet(source_path)
    stream_df = stream_dataset(spark, source_path, MESSAGE)
    runner = StreamRunner(str(tmp_path / "checkpoint"), None)
    archives.deduplicate_messages(
        stream_df, output_path, runner, horizon="1 hour"
    ).awaitTermination()
    assert spark.read.parquet(output_path).count() == 1


@pytest.mark.parametrize(
    ("job", "layout", "in_one_batch"),
    [
        (
            live_tables.roll_up_minutes,
            tables.MINUTE_ROLLUP,
            alert_summaries.minute_rollup,
        ),
        (
            live_tables.track_severities,
            tables.SEVERITY_KPIS,
            alert_summaries.figures_by_severity,
        ),
    ],
    ids=["minutes", "severities"],
)
def test_streaming_aggregates_match_batch_with_late_alerts(
    spark, tmp_path, job, layout, in_one_batch
):
    early_alert = {
        "transaction_id": "t",
        "txn_time": 61.0,
        "severity": "HIGH",
        "is_fraud_ml": 1,
    }
    first_batch = made_up.alerts(
        spark, {**early_alert, "ml_score": 0.95}, {"txn_time": 1e9}, {}
    )
    second_batch = made_up.alerts(
        spark, {**early_alert, "ml_score": 0.5}, {"txn_time": 2e9, "severity": "low"}
    )
    path = str(tmp_path / "table")

    def start_query(stream_df, runner):
        return job(stream_df, Table.ensure(spark, path, layout), runner)

    run_stream_with_restart(
        spark, tmp_path, STORED_ALERT, first_batch, second_batch, start_query
    )
    assert_same_rows(
        collect_tuples(Table(spark, path).read()),
        collect_tuples(in_one_batch(first_batch.union(second_batch))),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stale_update_does_not_overwrite_newer_explanation(spark, tmp_path):
    noon = parse_utc("2025-03-11T12:00")
    later = parse_utc("2025-03-11T13:00")
    path = str(tmp_path / "cache")
    first_batch = [
        (5, "tie", "five", None, noon),
        (1, "age", "new", None, later),
        (2, "up", "two", None, noon),
    ]
    second_batch = [
        (4, "tie", "four", None, noon),
        (9, "age", "old", None, noon),
        (3, "up", "", None, noon),
    ]

    def start_query(stream_df, runner):
        cache = Table.ensure(spark, path, tables.EXPLANATIONS)
        return live_tables.merge_explanations(stream_df, cache, runner)

    update_batches = (
        create_df(spark, EXPLANATION_UPDATE, rows)
        for rows in (first_batch, second_batch)
    )
    run_stream_with_restart(
        spark, tmp_path, EXPLANATION_UPDATE, *update_batches, start_query
    )
    stored_rows = collect_tuples(
        Table(spark, path).read(), "transaction_id", "explanation", "update_id"
    )
    assert_same_rows(
        stored_rows, [("tie", "five", 5), ("age", "new", 1), ("up", "", 3)]
    )


def test_running_rollup_processes_new_alerts_across_compaction(spark, tmp_path):
    alert_df = made_up.alerts(spark, {"transaction_id": "t", "txn_time": 5.0})
    alert_df.write.parquet(str(tmp_path / "start"))
    alerts_table = Table.ensure(
        spark, str(tmp_path / "alerts"), tables.ALERTS, str(tmp_path / "start")
    )
    rollup_table = Table.ensure(spark, str(tmp_path / "minutes"), tables.MINUTE_ROLLUP)
    runner = StreamRunner(str(tmp_path / "checkpoint"), "100 milliseconds")
    query = live_tables.roll_up_minutes(
        alerts_table.read_stream(), rollup_table, runner
    )
    try:
        for expected in (2, 3):
            alerts_table.write(alert_df)
            alerts_table.compact()
            query.processAllAvailable()
            assert values(Table(spark, rollup_table.path).read(), "total_alerts") == [
                expected
            ]
    finally:
        query.stop()
