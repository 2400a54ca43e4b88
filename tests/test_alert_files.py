"""Tests for parsing and migrating CSV alert files with differing schemas. All files are synthetic."""

import pytest

from ledgersift.jobs import dashboards, ingestion
from ledgersift.operators import alert_files
from ledgersift.schema import TEXT_FILE
from ledgersift.sources.tables import Table, init_store
from tests import made_up
from tests.support import assert_same_rows, create_df, settings, collect_tuples, values

FILES = {
    "a.csv": (
        "transaction_id,timestamp,amount,rule_flag,severity\r\n"
        '"t,1",60,1.25E7,1.0,CRITICAL\r\n'
        "\r\n"
        "too,few\r\n"
        "t2,soon,n/a,0.5, high\r\n"
        ",,NaN,,"
    ),
    "b.csv": (
        'data/AMOUNT,data/Timestamp,"data/transaction_id",merchant\n7,1970-01-01T00:01:00,"t,1",M\n'
    ),
    "header_only.csv": "transaction_id,amount\n\n",
    "other.csv": "user_id,amount\nu,1\n",
    "tiny.csv": "é,ü,ö",
    "unreadable.csv": None,
}


@pytest.fixture
def files(spark):
    return create_df(spark, TEXT_FILE, list(FILES.items()))


@pytest.mark.parametrize("large_file_bytes", [alert_files.LARGE_FILE_BYTES, 100, 0])
def test_parses_each_file_with_its_own_header(files, large_file_bytes, monkeypatch):
    monkeypatch.setattr(alert_files, "LARGE_FILE_BYTES", large_file_bytes)
    lines_df = alert_files.alert_lines(files)
    columns = [
        *alert_files.PLACE,
        "transaction_id",
        "amount",
        "rule_flag",
        "severity",
        "ml_score",
    ]
    assert_same_rows(
        collect_tuples(lines_df, *columns),
        [
            ("a.csv", 1, "t,1", 1.25e7, 1, "CRITICAL", None),
            ("a.csv", 4, "t2", None, None, " high", None),
            ("a.csv", 5, None, None, None, None, None),
            ("b.csv", 1, "t,1", 7.0, None, None, None),
        ],
    )


def test_shop_alerts_require_merchant_column(files):
    lines_df = alert_files.shop_alert_lines(files)
    assert collect_tuples(lines_df, "file_name", "merchant", "amount") == [
        ("b.csv", "M", 7.0)
    ]


def test_summarize_files(files):
    assert collect_tuples(alert_files.summarize_files(files).drop("file_name")) == [
        (len(FILES["a.csv"]), "ok", 3, 1),
        (len(FILES["b.csv"]), "ok", 1, 0),
        (23, "header_only", 0, 0),
        (19, "no_header", 0, 0),
        (8, "tiny", 0, 0),
        (None, "unreadable", 0, 0),
    ]


def test_migration_deduplicates_transactions(spark, files, tmp_path, reports):
    store_dir = str(tmp_path)
    existing_df = made_up.alerts(spark, {"transaction_id": "t2", "txn_time": None})
    init_store(spark, store_dir)["alerts"].write(existing_df)

    migration = ingestion.migrate_alert_files(files, store_dir)
    added_rows = collect_tuples(migration.added, "transaction_id", "txn_time", "amount")
    assert_same_rows(added_rows, [("t,1", 60.0, 1.25e7), (None, None, None)])
    assert collect_tuples(migration.per_file) == [("a.csv", 2)]
    assert "Migrated 2 alerts in total" in reports.text

    assert ingestion.migrate_alert_files(files, store_dir).row_count == 0
    stored_df = Table(spark, f"{store_dir}/alerts").read()
    assert len(set(values(stored_df, "alert_id"))) == 3 and all(
        values(stored_df, "created_at")
    )


def test_migrate_folder_reports_skipped_lines(spark, tmp_path, reports):
    (tmp_path / "folder").mkdir()
    (tmp_path / "folder" / "torn.csv").write_text(
        "transaction_id,amount\nt,1\ncut off\n"
    )
    migration = ingestion.migrate_folder(
        spark, f"{tmp_path}/folder", f"{tmp_path}/store"
    )
    assert migration.row_count == 1 and "torn.csv 34 ok 1 1" in " ".join(
        reports.text.split()
    )


def test_duplicate_file_does_not_change_overview(spark, files, tmp_path):
    with_duplicate_df = files.union(
        create_df(spark, TEXT_FILE, [("copy.csv", FILES["a.csv"])])
    )
    output_version = dashboards.refresh_file_overview(with_duplicate_df, str(tmp_path))
    headline = collect_tuples(
        output_version.read("headline"),
        "total_alerts",
        "critical_alerts",
        "rule_alerts",
    )
    assert headline == [(4, 1, 1)]
    assert_same_rows(
        collect_tuples(output_version.read("by_type")),
        [(None, "critical", 1), (None, "unknown", 3)],
    )
    assert values(output_version.read("score_trend"), "amount") == [1.25e7, 7.0]
    assert output_version.read("latest_alerts").count() == 4
