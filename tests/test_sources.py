"""Tests for reading labelled CSV files and the payment archive. All test data is synthetic."""

import pytest

from ledgersift.jobs import ingestion
from ledgersift.schema import ARCHIVED_PAYMENT
from tests.support import assert_same_rows, create_df, collect_tuples, values

HEADER = "step, isFraud ,type,amount ,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest\n"


def write_csv_folder(tmp_path, *file_contents):
    (tmp_path / "csv").mkdir()
    for index, content in enumerate(file_contents):
        (tmp_path / "csv" / f"{index}.csv").write_text(content, encoding="utf-8")
    return str(tmp_path / "csv")


def test_labelled_csv_columns_are_typed_by_trimmed_header_name(spark, tmp_path):
    line = '1,0," Über,""x"" ",1.25E7,0.1,,0,-3\n'
    csv_dir = write_csv_folder(tmp_path, HEADER + line + line, HEADER + "2,,,,,,,\n")
    ingested_df = ingestion.ingest_labelled(spark, csv_dir, str(tmp_path / "table"))
    expected_row = (' Über,"x" ', 1.25e7, 0.1, None, 0.0, -3.0, 0)
    assert_same_rows(
        collect_tuples(ingested_df.drop("row_id")),
        [expected_row, expected_row, (None,) * 7],
    )
    assert len(set(values(ingested_df, "row_id"))) == 3


def test_archive_schemas_are_merged_by_column_name(spark, tmp_path, reports):
    archive_dir = str(tmp_path)
    old_df = create_df(
        spark, "amount double, transaction_id string, extra int", [(1.0, "a", 0)] * 2
    )
    new_schema = "transaction_id string, location string, txn_time string"
    new_df = create_df(spark, new_schema, [("b", "Rome", "now")])
    for df in (old_df, new_df):
        df.coalesce(1).write.parquet(archive_dir, mode="append")

    payments_df = ingestion.load_payment_archive(spark, archive_dir)
    assert_same_rows(
        collect_tuples(
            payments_df,
            "transaction_id",
            "amount",
            "txn_location",
            "txn_time",
            "file_rows",
        ),
        [("a", 1.0, None, None, 2)] * 2 + [("b", None, "Rome", "now", 1)],
    )
    files = list(tmp_path.glob("*.parquet"))
    assert set(values(payments_df, "file_name")) == {file.name for file in files}
    assert "Found 2 files" in reports.text
    for file in files:
        assert file.name in reports.text and str(file.stat().st_size) in reports.text


def test_empty_archive_has_expected_columns(spark, tmp_path):
    payments_df = ingestion.load_payment_archive(spark, str(tmp_path))
    assert payments_df.isEmpty() and payments_df.columns == [
        *ARCHIVED_PAYMENT.names,
        "file_rows",
    ]
