"""Tests for the CLI commands at each stage of the data pipeline."""

from pathlib import Path

import pytest

from ledgersift.cli import build_parser
from ledgersift.operators.labels import filter_usable_rows
from ledgersift.operators.sampling import undersampled_split
from ledgersift.plans.catalog import all_queries
from ledgersift.sources.tables import read_dataset
from tests import made_up
from tests.support import values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        options = vars(build_parser().parse_args(list(map(str, args))))
        options.pop("command")(spark, **options)
        return capsys.readouterr().out

    return run_command


def test_trigger_interval_defaults_to_five_seconds():
    for command in ("stream-to-csv", "stream-to-table"):
        assert (
            build_parser().parse_args([command, "a", "b", "c", "d"]).interval
            == "5 seconds"
        )


def test_queries_can_be_listed_shown_and_written(spark, run, tiny_data, tmp_path):
    assert len(run("list-queries").splitlines()) == len(all_queries())
    assert "CRITICAL" in run("query", "risk_band_summary", tiny_data)
    run("query", "confusion_matrix", tiny_data, "--output", tmp_path / "matrix")
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 4
    with pytest.raises(SystemExit, match="unknown query"):
        run("query", "no_such_query", tiny_data)


def test_saved_test_split_matches_training_holdout(spark, run, tmp_path):
    labelled_df = made_up.labelled(spark, 600)
    labelled_df.write.parquet(f"{tmp_path}/labelled")
    stdout = run("profile", tmp_path / "labelled")
    assert "null_rows" in stdout and "fraud_ratio" in stdout

    run("split", tmp_path / "labelled", tmp_path / "sides", "--seed", 7)
    holdout_df = undersampled_split(filter_usable_rows(labelled_df), seed=7).filter(
        "split = 'test'"
    )
    stored_df = spark.read.parquet(f"{tmp_path}/sides/split=test")
    assert sorted(values(stored_df, "row_id")) == sorted(values(holdout_df, "row_id"))


def test_scoring_commands_accept_saved_logistic_model(spark, run, tiny_data, tmp_path):
    labelled_path = f"{tiny_data}/labelled_transactions.parquet"
    model_dir = tmp_path / "model"
    run("deploy-baseline", labelled_path, model_dir)
    assert "ROC-AUC" in run(
        "evaluate", labelled_path, model_dir, tmp_path / "evaluation"
    )
    run("rehearse", labelled_path, model_dir, tmp_path / "rehearsal")
    assert not read_dataset(spark, f"{tmp_path}/rehearsal/store/alerts").isEmpty()


def test_merchant_pipeline_end_to_end(run, tiny_data, tmp_path):
    model_dir = tmp_path / "model"
    alerts_dir = tmp_path / "log"
    topic_path = f"{tiny_data}/txn_messages.parquet"
    run(
        "deploy-merchant-classifier",
        f"{tiny_data}/merchant_transactions.parquet",
        model_dir,
    )
    run(
        "stream-shop-alerts",
        topic_path,
        model_dir,
        alerts_dir,
        tmp_path / "checkpoint",
        "--interval",
        "once",
    )
    stdout = run("refresh-merchant-monitor", alerts_dir, tmp_path / "monitor", "--csv")
    assert int(stdout.split()[-4]) > 0


def test_score_requests_uses_threshold_option(spark, run, tiny_data, tmp_path):
    requests_path = f"{tiny_data}/scoring_requests.parquet"
    run("score-requests", requests_path, tiny_data, tmp_path, "--threshold", 0.25)
    assert set(values(spark.read.parquet(f"{tmp_path}/answers"), "threshold_used")) == {
        0.25
    }


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("sample {labelled_transactions} {out} --size 50", ""),
        ("sample {labelled_transactions} {out} --cap", ""),
        ("label-payments {merchant_transactions} {out}", ""),
        ("train-baseline {labelled_transactions} {out}", ""),
        ("train-merchant-classifier {merchant_transactions} {out}", ""),
        ("score {labelled_transactions} {model} {out}", ""),
        ("replay {labelled_transactions} {out} --draws 20", ""),
        ("explain-alerts {fraud_alerts} {model} {out}", ""),
        ("explain-requests {scoring_requests} {fraud_alerts} {model} {out}", "answers"),
        ("write-reports {fraud_alerts} {out} --model {model}", ""),
        ("merge-reports {explanation_updates} {out}", ""),
        ("init-store {out} --alerts-from {fraud_alerts}", "alerts"),
        ("stream-payments {txn_messages} {out} {once}", ""),
        ("stream-quarantine {txn_messages} {out} {once}", ""),
        ("stream-dedup {txn_messages} {out} {once}", ""),
        ("stream-performance {txn_messages} {model} {out} {once}", ""),
        ("stream-minutes {fraud_alerts} {out} {once}", ""),
        ("stream-reports {explanation_updates} {out} {once}", ""),
    ],
)
def test_commands_write_their_output(spark, run, tiny_data, tmp_path, command, written):
    input_paths = {path.stem: path for path in Path(tiny_data).glob("*.parquet")}
    output_dir = tmp_path / "out"
    run_once_args = f"{tmp_path}/checkpoint --interval once"
    run(
        *command.format(
            model=tiny_data, out=output_dir, once=run_once_args, **input_paths
        ).split()
    )
    assert not read_dataset(spark, str(output_dir / written)).isEmpty()


def test_merchant_monitor_reads_last_n_csv_files(run, tmp_path):
    (tmp_path / "alerts").mkdir()
    for i in range(3):
        text = f"transaction_id,merchant,amount,timestamp\nt,M,{1000 * i},{60 + i}\n"
        (tmp_path / "alerts" / f"{i}.csv").write_text(text)
    options = ["--csv", "--last-files", 2]
    stdout = run(
        "refresh-merchant-monitor", tmp_path / "alerts", tmp_path / "monitor", *options
    )
    assert stdout.split()[-4:] == ["2", "2", "$1,500", "58.0000"]
