"""Test the CLI end to end, from source records to batch and streaming predictions."""

from __future__ import annotations

import shutil

import pytest

from termwatch.cli import main
from termwatch.queries.definitions import load_sql_definition
from termwatch.sources.snapshots import SnapshotStore
from termwatch.streaming.risk import get_score_table
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture
def termwatch(spark, capsys):
    def run_cli(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out

    return run_cli


def test_pipeline_stages_run_as_separate_commands(
    spark, termwatch, small_folder, tmp_path
):
    records_arg = f"--records {small_folder}"
    as_of_arg = "--as-of 2023-10-30"
    extracts_arg = f"--extracts {tmp_path}/extracts"
    snapshot_args = f"--snapshots {tmp_path}/snapshots"
    snapshot_args += " --snapshot-format csv"
    model_arg = f"--model {tmp_path}/model"

    assert "course_history" in termwatch(
        f"extract {records_arg} {extracts_arg} {as_of_arg}"
    )
    termwatch(f"backfill {extracts_arg} {snapshot_args} --weeks 1 2")
    termwatch(f"features {extracts_arg} {snapshot_args} --week 4")
    store = SnapshotStore(spark, f"{tmp_path}/snapshots", "csv")
    assert store.weeks() == [1, 2, 4]
    assert_same_rows(
        store.read(4), run_sql(load_sql_definition("feature_table"), small_folder)
    )

    assert "is_valid" in termwatch(
        f"validate {snapshot_args} --output {tmp_path}/checked"
    )
    termwatch(f"train {snapshot_args} {model_arg} {as_of_arg}")
    termwatch(f"score {snapshot_args} {model_arg} --output {tmp_path} {as_of_arg}")

    (tmp_path / "feed").mkdir()
    shutil.copy(f"{small_folder}/attendance.parquet", tmp_path / "feed")
    feed_arg = f"--feed {tmp_path}/feed"
    termwatch(
        f"stream-risk {feed_arg} {records_arg} {model_arg} --output {tmp_path}/live {as_of_arg}"
    )
    predictions_df = spark.read.csv(f"{tmp_path}/predictions", header=True)
    batch_scores_df = predictions_df.selectExpr("double(probability)")
    assert collect_sorted_rows(
        get_score_table(spark, f"{tmp_path}/live").read(), "probability"
    ) == collect_sorted_rows(batch_scores_df)


def test_merge_attendance_is_idempotent(termwatch, small_folder, tmp_path):
    entries_arg = f"--entries {small_folder}/attendance.parquet"
    command = f"merge-attendance {entries_arg} --delivery monday --output {tmp_path}"
    assert termwatch(command) == "Delivery monday merged\n"
    assert termwatch(command) == "Delivery monday had been merged before\n"
    assert termwatch(f"superseded --table {tmp_path}") == ""


def test_query_command_applies_settings(termwatch, small_folder):
    settings = "--as-of 2018-03-01 --include-summer"
    output = termwatch(f"query regular_terms --folder {small_folder} {settings}")
    assert "Summer I 2018" in output and "2019" not in output
    assert "orphan_rows" in termwatch(f"query source_key_audit --folder {small_folder}")


def test_hyperparameter_search_accepts_trial_and_tree_counts(
    spark, termwatch, small_folder, tmp_path
):
    options = f"--as-of 2023-10-30 --trials 2 --trees 1 --save-to {tmp_path}/trials"
    termwatch(f"query hyperparameter_search --folder {small_folder} {options}")
    trials_df = spark.read.parquet(f"{tmp_path}/trials")
    assert collect_sorted_rows(trials_df, "trial", "tree_count") == [(1, 1), (2, 1)]


def test_invalid_settings_exit_with_usage_error(termwatch, capsys):
    with pytest.raises(SystemExit):
        termwatch("features --extracts here --snapshots there --week 0")
    assert "counted from 1" in capsys.readouterr().err
