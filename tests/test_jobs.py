"""Tests for the scheduled jobs: their outputs and their behavior on reruns and partial failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from termwatch import FALL_2023
from termwatch.models.boosting import Boosting
from termwatch.plans.attendance_merge import (
    merge_attendance_batch,
    get_weekly_attendance_table,
)
from termwatch.plans.early_warning import run_course_risk, run_upcoming_risk
from termwatch.plans.extraction import read_extracts, run_extraction
from termwatch.plans.features import run_validation
from termwatch.plans.profiling import run_profile
from termwatch.plans.weekly_run import STAGES, WeeklyRun
from termwatch.queries.definitions import load_sql_definition
from termwatch.schemas import SNAPSHOT_SCHEMA, SOURCE_SCHEMAS
from termwatch.sources.records import StudentRecords
from termwatch.sources.snapshots import SnapshotStore
from tests.colleges import table
from tests.comparing import (
    assert_same_rows,
    compute_pairwise_auc,
    collect_sorted_rows,
    run_sql,
)

TINY_BASE_BOOSTING = Boosting(tree_count=4)
SHALLOW_BOOSTING = Boosting(tree_count=4, max_depth=3)


@pytest.fixture(scope="module")
def snapshot_folder(spark, snapshot, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("snapshots"))
    SnapshotStore(spark, folder).write(snapshot, 10)
    SnapshotStore(spark, folder).write(snapshot.limit(3), 9)
    return folder


def inject_gpa_failure(records):
    return records.replacing(
        gpa=records["gpa"].where("raise_error(string(cum_gpa)) IS NULL")
    )


def test_rerun_overwrites_partially_written_extracts(
    spark, small_folder, messy_folder, tmp_path
):
    records = StudentRecords.from_folder(spark, messy_folder)
    output_path = str(tmp_path)
    run_extraction(
        StudentRecords.from_folder(spark, small_folder), output_path, FALL_2023
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_extraction(inject_gpa_failure(records), output_path, FALL_2023)
    with pytest.raises(FileNotFoundError):
        read_extracts(spark, output_path)

    run_extraction(records, output_path, FALL_2023)
    for name, extract_df in read_extracts(spark, output_path)._asdict().items():
        select_exprs = (
            f"nullif({column}, '') AS {column}" if dtype == "string" else column
            for column, dtype in extract_df.dtypes
        )
        expected_sql = (
            f"SELECT {', '.join(select_exprs)} FROM ({load_sql_definition(name)})"
        )
        assert_same_rows(extract_df, run_sql(expected_sql, messy_folder))


def test_validation_writes_each_row_to_valid_or_quarantine(spark, snapshot, tmp_path):
    run_validation(snapshot, str(tmp_path), FALL_2023)
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("valid", "quarantine")
    )
    assert set(collect_sorted_rows(valid_df, "is_valid")) == {(1,)}
    assert set(collect_sorted_rows(quarantined_df, "is_valid")) == {(0,)}
    assert_same_rows(
        valid_df.union(quarantined_df).select(*SNAPSHOT_SCHEMA.names), snapshot
    )


def test_profile_uses_highest_week_snapshot(
    spark, sample_folder, snapshot, snapshot_folder, tmp_path
):
    report = run_profile(spark, snapshot_folder, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == set(report) and len(
        report
    ) == 10
    assert set(collect_sorted_rows(report["profile"], "week_number", "row_count")) == {
        (10, snapshot.count())
    }
    assert report["preview"].count() == 5
    for name in ("numeric", "histograms", "correlations", "alerts"):
        assert_same_rows(
            report[name], run_sql(load_sql_definition(f"profile_{name}"), sample_folder)
        )


def test_weekly_run_restarts_when_source_changes_or_redo_is_set(
    spark, small_folder, empty_folder, tmp_path
):
    def launch(folder, redo=False):
        run = WeeklyRun(
            spark, StudentRecords.from_folder(spark, folder), str(tmp_path), FALL_2023
        )
        return run.launch(stop_after="extract_all", redo=redo)

    assert launch(small_folder) == launch(empty_folder) == ["extract_all"]
    assert launch(f"{empty_folder}/") == []
    assert launch(empty_folder, redo=True) == ["extract_all"]


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
def test_upcoming_risk_excludes_known_withdrawals(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    records = StudentRecords.from_folder(spark, folder)
    report = run_upcoming_risk(records, str(tmp_path), FALL_2023, SHALLOW_BOOSTING)
    expected = f"""
        SELECT student_id, term_code, known_rate, target FROM ({load_sql_definition("feature_table")})
        JOIN ({load_sql_definition("known_withdrawals")}) USING (student_id, term_code, target)
        LEFT JOIN ({load_sql_definition("hindsight_absence_gap")}) USING (student_id, term_code)
        WHERE status IN ('none', 'to_come') AND term_code IN ('B23C', 'B23Q')"""
    expected = run_sql(expected, folder)
    assert_same_rows(report["scored"].select(expected.column_names), expected)
    metrics_by_term = {row.term_code: row for row in report["metrics"].collect()}
    assert report["predictions"].count() == metrics_by_term["B23Q"].row_count > 0
    assert data == "messy_folder" or all(
        row.auc > 0.6 for row in metrics_by_term.values()
    )


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
def test_course_risk_scores_every_current_enrollment(spark, request, tmp_path, data):
    folder = request.getfixturevalue(data)
    if data == "messy_folder":
        request.getfixturevalue("nothing_is_small")
    records = StudentRecords.from_folder(spark, folder)
    scored_df = run_course_risk(records, str(tmp_path), FALL_2023, SHALLOW_BOOSTING)
    assert_same_rows(
        scored_df.drop("probability"),
        run_sql(load_sql_definition("seat_rates"), folder),
    )
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    assert (
        data == "messy_folder"
        or compute_pairwise_auc(scored_pdf.target, scored_pdf.probability) > 0.7
    )


def test_late_arriving_entries_merge_into_their_attendance_week(spark, tmp_path):
    saturday = date(2023, 9, 2)
    sunday = date(2023, 9, 3)
    on_time_ts = datetime(2023, 9, 2, 9)
    late_ts = datetime(2023, 10, 20, 9)

    def make_batch(*entries):
        return table(
            spark,
            SOURCE_SCHEMAS["attendance"],
            *((1, 5, 9, *entry) for entry in entries),
        )

    first_df = make_batch(
        (saturday, "Absent", on_time_ts),
        (sunday, None, None),
        (None, "Absent", on_time_ts),
    )
    second_df = make_batch(
        (saturday, "ABS", late_ts), (saturday, "ABS", late_ts), (saturday, "here", None)
    )
    batches = [
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
        ("first", first_df),
    ]
    merge_results = [
        merge_attendance_batch(batch_df, batch_id, str(tmp_path))
        for batch_id, batch_df in batches
    ]
    assert merge_results == [True, True, False, False]
    assert collect_sorted_rows(
        get_weekly_attendance_table(spark, str(tmp_path)).read()
    ) == [
        (1, 5, date(2023, 8, 27), 4, 3, late_ts),
        (1, 5, sunday, 1, 0, None),
    ]
