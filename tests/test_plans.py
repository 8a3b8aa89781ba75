"""Physical plan checks for the properties that let jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from termwatch import FALL_2023
from termwatch.models.training_set import TrainingSet
from termwatch.operators import distributions
from termwatch.operators.correlations import compute_correlations
from termwatch.operators.snapshot import build_compact_extracts, build_weekly_snapshots
from termwatch.queries import jobs
from termwatch.queries.catalog import QUERIES
from termwatch.schemas import NUMERIC_FEATURE_COLUMNS
from termwatch.sources.records import StudentRecords
from termwatch.sources.snapshots import SnapshotStore
from termwatch.streaming.intake import classify_entries
from tests.colleges import make_snapshot_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["feature_table", "extended_features", "snapshot_coverage"]
)
def test_feature_plans_stay_distributed_and_in_the_jvm(
    spark, sample_folder, plan_of, nothing_is_small, name
):
    plan = plan_of(QUERIES[name](spark, sample_folder))
    assert not re.findall(
        "Python|Cartesian|NestedLoop|SinglePartition|SortAggregate", plan
    )
    broadcasts = [
        node for node in plan.split("\n\n") if ") BroadcastExchange\n" in node
    ]
    assert broadcasts and not any(
        re.search("student_|offer_|status_", node) for node in broadcasts
    )


def test_snapshot_scans_attendance_once_and_never_shuffles_comments(
    spark, sample_folder, plan_of, nothing_is_small
):
    nodes = plan_of(QUERIES["feature_table"](spark, sample_folder)).split("\n\n")
    (scan,) = (node for node in nodes if "attendance.parquet" in node)
    assert "recorded_at" not in scan and "IsNotNull(attendance_date)" in scan
    assert not any("comment" in node for node in nodes if ") Exchange\n" in node)
    assert any("LessThanOrEqual(start_date,2023-10-30)" in node for node in nodes)


def test_snapshot_planning_jobs_and_shuffles_are_bounded(
    spark, sample_folder, nothing_is_small
):
    spark.sparkContext.setJobGroup("planning", "")
    try:
        snapshot = QUERIES["feature_table"](spark, sample_folder)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) <= 4

    snapshot.collect()
    final_plan = (
        snapshot._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"- Exchange ", final_plan)) <= 33


@pytest.mark.parametrize("name", ["cumulative_absence", "hindsight_absence_gap"])
def test_attendance_is_aggregated_before_joining_students(
    spark, sample_folder, plan_of, nothing_is_small, name
):
    nodes = plan_of(QUERIES[name](spark, sample_folder)).split("\n\n")
    (entry_shuffle,) = (
        node for node in nodes if ") Exchange\n" in node and "is_absent" in node
    )
    assert "hashpartitioning(offer_id" in entry_shuffle


@pytest.mark.parametrize("name", ["attendance_events", "snapshot_coverage"])
def test_attendance_uses_shuffled_hash_join_without_sort(
    spark, messy_folder, plan_of, nothing_is_small, name
):
    nodes = plan_of(QUERIES[name](spark, messy_folder)).split("\n\n")
    assert any(") ShuffledHashJoin" in node and "offer_id" in node for node in nodes)
    assert not any(") Sort\n" in node and "attendance_date" in node for node in nodes)


def test_large_batch_is_classified_in_one_pass_without_sort(
    spark, messy_folder, plan_of, nothing_is_small
):
    records = StudentRecords.from_folder(spark, messy_folder)
    tables = (
        records[name] for name in ("attendance", "attendance", "students", "offerings")
    )
    plan = plan_of(classify_entries(*tables))
    assert "Sort" not in plan and plan.count("attendance.parquet") == 2


def test_absence_extract_does_not_shuffle_per_week_rows(
    spark, messy_folder, plan_of, nothing_is_small
):
    nodes = plan_of(QUERIES["cumulative_absence"](spark, messy_folder)).split("\n\n")
    shuffles = [node for node in nodes if ") Exchange\n" in node]
    assert shuffles and not any("week_number" in node for node in shuffles)


def test_classmate_comparison_does_not_rescan_attendance(spark, sample_folder, plan_of):
    comparison_df = QUERIES["absence_against_classmates"](spark, sample_folder)
    assert "attendance.parquet" not in plan_of(comparison_df)


def test_pearson_correlations_use_a_single_aggregation(snapshot, plan_of):
    plan = plan_of(
        compute_correlations(snapshot, NUMERIC_FEATURE_COLUMNS, spearman=False)
    ).split("\n\n")[0]
    nodes = re.findall("Generate|Exchange|HashAggregate|Join", plan)
    assert nodes == ["Generate", "HashAggregate", "Exchange", "HashAggregate"]


def test_frequent_values_apply_partial_limit_before_shuffle(snapshot, plan_of):
    plan = plan_of(
        distributions.get_most_frequent_values(distributions.value_counts(snapshot))
    )
    assert "row_number(), 10, Partial" in plan


def test_read_latest_lists_only_the_latest_week_partition(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for week in (9, 10):
        store.write(make_snapshot_df(spark, {}), week)
    assert all("week_number=10" in path for path in store.read_latest().inputFiles())


def test_enrollments_join_offerings_without_sort(
    spark, messy_folder, plan_of, nothing_is_small
):
    nodes = plan_of(QUERIES["course_history"](spark, messy_folder)).split("\n\n")
    assert not any(
        ") Sort\n" in node and "Arguments: [offer_id" in node for node in nodes
    )


def test_model_release_trains_on_a_parquet_snapshot(spark, small_folder, monkeypatch):
    def run_features(spark, extracts, snapshots, settings, file_format):
        SnapshotStore(spark, snapshots, file_format).write(
            make_snapshot_df(spark, {}), settings.week
        )

    def abort_before_fit(term_code, snapshot):
        raise InterruptedError(
            *{path.rsplit(".")[-1] for path in snapshot.inputFiles()}
        )

    monkeypatch.setattr(jobs, "run_extraction", lambda *_: None)
    monkeypatch.setattr(jobs, "run_features", run_features)
    monkeypatch.setattr(TrainingSet, "before", abort_before_fit)
    with pytest.raises(InterruptedError, match="^parquet$"):
        jobs.model_release(spark, small_folder)


def test_backfill_avoids_unnecessary_sorts_and_hash_aggregates(
    spark, messy_folder, plan_of, nothing_is_small
):
    records = StudentRecords.from_folder(spark, messy_folder)
    extracts = build_compact_extracts(records, FALL_2023, [1, 2])
    nodes = plan_of(build_weekly_snapshots(extracts, FALL_2023, [1, 2])).split("\n\n")
    sorts = [node for node in nodes if ") Sort\n" in node]
    assert sorts and not any("records_2" in node for node in sorts)
    assert all(
        "repeat_rate" in node
        for node in sorts
        if re.search("gender|major_records", node)
    )
    assert not any(
        ") HashAggregate\n" in node and "major_records" in node for node in nodes
    )


def test_weekly_counters_join_students_without_sort(
    spark, messy_folder, plan_of, nothing_is_small
):
    nodes = plan_of(QUERIES["cumulative_absence"](spark, messy_folder)).split("\n\n")
    counter_nodes = [node for node in nodes if "records_17" in node]
    assert counter_nodes and not any(") Sort\n" in node for node in counter_nodes)


def test_demographics_join_students_without_sort(
    spark, messy_folder, plan_of, nothing_is_small
):
    nodes = plan_of(QUERIES["attendance_events"](spark, messy_folder)).split("\n\n")
    assert not any(") Sort\n" in node and "ethnicity_id" in node for node in nodes)


def test_weekly_snapshots_join_source_rows_without_sort(
    spark, messy_folder, plan_of, nothing_is_small
):
    weeks = [1, 4, 10]
    extracts = build_compact_extracts(
        StudentRecords.from_folder(spark, messy_folder), FALL_2023, weeks
    )
    for df in (
        extracts.course_history,
        extracts.major_history,
        extracts.withdrawal_labels,
    ):
        sorts = [node for node in plan_of(df).split("\n\n") if ") Sort\n" in node]
        assert not any(re.search("student_uid|status_id", node) for node in sorts)
