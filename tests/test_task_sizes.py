"""Check that the task count scales with input size, so per-task memory stays bounded."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from termwatch import FALL_2023, session
from termwatch.functions import is_full_length_term
from termwatch.operators import joins
from termwatch.operators.attendance import (
    compute_absence_through_weeks,
    running_absence,
    count_weekly_attendance,
)
from termwatch.operators.extracts import Extraction
from termwatch.operators.outcomes import compute_withdrawal_rates_by_segment
from termwatch.operators.snapshot import build_compact_extracts
from termwatch.plans.attendance_merge import (
    merge_attendance_batch,
    get_weekly_attendance_table,
)
from termwatch.plans.extraction import read_extracts, run_extraction
from termwatch.queries import extracts
from termwatch.queries.inputs import create_extraction
from termwatch.schemas import EXTRACT_SCHEMAS
from termwatch.session import tune_partitioning_for, get_sql_conf
from termwatch.sources.records import StudentRecords
from termwatch.streaming.feed import read_source_stream, start_foreach_batch

SMALL_TASK_BYTES = 16 * 1024


@pytest.fixture
def own_spark(spark, monkeypatch):
    """Return a session with test-scoped config and a target task size of a few kilobytes."""
    monkeypatch.setattr(session, "TASK_BYTES", SMALL_TASK_BYTES)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    return isolated_spark


@pytest.fixture
def strained_spark(spark, messy_folder, monkeypatch):
    """Return a session with two shuffle partitions that treats the test attendance as large."""
    attendance_bytes = Path(messy_folder, "attendance.parquet").stat().st_size
    monkeypatch.setattr(session, "TASK_BYTES", attendance_bytes // 8)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 2)
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    isolated_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return isolated_spark


def count_nonempty_partitions(df):
    return len(
        {
            row.task
            for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
        }
    )


def write_attendance(spark, folder, row_count):
    spark.range(0, row_count, 1, 20).selectExpr(
        "xxhash64(id) AS student_uid",
        "1L AS term_id",
        "1L AS offer_id",
        "date_add(DATE '2023-01-01', int(id % 90)) AS attendance_date",
    ).write.parquet(f"{folder}/attendance.parquet")
    return str(folder)


def get_max_operator_output_rows(operator_name, collected_df):
    """Return the max output row count of the named operator in an already collected DataFrame."""
    stack = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == operator_name:
            counts.append(node.metrics().apply("numOutputRows").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max(counts)


def test_students_per_task_stay_bounded_as_attendance_grows(own_spark, tmp_path):
    max_partition_sizes = []
    for row_count in (10_000, 40_000):
        folder = write_attendance(own_spark, tmp_path / str(row_count), row_count)
        attendance = StudentRecords.from_folder(own_spark, folder)["attendance"]
        tasks_df = (
            attendance.groupBy("student_uid")
            .count()
            .selectExpr("spark_partition_id() AS task")
        )
        max_partition_sizes.append(
            max(row["count"] for row in tasks_df.groupBy("task").count().collect())
        )
    assert max_partition_sizes[1] < 1.5 * max_partition_sizes[0]


def test_stream_scales_shuffle_partitions_with_batch_size(own_spark, tmp_path):
    stream_df = read_source_stream(
        own_spark, write_attendance(own_spark, tmp_path / "in", 20_000), "attendance"
    )
    partition_counts = []

    def record_partition_count(batch_id, batch_df):
        partition_counts.append(get_sql_conf(batch_df).numShufflePartitions())

    start_foreach_batch(
        stream_df, record_partition_count, [], f"{tmp_path}/job", None
    ).awaitTermination()
    assert partition_counts[0] > 2 * 8 * 20_000 / SMALL_TASK_BYTES


def test_tuning_is_noop_for_small_tables_unknown_sizes_and_stricter_settings(own_spark):
    original_conf = own_spark.conf.getAll
    tune_partitioning_for(own_spark.range(10))
    tune_partitioning_for(
        own_spark.createDataFrame(own_spark.sparkContext.emptyRDD(), "id long")
    )
    assert own_spark.conf.getAll == original_conf

    own_spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    own_spark.conf.set("spark.sql.shuffle.partitions", 500)
    conf = get_sql_conf(tune_partitioning_for(own_spark.range(10_000)))
    assert (conf.filesMaxPartitionBytes(), conf.numShufflePartitions()) == (1024, 500)


def test_writes_one_file_per_month_partition_with_many_tasks(
    spark, tmp_path, many_tasks
):
    records = StudentRecords.from_folder(spark, write_attendance(spark, tmp_path, 900))
    merge_attendance_batch(records["attendance"], "first", f"{tmp_path}/weeks")
    months = sorted(
        part_file.parent.name for part_file in (tmp_path / "weeks").rglob("*.parquet")
    )
    assert months == ["period=202301", "period=202302", "period=202303"]
    assert get_weekly_attendance_table(spark, f"{tmp_path}/weeks").read().count() == 900


def test_students_are_preaggregated_before_exploding_into_subtotals(spark):
    snapshot = spark.range(1_100).selectExpr(
        "id % 1000 AS student_id",
        "'B23C' AS term_code",
        "if(id < 1000, 'F', 'M') AS gender",
        "int(id % 2) AS target",
    )
    rates = compute_withdrawal_rates_by_segment(snapshot, ["term_code", "gender"])
    assert set(map(tuple, rates.collect())) == {
        (term, gender, student_count, student_count // 2, 0.5)
        for term in ("B23C", None)
        for gender, student_count in (("F", 1_000), ("M", 100), (None, 1_000))
    }
    assert get_max_operator_output_rows("Generate", rates) == 6 * 4


def test_weekly_counts_are_packed_into_few_rows_for_the_shuffle(spark):
    entries = spark.range(0, 80, 1, 1).selectExpr(
        "id % 2 AS student_uid",
        "'B23C' AS term_code",
        "int(id DIV 2 + 1) AS week_number",
        "int(id % 2) AS is_absent",
    )
    students = spark.range(2).selectExpr("id AS student_uid", "7L AS student_id")
    rates = running_absence(
        count_weekly_attendance(entries.filter("week_number <> 5"), students)
    )
    weeks = [week for week in range(1, 41) if week != 5]
    assert sorted(map(tuple, rates.collect())) == [
        (7, "B23C", week, 2, 1, 2 * n, n, 0.5) for n, week in enumerate(weeks, start=1)
    ]
    assert get_max_operator_output_rows("HashAggregate", rates) == 2 * 3


def test_attendance_events_scale_beyond_configured_partitions(
    strained_spark, messy_folder
):
    assert (
        count_nonempty_partitions(
            extracts.attendance_events(strained_spark, messy_folder)
        )
        > 2
    )


def test_absence_through_weeks_scales_beyond_configured_partitions(
    strained_spark, messy_folder
):
    extraction = create_extraction(strained_spark, messy_folder, FALL_2023)
    rates = compute_absence_through_weeks(
        extraction.valid_entries, extraction.students, range(1, 17)
    )
    assert count_nonempty_partitions(rates) > 2


def test_cumulative_absence_scales_beyond_configured_partitions(
    strained_spark, messy_folder
):
    assert (
        count_nonempty_partitions(
            extracts.cumulative_absence(strained_spark, messy_folder)
        )
        > 2
    )


def get_max_shuffle_rows(collected_df):
    """Return the row count of the largest shuffle in an already collected DataFrame."""
    stack = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max(counts)


@pytest.mark.parametrize("words, most_shuffled", [(2**20, 4_000), (2, 12_000)])
def test_attendance_after_snapshot_week_is_filtered_before_shuffle(
    strained_spark, messy_folder, monkeypatch, words, most_shuffled
):
    monkeypatch.setattr(
        "termwatch.operators.attendance._BITMAP_WORDS", words, raising=False
    )
    records = StudentRecords.from_folder(strained_spark, messy_folder)
    term = records["term_calendar"].filter(is_full_length_term()).first()
    offering_days = strained_spark.range(0, 12_000, 1, 2).selectExpr(
        "id DIV 120 AS offer_id",
        "DATE '2023-01-17' + int(if(offer_id < 70, 0, 3 * offer_id - 230)) AS start_date",
        "start_date + 100 AS end_date",
        "start_date + int(id % 120 - 5) AS attendance_date",
    )
    attendance = offering_days.selectExpr(
        f"{records['students'].first().student_uid}L AS student_uid",
        f"{term.term_id}L AS term_id",
        "offer_id",
        "attendance_date",
        "if(hash(offer_id, attendance_date) > 0, 'Absent', NULL) AS comment",
        "CAST(attendance_date AS timestamp_ntz) AS recorded_at",
    )
    offerings = offering_days.filter("attendance_date = start_date").drop(
        "attendance_date"
    )
    missing_columns_df = records["offerings"].drop(*offerings.columns).limit(0)
    offerings = offerings.unionByName(missing_columns_df, allowMissingColumns=True)
    records = records.replacing(offerings=offerings, attendance=attendance)

    rates = build_compact_extracts(records, FALL_2023, [1, 4]).cumulative_absence
    entries = Extraction(records, FALL_2023).valid_entries
    expected = sorted(
        compute_absence_through_weeks(entries, records["students"], [1, 4]).collect()
    )
    assert expected and sorted(rates.collect()) == expected
    assert get_max_shuffle_rows(rates) < most_shuffled


def test_large_extracts_are_written_as_gzipped_csv(
    own_spark, messy_folder, tmp_path, monkeypatch
):
    max_table_bytes = max(path.stat().st_size for path in Path(messy_folder).iterdir())
    monkeypatch.setattr(session, "TASK_BYTES", max_table_bytes)
    records = StudentRecords.from_folder(own_spark, messy_folder)
    run_extraction(records, str(tmp_path), FALL_2023)
    for name, schema in EXTRACT_SCHEMAS.items():
        contents = [
            gzip.decompress(part_file.read_bytes())
            for part_file in (tmp_path / name).glob("part-*")
        ]
        assert {content.decode().split("\n")[0] for content in contents} == {
            ",".join(schema.names)
        }
    expected = sorted(Extraction(records, FALL_2023).cumulative_absence.collect())
    actual_df = read_extracts(own_spark, str(tmp_path)).cumulative_absence
    assert expected and sorted(actual_df.collect()) == expected


def test_only_candidate_hot_keys_are_sketched(strained_spark, monkeypatch):
    sketched_row_counts = []

    def spy_sketch(candidates, num_partitions, original_sketch=joins._sketch):
        sketched_row_counts.extend(values.count() for values, _ in candidates.values())
        return original_sketch(candidates, num_partitions)

    def detect_hot_keys(**options):
        df = strained_spark.range(0, 30_000, 1, 2).selectExpr(
            "id AS even",
            "if(id % 3 = 0, 7, id) AS skewed",
            "if(id % 5 = 0, NULL, id) AS patchy",
        )
        return joins.find_hot_keys([(df, df, (key,)) for key in df.columns], **options)

    expected = detect_hot_keys()
    assert [list(salt_factors) for salt_factors in expected] == [[], [4], [2]]
    monkeypatch.setattr(joins, "_sketch", spy_sketch)
    assert detect_hot_keys(stored=True) == expected
    assert len(sketched_row_counts) == 2 and max(sketched_row_counts) < 11_000
