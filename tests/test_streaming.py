"""Check that streams match the batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from termwatch import FALL_2023
from termwatch.models.boosting import COMPACT_BOOSTING
from termwatch.plans.modelling import run_training
from termwatch.queries.definitions import load_sql_definition
from termwatch.queries.inputs import stored_snapshot_of
from termwatch.sources.incremental import DeliveryLog
from termwatch.sources.records import StudentRecords
from termwatch.streaming import absence, intake, labels, risk
from termwatch.streaming.feed import read_source_stream
from tests.colleges import write_rows
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def records(spark, messy_folder):
    return StudentRecords.from_folder(spark, messy_folder)


@pytest.fixture
def replay(spark, records, tmp_path, monkeypatch):
    """Replay a table in three randomized micro-batches, crashing and restarting on the second.

    The crash is the worst case: the batch is written but not yet committed to the checkpoint.
    """

    def run(table_name, start_query):
        rows = collect_sorted_rows(records[table_name])
        random.Random(0).shuffle(rows)
        for part in range(3):
            write_rows(tmp_path / f"feed/{part}.parquet", table_name, rows[part::3])
        stream_df = read_source_stream(spark, f"{tmp_path}/feed", table_name, 1)
        output_path = f"{tmp_path}/job"
        original_apply = DeliveryLog.apply

        def apply_and_crash(log, batch_id, *args):
            applied = original_apply(log, batch_id, *args)
            if batch_id == "batch-1":
                raise ConnectionError("power cut")
            return applied

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(DeliveryLog, "apply", apply_and_crash)
            start_query(stream_df, output_path).awaitTermination()
        start_query(stream_df, output_path).awaitTermination()
        return output_path

    return run


def test_intake(spark, records, replay, nothing_is_small):
    output_path = replay(
        "attendance", lambda df, path: intake.start_intake_stream(df, records, path)
    )

    entry_counts = Counter(collect_sorted_rows(records["attendance"]))
    student_uids = {
        uid for (uid,) in collect_sorted_rows(records["students"], "student_uid")
    }
    date_ranges = {
        row.offer_id: (row.start_date, row.end_date)
        for row in records["offerings"].collect()
    }

    def classify_entry(uid, term_id, offer_id, day, *_):
        if uid not in student_uids:
            return "unknown_student"
        if offer_id not in date_ranges:
            return "unknown_offering"
        start, end = date_ranges[offer_id]
        return (
            "accepted" if day and start and end and start <= day <= end else "bad_date"
        )

    expected = [(*entry, classify_entry(*entry)) for entry in entry_counts]
    accepted = [
        (*entry, "accepted")
        for entry in collect_sorted_rows(
            intake.read_accepted_entries(spark, output_path)
        )
    ]
    assert Counter(
        accepted
        + collect_sorted_rows(intake.read_quarantined_entries(spark, output_path))
    ) == Counter(expected)

    totals_df = (
        intake.summarize_intake(spark, output_path).groupBy("outcome").sum("row_count")
    )
    duplicates = {"duplicate": entry_counts.total() - len(entry_counts)}
    assert (
        dict(collect_sorted_rows(totals_df))
        == dict(Counter(row[-1] for row in expected)) | duplicates
    )


def test_absence_rates(spark, records, messy_folder, replay):
    output_path = replay(
        "attendance",
        lambda df, path: absence.start_absence_rate_stream(
            df, records, path, FALL_2023
        ),
    )
    actual_df = (
        absence.get_rate_table(spark, output_path).read().drop("records", "absences")
    )
    assert_same_rows(
        actual_df, run_sql(load_sql_definition("running_absence"), messy_folder)
    )


def test_labels(spark, records, messy_folder, replay):
    output_path = replay(
        "enrollments",
        lambda df, path: labels.start_label_stream(df, records, path, FALL_2023),
    )
    actual_df = labels.get_label_table(spark, output_path).read()
    assert_same_rows(
        actual_df, run_sql(load_sql_definition("withdrawal_counts"), messy_folder)
    )


@pytest.mark.parametrize("kept", ["table", "checkpoint"])
def test_mismatched_table_and_checkpoint_are_rejected(spark, records, tmp_path, kept):
    def ingest_batch(part, folder):
        rows = collect_sorted_rows(records["enrollments"])[part::2]
        write_rows(tmp_path / f"feed/{part}.parquet", "enrollments", rows)
        stream_df = read_source_stream(spark, f"{tmp_path}/feed", "enrollments")
        labels.start_label_stream(
            stream_df, records, f"{tmp_path}/{folder}", FALL_2023
        ).awaitTermination()

    ingest_batch(0, "job")
    shutil.copytree(tmp_path / "job" / kept, tmp_path / "restored" / kept)
    with pytest.raises(StreamingQueryException, match="out of step"):
        ingest_batch(1, "restored")


def test_absence_alerts(spark, messy_folder, replay):
    output_path = replay("attendance", absence.start_absence_alerts)
    actual_df = absence.get_alert_table(spark, output_path).read()
    assert "RocksDB" in Path(output_path, "checkpoint/offsets/0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert_same_rows(
        actual_df, run_sql(load_sql_definition("absence_alerts"), messy_folder)
    )


def test_risk_scores(spark, records, messy_folder, replay, tmp_path):
    snapshot = stored_snapshot_of(spark, messy_folder, FALL_2023)
    model = run_training(
        snapshot,
        f"{tmp_path}/model",
        FALL_2023,
        replace(COMPACT_BOOSTING, tree_count=4),
    )
    static_records = records.replacing(attendance=None)
    scorer = risk.RiskScorer(spark, static_records, f"{tmp_path}/model", FALL_2023)
    output_path = replay("attendance", scorer.start)
    expected = collect_sorted_rows(model.score(snapshot.filter("term_code = 'B23Q'")))
    assert (
        collect_sorted_rows(risk.get_score_table(spark, output_path).read())
        == expected
        != []
    )


def test_late_arriving_entries_raise_and_then_backdate_an_alert(spark, tmp_path):
    first_day = date(2023, 9, 1)
    output_path = f"{tmp_path}/job"
    (tmp_path / "feed").mkdir()
    stream_df = read_source_stream(spark, f"{tmp_path}/feed", "attendance")
    query = absence.start_absence_alerts(
        stream_df, output_path, every="100 milliseconds"
    )

    def ingest_absences(*days):
        entries = [
            (1, 5, 9, first_day + timedelta(day), "Absent", None) for day in days
        ]
        write_rows(tmp_path / "incoming.parquet", "attendance", entries)
        (tmp_path / "incoming.parquet").rename(tmp_path / f"feed/{days[0]}.parquet")
        query.processAllAvailable()
        alerts = collect_sorted_rows(
            absence.get_alert_table(spark, output_path).read(),
            "alert_date",
            "absent_days",
        )
        return [((alert_date - first_day).days, count) for alert_date, count in alerts]

    try:
        assert ingest_absences(10, 20, 20, 31) == []
        assert ingest_absences(40) == [(40, 4)]
        assert ingest_absences(0) == [(20, 5)]
    finally:
        query.stop()
