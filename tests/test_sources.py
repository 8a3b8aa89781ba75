"""Check that file, table and database I/O never loses, duplicates or corrupts data."""

from __future__ import annotations

import atexit
import csv
import itertools
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from termwatch.schemas import DATE, LONG, SOURCE_SCHEMAS, TEXT, build_schema
from termwatch.sources import scratch
from termwatch.sources.csv_files import read_csv, write_csv
from termwatch.sources.database import Database
from termwatch.sources.files import HadoopPath
from termwatch.sources.incremental import DeliveryLog, UpsertTable
from termwatch.sources.records import StudentRecords
from termwatch.sources.snapshots import SnapshotStore
from tests.colleges import make_snapshot_df, table
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_failing_df(rows):
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return rows.repartition(2).filter("raise_error(string(rand())) IS NULL")


def test_csv_round_trips_special_characters(spark, tmp_path):
    # Synthetic test data, deliberately malformed.
    special_chars = '",\\\n\r\t #\0\ufeff\u2028😀a'
    texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    texts += ["0120", "1E03", "N/A", "NULL", "first", "x" * 100_000, None]
    df = table(
        spark,
        "first string, n long, last string",
        *zip(texts, itertools.count(), texts),
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)

    parsed_by_stdlib = {}
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            parsed_by_stdlib |= {
                int(row["n"]): row["last"] for row in csv.DictReader(csv_file)
            }
    assert parsed_by_stdlib == {n: text or "" for n, text in enumerate(texts)}


def test_csv_round_trips_numbers_and_timestamps_and_overwrites_existing_data(
    spark, tmp_path
):
    schema = "x double, day date, at timestamp_ntz, text string"
    dst_gap_timestamp = datetime(2023, 3, 12, 2, 30, 0, 123456)
    row = (0.1 + 0.2, date(1900, 1, 1), dst_gap_timestamp)
    write_csv(table(spark, schema, (*row, "earlier")), str(tmp_path))
    df = table(spark, schema, (*row, ""), (None,) * 4)
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), df.schema)) == [
        (None,) * 4,
        (*row, None),
    ]


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    write_csv(table(spark, "b string, a string", ("1", "2")), str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), build_schema(a=TEXT, b=TEXT)).collect()


def test_write_never_overwrites_non_table_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


def test_records_load_from_csv(spark, small_folder, tmp_path):
    gpa = StudentRecords.from_folder(spark, small_folder)["gpa"]
    write_csv(gpa, f"{tmp_path}/gpa.csv")
    assert_same_rows(
        StudentRecords.from_folder(spark, str(tmp_path), "csv")["gpa"], gpa
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_store_overwrites_only_the_target_week_partition(spark, tmp_path, file_format):
    store = SnapshotStore(spark, str(tmp_path), file_format)
    with pytest.raises(FileNotFoundError):
        store.latest_week()
    for week in (2, 10, 9):
        store.write(make_snapshot_df(spark, {"age": week}, {"age": 50}), week)
    week_2_files = store.week_folder(2).names()

    replacement_df = make_snapshot_df(spark, {"age": 90, "prior_cum_gpa": None})
    store.write(replacement_df, 9)
    store.write(make_snapshot_df(spark), 10)

    assert store.weeks() == [2, 9, 10] and store.latest_week() == 10
    assert collect_sorted_rows(store.read_all(), "week_number", "age") == [
        (2, 2),
        (2, 50),
        (9, 90),
    ]
    assert store.week_folder(2).names() == week_2_files
    assert_same_rows(store.read(9), replacement_df)


def test_failed_or_uncommitted_write_leaves_store_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    df = make_snapshot_df(spark, {})
    store.write(df, 3)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.write(make_failing_df(df), 3)
    (store.week_folder(4) / "part-0.parquet").touch()

    assert store.latest_week() == 3
    assert_same_rows(store.read(3), df)
    with pytest.raises(FileNotFoundError):
        store.read(4)


COUNTS_SCHEMA = build_schema(term=TEXT, id=LONG, n=LONG)
KEYS = ["term", "id"]


def add_up(rows):
    return rows.groupBy(*KEYS).agg(F.sum("n").alias("n"))


def test_batches_merge_exactly_once_across_failures_and_compactions(spark, tmp_path):
    counts_table = UpsertTable(
        spark, str(tmp_path), COUNTS_SCHEMA, "term", compact_every=2, keys=KEYS
    )
    batches = {
        "first": table(spark, COUNTS_SCHEMA, ("a", 1, 1), (None, 1, 1), ("b", 1, 1)),
        "2023/09 *": table(
            spark, COUNTS_SCHEMA, ("a", 1, 10), (None, 1, 10), ("a", 2, 10)
        ),
        "empty": table(spark, COUNTS_SCHEMA),
        "fourth": table(spark, COUNTS_SCHEMA, ("b", 1, 40)),
        "last": table(spark, COUNTS_SCHEMA, ("b", 1, 60)),
    }
    assert collect_sorted_rows(counts_table.read()) == []
    for batch_id, df in batches.items():
        before = collect_sorted_rows(counts_table.read())
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            counts_table.apply(batch_id, make_failing_df(batches["first"]))
        assert collect_sorted_rows(counts_table.read()) == before
        assert counts_table.merge(batch_id, df, add_up)

    assert len(counts_table.superseded_folders()) == 6
    for folder in counts_table.superseded_folders():
        for part_file in Path(folder).rglob("*.parquet"):
            part_file.write_bytes(b"")
    counts_table = replace(counts_table)
    assert not any(
        counts_table.merge(batch_id, df, add_up) for batch_id, df in batches.items()
    )
    assert collect_sorted_rows(counts_table.read()) == [
        (None, 1, 11),
        ("a", 1, 11),
        ("a", 2, 10),
        ("b", 1, 101),
    ]


def test_log_compaction_preserves_duplicate_rows(spark, tmp_path):
    log = DeliveryLog(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        "id",
        partition_by=["term"],
        compact_every=3,
    )
    for day in range(4):
        log.apply(f"day {day}", table(spark, COUNTS_SCHEMA, ("a", 1, 1), ("b", day, 1)))
    assert len(log.superseded_folders()) == 3
    assert collect_sorted_rows(log.read()) == [("a", 1, 1)] * 4 + [
        ("b", day, 1) for day in range(4)
    ]
    assert collect_sorted_rows(log.changes("day 1")) == [("a", 1, 1), ("b", 1, 1)]


def test_opening_log_skips_versions_before_last_compaction(
    spark, tmp_path, monkeypatch
):
    log = DeliveryLog(spark, str(tmp_path), COUNTS_SCHEMA, compact_every=3)
    for day in range(4):
        log.apply(f"day {day}", table(spark, COUNTS_SCHEMA, ("a", day, 1)))
    original_names = HadoopPath.names
    listed_folders = []

    def spy_names(folder, pattern):
        listed_folders.append(Path(str(folder)).name)
        return original_names(folder, pattern)

    monkeypatch.setattr(HadoopPath, "names", spy_names)
    assert replace(log).has("day 0") and listed_folders == [
        "version=4",
        "version=5",
        "version=6",
    ]

    expected = [("a", day, 1) for day in range(4)]
    history_path = HadoopPath(spark, tmp_path) / "_history.json"
    assert collect_sorted_rows(replace(log).read()) == expected
    for corrupt_history in (
        history_path.touch,
        partial(history_path.write_json, ["unknown"] * 9),
    ):
        corrupt_history()
        assert collect_sorted_rows(replace(log).read()) == expected


def test_batch_spanning_many_days_still_prunes_unrelated_files(spark, tmp_path):
    schema = build_schema(day=DATE, n=LONG)
    daily_rows = [(date(2021, 1, 1) + timedelta(n), n) for n in range(730)]
    log = DeliveryLog(spark, str(tmp_path), schema, "day")
    log.apply("two years", table(spark, schema, *daily_rows, (None, -1)))
    unrelated_files = [*tmp_path.glob("*/period=20220[3-9]/*.parquet")]
    for part_file in unrelated_files:
        part_file.write_bytes(b"unreadable")
    batch_df = table(spark, schema, (None, -1), *daily_rows[:400])
    assert unrelated_files and collect_sorted_rows(
        log.read(clusters_of=batch_df)
    ) == collect_sorted_rows(batch_df)


def test_cte_is_sent_as_jdbc_prepare_query(spark, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(reader, url, source, predicates, properties):
        jdbc_calls.append((properties.get("prepareQuery"), source))
        return spark.range(1)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    cte = "WITH a AS (SELECT ')' AS [select]), /* select */ b (x) AS (SELECT 1)\n"
    main_query = (
        "SELECT id FROM a WITH (NOLOCK) WHERE x IN (SELECT x FROM b) -- the end"
    )
    for query in (f"-- with care\n;{cte}{main_query}", f"{main_query};", "[select]"):
        Database(spark, "jdbc:sqlserver://records").read(query, build_schema(id=LONG))
    subquery = f"({main_query}\n) source_rows"
    assert jdbc_calls == [(cte, subquery), (None, subquery), (None, "[select]")]


def test_source_is_identified_by_url_without_credentials(spark):
    def get_source_id(url):
        return StudentRecords.from_database(Database(spark, url)).source

    # These are dummy credentials for the test.
    assert get_source_id("jdbc:x://ann:one@host/db;password=one") == get_source_id(
        "jdbc:x://host/db;PWD=two"
    )
    assert get_source_id("jdbc:x://host/db") != get_source_id("jdbc:x://host/other")


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database running in Spark's JVM."""
    return Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def write_jdbc_table(database, name, rows):
    rows.toDF(*map(str.upper, rows.columns)).write.jdbc(database.url, name)


@pytest.mark.parametrize("readers", [1, 2, 7, 40])
def test_partitioned_jdbc_read_returns_each_row_exactly_once(spark, database, readers):
    keys = [
        None,
        None,
        -(2**63),
        -1,
        0,
        2**63 - 2,
        2**63 - 1,
        *[777] * 30,
        *range(5000, 5060),
    ]
    grades = itertools.cycle(["W ", "w", "", None])
    student_uids = itertools.cycle([None, *range(10)])
    df = table(
        spark, "offer_id long, uid long, grade string", *zip(keys, student_uids, grades)
    )
    write_jdbc_table(database, "grades", df)
    actual_df = database.read(
        "SELECT * FROM grades", df.schema, ["offer_id", "uid"], readers
    )
    assert_same_rows(actual_df, df)

    # Counts are only used to balance partition ranges, so counting different keys loses no rows.
    halved_key_query = "SELECT offer_id / 2 AS offer_id, uid, grade FROM grades"
    actual_df = database.read(
        halved_key_query, df.schema, ["offer_id", "uid"], readers, count_in="grades"
    )
    assert_same_rows(actual_df, df.withColumn("offer_id", F.expr("offer_id DIV 2")))


@pytest.mark.parametrize("hot_key", [None, 1, 5 * 10**9 + 1000])
def test_jdbc_partitions_are_balanced_for_clustered_and_hot_keys(
    spark, database, hot_key
):
    keys = [
        *range(5 * 10**9, 5 * 10**9 + 3000, 2),
        *range(10**15, 10**15 + 500),
        *[hot_key] * 1000,
    ]
    df = table(spark, "uid long, offer_id long", *enumerate(keys))
    write_jdbc_table(database, "offers", df)
    actual_df = database.read("offers", df.schema, ["offer_id", "uid"], readers=12)
    partition_sizes = [
        row["count"]
        for row in actual_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3000
        and max(partition_sizes) <= 1.5 * 3000 / 12
        and len(partition_sizes) <= 14
    )
    assert database.read(
        "SELECT * FROM offers WHERE 1 = 0", df.schema, ["offer_id"]
    ).isEmpty()


def test_records_load_from_database(spark, database, messy_folder):
    file_records = StudentRecords.from_folder(spark, messy_folder)
    for name in ("term_calendar", "demographics"):
        write_jdbc_table(database, name, file_records[name])
    write_jdbc_table(database, "roll_calls", file_records["attendance"])
    db_records = StudentRecords.from_database(
        database, {"attendance": "roll_calls"}, readers=3
    )
    for name in ("term_calendar", "demographics", "attendance"):
        assert db_records[name].schema == SOURCE_SCHEMAS[name]
        assert_same_rows(db_records[name], file_records[name])


def test_materialize_writes_to_checkpoint_folder(spark):
    part_file, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert scratch.get_checkpoint_folder(spark).removeprefix("file:") in part_file


def test_materialized_table_is_deleted_on_context_exit(spark):
    with scratch.materialized(spark.range(3), "numbers") as numbers_df:
        part_file = HadoopPath(spark, numbers_df.inputFiles()[0])
        assert numbers_df.count() == 3 and part_file.exists()
    assert (
        not part_file.exists()
        and HadoopPath(spark, scratch.get_checkpoint_folder(spark)).exists()
    )


def test_cluster_without_checkpoint_folder_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_scratch_folder_is_removed_at_exit(monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    context = SimpleNamespace(
        master="local", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    folder = Path(
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
    )
    (folder / "table").touch()
    exit_handlers.pop()()
    assert not folder.exists()
