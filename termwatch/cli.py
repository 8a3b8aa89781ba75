"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from termwatch.models.boosting import COMPACT_BOOSTING
from termwatch.models.tuning import METRICS, Search
from termwatch.plans.attendance_merge import merge_attendance_batch
from termwatch.plans.early_warning import run_course_risk, run_upcoming_risk
from termwatch.plans.extraction import extract_sizes, read_extracts, run_extraction
from termwatch.plans.features import (
    TERM_WEEKS,
    run_backfill,
    run_features,
    run_validation,
)
from termwatch.plans.modelling import run_model, run_scoring, run_training
from termwatch.plans.profiling import run_profile
from termwatch.plans.release import run_release
from termwatch.plans.weekly_run import STAGES, WeeklyRun
from termwatch.queries.catalog import QUERIES, run_query
from termwatch.schemas import SOURCE_SCHEMAS, build_schema
from termwatch.session import create_session_builder
from termwatch.settings import Settings
from termwatch.sources.database import Database
from termwatch.sources.incremental import DeliveryLog
from termwatch.sources.records import StudentRecords
from termwatch.sources.snapshots import SnapshotStore
from termwatch.streaming.absence import start_absence_alerts, start_absence_rate_stream
from termwatch.streaming.feed import read_source_stream
from termwatch.streaming.intake import start_intake_stream
from termwatch.streaming.labels import start_label_stream
from termwatch.streaming.risk import RiskScorer

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

_OPTION_SPECS = {
    "--records": dict(required=True, help="the folder of source tables, or a JDBC URL"),
    "--records-format": dict(default="parquet", help="the format of the source files"),
    "--jdbc-properties": dict(
        type=Path, help="a file of name=value lines, such as the login"
    ),
    "--jdbc-queries": dict(
        type=Path, help="a folder of <table>.sql for tables named otherwise"
    ),
    "--readers": dict(
        type=int, default=8, help="connections for each large database table"
    ),
    "--extracts": dict(required=True, help="the folder of CSV extracts"),
    "--snapshots": dict(required=True, help="the folder of weekly snapshots"),
    "--snapshot-format": dict(
        choices=["parquet", "csv"], default="parquet", help="of their files"
    ),
    "--model": dict(required=True, help="the folder of the stored model"),
    "--output": dict(required=True, help="the folder to write to"),
    "--as-of": dict(
        type=date.fromisoformat, help="the day that counts as today (default: today)"
    ),
    "--week": dict(type=int, help=f"the course week (default: {Settings.week})"),
    "--first-year": dict(
        type=int, help=f"of labels and features (default: {Settings.first_year})"
    ),
    "--include-summer": dict(
        action="store_true", default=None, help="label summer terms too"
    ),
    "--validation-term": dict(
        help="a term code (default: the term before that of --as-of)"
    ),
    "--test-term": dict(help="a term code (default: the term of --as-of)"),
    "--weeks": dict(
        type=int, nargs="+", default=TERM_WEEKS, help="the weeks (default: 1 to 16)"
    ),
    "--trials": dict(
        type=int, default=Search.trials, help="of the search (default: %(default)s)"
    ),
    "--trees": dict(
        type=int, default=Search.tree_count, help="per trial (default: %(default)s)"
    ),
    "--metric": dict(
        choices=METRICS, default=Search.metric, help="what trials are judged by"
    ),
    "--fits-at-once": dict(
        type=int, default=Search.fits_at_once, help="(default: %(default)s)"
    ),
    "--refit-as-tuned": dict(
        action="store_true", help="keep the trials' tree count and weights"
    ),
    "--stop-after": dict(
        choices=STAGES, default=STAGES[-1], help="the last stage to run"
    ),
    "--redo": dict(action="store_true", help="run finished stages again"),
    "--table": dict(
        required=True, help="the folder of a table that deliveries or a stream fill"
    ),
    "--entries": dict(required=True, help="the delivery's Parquet file or folder"),
    "--delivery": dict(
        required=True, help="a name to know the delivery by if it comes again"
    ),
    "--feed": dict(required=True, help="the folder in which Parquet files arrive"),
    "--files-per-batch": dict(
        type=int, help="the most files to take into one micro-batch"
    ),
    "--every": dict(
        help='keep polling at an interval such as "5 minutes" (default: run once)'
    ),
    "name": dict(choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"),
    "--folder": dict(required=True, help="the folder of source tables, as Parquet"),
    "--use-model": dict(
        help="a stored model for the advisers' reports (default: fit one)"
    ),
    "--save-to": dict(
        help="a folder for the result as Parquet (default: show its first rows)"
    ),
}
_SOURCE_OPTIONS = (
    "--records",
    "--records-format",
    "--jdbc-properties",
    "--jdbc-queries",
    "--readers",
)
_COHORT_OPTIONS = ("--as-of", "--first-year", "--include-summer")
_TERM_OPTIONS = ("--as-of", "--validation-term", "--test-term")
_TUNING_OPTIONS = ("--trials", "--trees", "--metric", "--fits-at-once")
_SNAPSHOT_STORE_OPTIONS = ("--snapshots", "--snapshot-format")
_RECORDS_JOB_OPTIONS = (
    *_SOURCE_OPTIONS,
    "--output",
    "--week",
    *_COHORT_OPTIONS,
    *_TERM_OPTIONS,
)
_STREAM_OPTIONS = ("--feed", "--files-per-batch", "--every", "--output")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = list(dict.fromkeys(options))
        return command

    return register


@_register_command(
    *_RECORDS_JOB_OPTIONS,
    *_TUNING_OPTIONS,
    "--snapshot-format",
    "--stop-after",
    "--redo",
)
def weekly(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline from records to predictions, resuming any run for the same day and week."""
    run_args = args.output, args.settings, _search(args)
    run = WeeklyRun(
        spark, _records(spark, args), *run_args, snapshot_format=args.snapshot_format
    )
    run.launch(args.stop_after, args.redo)
    _show_table(f"Stored in {run.folder}", run.summary())


@_register_command(*_SOURCE_OPTIONS, "--extracts", *_COHORT_OPTIONS)
def extract(spark: SparkSession, args: Arguments) -> None:
    """Turn the student records into the six CSV extracts."""
    run_extraction(_records(spark, args), args.extracts, args.settings)
    _show_table("Extracts", extract_sizes(read_extracts(spark, args.extracts)))


@_register_command("--extracts", *_SNAPSHOT_STORE_OPTIONS, "--week", "--first-year")
def features(spark: SparkSession, args: Arguments) -> None:
    """Build and store one week's snapshot."""
    run_features(
        spark, args.extracts, args.snapshots, args.settings, args.snapshot_format
    )


@_register_command("--extracts", *_SNAPSHOT_STORE_OPTIONS, "--weeks", "--first-year")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Build and store snapshots for multiple weeks in one run."""
    store = SnapshotStore(spark, args.snapshots, args.snapshot_format)
    run_backfill(read_extracts(spark, args.extracts), store, args.settings, args.weeks)


@_register_command(*_SNAPSHOT_STORE_OPTIONS, "--output")
def validate(spark: SparkSession, args: Arguments) -> None:
    """Split the latest snapshot into valid and quarantined rows."""
    validated_df = run_validation(
        _read_latest_snapshot(spark, args), args.output, args.settings
    )
    _show_table("Rows", validated_df.groupBy("is_valid").count())


@_register_command(*_SNAPSHOT_STORE_OPTIONS, "--output")
def profile(spark: SparkSession, args: Arguments) -> None:
    """Write the data profile of the latest snapshot."""
    report = run_profile(spark, args.snapshots, args.output, args.snapshot_format)
    _show_table("Columns", report["profile"])
    _show_table("Alerts", report["alerts"])


@_register_command(
    *_SNAPSHOT_STORE_OPTIONS,
    "--output",
    *_TERM_OPTIONS,
    *_TUNING_OPTIONS,
    "--refit-as-tuned",
)
def model(spark: SparkSession, args: Arguments) -> None:
    """Train, tune and evaluate on the latest snapshot, and predict the current term."""
    report = run_model(
        spark,
        args.snapshots,
        args.output,
        args.settings,
        _search(args),
        refit_as_tuned=args.refit_as_tuned,
        snapshot_format=args.snapshot_format,
    )
    _show_table("Splits", report["splits"])
    _show_table("Base model, validation term", report["base_confusion_matrix"])
    _show_table("Base model, validation term", report["base_metrics"])
    _show_table("Best trial", report["trials"].filter("is_best = 1"))
    _show_table("Tuned model, current term so far", report["test_metrics"])


@_register_command(*_SNAPSHOT_STORE_OPTIONS, "--model", *_TERM_OPTIONS)
def train(spark: SparkSession, args: Arguments) -> None:
    """Fit a compact class-weighted model on the latest snapshot, and store it."""
    boosting_params = replace(COMPACT_BOOSTING, balanced=True)
    run_training(
        _read_latest_snapshot(spark, args), args.model, args.settings, boosting_params
    )


@_register_command(*_SNAPSHOT_STORE_OPTIONS, "--model", "--output", *_TERM_OPTIONS)
def score(spark: SparkSession, args: Arguments) -> None:
    """Write a stored model's predictions for the current term of the latest snapshot."""
    run_scoring(
        _read_latest_snapshot(spark, args), args.model, args.output, args.settings
    )


@_register_command(
    *_SNAPSHOT_STORE_OPTIONS, "--model", "--output", *_TERM_OPTIONS, *_TUNING_OPTIONS
)
def release(spark: SparkSession, args: Arguments) -> None:
    """Tune a candidate model, and promote it if it outperforms the stored one on validation."""
    paths = args.snapshots, args.model, args.output
    comparison_df = run_release(
        spark, *paths, args.settings, _search(args), args.snapshot_format
    )
    _show_table(
        "Validation term",
        comparison_df.select("old_auc", "candidate_auc", "is_released").distinct(),
    )


@_register_command(*_RECORDS_JOB_OPTIONS)
def upcoming_risk(spark: SparkSession, args: Arguments) -> None:
    """Predict future withdrawals using only the data available as of the given week."""
    report = run_upcoming_risk(_records(spark, args), args.output, args.settings)
    _show_table("Validation term, and current term so far", report["metrics"])


@_register_command(*_RECORDS_JOB_OPTIONS)
def course_risk(spark: SparkSession, args: Arguments) -> None:
    """Write each current student's risk of withdrawing from each of their courses."""
    run_course_risk(_records(spark, args), args.output, args.settings)


@_register_command("--table")
def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders of an append-only table whose Parquet files are no longer read."""
    for folder in DeliveryLog(spark, args.table, build_schema()).superseded_folders():
        print(folder)


@_register_command("--entries", "--delivery", "--output")
def merge_attendance(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of attendance records into the stored weekly counts."""
    attendance_df = spark.read.schema(SOURCE_SCHEMAS["attendance"]).parquet(
        args.entries
    )
    was_merged = merge_attendance_batch(attendance_df, args.delivery, args.output)
    print(
        f"Delivery {args.delivery} {'merged' if was_merged else 'had been merged before'}"
    )


@_register_command(*_STREAM_OPTIONS, *_SOURCE_OPTIONS)
def stream_intake(spark: SparkSession, args: Arguments) -> None:
    """Ingest attendance records: deduplicate, quarantine invalid rows and store the rest."""
    attendance_df = _read_feed_stream(spark, args, "attendance")
    start_intake_stream(
        attendance_df, _records(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS, *_SOURCE_OPTIONS, *_COHORT_OPTIONS)
def stream_absence(spark: SparkSession, args: Arguments) -> None:
    """Update the running absence rates from the attendance stream."""
    attendance_df = _read_feed_stream(spark, args, "attendance")
    records = _records(spark, args)
    start_absence_rate_stream(
        attendance_df, records, args.output, args.settings, args.every
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS, *_SOURCE_OPTIONS, *_COHORT_OPTIONS)
def stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Update the withdrawal labels from the enrollment stream."""
    enrollments_df = _read_feed_stream(spark, args, "enrollments")
    records = _records(spark, args)
    start_label_stream(
        enrollments_df, records, args.output, args.settings, args.every
    ).awaitTermination()


@_register_command(*_STREAM_OPTIONS)
def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert when a student misses three classes of a course within three weeks."""
    attendance_df = _read_feed_stream(spark, args, "attendance")
    start_absence_alerts(attendance_df, args.output, args.every).awaitTermination()


@_register_command(
    *_STREAM_OPTIONS,
    *_SOURCE_OPTIONS,
    "--model",
    "--week",
    *_COHORT_OPTIONS,
    *_TERM_OPTIONS,
)
def stream_risk(spark: SparkSession, args: Arguments) -> None:
    """Rescore current students with a stored model as their attendance arrives."""
    scorer = RiskScorer(spark, _records(spark, args), args.model, args.settings)
    scorer.start(
        _read_feed_stream(spark, args, "attendance"), args.output, args.every
    ).awaitTermination()


@_register_command(
    "name",
    "--folder",
    "--save-to",
    "--week",
    *_COHORT_OPTIONS,
    *_TERM_OPTIONS,
    *_TUNING_OPTIONS,
    "--use-model",
)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the predefined reports."""
    options = {
        "settings": args.settings,
        "search": _search(args),
        "model_folder": args.use_model,
    }
    result_df = run_query(spark, args.name, args.folder, **options)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        _show_table(inspect.getdoc(QUERIES[args.name]), result_df)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "termwatch", description="Early warning of withdrawals."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(option, **_OPTION_SPECS[option])
    args = parser.parse_args(argv)
    try:
        args.settings = _settings(args)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("termwatch").setLevel(logging.INFO)
    args.run(
        create_session_builder(f"termwatch {args.run.__name__}").getOrCreate(), args
    )


def _settings(args: Arguments) -> Settings:
    values = {field.name: getattr(args, field.name, None) for field in fields(Settings)}
    overrides = {name: value for name, value in values.items() if value is not None}
    return Settings.on(**({"as_of": date.today()} | overrides))


def _search(args: Arguments) -> Search:
    return Search(
        args.trials, args.trees, metric=args.metric, fits_at_once=args.fits_at_once
    )


def _records(spark: SparkSession, args: Arguments) -> StudentRecords:
    if not args.records.startswith("jdbc:"):
        return StudentRecords.from_folder(spark, args.records, args.records_format)
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    sql_files = args.jdbc_queries.glob("*.sql") if args.jdbc_queries else []
    queries = {path.stem: path.read_text() for path in sql_files}
    database = Database(spark, args.records, properties)
    return StudentRecords.from_database(database, queries, args.readers)


def _read_latest_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    return SnapshotStore(spark, args.snapshots, args.snapshot_format).read_latest()


def _read_feed_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return read_source_stream(spark, args.feed, table, args.files_per_batch)


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(50, truncate=40)
