"""Extraction job: build the six CSV extracts from the student records."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from termwatch.functions import literal, named
from termwatch.operators.extracts import Extraction, Extracts
from termwatch.schemas import EXTRACT_SCHEMAS, STUDENT_TERM_KEY, TEXT, build_schema
from termwatch.session import exceeds_task_size, run_concurrently
from termwatch.settings import Settings
from termwatch.sources.csv_files import read_csv, write_csv
from termwatch.sources.files import HadoopPath
from termwatch.sources.records import StudentRecords
from termwatch.sources.scratch import materialize, create_small_dataframe

_MANIFEST_FILE = "_extracts.json"


def run_extraction(
    records: StudentRecords,
    folder: str,
    settings: Settings,
    compressed: bool | None = None,
) -> None:
    """Write each extract to ``<folder>/<name>``, overwriting the output of any previous run.

    The manifest is invalidated first and written last, so a mix of old and new extracts left by an
    interrupted run is never read as a complete set. The GPA extract is sorted by student and term
    within each file.

    Uncompressed extracts are several times the size of the source records, so large inputs are
    written as ``.csv.gz`` by default. Set ``compressed`` to override this.
    """
    if compressed is None:
        compressed = exceeds_task_size(*records.values())
    cohort = materialize(Extraction(records, settings).student_cohort, "cohort")
    spark = cohort.sparkSession
    students = records["students"].join(cohort, "student_id", "left_semi")
    extraction = Extraction.of_everything(records, settings, students)
    extracts = {
        name: getattr(extraction, name)
        for name in EXTRACT_SCHEMAS
        if name != "student_cohort"
    }
    extracts["student_cohort"] = cohort
    extracts["prior_gpa"] = extracts["prior_gpa"].sortWithinPartitions(
        *STUDENT_TERM_KEY
    )

    manifest = HadoopPath(spark, folder) / _MANIFEST_FILE
    manifest.write_json(None)
    write_tasks = [
        partial(write_csv, df, f"{folder}/{name}", compressed)
        for name, df in extracts.items()
    ]
    run_concurrently(spark, write_tasks)
    manifest.write_json(
        {"as_of": settings.as_of.isoformat(), "extracts": list(EXTRACT_SCHEMAS)}
    )


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read the extracts written by a completed :func:`run_extraction`."""
    if (HadoopPath(spark, folder) / _MANIFEST_FILE).read_json() is None:
        raise FileNotFoundError(f"no complete set of extracts in {folder}")
    return Extracts(
        **{
            name: read_csv(spark, f"{folder}/{name}", schema)
            for name, schema in EXTRACT_SCHEMAS.items()
        }
    )


def extract_sizes(extracts: Extracts) -> DataFrame:
    """Count the rows, distinct students and distinct terms in each extract as a sanity check."""
    key_dfs = (
        df.selectExpr(
            f"{literal(name)} AS extract_name",
            "student_id",
            "term_code" if "term_code" in df.columns else "string(NULL) AS term_code",
        )
        for name, df in extracts._asdict().items()
    )
    counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("extract_name")
        .agg(
            *named(
                row_count="count(*)",
                student_count="count(DISTINCT student_id)",
                term_count="count(DISTINCT nullif(term_code, ''))",
            )
        )
    )
    extract_names = create_small_dataframe(
        counts.sparkSession, zip(EXTRACT_SCHEMAS), build_schema(extract_name=TEXT)
    )
    return extract_names.join(counts, "extract_name", "left").fillna(0)
