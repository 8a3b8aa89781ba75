"""Source tables from the student records system."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from termwatch.schemas import LONG, SOURCE_SCHEMAS, TABLE_SCHEMAS
from termwatch.session import tune_partitioning_for
from termwatch.sources.csv_files import read_csv
from termwatch.sources.database import Database
from termwatch.sources.files import HadoopPath
from termwatch.sources.scratch import materialize

# Lookup tables, whose size does not depend on the number of students.
CODE_TABLES = ("term_calendar", "lookup", "majors")

# Matches credentials in a URL, either before the host or in its parameters.
_CREDENTIALS_PATTERN = re.compile(
    r"(?i)(?<=[/:])[^/:@]+[:/][^/@]*@|\b(?:user|password|pwd)=[^;&]*"
)


class StudentRecords(Mapping[str, DataFrame]):
    """Source tables by name. Each is loaded lazily, so a job needs only the tables it uses.

    Iteration covers the eleven tables that the snapshot is built from. ``source`` is a fingerprint
    of their location, excluding credentials, which lets a resumed job verify its input.

    Loading a large table tunes the session for its size; see
    :func:`termwatch.session.tune_partitioning_for`.
    """

    def __init__(
        self, load_table: Callable[[str], DataFrame], source: str = ""
    ) -> None:
        self.source = source
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> StudentRecords:
        """Read tables stored as ``<folder>/<table>.<format>``, each a file or a folder of files.

        Multiline CSV is not splittable, so it is first rebalanced and staged as Parquet.
        """

        def load_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.{file_format}"
            if file_format == "csv":
                return materialize(
                    read_csv(spark, path, TABLE_SCHEMAS[name]).hint("rebalance"), name
                )
            return spark.read.load(path, format=file_format, schema=TABLE_SCHEMAS[name])

        return cls(
            load_table,
            _compute_source_fingerprint(
                HadoopPath(spark, folder).qualified(), file_format
            ),
        )

    @classmethod
    def from_database(
        cls,
        database: Database,
        queries: Mapping[str, str] | None = None,
        readers: int = 8,
    ) -> StudentRecords:
        """Read tables over JDBC, partitioning the large ones by ID for parallel reads.

        Each is staged in the checkpoint folder on first use, so that the database is read once and
        all steps of a job, including retries, see the same rows.

        ``queries`` maps a table to the table name or SELECT that provides it, for databases whose
        names differ from those in :data:`termwatch.schemas.SOURCE_SCHEMAS`.
        """

        def load_table(name: str) -> DataFrame:
            schema = TABLE_SCHEMAS[name]
            id_columns = [field.name for field in schema if field.dataType == LONG]
            partition_columns = [] if name in CODE_TABLES else id_columns
            df = database.read(
                (queries or {}).get(name, name), schema, partition_columns, readers
            )
            return materialize(df, name)

        return cls(
            load_table,
            _compute_source_fingerprint(database.url, sorted((queries or {}).items())),
        )

    def replacing(self, **overrides: DataFrame) -> StudentRecords:
        """Return a copy with the given tables overridden."""
        return StudentRecords(
            lambda name: (overrides if name in overrides else self)[name], self.source
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = tune_partitioning_for(self._open_table(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)


def _compute_source_fingerprint(url: str, options: object) -> str:
    return hashlib.sha256(
        repr((_CREDENTIALS_PATTERN.sub("", url), options)).encode()
    ).hexdigest()
