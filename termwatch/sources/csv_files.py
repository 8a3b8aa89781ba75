"""Read and write CSV with headers, preserving IDs and free text between pipeline stages.

The only information lost in a round trip is the distinction between empty strings and nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termwatch.sources.files import HadoopPath

_DIALECT = {
    "header": "true",
    # Quotes are doubled, as in RFC 4180, so that backslashes and NULs are ordinary characters.
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    # An explicit line separator keeps carriage returns inside values from being normalized.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    **_DIALECT,
    # Multiline CSV files are not splittable, so keep them small.
    "maxRecordsPerFile": "2000000",
    # The default format would truncate microseconds.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Gzip is universally supported. It is not splittable, but neither is multiline CSV.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Fail on a header that does not match the schema or a malformed record instead of returning nulls.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a DataFrame as a folder of CSV files with headers, overwriting any existing table."""
    options = WRITE_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    HadoopPath(rows.sparkSession, path).replace_table(rows, "csv", **options)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers using an explicit schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
