"""Row keys and join helpers that let operators shuffle per-document results without the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termwatch.operators.joins import is_within_broadcast_limit

ROW_KEY = ["doc_id", "version"]


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs_df.filter(F.col("doc_id").isNotNull())


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``. The version distinguishes texts with one id."""
    return drop_null_ids(docs_df).select(
        F.col("doc_id").cast("long"), _text_version_hash().alias("version"), "text"
    )


def join_document_column(
    docs_df: DataFrame,
    results_df: DataFrame,
    column: str,
    once: bool = False,
    rare: bool = False,
) -> tuple[DataFrame, str]:
    """Left-join one column of ``results_df``, which is unique on ``ROW_KEY``, to the documents.

    Returns the joined DataFrame and the added column's name, chosen to avoid collisions.
    With ``once``, the output is deduplicated on ``ROW_KEY``.

    Results grow with the corpus, so the default is a shuffle hash join with the results as the
    build side, which avoids sorting the texts. With ``rare``, materialized results within the
    session's broadcast limit are broadcast instead, so the join does not shuffle the texts.
    """
    join_hint = (
        "broadcast"
        if rare and is_within_broadcast_limit(results_df)
        else "shuffle_hash"
    )
    id_col, version_col, output_col, hash_col = (
        make_unique_column_name(docs_df, n) for n in (*ROW_KEY, column, "own")
    )
    results_df = (
        results_df.select(*ROW_KEY, column)
        .toDF(id_col, version_col, output_col)
        .hint(join_hint)
    )
    join_condition = (F.col("doc_id") == F.col(id_col)) & (
        F.col(hash_col) == F.col(version_col)
    )
    joined_df = (
        drop_null_ids(docs_df)
        .withColumn(hash_col, _text_version_hash())
        .join(results_df, join_condition, "left")
    )
    if once:
        # The join has already co-located duplicate rows.
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", hash_col).orderBy("doc_id")
        )
        joined_df = joined_df.withColumn(version_col, row_number).filter(
            F.col(version_col) == 1
        )
    return joined_df.drop(id_col, version_col, hash_col), output_col


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same names."""
    temp_col = make_unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every lowercased column name."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def assign_fold_by_id(num_folds: int) -> Column:
    """Return a document's holdout fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _text_version_hash() -> Column:
    return F.hash("text")
