"""Five-stage pipeline that turns raw documents into packed training sequences.

Cheap filters that need no shuffle run first. Line deduplication precedes near-duplicate detection
so that boilerplate causes neither missed nor false matches. Packing runs on the remaining rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm import queries
from termwatch.llm.decontamination import drop_contaminated
from termwatch.llm.language_id import LanguageModel
from termwatch.llm.line_dedup import drop_repeated_lines
from termwatch.llm.packing import pack_documents, explode_pieces
from termwatch.llm.simhash import drop_near_duplicates
from termwatch.session import create_session_builder
from termwatch.sources.scratch import ChainMaterializer


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop null, letterless or ambiguous texts.

    All other rows pass through unchanged, including duplicates and rows with a null ``lang`` or id.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them only in the last one.

    Every row with an id is kept. Null texts become empty, ``n_chars`` is recomputed, and other
    columns are unchanged.
    """
    deduped_df = drop_repeated_lines(
        docs, **queries.LINE_DEDUP_PARAMS, with_counts=False
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one unchanged row per near-duplicate cluster, choosing the smallest id.

    Null and empty texts form a single cluster. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_PARAMS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a ``benchmark`` item or have a null id."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows with an id and pack them into sequence pieces. Null texts count as empty."""
    packing_args = (
        queries.default_tokenizer_file(),
        queries.END_OF_DOCUMENT,
        queries.SEQUENCE_TOKENS,
    )
    return explode_pieces(pack_documents(docs, *packing_args))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    Each stage's output is materialized as Parquet in the shared directory, and is deleted once
    the next stage has written its own.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    materializer = ChainMaterializer()
    for name, stage in STAGES:
        docs = materializer.store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "folder", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(
        create_session_builder("termwatch corpus").getOrCreate(), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
