"""Deduplicate lines shared by many documents, such as notices, menus and license text.

Only line hashes are sorted. The output is a run-length encoded bitmap for each affected document,
which can be stored instead of a second copy of the corpus and applied at read time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwatch.llm.arrays import (
    Batches,
    to_bytes_list,
    rebatch_by_text_size,
    offsets_to_segment_ids,
    find_run_offsets,
)
from termwatch.llm.documents import ROW_KEY, join_document_column, select_keyed_texts
from termwatch.sources.scratch import materialize, materialized

_HASH_COLUMNS = ["high", "low"]
_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, version int, position int, n_lines int"
)
_MAX_BYTES_PER_CODE_POINT = 4
_CHUNK_BYTES = 4 << 20


def compute_keep_bitmaps(
    documents_df: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_last: bool = False,
) -> DataFrame:
    """Compute a bitmap of lines to keep for each document that has lines to drop.

    The dedup key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. A key
    of at least ``min_length`` code points that appears in at least ``min_documents`` documents is
    kept only in the one with the lowest id (highest with ``keep_last``). All occurrences within
    that document are kept.

    Returns ``doc_id``, ``version``, ``n_lines`` and the ``keep`` bitmap, encoded as (``start``,
    ``length``) runs of kept lines. Rows that share an id count as one document.
    """
    hashed_df = select_keyed_texts(documents_df).mapInArrow(
        partial(_hash_line_occurrences, min_length), _OCCURRENCE_SCHEMA
    )
    doc_order = F.desc("doc_id") if keep_last else F.asc("doc_id")
    with materialized(hashed_df, "lines") as occurrences_df:
        # Include doc_id in the range partitioning key so very common lines do not cause skew.
        scanned_df = (
            occurrences_df.repartitionByRange(*_HASH_COLUMNS, doc_order)
            .sortWithinPartitions(*_HASH_COLUMNS, doc_order, "position")
            .mapInArrow(
                partial(_scan_sorted_occurrences, min_documents),
                f"{_OCCURRENCE_SCHEMA}, is_certain boolean",
            )
        )
        candidates_df = materialize(scanned_df, "repeated-lines")

    # Only a few documents for the first and last key of each partition remain unresolved.
    rank = F.dense_rank().over(Window.partitionBy(*_HASH_COLUMNS).orderBy(doc_order))
    boundary_duplicates_df = (
        candidates_df.filter("NOT is_certain")
        .withColumn("rank", rank)
        .withColumn("holders", F.max("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
        .filter((F.col("rank") > 1) & (F.col("holders") >= min_documents))
        .drop("rank", "holders")
    )
    keep_runs_sql = """
        zip_with(array_prepend(dropped, -1), array_append(dropped, n_lines),
                 (before, after) -> struct(before + 1 AS start, after - before - 1 AS length))"""
    return (
        candidates_df.filter("is_certain")
        .unionByName(boundary_duplicates_df)
        .groupBy(*ROW_KEY, "n_lines")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .selectExpr(
            *ROW_KEY,
            "n_lines",
            f"filter({keep_runs_sql}, run -> run.length > 0) AS keep",
        )
    )


def apply_keep_bitmaps(
    documents_df: DataFrame, bitmaps_df: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter each document's lines by its bitmap, optionally adding ``n_lines``/``n_dropped``."""
    documents_df, keep_col = join_document_column(documents_df, bitmaps_df, "keep")
    text = F.coalesce("text", F.lit(""))
    runs = F.col(keep_col)
    lines = F.split(text, "\n")
    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    kept_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.flatten(
            F.transform(
                runs, lambda run: F.slice(all_lines, run["start"] + 1, run["length"])
            )
        ),
    )[0]
    n_lines = F.size(lines).cast("long")
    n_kept = F.aggregate(runs, F.lit(0), lambda acc, run: acc + run["length"])
    output_cols = {
        "text": F.when(runs.isNull(), text).otherwise(F.array_join(kept_lines, "\n"))
    }
    if with_counts:
        output_cols |= {
            "n_lines": n_lines,
            "n_dropped": F.coalesce(n_lines - n_kept, F.lit(0)),
        }
    return documents_df.withColumns(output_cols).drop(keep_col)


def drop_repeated_lines(
    documents_df: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    keep_last: bool = False,
    with_counts: bool = True,
) -> DataFrame:
    """Remove duplicate lines by applying the result of :func:`compute_keep_bitmaps`.

    All rows with an id are preserved, with all their columns. A null or empty text counts as one
    empty line, and a text whose lines are all dropped becomes an empty string.
    """
    bitmaps_df = compute_keep_bitmaps(
        documents_df, min_length, min_documents, keep_last
    )
    return apply_keep_bitmaps(
        documents_df, materialize(bitmaps_df, "line-bitmaps"), with_counts
    )


def _hash_line_occurrences(min_length: int, batches: Batches) -> Batches:
    """Yield the 128-bit hash and location of each line whose key meets ``min_length``."""
    skip_decode_bytes = min_length * _MAX_BYTES_PER_CODE_POINT
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        digests, locations = [], []
        for row, text in enumerate(to_bytes_list(batch["text"])):
            lines = text.lower().split(b"\n")
            for position, key in enumerate(map(bytes.strip, lines)):
                if (
                    len(key) >= skip_decode_bytes
                    or len(key.decode(errors="replace")) >= min_length
                ):
                    digests.append(xxhash.xxh3_128_digest(key))
                    locations.append((row, position, len(lines)))
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        rows, positions, n_lines = np.array(locations, np.int32).reshape(-1, 3).T
        row_keys = {name: batch[name].take(rows) for name in ROW_KEY}
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                **row_keys,
                "position": positions,
                "n_lines": n_lines,
            }
        )


def _scan_sorted_occurrences(min_documents: int, batches: Batches) -> Batches:
    """Scan a sorted partition once and yield confirmed and potential duplicate occurrences.

    The first and last keys may span adjacent partitions, so their first ``min_documents``
    documents are emitted with ``is_certain`` false. Later documents are duplicates regardless of
    what the adjacent partitions contain.
    """
    first_key = pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        high, low, doc_id = (
            batch[name].to_numpy() for name in (*_HASH_COLUMNS, "doc_id")
        )
        first_key = first_key or (high[0], low[0])

        key_offsets = find_run_offsets(high, low)
        key_group = offsets_to_segment_ids(key_offsets)
        doc_group = offsets_to_segment_ids(find_run_offsets(high, low, doc_id))
        rank = doc_group - doc_group[key_offsets[key_group]] + 1
        is_duplicate = (rank > 1) & (
            rank[key_offsets[key_group + 1] - 1] >= min_documents
        )

        is_pending = (rank <= min_documents) & (key_group == key_group[-1])
        is_unresolved = (
            (rank <= min_documents) & (high == first_key[0]) & (low == first_key[1])
        )
        flagged_batch = batch.append_column("is_certain", pa.array(~is_unresolved))
        yield flagged_batch.filter(
            pa.array((is_duplicate | is_unresolved) & ~is_pending)
        )
        pending = batch.filter(pa.array(is_pending))
    if pending is not None:
        yield pending.append_column("is_certain", pa.repeat(False, len(pending)))
