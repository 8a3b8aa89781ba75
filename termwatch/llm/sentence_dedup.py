"""Deduplicate passages by matching spans of consecutive sentences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwatch.functions import named
from termwatch.llm.arrays import (
    Batches,
    to_string_list,
    rebatch_by_text_size,
    sizes_to_offsets,
    find_run_offsets,
)
from termwatch.llm.documents import ROW_KEY, join_document_column, select_keyed_texts
from termwatch.operators.joins import join_lookup_table
from termwatch.sources.scratch import materialize, materialized

# Matches a newline, a full-width terminator, or an ASCII terminator followed by optional closing
# quotes or brackets and then whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[\n.!?。！？](?:(?<=[\n。！？])\s*|["'”’)\]]*\s+)"""
)

_HASH_COLUMNS = ["high", "low"]
_SPAN_SCHEMA = (
    "high long, low int, doc_id long, version int, first int, size int, is_echo boolean"
)
_CHUNK_BYTES = 2 << 20


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the input."""
    ends = [
        match.end()
        for match in _SENTENCE_END_PATTERN.finditer(
            text, len(text) - len(text.lstrip())
        )
    ]
    return [
        text[start:end] for start, end in pairwise([0, *ends, len(text)]) if start < end
    ]


@dataclass(frozen=True)
class SpanThresholds:
    """Length thresholds that keep short, coincidental matches from counting as duplicate spans.

    Attributes:
        sentences: Target number of sentences per span.
        min_words: A span of short sentences is extended until it has this many words.
        ample_words: A span with this many words qualifies even if it has fewer sentences.
    """

    sentences: int = 3
    min_words: int = 15
    ample_words: int = 35

    def spans(
        self, word_counts: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, stops) of the shortest spans that begin or end at each sentence.

        Together these cover every longer span. ``word_counts`` holds the number of words per
        sentence, and no span crosses a boundary in ``doc_offsets``.
        """
        word_offsets = sizes_to_offsets(word_counts)
        indices = np.arange(len(word_offsets))

        def search_forward(n_words: int) -> np.ndarray:
            return np.searchsorted(word_offsets, word_offsets + n_words)

        def search_backward(n_words: int) -> np.ndarray:
            return (
                np.searchsorted(word_offsets, word_offsets - n_words, side="right") - 1
            )

        stops = np.maximum(indices + self.sentences, search_forward(self.min_words))
        starts = np.minimum(indices - self.sentences, search_backward(self.min_words))
        stops = np.concatenate(
            [np.minimum(stops, search_forward(self.ample_words)), indices]
        )
        starts = np.concatenate(
            [indices, np.maximum(starts, search_backward(self.ample_words))]
        )
        is_valid = np.searchsorted(
            doc_offsets, starts, side="right"
        ) == np.searchsorted(doc_offsets, stops)
        is_valid &= (starts >= 0) & (stops < len(word_offsets))
        return np.divmod(
            np.unique(starts[is_valid] * len(word_offsets) + stops[is_valid]),
            len(word_offsets),
        )


def find_repeated_sentences(
    documents: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``removed`` sentence indices for each affected document.

    A sentence is marked for removal if a span containing it also occurs in a document with a
    smaller id, or earlier in the same text. Spans are compared by a 96-bit hash of their
    whitespace-normalized text.
    """

    def hash_spans(batches: Batches) -> Batches:
        return (
            _hash_spans(batch, thresholds)
            for batch in rebatch_by_text_size(batches, _CHUNK_BYTES)
        )

    with materialized(
        select_keyed_texts(documents).mapInArrow(hash_spans, _SPAN_SCHEMA), "spans"
    ) as spans:
        span_stats = spans.groupBy(*_HASH_COLUMNS).agg(
            *named(owner="min(doc_id)", uses="count(*)")
        )
        with materialized(
            span_stats.filter("uses > 1").drop("uses"), "repeated-spans"
        ) as duplicate_spans:
            removals = (
                join_lookup_table(spans, duplicate_spans, _HASH_COLUMNS)
                .filter("doc_id > owner OR is_echo")
                .selectExpr(
                    *ROW_KEY, "explode(sequence(first, first + size - 1)) AS sentence"
                )
                .groupBy(*ROW_KEY)
                .agg(F.sort_array(F.collect_set("sentence")).alias("removed"))
            )
            return materialize(removals, "repeated-sentences")


def drop_repeated_passages(
    documents: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove the sentences found by :func:`find_repeated_sentences`, keeping first occurrences.

    Keeps all columns and every row with a non-null id, and adds ``n_removed_sentences`` and
    ``n_removed_chars``. A null text becomes an empty string, and a text shorter than one span is
    unchanged. Duplicate input rows are not deduplicated against each other.
    """

    @F.arrow_udf("string")
    def remove_sentences(texts: pa.Array, sentence_indices: pa.Array) -> pa.Array:
        cleaned_texts = (
            (
                "".join(np.delete(np.array(split_sentences(text), object), indices))
                if indices
                else None
            )
            for text, indices in zip(
                to_string_list(texts), sentence_indices.to_pylist()
            )
        )
        return pa.array(cleaned_texts, pa.string())

    documents, removed_col = join_document_column(
        documents, find_repeated_sentences(documents, thresholds), "removed"
    )
    removed = F.col(removed_col)
    text = F.coalesce("text", F.lit(""))
    # Pass null for texts with nothing to remove, to avoid serializing them to Python.
    cleaned_text = F.coalesce(
        remove_sentences(F.when(removed.isNotNull(), text), removed), text
    )
    output_cols = {
        "text": cleaned_text,
        "n_removed_sentences": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
        "n_removed_chars": (F.length(text) - F.length(cleaned_text)).cast("long"),
    }
    return documents.withColumns(output_cols).drop(removed_col)


def _hash_spans(batch: pa.RecordBatch, thresholds: SpanThresholds) -> pa.RecordBatch:
    """Hash every span in the batch; ``is_echo`` flags repeats of a span within the same text."""
    doc_sentences = [split_sentences(text) for text in to_string_list(batch["text"])]
    normalized = [
        " ".join(sentence.split()).encode()
        for sentences in doc_sentences
        for sentence in sentences
    ]
    doc_offsets = sizes_to_offsets([len(sentences) for sentences in doc_sentences])
    starts, stops = thresholds.spans(
        [sentence.count(b" ") + 1 for sentence in normalized], doc_offsets
    )

    joined = b" ".join(normalized)
    byte_offsets = sizes_to_offsets([len(sentence) + 1 for sentence in normalized])
    byte_ranges = zip(byte_offsets[starts].tolist(), byte_offsets[stops].tolist())
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(joined[start : stop - 1])
            for start, stop in byte_ranges
        ]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T

    row_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    order = np.argsort(high, kind="stable")
    is_repeat_in_doc = np.ones(len(order), bool)
    is_repeat_in_doc[
        order[find_run_offsets(high[order], low[order], row_indices[order])[:-1]]
    ] = False
    return pa.record_batch(
        {
            "high": high,
            "low": low.astype(np.int32),
            **{name: batch[name].take(row_indices) for name in ROW_KEY},
            "first": (starts - doc_offsets[row_indices]).astype(np.int32),
            "size": (stops - starts).astype(np.int32),
            "is_echo": is_repeat_in_doc,
        }
    )
