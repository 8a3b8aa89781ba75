"""Test substring deduplication against a brute-force lookup of every byte window."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm.previous_factors import longest_previous_factors
from termwatch.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)


def dedup_substrings_brute_force(rows, length):
    texts = sorted(
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    )
    first_doc_ids = {}
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_doc_ids.setdefault(text[start : start + length], doc_id) < doc_id:
                removed_mask[start : start + length] = b"\1" * length
        removed_runs = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removed_mask)
        ]
        yield doc_id, len(text), bytes(
            b for b, is_removed in zip(text, removed_mask) if not is_removed
        ), removed_runs


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    suffixes = [text[n:] for n in range(len(text))]
    suffix_matrix = np.array(suffixes, "S").view(np.uint8).reshape(len(text), -1)
    positions = np.arange(len(text))
    expected = [
        max(
            (len(os.path.commonprefix([suffix, earlier])) for earlier in suffixes[:n]),
            default=0,
        )
        for n, suffix in enumerate(suffixes)
    ]
    assert (
        longest_previous_factors(
            suffix_matrix, len(text) - positions, positions
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("length", "block_bytes", "common_uses"),
    [(50, 1 << 22, 10_000), (50, 30_000, 5), (7, 90_000, 40)],
)
def test_substring_dedup_matches_brute_force(
    spark, scattered, length, block_bytes, common_uses
):
    rng = random.Random(common_uses)
    source_text = words(rng, 300)
    phrase = words(rng, 7)

    def make_fragment():
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.choice([20, 45, 48, 49, 50, 51, 200])]
        repeated = rng.choice(["\0", "ab", "é", " "]) * rng.randint(20, 400)
        return rng.choice([excerpt, excerpt, phrase, words(rng, 4), repeated])

    texts = [
        "".join(make_fragment() for _ in range(rng.randint(1, 5))) for _ in range(120)
    ]
    texts += [texts[0] + source_text[:80]] * 60 + ["short copy"] * 2
    edge_case_rows = make_edge_case_rows(1000)
    rows = [*zip(rng.sample(range(-99, 99), len(texts)), texts), *edge_case_rows]
    rows += [(2000, f"x{edge_case_rows[6][1]}"), (rows[0][0], source_text)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    result = remove_repeated_bytes(docs_df, length, block_bytes, common_uses).collect()
    assert sorted(map(tuple, result)) == sorted(
        dedup_substrings_brute_force(rows, length)
    )


def test_ignores_matches_spanning_document_boundaries_or_within_one_document(spark):
    text_a = "0123456789abcdefghijklmnopqrst"
    text_b = "ABCDEFGHIJKLMNOPQRSTUVWXYZ!?.,"
    rows = [
        (1, text_a),
        (2, text_b),
        (3, text_a + text_b + text_a + text_b),
        (4, text_b + text_a + "tail"),
    ]
    result_df = remove_repeated_bytes(
        make_documents_df(spark, rows, partitions=1).orderBy("doc_id")
    )
    assert dict(collect_sorted_rows(result_df, "doc_id", "removed")) == {
        1: [],
        2: [],
        3: [],
        4: [(0, 60)],
    }
