"""Test that seeding, filtering and hashing match brute-force greedy string tiling of every pair."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwatch.llm import decontamination, tiling
from termwatch.llm.decontamination import (
    OverlapThresholds,
    find_contamination,
    flag_contaminated,
)
from termwatch.llm.tiling import Excerpt, greedy_tiles
from termwatch.llm.words import hash_words
from tests.colleges import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)


def compute_reference_tiles(item, text, min_match):
    item, text = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (item, text)
    )
    tiles = []

    def match_at(i, j):
        pairs = zip(item[i:], text[j : j + len(item)])
        is_equal = [a is not None and a == b for a, b in pairs]
        return i, j, [*is_equal, False].index(False)

    while item and text:
        starts = product(range(len(item)), range(len(text)))
        matches = (match_at(i, j) for i, j in starts if item[i] == text[j])
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            break
        item[i : i + length] = text[j : j + length] = [None] * length
        tiles.append((i, j, length))
    return tiles, sum(length for *_, length in tiles) / max(len(item), 1)


def make_benchmark_df(spark, items):
    return add_conflicting_columns(table(spark, "item_id long, text string", *items))


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_reference(item, text, min_match):
    item, text = " ".join(item), " ".join(text)
    item_hashes, text_hashes = (hash_words([value])[0] for value in (item, text))
    actual = greedy_tiles(
        item_hashes, text_hashes, np.arange(len(text_hashes)), min_match
    )
    assert actual == compute_reference_tiles(item, text, min_match)[0]
    assert (
        Excerpt(text_hashes, np.arange(len(text_hashes)), min_match).tiles(item_hashes)
        == actual
    )


def test_text_containing_all_items_is_not_rescanned_per_item(monkeypatch):
    rng = random.Random(3)
    template = words(rng, 10)
    items = [f"{template} {words(rng, 15)}" for _ in range(500)]
    text_hashes = hash_words([" ".join(items)])[0]
    scanned_lengths = []

    def greedy_tiles_spy(item, excerpt, *args):
        scanned_lengths.append(len(excerpt))
        return greedy_tiles(item, excerpt, *args)

    monkeypatch.setattr(tiling, "greedy_tiles", greedy_tiles_spy)
    excerpt = Excerpt(text_hashes, np.arange(len(text_hashes)), 4)
    actual = [excerpt.tiles(hash_words([item])[0]) for item in items]
    assert actual == [[(0, 25 * i, 25)] for i in range(500)]
    assert sum(scanned_lengths) == len(text_hashes)


@pytest.mark.parametrize("filter_cells", [1 << 20, 1])
def test_contaminated_pairs_match_brute_force(
    spark, scattered, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(4)
    template = words(rng, 10)
    items = [(n, f"{template} {words(rng, rng.randint(2, 30))}") for n in range(12)]

    def make_contaminated_text():
        item_words = rng.choice(items)[1].split()
        chunk_size = rng.randint(3, 12)
        chunks = [
            " ".join(item_words[n : n + chunk_size])
            for n in range(0, len(item_words), chunk_size)
        ]
        sampled_chunks = rng.sample(chunks, rng.randint(1, len(chunks)))
        return " ".join(
            f"{chunk.title()}, {words(rng, rng.randint(0, 3))}"
            for chunk in sampled_chunks
        )

    rows = [(n, make_contaminated_text()) for n in range(60)] + [
        (n, items[0][1]) for n in range(60, 90)
    ]
    items += [(20, None), (21, ""), (22, " ".join(template.split()[:3]))]
    expected = {
        (doc_id, item_id): result
        for (doc_id, text), (item_id, item) in product(rows, items)
        if (result := compute_reference_tiles(item, text, 4))[1] >= 0.5
    }
    thresholds = OverlapThresholds(template_items=3)
    benchmark = make_benchmark_df(spark, items)
    pairs = find_contamination(
        make_documents_df(spark, rows), benchmark, thresholds
    ).collect()
    assert {(p.doc_id, p.item_id): (p.tiles, p.coverage) for p in pairs} == expected
    assert (
        len(pairs) == len(expected)
        and 40 < len({doc_id for doc_id, _ in expected}) < 90
    )


def test_flags_reordered_passages_among_edge_case_rows(spark):
    rng = random.Random(5)
    first, second, third = (words(rng, 8) for _ in range(3))
    item = f"{first}. {second}. {third}."
    edge_case_rows = make_edge_case_rows(10)
    contaminated_row = (1, f"{third}\n{edge_case_rows[6][1]}\n{first} {second}")
    rows = [
        contaminated_row,
        contaminated_row,
        (2, f"{first} " * 500),
        (None, item),
        *edge_case_rows,
    ]
    benchmark = make_benchmark_df(
        spark, [(7, item), (7, item), (9, item), (None, f"{first} x")]
    )

    flagged = flag_contaminated(
        add_conflicting_columns(make_documents_df(spark, rows)), benchmark
    ).collect()
    actual = sorted(
        (r.doc_id, r.coverage, r.item_id) for r in flagged if r.contaminated
    )
    assert actual == [(1, 1.0, 7), (1, 1.0, 7), (2, 8 / 9, None)]
    assert len(flagged) == len(rows) - 2
    assert_conflicting_columns_preserved(flagged)


def test_empty_benchmark_flags_nothing(spark):
    flagged = flag_contaminated(
        make_documents_df(spark, [(1, "a b c d e")]), make_benchmark_df(spark, [])
    )
    assert flagged.collect() == [(1, "a b c d e", False, 0.0, None)]


@pytest.mark.parametrize(
    ("limit", "texts_move"), [(1 << 20, False), (100, True), (-1, True)]
)
def test_shuffles_documents_only_when_matches_exceed_broadcast_threshold(
    spark, set_conf, limit, texts_move
):
    rng = random.Random(13)
    question = words(rng, 30)
    rows = [(1, f"{words(rng, 20)} {question}"), (1, words(rng, 50)), (2, None)]
    benchmark = table(spark, "item_id long, text string", (1, question))
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)

    clean_df = decontamination.drop_contaminated(
        make_documents_df(spark, rows), benchmark
    )
    assert collect_sorted_rows(clean_df) == rows[1:]
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert ("hashpartitioning" in plan) == texts_move
