"""Test line deduplication against a brute-force document frequency count."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from termwatch.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)

BOILERPLATE_LINE = "All rights are reserved here."


def dedup_lines_brute_force(rows, min_documents, select_retained_id):
    def normalize(line):
        return line.encode().strip().lower().decode()

    rows = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in rows:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < min_documents
            or doc_id == select_retained_id(doc_ids)
        )

    for doc_id, lines in rows:
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(("min_documents", "keeper"), [(3, max), (2, min), (6, min)])
def test_line_dedup_matches_brute_force(spark, scattered, min_documents, keeper):
    rng = random.Random(min_documents)
    line_pool = [words(rng, 5) for _ in range(70)] + ["é" * 19, "É" * 20, "é" * 20, ""]
    whitespace_templates = ["{}", " {}\r", "\t{}\x0b\x0c", "{}\xa0"]

    def make_line():
        text = BOILERPLATE_LINE if rng.random() < 0.4 else rng.choice(line_pool)
        return rng.choice(whitespace_templates).format(
            rng.choice([text, text, text.upper()])
        )

    rows = [
        (n - 40, "\n".join(make_line() for _ in range(rng.randint(1, 12))))
        for n in range(150)
    ]
    rows += [
        *make_edge_case_rows(500),
        *rows[:9],
        (7, f"other text, same id\n{BOILERPLATE_LINE}"),
        (-99, BOILERPLATE_LINE),
    ]
    result = drop_repeated_lines(
        add_conflicting_columns(make_documents_df(spark, rows)),
        20,
        min_documents,
        keep_last=keeper is max,
    ).collect()
    actual = [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result]
    assert sorted(actual) == sorted(
        dedup_lines_brute_force(rows, min_documents, keeper)
    )
    assert_conflicting_columns_preserved(result)


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    long_text = "\n".join(["a", "b", *[BOILERPLATE_LINE] * 50_000, "c"])
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
        (2, long_text),
        (3, BOILERPLATE_LINE),
        (4, "untouched"),
    ]
    bitmaps = compute_keep_bitmaps(make_documents_df(spark, rows)).collect()
    runs_by_doc = {row.doc_id: (row.n_lines, row.keep) for row in bitmaps}
    assert runs_by_doc == {2: (50_003, [(0, 2), (50_002, 1)]), 3: (1, [])}


def test_text_with_many_runs_is_split_only_once(spark):
    rows = [
        (1, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (3, f"own\n{BOILERPLATE_LINE}\n" * 100_000),
    ]
    (text,) = (
        drop_repeated_lines(make_documents_df(spark, rows))
        .filter("doc_id = 3")
        .select("text")
        .first()
    )
    assert text == "own\n" * 100_000
