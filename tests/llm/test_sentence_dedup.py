"""Test that hashing minimal spans matches a brute-force comparison of all sentence spans."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termwatch.llm.sentence_dedup import (
    SpanThresholds,
    drop_repeated_passages,
    split_sentences,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)


def dedup_sentences_brute_force(rows, thresholds):
    first_doc_ids = {}
    for doc_id, text in sorted((n, text or "") for n, text in rows if n is not None):
        sentences, first_starts, removed_indices = split_sentences(text), {}, set()
        for start, stop in combinations(range(len(sentences) + 1), 2):
            span_words = tuple(" ".join(sentences[start:stop]).split())
            is_span = (
                stop - start >= thresholds.sentences
                and len(span_words) >= thresholds.min_words
            )
            if is_span or len(span_words) >= thresholds.ample_words:
                if (
                    first_doc_ids.setdefault(span_words, doc_id) < doc_id
                    or first_starts.setdefault(span_words, start) < start
                ):
                    removed_indices.update(range(start, stop))
        kept_text = "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed_indices
        )
        yield doc_id, kept_text, len(removed_indices), len(text) - len(kept_text)


def test_sentences_split_on_terminal_punctuation_and_newlines():
    text = '\n It is 3.5 m. "Really?!" Yes\n\n好。ok'
    assert split_sentences(text) == [
        "\n It is 3.5 m. ",
        '"Really?!" ',
        "Yes\n\n",
        "好。",
        "ok",
    ]


@given(st.text(' \n.!"a。'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


@pytest.mark.parametrize(
    "rule", [SpanThresholds(), SpanThresholds(2, 1, 1000), SpanThresholds(3, 25, 25)]
)
def test_sentence_dedup_matches_brute_force(spark, scattered, rule):
    rng = random.Random(rule.min_words)
    sentence_pool = [
        words(rng, rng.choice([1, 2, 5, 9, 20, 40])) + "." for _ in range(60)
    ]

    def make_text():
        spans = (
            sentence_pool[start : start + rng.randint(1, 5)]
            for start in rng.sample(range(60), 3)
        )
        return "".join(
            s + rng.choice([" ", "  ", "\n"]) for span in spans for s in span
        )

    rows = [
        (n, make_text()) for n in rng.sample(range(-30, 30), 60)
    ] + make_edge_case_rows(100)
    rows += [(200 + n, rows[0][1]) for n in range(30)]
    rows += [(300, "Buy it right now, or regret it. " * 9)]
    result = drop_repeated_passages(
        add_conflicting_columns(make_documents_df(spark, rows)), rule
    ).collect()
    actual = [
        (r.doc_id, r.text, r.n_removed_sentences, r.n_removed_chars) for r in result
    ]
    assert sorted(actual) == sorted(dedup_sentences_brute_force(rows, rule))
    assert_conflicting_columns_preserved(result)


def test_removes_long_duplicate_sentence_but_keeps_short_ones(spark):
    long_sentence = words(random.Random(0), 55) + ". "
    rows = [
        (1, f"Yes. No. Fine. One. {long_sentence}"),
        (2, f"Yes. No. Fine. Two. {long_sentence}End."),
    ]
    actual = collect_sorted_rows(
        drop_repeated_passages(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [rows[0], (2, "Yes. No. Fine. Two. End.")]
