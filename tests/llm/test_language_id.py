"""Test language ID: held-out accuracy, bit error correction, mixed-language text and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from termwatch.llm import queries
from termwatch.llm.language_id import LanguageModel, decode, build_output_code
from tests.colleges import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
    words,
)

LABELLED_TEXT_SCHEMA = "lang string, text string"

# Synthetic languages, each sharing most of its alphabet with the adjacent ones.
ALPHABETS = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzабвгд"[3 * n : 3 * n + 9] for n in range(8)
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    languages = [*ALPHABETS] * 25 + ["l0"] * 300
    rows = [(lang, words(rng, 60, ALPHABETS[lang])) for lang in languages]
    return table(
        spark,
        LABELLED_TEXT_SCHEMA,
        *rows,
        *rows[:1] * 200,
        (None, "abc"),
        ("l1", None),
        ("l2", ""),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, max_passages=600)


@pytest.mark.parametrize("languages", [4, 6, 7, 120])
def test_decode_corrects_bit_errors(languages):
    code = build_output_code(languages)
    margins, num_bits = 4.0 * code, code.shape[1]
    margins[:, : num_bits // 7] *= -1
    scores = decode(margins, code, np.full(code.shape, 1 / num_bits))
    assert scores.argmax(axis=1).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert decode(margins, code, np.full((2, 2), 0.5)).argmax() == 1
    assert decode(margins, code, np.array([[0.9, 0.1]] * 2)).argmax() == 0


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(7)
    expected_languages = [*ALPHABETS] * 20
    rows = [
        (n, words(rng, 12, ALPHABETS[lang]).upper())
        for n, lang in enumerate(expected_languages)
    ]
    actual = collect_sorted_rows(
        model.identify(make_documents_df(spark, rows)), "doc_id", "lang_pred"
    )
    assert actual == list(enumerate(expected_languages))


def test_uses_full_text_and_marks_texts_without_words_undetermined(spark, model):
    rng = random.Random(8)
    long_text = (
        f"{words(rng, 5000, ALPHABETS['l0'])} {words(rng, 60_000, ALPHABETS['l7'])}"
    )
    rows = [
        (1, long_text),
        (1, long_text),
        (None, long_text),
        (2, None),
        (3, ""),
        (4, "12 ?! \0 😀"),
    ]
    actual = model.identify(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    predictions = {(row.doc_id, row.lang_pred, round(row.score)) for row in actual}
    assert predictions == {
        (1, "l7", 1),
        (None, "l7", 1),
        *((n, "und", 0) for n in (2, 3, 4)),
    }
    assert len(actual) == len(rows)
    assert_conflicting_columns_preserved(actual)


def test_evenly_mixed_text_is_ambiguous_and_rejected(spark):
    model = LanguageModel.fit(
        table(spark, LABELLED_TEXT_SCHEMA, ("x", "aa ab ba"), ("y", "zz zy yz"))
    )
    documents_df = make_documents_df(spark, [(1, "aa zz"), (2, "aa ab"), (3, "42")])
    assert collect_sorted_rows(
        model.identify(documents_df).where("is_ambiguous"), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(model.keep_identified(documents_df)) == [(2, "aa ab")]


@pytest.mark.parametrize(("known", "expected"), [([], "und"), ([("xx", "text")], "xx")])
def test_handles_fewer_than_two_training_languages(spark, known, expected):
    model = LanguageModel.fit(table(spark, LABELLED_TEXT_SCHEMA, *known))
    documents_df = make_documents_df(spark, [(1, "word"), (2, None)])
    assert collect_sorted_rows(model.identify(documents_df), "doc_id", "lang_pred") == [
        (1, expected),
        (2, "und"),
    ]
    assert collect_sorted_rows(model.keep_identified(documents_df)) == [(1, "word")]


def test_fit_is_independent_of_partitioning(labelled):
    train_df = labelled.where("lang < 'l3'")
    model_a, model_b = (
        LanguageModel.fit(train_df.repartition(n), max_passages=90) for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights)


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, sample_folder)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        predictions.score.between(0, 1).all()
        and 0.25 < len(held_out) / labels_df.count() < 0.4
    )
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
