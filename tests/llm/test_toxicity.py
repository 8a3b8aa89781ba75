"""Test toxicity held-out accuracy, features and edge cases. The insults are made-up words."""

from __future__ import annotations

import random

import pytest

from termwatch.llm import queries
from termwatch.llm.toxicity import ToxicityModel
from termwatch.llm.toxicity_features import compute_text_features
from tests.colleges import table
from tests.comparing import compute_pairwise_auc, collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarfel", "blotto"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)

    def make_text(is_toxic):
        insults = rng.choices(INSULTS, k=rng.randint(2, 4) * is_toxic)
        return " ".join([words(rng, rng.randint(5, 80)), *insults, words(rng, 5)])

    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    rows = [(n, make_text(toxic)) for n, toxic in labels] + make_edge_case_rows(500)
    duplicate_doc_ids = range(1000, 1150)
    rows += [
        (n, "a harmless teapot sits near the grobnik snarfel")
        for n in duplicate_doc_ids
    ]
    labels += [
        *labels[:9],
        (500, 0),
        (501, None),
        (777, 1),
        (None, 1),
        *((n, 1) for n in duplicate_doc_ids),
    ]
    train_dfs = add_conflicting_columns(
        make_documents_df(spark, rows)
    ), add_conflicting_columns(table(spark, LABEL_SCHEMA, *labels))
    return ToxicityModel.fit(*train_dfs, tree_count=5)


def test_lexicon_includes_insults_but_not_other_words_from_duplicated_text(model):
    entries = model.lexicon.to_pandas().query("stem == 0 and weight > 0.5")
    assert set(entries.term) == set(INSULTS)


def test_text_features_match_expected_values(model):
    texts = ["YOU big gr0bn1k!!", "snarfel one two three", "you", ""]
    features = {
        k: v.tolist()
        for k, v in compute_text_features(texts, model.lexicon, "weight").items()
    }
    assert features["strong_word_density"] == [1 / 3, 1 / 4, 0, 0]
    assert features["second_person_proximity"] == [
        features["stem_peak"][0] * (1 / 3),
        0,
        0,
        0,
    ]
    assert features["obfuscation_rate"] == features["shouting_rate"] == [1 / 3, 0, 0, 0]
    assert features["capital_rate"] == [3 / 11, 0, 0, 0]
    assert (
        features["punctuation_rate"]
        == features["exclamation_rate"]
        == [2 / 18, 0, 0, 0]
    )


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    edge_case_rows = make_edge_case_rows(10)
    toxic_rows = [
        (1, "what a GR0BNIK, such a snaaaarfel!"),
        (2, edge_case_rows[6][1] + " blotto grobnik" * 2000),
    ]
    scored_rows = model.score(
        add_conflicting_columns(make_documents_df(spark, toxic_rows + edge_case_rows))
    ).collect()
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [1, 2]
    assert len(scored_rows) == len(toxic_rows + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert_conflicting_columns_preserved(scored_rows)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [(1, "text"), (2, None)])
    model = ToxicityModel.fit(docs_df, table(spark, LABEL_SCHEMA, *labels))
    assert (
        collect_sorted_rows(model.score(docs_df), "score", "predicted")
        == [(score, int(score))] * 2
    )


def test_two_labeled_rows_fit_trees_without_calibration(spark):
    docs_df = make_documents_df(spark, [(1, "GO AWAY!!!"), (2, "")])
    model = ToxicityModel.fit(
        docs_df, table(spark, LABEL_SCHEMA, (1, 1), (2, 0)), tree_count=2
    )
    assert (
        model.calibration is None
        and collect_sorted_rows(model.score(docs_df), "score") == [(0.5,)] * 2
    )


def test_metrics_on_held_out_sample_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    scored_df = queries.toxicity_scores(spark, folder)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert compute_pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.98
    assert (held_out_pdf.toxic == held_out_pdf.predicted).mean() > 0.98
    assert abs(held_out_pdf.score.mean() - held_out_pdf.toxic.mean()) < 0.02
