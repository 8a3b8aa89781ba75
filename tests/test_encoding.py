"""Test temporal splitting and feature encoding of the snapshot."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException

from termwatch import FALL_2023
from termwatch.models.encoding import (
    FeatureEncoding,
    find_categories,
    build_indicator_array,
    one_hot_encode,
)
from termwatch.models.splits import add_class_weights, majority_baseline, temporal_split
from tests.colleges import make_snapshot_df, table
from tests.comparing import collect_sorted_rows


def test_temporal_split_excludes_terms_between_and_after_splits(spark):
    terms = (
        [("B22Q", 1)] * 3 + [("B22Q", 0)] * 5 + [("B23C", 1), ("B23K", 1), ("B24C", 1)]
    )
    snapshot_df = make_snapshot_df(
        spark, *({"term_code": code, "target": target} for code, target in terms)
    )
    split_df = temporal_split(snapshot_df, FALL_2023)
    assert set(
        collect_sorted_rows(
            add_class_weights(split_df), "split_name", "target", "class_weight"
        )
    ) == {
        ("train", 0, 1.0),
        ("train", 1, 5 / 3),
        ("validation", 1, 1.0),
    }
    assert collect_sorted_rows(majority_baseline(split_df)) == [
        ("test", 0, 0, 0, None, None),
        ("train", 8, 1, 3, 5 / 8, 5 / 3),
        ("validation", 1, 1, 1, 0.0, 0.0),
    ]


def test_one_hot_drops_first_category_and_handles_edge_case_values(spark):
    df = table(
        spark, "id int, gender string", *enumerate(["F", "M", "a.`b`", "m", None])
    )
    encoded_df = one_hot_encode(df, find_categories(df, ["gender"]))
    assert encoded_df.columns == ["id", "gender_M", "gender_a.`b`", "gender_m_"]
    expected = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    assert [row[1:] for row in collect_sorted_rows(encoded_df)] == expected


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    notes_df = spark.range(101).selectExpr("string(id) AS note")
    with pytest.raises(ValueError, match="different values"):
        find_categories(notes_df, ["note"], max_categories=100)


def test_category_count_is_unlimited_by_default(spark):
    schools_df = spark.range(10_002).selectExpr("lpad(id, 5, '0') AS school")
    encoded_df = schools_df.select(
        "school",
        build_indicator_array(find_categories(schools_df, ["school"])).alias("v"),
    )
    actual_df = encoded_df.selectExpr(
        "size(v)", "array_position(v, 1) - int(school)"
    ).distinct()
    assert collect_sorted_rows(actual_df) == [(10_001, 0)]


def test_encoding_uses_only_training_categories_and_statistics(spark):
    train_rows = [("F", 2.0), ("M", 3.0), ("M", None)]
    train_df = make_snapshot_df(
        spark, *({"gender": g, "prior_cum_gpa": gpa} for g, gpa in train_rows)
    )
    encoding = FeatureEncoding.fit(train_df)
    unseen_df = make_snapshot_df(spark, {"gender": "X", "prior_cum_gpa": None})
    (values,) = unseen_df.select(encoding.values()).first()
    vector = {
        slot.name: value for slot, value in zip(encoding.slots, values, strict=True)
    }
    assert list(vector.items())[-2:] == [("prior_cum_gpa_missing", 1), ("gender_M", 0)]
    assert vector["prior_cum_gpa"] == 2.5
    assert {"gender", "prior_cum_gpa"}.isdisjoint(
        slot.feature for slot in encoding.without(["gender", "prior_cum_gpa"]).slots
    )


def test_unexpected_null_raises_error_with_column_name(spark):
    snapshot_df = make_snapshot_df(spark, {"age": None})
    with pytest.raises(SparkRuntimeException, match="age has a missing value"):
        snapshot_df.select(FeatureEncoding.fit(snapshot_df).values()).collect()
