"""Test that queries on empty source tables return empty or all-zero reports without errors."""

from __future__ import annotations

import pytest

from termwatch.queries.catalog import QUERIES

# Reports that list tables, columns, splits or weeks still return those rows. All others are empty.
EXPECTED_ROW_COUNTS = {
    "extract_all": 6,
    "profile_latest_snapshot": 18,
    "weekly_risk_run": 9,
    "source_key_audit": 16,
    "null_counts": 42,
    "profile_overview": 11,
    "profile_numeric": 12,
    "profile_numeric_approx": 3,
    "profile_correlations": 78,
    "majority_baseline": 3,
    "feature_auc": 12,
    "model_quality_by_week": 3,
}

# Counts are expected to be 0 and other metrics null, except for these (query, column) pairs.
EXPECTED_VALUE_OVERRIDES = {
    ("profile_latest_snapshot", "week_number"): {4},
    ("profile_latest_snapshot", "top_count"): {None},
    ("weekly_risk_run", "row_count"): {0, 18},
    ("weekly_risk_run", "launch"): {1, 2},
    ("profile_overview", "column_count"): {2, 3, 4, 6, 8},
    ("model_quality_by_week", "week_number"): {1, 4, 10},
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_folder, name):
    result_df = QUERIES[name](spark, empty_folder)
    rows = result_df.collect()
    assert len(rows) == EXPECTED_ROW_COUNTS.get(name, 0)
    for column, dtype in result_df.dtypes:
        if rows and dtype != "string":
            expected = EXPECTED_VALUE_OVERRIDES.get(
                (name, column), {None if dtype == "double" else 0}
            )
            assert {row[column] for row in rows} == expected, column
