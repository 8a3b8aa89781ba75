"""Check that every query with a reference SQL definition returns exactly the same rows.

The messy dataset also exercises the shuffle and salted joins that normally need large inputs.
"""

from __future__ import annotations

from importlib.resources import files

import pytest

from termwatch.queries.catalog import QUERIES
from termwatch.queries.definitions import load_sql_definition
from tests.comparing import assert_same_rows, run_sql

SQL_DEFINITION_NAMES = {
    path.name.removesuffix(".sql") for path in files("termwatch.queries.sql").iterdir()
}
SQL_DEFINITION_BY_QUERY = {
    name: name for name in QUERIES if name in SQL_DEFINITION_NAMES
} | {
    "extract_all": "extract_sizes",
    "build_features": "feature_table",
    "profile_latest_snapshot": "snapshot_profile",
    "csv_extract_round_trip": "attendance_export",
}


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
@pytest.mark.parametrize("name", SQL_DEFINITION_BY_QUERY)
def test_query_matches_sql_definition(spark, request, name, data):
    folder = request.getfixturevalue(data)
    if data == "messy_folder":
        request.getfixturevalue("nothing_is_small")
    expected = run_sql(load_sql_definition(SQL_DEFINITION_BY_QUERY[name]), folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folder), expected)
