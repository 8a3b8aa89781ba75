"""Check profiling on edge cases against NumPy and pandas, and the error bounds of estimates."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from termwatch.operators import distributions, table_profile
from termwatch.operators.alerts import detect_column_alerts
from termwatch.operators.correlations import compute_correlations
from termwatch.queries.outcomes import approx_weekly_headcount
from termwatch.queries.profiles import profile_numeric_approx
from tests.colleges import table
from tests.comparing import collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def numbers() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    spread = rng.exponential(size=500) ** 2
    return pd.DataFrame(
        {
            "spread": spread,
            "far.from zero": 1e6 + spread + rng.normal(size=500),
            "gappy": np.where(rng.random(500) < 0.3, np.nan, np.round(-spread) + 0.0),
            "coin": rng.integers(2, size=500).astype(float),
            "constant": 0.1,
            "void": np.nan,
        }
    )


@pytest.fixture(scope="module")
def number_table(spark, numbers):
    schema = ", ".join(f"`{name}` double" for name in numbers)
    return table(spark, schema, *numbers.itertuples(index=False))


def test_numeric_summary(numbers, number_table):
    summary_df = distributions.compute_numeric_summary(
        distributions.value_counts(number_table)
    )
    actual = {row.column_name: row for row in summary_df.collect()}
    for name in ("spread", "far.from zero", "gappy", "coin"):
        values = numbers[name].dropna()
        m2, m3, m4 = (((values - values.mean()) ** k).mean() for k in (2, 3, 4))
        counts = (
            len(values),
            values.nunique(),
            (values == 0).sum(),
            (values < 0).sum(),
        )
        moments = (values.mean(), values.std(), m3 / m2**1.5, m4 / m2**2 - 3)
        quantiles = values.quantile(list(distributions.QUANTILES.values()))
        expected = (*counts, values.min(), values.max(), *moments, *quantiles)
        assert actual[name][1:] == pytest.approx(expected, rel=1e-8)
    assert actual["constant"][1:] == (
        500,
        1,
        0,
        0,
        0.1,
        0.1,
        0.1,
        0.0,
        None,
        None,
        *[0.1] * 5,
    )
    assert actual["void"][1:] == (0, 0, 0, 0, *[None] * 11)


def test_correlations_use_pairwise_complete_rows(numbers, number_table):
    actual = compute_correlations(number_table, list(numbers)).collect()
    assert len(actual) == 15
    for a, b, count, pearson, spearman in actual:
        complete_rows = numbers[[a, b]].dropna()
        assert a < b and count == len(complete_rows)
        if {a, b} & {"constant", "void"}:
            assert pearson is None and spearman is None
        else:
            assert pearson == pytest.approx(complete_rows.corr().iloc[0, 1], abs=1e-9)
            assert spearman == pytest.approx(
                complete_rows.rank().corr().iloc[0, 1], abs=1e-12
            )


def test_column_alerts(number_table):
    df = number_table.selectExpr("*", "string(spread) AS note")
    statistics = distributions.compute_column_statistics(distributions.value_counts(df))
    alerts = detect_column_alerts(
        statistics, compute_correlations(df, ["spread", "gappy", "coin"], False)
    )
    alerts_by_column = {name: set() for name in df.columns}
    for row in alerts.collect():
        alerts_by_column[row.column_name].add(row.alert)
    assert alerts_by_column == {
        "spread": {"unique", "skewed", "correlated"},
        "far.from zero": {"unique", "skewed"},
        "gappy": {"missing", "zeros", "skewed", "correlated"},
        "coin": {"zeros"},
        "constant": {"constant"},
        "void": {"missing"},
        "note": {"unique", "high_cardinality"},
    }


def test_large_ids_are_counted_exactly(spark):
    ids_df = table(spark, "id long", (2**60,), (2**60 + 1,), (2**60 + 1,))
    statistics = distributions.compute_column_statistics(
        distributions.value_counts(ids_df)
    )
    assert collect_sorted_rows(statistics, "value_count", "distinct_count") == [(3, 2)]


def test_histograms(spark):
    df = table(
        spark, "x int, same int, void int", (0, 7, None), (1, 7, None), (9, 7, None)
    )
    assert collect_sorted_rows(
        distributions.histograms(distributions.value_counts(df), bins=3)
    ) == [
        ("same", 1, 7.0, 7.0, 3),
        ("x", 1, 0.0, 3.0, 2),
        ("x", 2, 3.0, 6.0, 0),
        ("x", 3, 6.0, 9.0, 1),
    ]


def test_population_stability_index(spark):
    baseline = [(False, 1.0, "a"), (False, 2.0, "a")]
    current = [(True, 1.0, "a"), (True, None, "a")]
    df = table(spark, "is_now boolean, x double, kind string", *baseline, *current)
    drift = distributions.compute_population_stability_index(
        df, ["x", "kind"], is_current="is_now"
    )
    empty_bin_psi = (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert collect_sorted_rows(drift) == [
        ("kind", 1, 0.0),
        ("x", 3, pytest.approx(2 * empty_bin_psi)),
    ]
    assert distributions.compute_population_stability_index(
        df, ["x", "kind"], is_current="false"
    ).isEmpty()


def test_table_profiles_treat_nan_as_missing_and_blank_text_as_present(spark):
    day = date(2023, 1, 1)
    df = table(
        spark,
        "`it's` string, x double, day date",
        *[(" ", 1.0, day)] * 3,
        ("N/A", float("nan"), day),
        (None, 1.0, None),
    )
    assert collect_sorted_rows(table_profile.null_counts(df)) == [
        ("day", 5, 1, 0, 0.2),
        ("it's", 5, 1, 3, 0.2),
        ("x", 5, 1, 0, 0.2),
    ]
    assert collect_sorted_rows(table_profile.overview(df)) == [(5, 3, 3, 0.2, 2, 1)]
    assert collect_sorted_rows(table_profile.missing_patterns(df)) == [
        ("", 0, 3, 0.6),
        ("day,it's", 2, 1, 0.2),
        ("x", 1, 1, 0.2),
    ]
    preview_df = table_profile.preview_rows(df, ["x"], 2)
    assert collect_sorted_rows(preview_df) == [(1, None, 1.0, None), (2, " ", 1.0, day)]


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
def test_approx_quantiles_and_distinct_counts_are_within_tolerance(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    sql_by_measure = {
        "cum_gpa": "SELECT cum_gpa FROM gpa",
        "credits": "SELECT credits FROM offerings",
        "entry_delay": "SELECT epoch(recorded_at) - epoch(attendance_date) FROM attendance",
    }
    actual = profile_numeric_approx(spark, folder).collect()
    assert {row.measure_name for row in actual} == set(sql_by_measure)
    for row in actual:
        values = (
            run_sql(sql_by_measure[row.measure_name], folder)
            .column(0)
            .drop_null()
            .to_numpy()
        )
        assert row[1:4] == (len(values), values.min(), values.max())
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.02)
        for name, probability in distributions.QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= probability + 0.005
            assert np.mean(values <= row[name]) >= probability - 0.005


@pytest.mark.parametrize("data", ["sample_folder", "messy_folder"])
def test_approx_headcounts_are_within_tolerance(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = run_sql(
        """SELECT department, sunday, count(*), count(DISTINCT student_uid)
        FROM (SELECT *, attendance_date - dayofweek(attendance_date)::INT AS sunday FROM attendance)
        JOIN offerings USING (offer_id)
        WHERE sunday IS NOT NULL AND department IS NOT NULL
          AND coalesce(comment, '') NOT ILIKE '%abs%'
        GROUP BY CUBE (department, sunday)""",
        folder,
    )
    actual = {
        row[:2]: row[2:] for row in approx_weekly_headcount(spark, folder).collect()
    }
    assert len(actual) == exact.num_rows
    for department, sunday, record_count, headcount in zip(*exact.to_pydict().values()):
        assert actual[department, sunday] == (
            record_count,
            pytest.approx(headcount, rel=0.03, abs=1),
        )
