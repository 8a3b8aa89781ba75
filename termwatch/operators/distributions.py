"""Per-column distribution statistics.

A table is scanned once by :func:`value_counts`, and every exact statistic is derived from those
counts. They are small for a typical feature and have one row per distinct value, however skewed
the data is. Most functions read the counts twice, so materialize them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StructField

from termwatch.functions import literal, named, quoted, stacked
from termwatch.operators.ordering import add_running_totals
from termwatch.schemas import LONG, TEXT, build_schema
from termwatch.sources.scratch import materialize, create_small_dataframe

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Lower bound on a bin's share, so that the logarithm stays finite for empty bins.
_MIN_BIN_SHARE = 0.0001

_SKETCHES_PER_TASK = 1000

_HAS_VALUE = "(number IS NOT NULL OR text IS NOT NULL)"


def value_counts(
    rows: DataFrame, columns: Sequence[str] | None = None, **tallies: str
) -> DataFrame:
    """Count the occurrences of each value in each column.

    Each output row has ``column_name``, the value and either ``value_count`` or the aggregates given
    in ``tallies``, such as ``positives="sum(target)"``. Numeric values go in ``number`` and all
    others in ``text``; both are null for missing values. 64-bit integers are also stored in
    ``whole``, since doubles cannot represent all of them exactly. Each column also gets a zero-count
    row, so that it appears in derived results even when the table is empty.
    """
    columns = list(columns or rows.columns)
    tallies = tallies or {"value_count": "count(*)"}
    key_cols = ["column_name", "number", "whole", "text"]
    temp_cols = [f"_{key_col}" for key_col in key_cols]
    unpivot_expr = stacked(
        temp_cols,
        (
            [literal(name), *_build_typed_value_exprs(rows.schema[name])]
            for name in columns
        ),
    )
    counts = (
        rows.select("*", unpivot_expr)
        .groupBy(*temp_cols)
        .agg(*named(**tallies))
        .toDF(*key_cols, *tallies)
    )
    zero_counts = create_small_dataframe(
        rows.sparkSession,
        ((name, *[0] * len(tallies)) for name in columns),
        build_schema(column_name=TEXT, **dict.fromkeys(tallies, LONG)),
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def compute_column_statistics(counts: DataFrame) -> DataFrame:
    """Compute counts for each column, plus the range and moments of numeric columns.

    ``std_dev`` is the sample standard deviation. ``skew`` and ``excess_kurtosis`` are population
    statistics, and are null for a constant column. Central moments use a mean computed in a first
    pass, since raw power sums lose all precision on large values with a small variance.
    """
    numeric_counts = counts.filter("number IS NOT NULL")
    base_stats = numeric_counts.groupBy("column_name").agg(
        *named(
            min_value="min(number)",
            max_value="max(number)",
            mean_value="""if(min(number) = max(number), min(number),
                sum(number * value_count) / sum(value_count))""",
        )
    )
    moment_sums = {
        f"s{k}": f"sum(pow(number - mean_value, {k}) * value_count)" for k in (2, 3, 4)
    }
    return (
        counts.join(F.broadcast(base_stats), "column_name", "left")
        .groupBy("column_name", "min_value", "max_value", "mean_value")
        .agg(
            *named(
                row_count="sum(value_count)",
                missing_count=f"sum(if({_HAS_VALUE}, 0, value_count))",
                value_count=f"sum(if({_HAS_VALUE}, value_count, 0))",
                distinct_count=f"count_if({_HAS_VALUE})",
                zero_count="sum(if(number = 0, value_count, 0))",
                negative_count="sum(if(number < 0, value_count, 0))",
                **moment_sums,
            )
        )
        .select(
            "*",
            *named(
                std_dev="sqrt(try_divide(s2, value_count - 1))",
                skew="try_divide(sqrt(value_count) * s3, pow(s2, 1.5))",
                excess_kurtosis="try_divide(value_count * s4, s2 * s2) - 3",
            ),
        )
        .drop(*moment_sums)
    )


def compute_exact_quantiles(counts: DataFrame) -> DataFrame:
    """Compute :data:`QUANTILES` for each column with numeric values, using linear interpolation."""

    def build_quantile_expr(q: float) -> str:
        lower = f"min(if(running_n > floor({q}D * (total_n - 1)), number, NULL))"
        upper = f"min(if(running_n > ceil({q}D * (total_n - 1)), number, NULL))"
        position = f"{q}D * (max(total_n) - 1)"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    numeric_counts = counts.filter("number IS NOT NULL").select(
        "column_name", "number", "value_count"
    )
    return (
        add_running_totals(numeric_counts, ["column_name"], ["number"], n="value_count")
        .groupBy("column_name")
        .agg(*named(**{name: build_quantile_expr(q) for name, q in QUANTILES.items()}))
    )


def compute_numeric_summary(counts: DataFrame) -> DataFrame:
    """Compute the exact counts, range, moments and quantiles of each column's numeric values."""
    statistics = compute_column_statistics(counts).select(
        "column_name",
        "value_count",
        "distinct_count",
        "zero_count",
        "negative_count",
        "min_value",
        "max_value",
        "mean_value",
        "std_dev",
        "skew",
        "excess_kurtosis",
    )
    return statistics.join(
        F.broadcast(compute_exact_quantiles(counts)), "column_name", "left"
    )


def compute_approximate_summary(measures: DataFrame) -> DataFrame:
    """Compute the range, approximate quantiles and cardinality of ``value`` per ``measure_name``.

    Intended for high-cardinality measures. It runs in one pass and shuffles only sketches, which are
    merged in two stages because a large scan produces too many for one task. Quantiles have a rank
    error of about 0.1 percent; the distinct count has a standard error of 0.4 percent.
    """
    # Adding zero normalizes -0.0 to 0.0, which would otherwise hash differently.
    hash_expr = "if(value IS NULL, NULL, xxhash64(value + 0D))"
    partial_sketches = (
        measures.select(
            "*", *named(lane=f"spark_partition_id() DIV {_SKETCHES_PER_TASK}")
        )
        .groupBy("measure_name", "lane")
        .agg(
            *named(
                value_count="count(value)",
                min_value="min(value)",
                max_value="max(value)",
                variety=f"hll_sketch_agg({hash_expr}, 16)",
                ranks="kll_sketch_agg_double(value, 4000)",
            )
        )
    )
    quantile_exprs = {
        name: f"if(value_count > 0, kll_sketch_get_quantile_double(ranks, {q}D), NULL)"
        for name, q in QUANTILES.items()
    }
    return (
        partial_sketches.groupBy("measure_name")
        .agg(
            *named(
                value_count="sum(value_count)",
                min_value="min(min_value)",
                max_value="max(max_value)",
                distinct_estimate="hll_sketch_estimate(hll_union_agg(variety))",
                ranks="kll_merge_agg_double(ranks, 4000)",
            )
        )
        .select("*", *named(**quantile_exprs))
        .drop("ranks")
    )


def get_most_frequent_values(
    counts: DataFrame, top: int = 10, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Return the most frequent values of each text column, breaking ties by ascending value.

    Spark applies the limit in every task before the shuffle, so a column's values are never all
    shuffled to one partition.
    """
    text_counts = counts.filter("text IS NOT NULL")
    totals = text_counts.groupBy(*by).agg(*named(total="sum(value_count)"))
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY value_count DESC, text)"
    return (
        text_counts.select("*", *named(value_rank=rank_expr))
        .filter(f"value_rank <= {top:d}")
        .join(F.broadcast(totals), list(by))
        .selectExpr(
            *by,
            "value_rank",
            "text AS value_text",
            "value_count",
            "value_count / total AS value_share",
        )
    )


def histograms(counts: DataFrame, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram for each numeric column, including empty bins.

    The maximum falls in the last bin, and a constant column has a single bin.
    """
    numeric_counts = counts.filter("number IS NOT NULL")
    ranges = numeric_counts.groupBy("column_name").agg(
        *named(low="min(number)", high="max(number)")
    )
    position = f"coalesce(try_divide({bins:d} * (number - low), high - low), 0)"
    bin_counts = (
        numeric_counts.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name", *named(bin_no=f"int(least(floor({position}) + 1, {bins:d}))")
        )
        .agg(*named(value_count="sum(value_count)"))
    )
    return (
        ranges.select(
            "*", *named(bin_no=f"explode(sequence(1, if(low = high, 1, {bins:d})))")
        )
        .join(bin_counts, ["column_name", "bin_no"], "left")
        .selectExpr(
            "column_name",
            "bin_no",
            f"low + (bin_no - 1) * (high - low) / {bins:d} AS lower_edge",
            f"low + bin_no * (high - low) / {bins:d} AS upper_edge",
            "coalesce(value_count, 0) AS value_count",
        )
    )


def compute_population_stability_index(
    rows: DataFrame, columns: Sequence[str], is_current: str
) -> DataFrame:
    """Compute each column's population stability index (PSI) between current and baseline rows.

    The baseline is the rows where ``is_current`` is false. Text is binned by value and numbers by
    baseline decile; missing values get their own bin. By convention, a PSI below 0.1 is stable and
    one above 0.25 calls for retraining. The result is empty if either population is empty.
    """
    population_aggs = {
        "before": f"count_if(NOT ({is_current}))",
        "now": f"count_if({is_current})",
    }
    counts = materialize(
        value_counts(rows, columns, **population_aggs).filter("before + now > 0"),
        "drift",
    )

    # A value is a decile boundary if its running count crosses a multiple of 10% of the total.
    baseline_counts = counts.filter("number IS NOT NULL AND before > 0")
    deciles = (
        add_running_totals(baseline_counts, ["column_name"], ["number"], n="before")
        .filter(
            "least(10 * running_n DIV total_n, 9) > 10 * (running_n - before) DIV total_n"
        )
        .groupBy("column_name")
        .agg(*named(cuts="collect_set(number)"))
    )
    totals = (
        counts.groupBy("column_name")
        .agg(*named(all_before="sum(before)", all_now="sum(now)"))
        .filter("all_before > 0 AND all_now > 0")
    )

    bin_expr = "if(number IS NULL, NULL, coalesce(array_size(filter(cuts, c -> c < number)), 0))"
    return (
        counts.join(F.broadcast(totals), "column_name")
        .join(F.broadcast(deciles), "column_name", "left")
        .select("*", *named(number_bin=bin_expr))
        .groupBy("column_name", "number_bin", "text")
        .agg(
            *named(
                old=f"greatest(sum(before) / max(all_before), {_MIN_BIN_SHARE}D)",
                new=f"greatest(sum(now) / max(all_now), {_MIN_BIN_SHARE}D)",
            )
        )
        .groupBy(*named(feature="column_name"))
        .agg(
            *named(
                bin_count="int(count(*))",
                stability_index="sum((new - old) * ln(new / old))",
            )
        )
    )


def _build_typed_value_exprs(field: StructField) -> list[str]:
    column = quoted(field.name)
    if not isinstance(field.dataType, NumericType):
        return ["double(NULL)", "bigint(NULL)", f"string({column})"]
    long_expr = column if isinstance(field.dataType, LongType) else "bigint(NULL)"
    return [f"nanvl(double({column}), NULL)", long_expr, "string(NULL)"]
