"""Data profiling: missing values, ranges, distributions and histograms. Each profile scans all columns together."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnan,
    least,
    lit,
    posexplode,
    rint,
    sequence,
    struct,
    try_divide,
    var_samp,
    when,
)

from siftmill.functions.literals import quoted
from siftmill.operators.columns import MISSING_SENTINEL, unpivot_columns, column_name_at
from siftmill.session import create_local_df, materialize


class ColumnSummary(NamedTuple):
    """Summary statistics for a column. ``mode`` and ``n_mode`` are only computed for categorical columns."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    low: float | None = None
    high: float | None = None
    mode: float | None = None
    n_mode: int = 0


class DispersionStats(NamedTuple):
    """The sample variance and the range of a column."""

    variance: float | None = None
    low: float | None = None
    high: float | None = None


def summarize(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> dict[str, ColumnSummary]:
    """Compute column summaries. Missing values must be null. Ties for the mode resolve to the smallest code."""
    return summarize_with_subset(df, numeric_cols, categorical_cols, lit(False))[0]


def summarize_with_subset(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    subset_filter: Column,
) -> tuple[dict[str, ColumnSummary], dict[str, ColumnSummary]]:
    """Compute column summaries for all rows and for rows matching ``subset_filter`` in a single pass."""
    columns = [*numeric_cols, *categorical_cols]
    code = when(col("position") >= len(numeric_cols), col("value")).alias("code")
    partial_stats = (
        unpivot_columns(df, columns, subset_filter.alias("in_part"))
        .groupBy("in_part", "position", code)
        .agg(
            count("*").alias("cells"),
            count("value").alias("n"),
            F.sum("value").alias("total"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    merge_exprs = [F.sum(name).alias(name) for name in ("cells", "n", "total")]
    merge_exprs += [F.min("low").alias("low"), F.max("high").alias("high")]
    scoped_stats = partial_stats.withColumn(
        "scope", explode(expr("IF(in_part, array(0, 1), array(0))"))
    )
    merged_stats = scoped_stats.groupBy("scope", "position", "code").agg(*merge_exprs)
    mode_struct = F.min(
        when(col("code").isNotNull(), struct((-col("n")).alias("rarity"), "code"))
    )
    summaries = merged_stats.groupBy("scope", "position").agg(
        F.sum("cells"),
        F.sum("n"),
        try_divide(F.sum("total"), F.sum("n")),
        F.min("low"),
        F.max("high"),
        mode_struct.getField("code"),
        coalesce(-mode_struct.getField("rarity"), lit(0)),
    )
    results = dict.fromkeys(columns, ColumnSummary()), dict.fromkeys(
        columns, ColumnSummary()
    )
    for scope, position, *values in summaries.collect():
        summary = ColumnSummary(*values)
        # Floating-point error can shift a constant column's mean; imputing that mean would introduce variance.
        is_constant = summary.low == summary.high
        results[scope][columns[position]] = (
            summary._replace(mean=summary.low) if is_constant else summary
        )
    return results


def compute_dispersion_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, DispersionStats]:
    """Compute the sample variance, minimum and maximum of each column."""
    rows = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(var_samp("value"), F.min("value"), F.max("value"))
        .collect()
    )
    return dict.fromkeys(columns, DispersionStats()) | {
        columns[position]: DispersionStats(*values) for position, *values in rows
    }


def null_profile(df: DataFrame) -> DataFrame:
    """Return ``n_null`` and ``null_pct`` per ``column_name`` (any type), plus overall ``n_rows`` and ``n_columns``."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    counts = df.selectExpr("count(*) AS n_rows", f"array({null_counts_sql}) AS nulls")
    return counts.select(
        "n_rows", posexplode("nulls").alias("position", "n_null")
    ).select(
        column_name_at(df.columns).alias("column_name"),
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "n_null",
        try_divide(100 * col("n_null"), "n_rows").alias("null_pct"),
    )


def missing_profile(
    df: DataFrame, columns: Sequence[str], sentinel: float = MISSING_SENTINEL
) -> DataFrame:
    """Return ``n_rows``, ``n_sentinel``, ``n_missing`` (sentinel, null, NaN) and ``missing_pct`` per numeric column."""
    value = col("value")
    counts = (
        unpivot_columns(df, columns)
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count_if(value == sentinel).alias("n_sentinel"),
            count_if(value.isNull() | isnan(value) | (value == sentinel)).alias(
                "n_missing"
            ),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    profile = (
        names_df.join(broadcast(counts), "position", "left").fillna(0).drop("position")
    )
    return profile.withColumn(
        "missing_pct", try_divide(100 * col("n_missing"), "n_rows")
    )


def value_distribution(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return the count (``n``) and percentage (``pct``) of each non-null value within each non-null group.

    Group totals use an aggregation instead of a window because ``value_col`` may have high cardinality.
    """
    counts = (
        df.filter(col(group_col).isNotNull() & col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .count()
    )
    totals = counts.groupBy(group_col).agg(F.sum("count").alias("total"))
    n = col("count")
    return counts.join(totals, group_col).select(
        group_col, value_col, n.alias("n"), (100 * n / col("total")).alias("pct")
    )


def categorical_distributions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_distribution`` for several categorical columns, keyed by ``column_name`` and ``code``."""
    codes = unpivot_columns(df, columns).select(
        "position", col("value").cast("int").alias("code")
    )
    return value_distribution(codes, "position", "code").select(
        column_name_at(columns).alias("column_name"), "code", "n", "pct"
    )


def histograms(value_counts: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms with columns ``name``, ``bin_no``, ``lower_edge``, ``upper_edge`` and ``n``.

    ``bins`` maps each series name to its number of bins. ``value_counts`` is scanned twice and must contain
    ``position`` (the series' index in ``bins``), ``value`` and ``n`` (its frequency). Bins span the series' range,
    padded by 0.5 on each side for a constant series. Empty bins are kept, and the last bin includes its upper edge.
    """
    spark = value_counts.sparkSession
    names = list(bins)
    value_counts = value_counts.filter(col("value").isNotNull())
    ranges = []
    for position, low, high in (
        value_counts.groupBy("position").agg(F.min("value"), F.max("value")).collect()
    ):
        margin = 0.5 if low == high else 0.0
        ranges.append(
            (
                position,
                names[position],
                bins[names[position]],
                low - margin,
                high + margin,
            )
        )
    ranges_df = create_local_df(
        spark, ranges, "position int, name string, bins int, low double, high double"
    )

    n_bins = col("bins")
    low = col("low")
    width = col("high") - col("low")
    bin_no = least(
        floor(try_divide(n_bins * (col("value") - low), width)), n_bins - 1
    ).cast("int")
    binned = value_counts.join(broadcast(ranges_df), "position").groupBy(
        "position", bin_no.alias("bin_no")
    )
    all_bins = ranges_df.withColumn("bin_no", explode(sequence(lit(0), n_bins - 1)))
    return all_bins.join(
        broadcast(binned.agg(F.sum("n").alias("n"))), ["position", "bin_no"], "left"
    ).select(
        "name",
        "bin_no",
        (low + col("bin_no") * width / n_bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * width / n_bins).alias("upper_edge"),
        coalesce("n", lit(0)).alias("n"),
    )


def length_stats(df: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``total_length``, ``max_length`` and ``mean_length`` per array column, named in ``unit``."""
    lengths = df.select(*(array_size(name).alias(name) for name in array_cols))
    stats_rows = (
        struct(
            lit(name).alias("unit"),
            count(name).alias("n_rows"),
            coalesce(F.sum(name), lit(0)).alias("total_length"),
            F.max(name).alias("max_length"),
            avg(name).alias("mean_length"),
        )
        for name in array_cols
    )
    return lengths.agg(array(*stats_rows).alias("lines")).select(inline("lines"))


def length_histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute length ``histograms`` for the array columns in ``bins``, keyed by ``unit``. Scans ``df`` once."""
    lengths = df.select(
        posexplode(array(*map(array_size, bins))).alias("position", "value")
    )
    counts = materialize(
        lengths.groupBy("position", "value").agg(count("*").alias("n"))
    )
    return histograms(counts, bins).withColumnRenamed("name", "unit")


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values in a single pass.

    ``kind`` is ``empty``, ``integer``, ``float`` or, if any value is non-numeric, ``text``. The result also
    includes ``n_values``, ``min_value``, ``max_value`` and the 1-based ``column_no``.
    """
    columns = df.columns
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (position, text)"
    )
    number = col("number")
    column_stats = (
        unpivoted_df.withColumn("number", col("text").try_cast("double"))
        .groupBy("position")
        .agg(
            count("text").alias("n_values"),
            count(number).alias("n_numbers"),
            bool_and(number == rint(number)).alias("whole"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    inferred_type = (
        when(col("n_values") == 0, "empty")
        .when(col("n_numbers") < col("n_values"), "text")
        .when(col("whole"), "integer")
        .otherwise("float")
    )
    profile = names_df.join(broadcast(column_stats), "position", "left").fillna(
        0, ["n_values"]
    )
    column_no = (col("position") + 1).alias("column_no")
    return profile.select(
        "column_name",
        column_no,
        inferred_type.alias("kind"),
        "n_values",
        "min_value",
        "max_value",
    )
