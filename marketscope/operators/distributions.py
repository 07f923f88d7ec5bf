"""Aggregations for distribution charts: frequencies, histograms, box plots and density curves."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.labels import Buckets
from marketscope.functions.numeric import ColumnOrName, null_to_zero
from marketscope.operators.joins import fill_grid, skew_safe_lookup
from marketscope.operators.order_stats import run_mean, run_quantile, build_sorted_runs
from marketscope.operators.ranking import descending_order
from marketscope.sources.scratch import checkpoint

_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9
_MIN_DENSITY = 1e-12


def aggregate_grouping_sets(
    df: DataFrame, groupings: Mapping[str, Sequence[str]], metrics: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Compute the same aggregates for several named grouping sets in a single scan, and checkpoint the result."""
    keys = list(
        dict.fromkeys(key for grouping in groupings.values() for key in grouping)
    )
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    cube_df = checkpoint(
        df.groupingSets(list(groupings.values()), *keys).agg(
            F.grouping_id().alias("_grouping"), *agg_exprs
        )
    )

    def select_grouping(grouping: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping
        )
        return cube_df.where(F.col("_grouping") == grouping_id).select(
            *grouping, *metrics
        )

    return {name: select_grouping(grouping) for name, grouping in groupings.items()}


def count_frequencies(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    """Return the ``row_count`` per non-null value. If ``k`` is given, keep the top ``k``, breaking ties by value."""
    counts_df = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return (
        counts_df
        if k is None
        else counts_df.orderBy(descending_order("row_count", column)).limit(k)
    )


def bucket_counts(df: DataFrame, value: ColumnOrName, buckets: Buckets) -> DataFrame:
    """Return the ``row_count`` for every bucket, including empty ones. Values outside all buckets are ignored."""
    counts_df = df.groupBy(buckets.order_of(value)).agg(F.count("*").alias("row_count"))
    return fill_grid(counts_df, buckets.rows(), ["bucket_order"], ["row_count"])


def histogram(
    counts_df: DataFrame, series_col: str, bins: Mapping[str, int]
) -> DataFrame:
    """Compute an equal-width histogram from ``value_counts`` for each series in ``bins`` (series to bin count).

    The last bin includes the maximum, empty bins are kept, and a constant series is padded by 0.5 on each side.
    """
    counts_df = counts_df.where(F.col(series_col).isin(list(bins)))
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = counts_df.groupBy(series_col).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        F.map_from_arrays(F.lit(list(bins)), F.lit(list(bins.values())))[
            F.col(series_col)
        ].alias("bins"),
    )
    binned_df = (
        counts_df.join(
            F.broadcast(ranges_df), series_col
        )  # Safe to broadcast: at most one row per entry of ``bins``.
        .withColumn(
            "bin",
            F.expr("int(least(floor((value - low) / (high - low) * bins), bins - 1))"),
        )
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("run_rows").alias("rows"))
        .groupBy(*ranges_df.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias(
                "rows_by_bin"
            )
        )
    )
    return binned_df.withColumn("bin", F.expr("explode(sequence(0, bins - 1))")).select(
        series_col,
        "bin",
        F.expr("low + bin * (high - low) / bins AS bin_low"),
        F.expr("low + (bin + 1) * (high - low) / bins AS bin_high"),
        null_to_zero(F.try_element_at("rows_by_bin", "bin")).alias("value_count"),
    )


def box_stats(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers (extremes within 1.5 IQR) and outlier counts per group of ``value_counts``."""
    quartiles_df = (
        build_sorted_runs(counts_df, keys)
        .groupBy(*keys)
        .agg(
            run_quantile(0.25).alias("q1"),
            run_quantile(0.5).alias("median"),
            run_quantile(0.75).alias("q3"),
        )
    )
    fence_offset = _WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_inlier = F.col("value").between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        skew_safe_lookup(counts_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("run_rows").alias("value_count"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("run_rows"))).alias(
                "outlier_count"
            ),
        )
    )


def _density_at(position_col: str) -> Column:
    """Aggregate value counts into a Gaussian kernel ``density``. Requires ``bandwidth`` and ``value_count`` columns."""
    distance = (F.col(position_col) - F.col("value")) / F.col("bandwidth")
    kernel_sum = F.sum(F.col("run_rows") * F.exp(-0.5 * distance * distance))
    density = kernel_sum / (
        F.col("value_count") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return F.when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density")


def _compute_kernel_params(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute ``value_count``, ``low``, ``width`` and ``bandwidth`` (Scott's rule) for each non-constant group."""
    ranges_df = counts_df.groupBy(key).agg(
        F.sum("run_rows").alias("value_count"),
        F.min("value").alias("low"),
        (F.max("value") - F.min("value")).alias("width"),
        run_mean().alias("mean"),
    )
    bandwidth_sql = "sqrt(sum(run_rows * pow(value - mean, 2)) / (value_count - 1)) * pow(value_count, -0.2) AS bandwidth"
    return (
        skew_safe_lookup(counts_df, ranges_df.where("width > 0"), [key])
        .groupBy(ranges_df.columns)
        .agg(F.expr(bandwidth_sql))
    )


def density_curves(
    counts_df: DataFrame,
    series_col: str,
    bins: Mapping[str, int],
    num_points: int = 200,
) -> DataFrame:
    """Estimate Gaussian kernel densities from ``value_counts`` at evenly spaced points across each series' range.

    ``curve_count`` scales the density to overlay a ``histogram`` with the given bins. Constant series are omitted.
    """
    counts_df = counts_df.where(F.col(series_col).isin(list(bins)))
    bin_width = (
        F.col("width")
        / F.map_from_arrays(F.lit(list(bins)), F.lit(list(bins.values())))[
            F.col(series_col)
        ]
    )
    return (
        counts_df.join(
            F.broadcast(_compute_kernel_params(counts_df, series_col)), series_col
        )  # At most one row per entry of ``bins``.
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", F.expr(f"low + point * width / {num_points - 1}"))
        .groupBy(series_col, "point", "x", "value_count", "bandwidth", "width")
        .agg(_density_at("x"))
        .withColumn("curve_count", F.col("density") * F.col("value_count") * bin_width)
        .drop("width")
    )


def kernel_density(counts_df: DataFrame, key: str, grid: Sequence[float]) -> DataFrame:
    """Estimate the Gaussian kernel density per group of ``value_counts`` at each ``point`` of a fixed grid.

    The kernel is evaluated once per distinct value. Groups with fewer than two distinct values are omitted.
    """
    positions_sql = ", ".join(f"{float(position)}D" for position in grid)
    return (
        skew_safe_lookup(counts_df, _compute_kernel_params(counts_df, key), [key])
        .selectExpr("*", f"posexplode(array({positions_sql})) AS (point, position)")
        .groupBy(key, "point", "position", "value_count", "bandwidth")
        .agg(_density_at("position"))
    )
