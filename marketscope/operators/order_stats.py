"""Exact order statistics that never collect a group's values into a single task.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. Here equal values are first
run-length encoded into *runs*, and a two-level prefix sum gives each run its position in the group's sorted order.
Quantiles, top shares and inequality measures are then ordinary aggregates over the runs.

A runs DataFrame has the grouping keys and these columns:

========== ====================================================
value      a distinct non-null value
run_rows   number of rows with that value
rows_below number of rows in the group with a smaller value
group_rows number of rows in the group with a non-null value
sum_below  sum of the group's smaller values
group_sum  sum of all the group's values
========== ====================================================
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName, as_column, null_to_zero
from marketscope.sources.scratch import checkpoint

# Bands per factor of e. Each band has a relative width of 0.05%, which suits both tiny probabilities and install counts.
# All positive 64-bit integers fit in fewer than 90,000 bands.
_BAND_RESOLUTION = 2048
# Shifts the logarithm of the smallest double above zero, so that negative and positive bands sort correctly.
_LOG_OFFSET = 746


def value_counts(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Count rows as ``run_rows`` per group and distinct ``value``, along with any ``extra_aggs``.

    Rows with a null key or value are dropped. The result is eagerly checkpointed, so the input is scanned only
    once regardless of how often the counts are read.
    """
    non_null_df = df.withColumn("value", as_column(value)).where(
        " AND ".join(f"`{c}` IS NOT NULL" for c in (*keys, "value"))
    )
    aggs = {"run_rows": F.count("*"), **extra_aggs}
    return checkpoint(
        non_null_df.groupBy(*keys, "value").agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
    )


def _with_cumulative_totals(
    runs: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add exclusive prefix sums and group totals of ``run_rows`` and ``run_sum``."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("run_rows")
    value_sum = F.sum("run_sum")
    return runs.withColumns(
        {
            "rows_below": null_to_zero(row_count.over(preceding_window)),
            "group_rows": row_count.over(group_window),
            "sum_below": null_to_zero(value_sum.over(preceding_window)),
            "group_sum": value_sum.over(group_window),
        }
    )


def build_sorted_runs(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert the output of ``value_counts`` into runs.

    Values are bucketed into narrow logarithmic bands. One window computes offsets within each band, another computes
    each band's offset within its group, and their sum is the run's position. Neither window processes a whole group.
    """
    band_expr = f"nvl(floor(signum(value) * (ln(abs(double(value))) + {_LOG_OFFSET}) * {_BAND_RESOLUTION}), 0)"
    banded = counts.selectExpr(
        "*", "value * run_rows AS run_sum", f"{band_expr} AS band"
    )
    band_totals = banded.groupBy(*keys, "band").agg(
        F.sum("run_rows").alias("run_rows"), F.sum("run_sum").alias("run_sum")
    )
    band_offsets = _with_cumulative_totals(band_totals, keys, "band").selectExpr(
        *keys,
        "band",
        "rows_below AS rows_before_band",
        "sum_below AS sum_before_band",
        "group_rows",
        "group_sum",
    )
    within_band = _with_cumulative_totals(banded, [*keys, "band"], "value").drop(
        "group_rows", "group_sum"
    )
    return within_band.join(band_offsets, [*keys, "band"]).selectExpr(
        *counts.columns,
        "rows_before_band + rows_below AS rows_below",
        "group_rows",
        "sum_before_band + sum_below AS sum_below",
        "group_sum",
    )


def run_mean(value: str = "value") -> Column:
    """Return an aggregate over runs or value counts for the mean of a SQL expression, weighted by ``run_rows``."""
    return F.expr(f"sum(double({value}) * run_rows) / sum(run_rows)")


def run_stddev() -> Column:
    """Return an aggregate over runs for the sample standard deviation."""
    return F.expr(
        "sqrt(try_divide(sum(run_rows * pow(value - group_sum / group_rows, 2)), sum(run_rows) - 1))"
    )


def run_quantile(p: float, value: str = "value") -> Column:
    """Return an aggregate over runs for the ``p`` quantile, linearly interpolated at position ``p * (n - 1)``.

    ``value`` is a SQL expression. Runs where it is null are skipped, so several metrics can share a group.
    """
    position = f"(group_rows - 1) * {p}D"
    lower = f"max(if(rows_below <= floor({position}), double({value}), NULL))"
    upper = f"max(if(rows_below <= ceil({position}), double({value}), NULL))"
    fraction = f"max(if({value} IS NULL, NULL, {position} - floor({position})))"
    return F.expr(
        f"if({upper} = {lower}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def run_top_sum(k: int | Column) -> Column:
    """Return an aggregate over runs for the sum of exactly the ``k`` largest values, splitting ties at the cutoff."""
    rows_above = F.col("group_rows") - F.col("rows_below") - F.col("run_rows")
    return F.sum(
        F.col("value")
        * F.greatest(F.lit(0), F.least(F.col("run_rows"), k - rows_above))
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Compute exact quantiles per group in a single scan. ``specs`` maps each output name to ``(column, p)``.

    Groups with a null key or only null values are omitted.
    """
    metrics = list(dict.fromkeys(column for column, _ in specs.values()))
    unpivoted = df.unpivot(list(keys), metrics, "_metric", "_value")
    group_cols = [*keys, "_metric"]
    runs = build_sorted_runs(value_counts(unpivoted, group_cols, "_value"), group_cols)
    return runs.groupBy(*keys).agg(
        *[
            run_quantile(p, f"if(_metric = '{column}', value, NULL)").alias(name)
            for name, (column, p) in specs.items()
        ]
    )
