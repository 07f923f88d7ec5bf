"""Gini coefficient, top share and Lorenz curve, computed from ``order_stats`` sorted runs to avoid a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.functions.numeric import null_to_zero, percent
from marketscope.operators.order_stats import run_top_sum, build_sorted_runs


def compute_inequality_metrics(
    counts_df: DataFrame, keys: Sequence[str], top_percent: int = 1
) -> DataFrame:
    """Compute the ``gini`` coefficient and top share per group of ``value_counts``. Values must be non-negative.

    The top share is the percentage of the total held by the largest ``top_percent`` percent of rows (rounded down,
    with a minimum of one row). A group with a zero total has a Gini coefficient of 0.
    """
    # Weight each value by the number of rows ranked below it minus the number ranked above it.
    gini_numerator = F.expr(
        "sum(double(value) * run_rows * (2 * rows_below + run_rows - group_rows) / group_rows)"
    )
    num_top_rows = F.expr(f"greatest(1, group_rows * {top_percent} div 100)")
    group_total = F.max("group_sum")
    return (
        build_sorted_runs(counts_df, keys)
        .groupBy(*keys)
        .agg(
            null_to_zero(F.try_divide(gini_numerator, group_total)).alias("gini"),
            percent(run_top_sum(num_top_rows), group_total).alias("top_percent_pct"),
        )
    )


def lorenz_curve(
    counts_df: DataFrame, keys: Sequence[str], num_points: int = 2000
) -> DataFrame:
    """Return evenly spaced points of ``row_share`` against cumulative ``value_share`` per group of ``value_counts``.

    Point ``p`` corresponds to the row at index ``p * (n - 1) div (num_points - 1)`` in ascending value order. Each run
    generates the points that fall within its own row range, which avoids a join.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    num_steps = num_points - 1

    def build_first_point_sql(index_sql: str) -> str:
        return (
            f"(({index_sql}) * {num_steps} + last_index - 1) div nullif(last_index, 0)"
        )

    point_ranges_df = (
        build_sorted_runs(counts_df, keys)
        .withColumn("last_index", F.col("group_rows") - 1)
        .withColumn(
            "first_point", F.expr(f"nvl({build_first_point_sql('rows_below')}, 0)")
        )
        .withColumn(
            "last_point",
            F.expr(
                f"least({build_first_point_sql('rows_below + run_rows')} - 1, {num_steps})"
            ),
        )
    )
    return (
        point_ranges_df.where("first_point <= last_point")
        .withColumn("point", F.explode(F.sequence("first_point", "last_point")))
        .withColumn("index", F.expr(f"point * last_index div {num_steps}"))
        .select(
            *keys,
            F.col("point").cast("int"),
            null_to_zero(F.try_divide("index", "last_index")).alias("row_share"),
            F.expr(
                "try_divide(sum_below + (index - rows_below + 1) * value, group_sum) AS value_share"
            ),
        )
    )
