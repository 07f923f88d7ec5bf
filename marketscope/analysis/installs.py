"""Statistics over install buckets.

The store reports installs only as the lower bound of a bucket (0, 1, 5, 10, 50, ... ten billion). A group of any size
therefore aggregates to about two dozen counts, so its exact median and concentration ratio can be computed in the same
scan as its means. For high-cardinality measures, see ``operators.order_stats``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.analysis.condensed import WeightedAggregator
from marketscope.functions.labels import Buckets
from marketscope.functions.numeric import (
    summary_window,
    null_to_zero,
    percent,
    share_of_total,
    total,
)
from marketscope.operators.order_stats import run_quantile, run_top_sum
from marketscope.operators.ranking import row_number_over

INSTALL_TIERS = Buckets(
    edges=(0, 1_000, 10_000, 100_000, 1_000_000, 10_000_000, 100_000_000, None),
    labels=("<1K", "1K–10K", "10K–100K", "100K–1M", "1M–10M", "10M–100M", "100M+"),
    closed="left",
)
HIT_MIN_INSTALLS = 10_000_000


def aggregate_install_buckets(
    df: DataFrame, keys: Sequence[str], mean_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate the row count and the partial sums and counts of ``mean_columns`` per group and install bucket.

    An optional ``weight`` column gives the number of original rows that each input row represents.
    """
    mean_columns = mean_columns or {}
    weight = WeightedAggregator(df).weight
    return df.groupBy(*keys, F.col("min_installs").alias("value")).agg(
        F.sum(weight).alias("run_rows"),
        *[
            F.sum(value.cast("double") * weight).alias(f"{name}_sum")
            for name, value in mean_columns.items()
        ],
        *[
            F.sum(F.when(value.isNotNull(), weight)).alias(f"{name}_rows")
            for name, value in mean_columns.items()
        ],
    )


def summarize_install_buckets(
    buckets: DataFrame, keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Roll up the output of ``aggregate_install_buckets`` to one row per group.

    Returns ``app_count``, the exact ``median_installs``, ``total_installs``, the means and ``cr<top_n>_share``.
    The latter is the concentration ratio: the ``top_n`` apps' share of installs, or 0 if the group has no installs.
    """
    mean_names = [
        name.removesuffix("_sum") for name in buckets.columns if name.endswith("_sum")
    ]
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("run_rows")))
    bucket_window = Window.partitionBy(*keys).orderBy("value")
    runs = buckets.withColumns(
        {
            "rows_below": null_to_zero(
                non_null_count.over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            ),
            "group_rows": non_null_count.over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    total_installs = total(F.col("value") * F.col("run_rows"))
    return runs.groupBy(*keys).agg(
        F.sum("run_rows").alias("app_count"),
        run_quantile(0.5).alias("median_installs"),
        total_installs.alias("total_installs"),
        *[
            F.expr(f"sum({name}_sum) / sum({name}_rows) AS {name}")
            for name in mean_names
        ],
        null_to_zero(F.try_divide(run_top_sum(top_n), total_installs)).alias(
            f"cr{top_n}_share"
        ),
    )


def compute_install_profile(
    df: DataFrame, keys: Sequence[str], mean_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate rows into install buckets and return the ``summarize_install_buckets`` metrics per group."""
    return summarize_install_buckets(
        aggregate_install_buckets(df, keys, mean_columns), keys
    )


def compute_install_distribution(
    catalog: DataFrame, install_threshold: int = 100_000
) -> DataFrame:
    """Count apps per snapshot and install bucket.

    Includes cumulative percentages, a modal bucket flag and coverage relative to ``install_threshold``.
    """
    installs = F.col("min_installs")
    is_missing = installs.isNull()
    descending_window = summary_window("snapshot").orderBy(installs.desc_nulls_last())
    cumulative_pct = percent(
        F.sum("app_count").over(descending_window),
        F.sum("app_count").over(summary_window("snapshot")),
    )
    coverage = (
        F.when(is_missing, "missing")
        .when(installs >= install_threshold, "at_or_above")
        .otherwise("below")
    )
    app_count = WeightedAggregator(catalog).count().alias("app_count")
    counts = catalog.groupBy("snapshot", installs).agg(
        app_count, coverage.alias("coverage")
    )
    return counts.select(
        "snapshot",
        F.coalesce(installs.cast("string"), F.lit("missing")).alias("bucket"),
        "min_installs",
        "app_count",
        (share_of_total("app_count", "snapshot") * 100).alias("pct"),
        F.when(~is_missing, cumulative_pct).alias("pct_at_least"),
        (
            ~is_missing
            & (
                row_number_over(
                    [is_missing, F.desc("app_count"), installs], ["snapshot"]
                )
                == 1
            )
        ).alias("is_modal"),
        "coverage",
        F.sum("app_count")
        .over(summary_window("snapshot", "coverage"))
        .alias("coverage_count"),
    )
