"""Time-based analysis: releases per year, installs by app age, and update recency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import ARCHIVE_DATE, app_age_years, with_update_age
from marketscope.analysis.condensed import WeightedAggregator
from marketscope.analysis.installs import compute_install_profile
from marketscope.functions.labels import Buckets
from marketscope.functions.numeric import (
    summary_window,
    positive_or_null,
    share_of_total,
    total,
)
from marketscope.operators.distributions import bucket_counts, aggregate_grouping_sets
from marketscope.operators.joins import fill_grid
from marketscope.operators.order_stats import run_quantile, build_sorted_runs
from marketscope.operators.ranking import descending_order, row_number_over

# Edges are days since the last update. Day 0 is excluded from the recency buckets but included in the freshness tiers.
RECENCY_BUCKETS = Buckets(
    edges=(0, 30, 90, 180, 365, 730, 100_000),
    labels=(
        "<1 month",
        "1-3 months",
        "3-6 months",
        "6-12 months",
        "1-2 years",
        "2+ years",
    ),
    closed="right",
)
FRESHNESS_TIERS = Buckets(
    edges=(0, 90, 180, 365, 730, None),
    labels=("<90 days", "90-180 days", "180-365 days", "1-2 years", "2+ years"),
    closed="left",
)
# Range of release years used for the report's charts and for finding the peak year.
CHART_YEAR_RANGE = (2010, 2021)


def compute_release_trend(
    catalog: DataFrame,
    years: tuple[int, int] = (2009, 2022),
    peak_years: tuple[int, int] = CHART_YEAR_RANGE,
) -> DataFrame:
    """Compute app count, score, business model shares and installs per release year.

    ``is_peak`` flags the year with the most releases within ``peak_years``.
    """
    mean_cols = {
        "avg_score": F.col("score"),
        "free_share": F.col("free"),
        "ads_share": F.col("contains_ads"),
        "iap_share": F.col("in_app_purchases"),
    }
    year = F.col("released_year")
    trend = compute_install_profile(
        catalog.where(year.between(*years)), ["released_year"], mean_cols
    )
    in_peak_range = year.between(*peak_years)
    is_peak = in_peak_range & (
        row_number_over([in_peak_range.desc(), *descending_order("app_count", year)])
        == 1
    )
    return trend.select(
        year, "app_count", *mean_cols, "median_installs", is_peak.alias("is_peak")
    )


def compute_year_over_year_change(
    catalog: DataFrame, years: tuple[int, int] = (2012, 2023)
) -> DataFrame:
    """Compute metrics per release year and their change from the previous calendar year, if it has any releases."""
    aggregator = WeightedAggregator(catalog)
    metrics = {
        "app_count": aggregator.count(),
        "avg_score": aggregator.mean(positive_or_null("score")),
        "avg_installs": aggregator.mean("min_installs"),
        "pct_paid": aggregator.yes_percent(~F.col("free")),
        "pct_iap": aggregator.yes_percent("in_app_purchases"),
        "pct_ads": aggregator.yes_percent("ad_supported"),
    }
    per_year = (
        catalog.where(F.col("released_year").between(*years))
        .groupBy("released_year", app_age_years())
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    prev_year_window = summary_window().orderBy("released_year").rangeBetween(-1, -1)
    return per_year.withColumns(
        {
            f"{name}_change": F.col(name) - F.max(name).over(prev_year_window)
            for name in metrics
        }
    )


def installs_by_age(
    catalog: DataFrame, as_of_year: int = ARCHIVE_DATE.year, first_year: int = 2008
) -> DataFrame:
    """Compute app count and mean installs by years since release.

    Release years before the store opened (``first_year``) are placeholder values and are excluded.
    """
    valid_apps = catalog.where(F.col("released_year").between(first_year, as_of_year))
    aggregator = WeightedAggregator(catalog)
    return valid_apps.groupBy(app_age_years(as_of_year)).agg(
        aggregator.count().alias("app_count"),
        aggregator.mean("min_installs").alias("avg_installs"),
    )


def update_recency(catalog: DataFrame, buckets: Buckets = RECENCY_BUCKETS) -> DataFrame:
    """Count apps by time since their last update. The first two buckets count as fresh and the last two as stale."""
    counts = bucket_counts(
        with_update_age(catalog), "days_stale", buckets
    ).withColumnRenamed("row_count", "app_count")
    shares = counts.select(
        "bucket_order",
        "bucket",
        "app_count",
        (share_of_total("app_count") * 100).alias("pct"),
    )
    bucket_order = F.col("bucket_order")
    conditions = {
        "fresh_pct": bucket_order <= 2,
        "stale_pct": bucket_order > len(buckets.labels) - 2,
    }
    return shares.withColumns(
        {
            name: F.sum(F.when(condition, F.col("pct"))).over(summary_window())
            for name, condition in conditions.items()
        }
    )


def summarize_freshness_tiers(
    catalog: DataFrame,
    signals: DataFrame,
    as_of: Column | None = None,
    tiers: Buckets = FRESHNESS_TIERS,
) -> DataFrame:
    """Summarize ratings, installs and discovery signals by time since the last update; see ``with_update_age``."""
    bucketed = with_update_age(catalog, as_of).withColumn(
        "bucket_order", tiers.order_of("days_stale")
    )
    apps = bucketed.join(
        signals.groupBy("app_id").agg(F.count("*").alias("signals")), "app_id", "left"
    )
    median_cols = {"median_ratings": "ratings", "median_installs": "min_installs"}
    aggregations = {
        "run_rows": F.count("*"),
        "stars": F.sum(positive_or_null("score")),
        "rated": F.count(positive_or_null("score")),
        "signals": total("signals"),
    }
    counts = aggregate_grouping_sets(
        apps,
        {name: ["bucket_order", column] for name, column in median_cols.items()},
        aggregations,
    )
    tier_stats = (
        counts["median_installs"]
        .groupBy("bucket_order")
        .agg(
            F.sum("run_rows").alias("app_count"),
            F.expr("try_divide(sum(stars), sum(rated)) AS avg_score"),
            F.expr("sum(signals) / sum(run_rows) AS avg_signals"),
        )
    )
    for name, column in median_cols.items():
        runs = build_sorted_runs(
            counts[name].withColumnRenamed(column, "value").dropna(subset="value"),
            ["bucket_order"],
        )
        tier_stats = tier_stats.join(
            runs.groupBy("bucket_order").agg(run_quantile(0.5).alias(name)),
            "bucket_order",
            "left",
        )
    return fill_grid(
        tier_stats, tiers.rows(), ["bucket_order"], ["app_count"]
    ).selectExpr(
        "bucket_order AS tier_order",
        "bucket AS tier",
        "app_count",
        "avg_score",
        *median_cols,
        "avg_signals",
    )
