"""Distributions of catalog metrics and their relationship to installs.

Parameters named ``counts`` take the result of ``compute_distributions``, so several statistics can share one scan.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import app_age_years, filter_known_genre
from marketscope.analysis.condensed import WeightedAggregator
from marketscope.analysis.installs import HIT_MIN_INSTALLS
from marketscope.functions.labels import explode_rows
from marketscope.functions.numeric import log_count, pearson, positive_or_null
from marketscope.operators.distributions import (
    box_stats,
    density_curves,
    histogram,
    aggregate_grouping_sets,
)
from marketscope.operators.joins import fill_grid, spread_lookup
from marketscope.operators.moments import correlations, fit_least_squares
from marketscope.operators.order_stats import (
    run_mean,
    run_quantile,
    build_sorted_runs,
    value_counts,
)
from marketscope.operators.ranking import descending_order, row_number_over
from marketscope.sources.scratch import checkpoint

HISTOGRAM_BINS = {"score": 50, "log_reviews": 60, "log_portfolio": 50}


def _build_quantile_metrics() -> dict[str, Column]:
    return {
        "score": positive_or_null("score"),
        "reviews": positive_or_null("reviews"),
        "log_reviews": F.log10("reviews"),
        "max_iap_price": F.when(F.col("in_app_purchases"), F.col("iap_max_price")),
    }


def _classify_hit_segment(hit_installs: int) -> Column:
    installs = F.col("min_installs")
    return F.when(installs >= hit_installs, "hit").when(installs.isNotNull(), "other")


def _build_distribution_specs(
    hit_installs: int,
) -> dict[str, list[tuple[str, Column | str, Column]]]:
    """Return the (series name, group label, value expression) specs required by each group of statistics."""

    def label_flag(flag: str, true_label: str, false_label: str) -> Column:
        return F.when(F.col(flag), true_label).when(~F.col(flag), false_label)

    def iap_price(price_col: str) -> Column:
        return F.when(F.col("in_app_purchases"), positive_or_null(price_col))

    score = positive_or_null("score")
    installs = log_count("min_installs")
    features = {
        "free": F.col("free"),
        "iap": F.col("in_app_purchases"),
        "score": score,
        "reviews": F.col("reviews"),
        "age": app_age_years(),
        "screenshots": F.col("screenshot_count"),
        "app": F.lit(1),
    }
    return {
        "metrics": [
            (name, "All", value) for name, value in _build_quantile_metrics().items()
        ],
        "boxes": [
            ("score", "All", score),
            (
                "score_by_iap",
                label_flag("in_app_purchases", "Has IAP", "No IAP"),
                score,
            ),
            ("installs_by_pricing", label_flag("free", "Free", "Paid"), installs),
            ("installs_by_ads", label_flag("ad_supported", "Ads", "No Ads"), installs),
            ("iap_price", "minprice", iap_price("iap_min_price")),
            ("iap_price", "maxprice", iap_price("iap_max_price")),
        ],
        "success": [
            (name, _classify_hit_segment(hit_installs), value)
            for name, value in features.items()
        ],
    }


def compute_distributions(
    catalog: DataFrame, *stat_groups: str, hit_installs: int = HIT_MIN_INSTALLS
) -> dict[str, DataFrame]:
    """Compute value counts for the requested groups of statistics ('metrics', 'boxes', 'success') in one scan."""
    specs = _build_distribution_specs(hit_installs)
    values = explode_rows(
        {"use": group, "series": series, "label": label, "value": value.cast("double")}
        for group in stat_groups
        for series, label, value in specs[group]
    )
    counts = value_counts(catalog.select(values), ["use", "series", "label"], "value")
    return {
        group: counts.where(F.col("use") == group).drop("use") for group in stat_groups
    }


def metric_quantiles(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the mean, exact percentiles and threshold shares of scores, review counts and maximum in-app prices."""
    is_high = "CASE metric WHEN 'score' THEN value >= 4 WHEN 'max_iap_price' THEN value > 99.99D END"
    is_low = "CASE metric WHEN 'score' THEN value < 3 END"
    runs = build_sorted_runs(
        counts["metrics"].withColumnRenamed("series", "metric"), ["metric"]
    )
    summary = runs.groupBy("metric").agg(
        F.sum("run_rows").alias("value_count"),
        run_mean().alias("mean"),
        *[
            run_quantile(percentile / 100).alias(f"p{percentile}")
            for percentile in (50, 75, 90, 99)
        ],
        (run_mean(is_high) * 100).alias("pct_high"),
        (run_mean(is_low) * 100).alias("pct_low"),
    )
    return fill_grid(
        summary,
        [{"metric": name} for name in _build_quantile_metrics()],
        ["metric"],
        ["value_count"],
    )


def _get_histogram_value_counts(
    counts: Mapping[str, DataFrame], developer_names: DataFrame
) -> DataFrame:
    metric_counts = counts["metrics"].selectExpr(
        "series AS metric", "value", "run_rows"
    )
    portfolio_sizes = developer_names.select(
        F.lit("log_portfolio").alias("metric"), F.log10("app_count").alias("value")
    )
    return metric_counts.unionByName(value_counts(portfolio_sizes, ["metric"], "value"))


def metric_histograms(
    counts: Mapping[str, DataFrame], developer_names: DataFrame
) -> DataFrame:
    """Compute histograms of scores, log review counts and log ``app_count`` per developer name."""
    return histogram(
        _get_histogram_value_counts(counts, developer_names), "metric", HISTOGRAM_BINS
    )


def metric_densities(
    counts: Mapping[str, DataFrame], developer_names: DataFrame
) -> DataFrame:
    """Compute density curves to overlay on the histograms from ``metric_histograms``."""
    return density_curves(
        _get_histogram_value_counts(counts, developer_names), "metric", HISTOGRAM_BINS
    )


def box_statistics(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute box plot statistics for scores, log installs and in-app prices, split by business model."""
    return box_stats(counts["boxes"], ["series", "label"])


def success_profile(counts: Mapping[str, DataFrame]) -> DataFrame:
    """Compare hit apps with other apps by count, free and in-app purchase share, and median feature values."""

    def when_series(series: str, expr: str) -> str:
        return f"if(series = '{series}', {expr}, NULL)"

    runs = build_sorted_runs(counts["success"], ["series", "label"])
    return runs.groupBy(F.col("label").alias("segment")).agg(
        F.expr(f"max({when_series('app', 'group_rows')}) AS app_count"),
        *[
            F.expr(
                f"max({when_series(flag, 'group_sum / group_rows')}) * 100 AS pct_{flag}"
            )
            for flag in ("free", "iap")
        ],
        *[
            run_quantile(0.5, when_series(feature, "value")).alias(f"median_{feature}")
            for feature in ("score", "reviews", "age", "screenshots")
        ],
    )


def build_engagement_scatter(catalog: DataFrame) -> DataFrame:
    """Return one log-scaled scatter point per app with known installs and a review or rating count."""
    count_cols = {
        "installs": "min_installs",
        "reviews": "reviews",
        "ratings": "ratings",
    }
    return catalog.where("min_installs >= 0 AND (reviews >= 0 OR ratings >= 0)").select(
        "app_id",
        "title",
        F.coalesce("genre", F.lit("Unknown")).alias("genre"),
        "score",
        *count_cols.values(),
        *[
            log_count(column).alias(f"log_{name}")
            for name, column in count_cols.items()
        ],
    )


def compute_genre_percentiles(catalog: DataFrame) -> DataFrame:
    """Compute each app's percentile rank by rating, installs and reviews within its snapshot and genre.

    Ties get the midpoint of their ranks, and unrated apps have a null rating percentile. Percentiles are computed
    once per distinct value and joined back, which avoids sorting the apps of each genre.
    """
    group_keys = ["snapshot", "genre"]
    metrics = {"score": "score", "installs": "min_installs", "reviews": "reviews"}
    apps = base_df = filter_known_genre(catalog).select(
        "snapshot", "app_id", "genre", *metrics.values()
    )
    counts = aggregate_grouping_sets(
        apps,
        {name: [*group_keys, column] for name, column in metrics.items()},
        {"run_rows": F.count("*")},
    )
    for name, column in metrics.items():
        valid_counts = counts[name].where(
            "score > 0" if name == "score" else f"{column} IS NOT NULL"
        )
        percentiles = build_sorted_runs(
            valid_counts.withColumnRenamed(column, "value"), group_keys
        ).selectExpr(
            *group_keys,
            f"value AS {column}",
            f"100 * (rows_below + run_rows / 2) / group_rows AS {name}_percentile",
        )
        apps = spread_lookup(
            apps,
            percentiles,
            [*group_keys, column],
            ["app_id"],
            "left",
            salts_from=base_df,
        )
    return apps


def correlation_matrix(catalog: DataFrame, top_n: int = 8) -> DataFrame:
    """Compute pairwise correlations of the numeric features, flagging the ``top_n`` most correlated with installs."""
    features = catalog.select(
        "min_installs",
        positive_or_null("score").alias("score"),
        "ratings",
        "reviews",
        "price",
        F.col("screenshot_count").alias("len_screenshots"),
        app_age_years(),
        log_count("min_installs").alias("log_installs"),
        log_count("ratings").alias("log_ratings"),
        log_count("reviews").alias("log_reviews"),
    )
    correlation_rank = row_number_over(
        descending_order(F.abs("r"), "feature_b"), ["feature_a"]
    )
    is_top_feature = (
        (F.col("feature_a") == "min_installs")
        & F.col("r").isNotNull()
        & (correlation_rank <= top_n)
    )
    return correlations(features, features.columns).withColumn(
        "top_for_installs", is_top_feature
    )


def fit_screenshot_trend(catalog: DataFrame) -> DataFrame:
    """Compute mean installs per screenshot count and fit an unweighted linear regression to those means."""
    x, y = "len_screenshots", "avg_installs"
    aggregator = WeightedAggregator(catalog)
    means = checkpoint(
        catalog.where("screenshot_count IS NOT NULL AND min_installs IS NOT NULL")
        .groupBy(F.col("screenshot_count").alias(x))
        .agg(
            aggregator.count().alias("app_count"),
            aggregator.mean("min_installs").alias(y),
        )
    )
    trend_line = F.struct(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        pearson(x, y).alias("r"),
    )
    return means.withColumn("line", means.agg(trend_line).scalar()).select(
        *means.columns, "line.*"
    )


def fit_install_regression(catalog: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log installs on reviews, score, age, screenshots, price, purchases and ads."""
    training_df = catalog.where(
        "score > 0 AND min_installs >= 0 AND reviews >= 0"
    ).select(
        log_count("min_installs").alias("log_installs"),
        log_count("reviews").alias("log_reviews"),
        "score",
        app_age_years(),
        F.col("screenshot_count").alias("len_screenshots"),
        "price",
        F.col("in_app_purchases").alias("offers_iap"),
        "contains_ads",
    )
    return fit_least_squares(training_df, "log_installs", training_df.columns[1:])
