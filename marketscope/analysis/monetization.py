"""Monetization analysis: revenue model classification, pricing and performance by revenue model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import SNAPSHOTS
from marketscope.analysis.condensed import WeightedAggregator
from marketscope.analysis.installs import INSTALL_TIERS, compute_install_profile
from marketscope.functions.labels import Buckets, explode_rows
from marketscope.functions.numeric import (
    summary_window,
    log_count,
    null_to_zero,
    percent,
    positive_or_null,
    share_of_total,
    total,
)
from marketscope.operators.distributions import histogram
from marketscope.operators.joins import fill_grid
from marketscope.operators.order_stats import (
    run_quantile,
    build_sorted_runs,
    value_counts,
)
from marketscope.operators.ranking import descending_order, row_number_over

# Each report's labels for the five revenue models, in order: paid, ads with IAP, IAP only, ads only, neither.
LIVE_REVENUE_MODELS = (
    "Paid Premium",
    "Hybrid (Ads + IAP)",
    "IAP Only",
    "Ad-Supported Only",
    "Purely Free",
)
ARCHIVE_REVENUE_MODELS = (
    "Paid",
    "Free + IAP + Ads",
    "Free + IAP",
    "Free + Ads",
    "Free Only",
)
_MODEL_SHARE_COLUMNS = (
    "pct_paid",
    "pct_iap_ads",
    "pct_iap_only",
    "pct_ads_only",
    "pct_free_only",
)
# The store has two ad flags, and they do not always agree.
AD_FLAGS = ("contains_ads", "ad_supported")

PRICE_BRACKETS = Buckets(
    edges=(0.0, 1.0, 2.0, 5.0, 10.0, 20.0, None),
    labels=("$0-1", "$1-2", "$2-5", "$5-10", "$10-20", "$20+"),
    closed="right",
)


def classify_revenue_model(
    ads_flag: str = "contains_ads", labels: Sequence[str] = LIVE_REVENUE_MODELS
) -> Column:
    """Return an app's revenue model label, or null if ``free`` is null. Null ad and IAP flags are treated as false."""
    paid, hybrid, iap_only, ads_only, free_only = labels
    has_ads = F.col(ads_flag)
    has_iap = F.col("in_app_purchases")
    free_app_model = (
        F.when(has_ads & has_iap, hybrid)
        .when(has_iap, iap_only)
        .when(has_ads, ads_only)
        .otherwise(free_only)
    )
    return F.when(F.col("free"), free_app_model).when(~F.col("free"), paid)


def _build_revenue_model_columns() -> list[Column]:
    return [classify_revenue_model(flag).alias(f"model_by_{flag}") for flag in AD_FLAGS]


def add_revenue_models(catalog: DataFrame) -> DataFrame:
    """Return each app's ID, genre and revenue model, with one ``model_by_<flag>`` column per ad flag."""
    return catalog.select("app_id", "genre", *_build_revenue_model_columns())


def monetization_mix(catalog: DataFrame, genres: int = 10) -> DataFrame:
    """Compute each revenue model's percentage of apps within the largest genres and overall, for each ad flag."""
    count_structs_sql = ", ".join(
        f"struct('{flag}' AS ads_flag, '{model}' AS model, sum(if(model_by_{flag} = '{model}', apps, 0)) AS app_count)"
        for flag in AD_FLAGS
        for model in LIVE_REVENUE_MODELS
    )
    model_counts = (
        catalog.select(
            "genre",
            WeightedAggregator(catalog).weight.alias("apps"),
            *_build_revenue_model_columns(),
        )
        .groupBy("genre")
        .agg(
            F.expr("sum(if(genre IS NULL, 0, apps)) AS size"),
            F.expr(f"array({count_structs_sql}) AS cells"),
        )
        .withColumn("size_rank", row_number_over(descending_order("size", "genre")))
        .select("genre", "size_rank", F.inline("cells"))
    )
    overall_pct = percent(
        F.sum("app_count").over(summary_window("ads_flag", "model")),
        F.sum("app_count").over(summary_window("ads_flag")),
    )
    shares = model_counts.withColumns(
        {
            "pct": null_to_zero(share_of_total("app_count", "ads_flag", "genre") * 100),
            "overall_pct": null_to_zero(overall_pct),
        }
    )
    top_genre_shares = shares.where(
        F.col("genre").isNotNull() & (F.col("size_rank") <= genres)
    )
    return top_genre_shares.select(
        "ads_flag", "genre", "model", "app_count", "pct", "overall_pct"
    )


def paid_prices(catalog: DataFrame, ceiling: float = 100.0) -> DataFrame:
    """Return the prices of paid apps, excluding zeros and novelty prices at or above ``ceiling``."""
    has_valid_price = ~F.col("free") & (F.col("price") > 0) & (F.col("price") < ceiling)
    return catalog.where(has_valid_price).select("snapshot", "price")


def build_price_scatter(catalog: DataFrame) -> DataFrame:
    """Return one scatter plot point per paid app with a positive price and known installs."""
    paid_apps = catalog.where("marked_paid AND price > 0 AND min_installs >= 0")
    log_installs = log_count("min_installs").alias("log_installs")
    return paid_apps.select(
        "app_id", "title", "price", "score", "min_installs", log_installs
    )


def price_histogram(prices: DataFrame, bins: int = 40) -> DataFrame:
    """Compute the histogram and exact median of the ``paid_prices`` output per snapshot."""
    price_counts = value_counts(prices, ["snapshot"], "price")
    bin_counts = histogram(price_counts, "snapshot", dict.fromkeys(SNAPSHOTS, bins))
    medians = (
        build_sorted_runs(price_counts, ["snapshot"])
        .groupBy("snapshot")
        .agg(run_quantile(0.5).alias("median_price"))
    )
    return bin_counts.withColumnRenamed("value_count", "app_count").join(
        medians, "snapshot"
    )


def summarize_price_brackets(
    catalog: DataFrame, brackets: Buckets = PRICE_BRACKETS
) -> DataFrame:
    """Return the paid app count and median installs per price bracket, including empty brackets."""
    paid_apps = catalog.where("marked_paid").withColumn(
        "bucket_order", brackets.order_of("price")
    )
    filled = fill_grid(
        compute_install_profile(paid_apps, ["bucket_order"]),
        brackets.rows(),
        ["bucket_order"],
        ["app_count"],
    )
    return filled.selectExpr(
        "bucket_order AS bracket_order",
        "low AS price_above",
        "high AS price_up_to",
        "app_count",
        "median_installs",
    )


def compare_revenue_models(catalog: DataFrame) -> DataFrame:
    """Compute the share, mean installs and mean rating of free and paid apps, and of each revenue model."""
    dimensions = explode_rows(
        [
            {
                "dimension": "pricing",
                "label": F.when(F.col("free"), "Free").otherwise("Paid"),
            },
            {
                "dimension": "model",
                "label": classify_revenue_model("ad_supported", ARCHIVE_REVENUE_MODELS),
            },
        ]
    )
    aggregator = WeightedAggregator(catalog)
    group_stats = (
        catalog.where(F.col("free").isNotNull())
        .select("*", dimensions)
        .groupBy("dimension", "label")
        .agg(
            aggregator.count().alias("app_count"),
            aggregator.mean("min_installs").alias("avg_installs"),
            aggregator.mean(positive_or_null("score")).alias("avg_score"),
        )
    )
    share = (share_of_total("app_count", "dimension") * 100).alias("pct")
    return group_stats.select(
        "dimension", "label", "app_count", share, "avg_installs", "avg_score"
    )


def summarize_install_tiers(
    catalog: DataFrame, tiers: Buckets = INSTALL_TIERS
) -> DataFrame:
    """Compute the percentage of apps by revenue model and of ratings by star value for each install tier."""
    star_counts = [total(F.get("histogram", star_index)) for star_index in range(5)]
    total_ratings = sum(star_counts)
    aggregator = WeightedAggregator(catalog)
    pct_columns = [
        *[
            aggregator.yes_percent(F.col("model") == name).alias(name)
            for name in _MODEL_SHARE_COLUMNS
        ],
        *[
            percent(count, total_ratings).alias(f"pct_star{stars}")
            for stars, count in enumerate(star_counts, start=1)
        ],
    ]
    tier_stats = (
        catalog.withColumn(
            "model", classify_revenue_model("ad_supported", _MODEL_SHARE_COLUMNS)
        )
        .groupBy(tiers.order_of("min_installs"))
        .agg(aggregator.count().alias("app_count"), *pct_columns)
    )
    filled = fill_grid(tier_stats, tiers.rows(), ["bucket_order"], ["app_count"])
    return filled.select(
        F.col("low").cast("bigint").alias("tier_floor"), *tier_stats.columns[1:]
    )
