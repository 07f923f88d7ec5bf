"""Cross-market comparison of app prices and ratings.

Each analysis starts from the latest record per app and market, so a window partitioned by app has one row per market.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import nan_to_null
from marketscope.operators.joins import spread_lookup
from marketscope.sources.scratch import checkpoint

# Input columns required by the rating analysis, by table.
RATING_COLUMNS = {
    "app_country_stats": ("id", "app_id", "country", "scrape_date", "score"),
    "apps": ("app_id", "genre"),
}
_EPSILON = 1e-9


def get_latest_country_stats(
    country_stats: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the given columns from the latest record for each app and market."""
    latest = F.max_by(F.struct(*columns), F.struct("scrape_date", "id")).alias("newest")
    return (
        country_stats.groupBy("app_id", "country")
        .agg(latest)
        .select("app_id", "country", "newest.*")
    )


def get_exchange_rates_as_of(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest valid rate as of each ``country`` and ``scrape_date`` in ``df``, with no staleness limit.

    If a date has several rates, the latest correction is used. Rate dates and scrape dates are unioned into one
    calendar per country and the rate is forward-filled, so callers can look it up with an equi-join.
    """
    valid_rates = rates.where(nan_to_null("units_per_usd") > 0)
    quotes = valid_rates.selectExpr(
        "country",
        "rate_date AS scrape_date",
        "struct(rate_date, rate_id, units_per_usd) AS quote",
    )
    dates_and_quotes = (
        df.select("country", "scrape_date")
        .distinct()
        .unionByName(quotes, allowMissingColumns=True)
    )
    calendar = dates_and_quotes.groupBy("country", "scrape_date").agg(
        F.max("quote").alias("quote")
    )
    forward_filled = calendar.withColumn(
        "quote",
        F.max("quote").over(Window.partitionBy("country").orderBy("scrape_date")),
    )
    return forward_filled.select(
        "country", "scrape_date", "quote.rate_date", "quote.units_per_usd"
    )


def compute_price_spread(
    country_stats: DataFrame, rates: DataFrame, home_country: str = "us"
) -> DataFrame:
    """Compute each paid app's latest USD price per market, with the range and median across its markets.

    Rows without an exchange rate are kept with a null USD price. ``<home_country>_ratio`` is the price relative to
    the home market's price.
    """
    latest = get_latest_country_stats(
        country_stats, "scrape_date", "free", nan_to_null("price").alias("price")
    )
    paid_apps = checkpoint(latest.where("NOT free AND price > 0").drop("free"))
    with_rates = spread_lookup(
        paid_apps,
        get_exchange_rates_as_of(paid_apps, rates),
        ["country", "scrape_date"],
        ["app_id"],
    )
    usd_price = F.col("usd_price")
    app_window = Window.partitionBy("app_id")
    return with_rates.withColumn(
        "usd_price", F.col("price") / F.col("units_per_usd")
    ).withColumns(
        {
            "market_count": F.count(usd_price).over(app_window),
            "min_usd": F.min(usd_price).over(app_window),
            "median_usd": F.median(usd_price).over(app_window),
            "max_usd": F.max(usd_price).over(app_window),
            "spread_ratio": F.try_divide(
                F.max(usd_price).over(app_window), F.min(usd_price).over(app_window)
            ),
            f"{home_country}_ratio": F.try_divide(
                usd_price,
                F.max(F.when(F.col("country") == home_country, usd_price)).over(
                    app_window
                ),
            ),
        }
    )


def compute_rating_gaps(country_stats: DataFrame, apps: DataFrame) -> DataFrame:
    """Compute the ``gap`` between an app's ``score`` in each market and its mean in the others (``elsewhere``).

    Only apps rated in at least two markets are included.
    """
    rated = get_latest_country_stats(
        country_stats, nan_to_null("score").alias("score")
    ).where("score > 0")
    app_window = Window.partitionBy("app_id")
    other_markets_avg = F.try_divide(
        F.sum("score").over(app_window) - F.col("score"),
        F.count("*").over(app_window) - 1,
    )
    multi_market_apps = rated.withColumn("elsewhere", other_markets_avg).dropna(
        subset="elsewhere"
    )
    gaps = multi_market_apps.withColumn("gap", F.col("score") - F.col("elsewhere"))
    return gaps.join(apps.select("app_id", "genre"), "app_id", "left")


def summarize_rating_gaps(gaps: DataFrame) -> DataFrame:
    """Aggregate ``compute_rating_gaps`` by market (level 'country') and by market and known genre (level 'genre')."""
    metrics = {f"avg_{name}": F.avg(name) for name in ("score", "elsewhere", "gap")} | {
        "gap_std": F.stddev_samp("gap")
    }
    summary = gaps.groupingSets(
        [["country"], ["country", "genre"]], "country", "genre"
    ).agg(
        F.when(F.grouping("genre") == 1, "country").otherwise("genre").alias("level"),
        F.count("*").alias("app_count"),
        *[
            F.when(F.abs(metric) <= _EPSILON, 0.0).otherwise(metric).alias(name)
            for name, metric in metrics.items()
        ],
    )
    labelled = summary.withColumn(
        "genre", F.expr("if(level = 'country', '', genre)")
    ).dropna(subset="genre")
    return labelled.select("level", "country", "genre", "app_count", *metrics)
