"""Compare app metrics across country storefronts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import filter_known_genre
from marketscope.analysis.condensed import WEIGHT_COLUMN
from marketscope.analysis.installs import compute_install_profile
from marketscope.analysis.market import largest_genres
from marketscope.functions.numeric import (
    summary_window,
    log_count,
    null_to_zero,
    share_of_total,
    total,
    nan_to_null,
)
from marketscope.operators.ranking import descending_order, row_number_over


def add_country_names(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add ``country_name`` after ``country``, falling back to the country code when no name is found."""
    joined_df = df.join(markets.select("country", "country_name"), "country", "left")
    country_name = F.coalesce("country_name", "country").alias("country_name")
    return joined_df.select(
        "country",
        country_name,
        *[column for column in df.columns if column != "country"],
    )


def country_scores(country_stats: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate row count, mean score and installs per country over all dates, ranked by installs and by score."""
    country_metrics = country_stats.groupBy("country").agg(
        F.count("*").alias("row_count"),
        F.avg(nan_to_null("score")).alias("avg_score"),
        total("min_installs").alias("total_installs"),
    )
    return add_country_names(country_metrics, markets).withColumns(
        {
            "installs_rank": row_number_over(
                descending_order("total_installs", "country")
            ),
            "score_rank": row_number_over(descending_order("avg_score", "country")),
            "is_top_country": row_number_over(descending_order("row_count", "country"))
            == 1,
        }
    )


def summarize_countries(country_stats: DataFrame, markets: DataFrame) -> DataFrame:
    """Extend ``country_scores`` with the distinct app count per country and the overall row and app totals."""
    scores = country_scores(country_stats, markets)
    # One shuffle on app_id yields both distinct counts: an app adds to the overall total only in its first country.
    app_countries = country_stats.groupBy("app_id").agg(
        F.collect_set("country").alias("countries")
    )
    app_counts = (
        app_countries.select(F.posexplode("countries").alias("position", "country"))
        .groupBy("country")
        .agg(
            F.count("*").alias("app_count"),
            F.count_if(F.col("position") == 0).alias("first_seen"),
        )
    )
    return scores.join(app_counts, "country").select(
        *scores.columns[:3],
        "app_count",
        *scores.columns[3:],
        F.sum("row_count").over(summary_window()).alias("total_rows"),
        F.sum("first_seen").over(summary_window()).alias("total_apps"),
    )


def compute_regional_demand(
    country_stats: DataFrame,
    catalog: DataFrame,
    by_genre: DataFrame,
    num_genres: int = 15,
) -> DataFrame:
    """Compute median installs per country for each of the largest genres, filling missing combinations with 0.

    ``by_genre`` is only used to find the largest genres, and can be the full catalog or a pre-aggregated version.
    """
    top_genres = largest_genres(by_genre, num_genres).select(
        "genre", F.col("genre").alias("shown")
    )
    # Keep the other genres, with a null ``shown``, because they still determine which countries appear in the output.
    app_genres = (
        filter_known_genre(catalog)
        .join(F.broadcast(top_genres), "genre", "left")
        .select("app_id", "shown")
    )
    # Pre-aggregate to one row per app, country and install bucket, so repeated scrapes do not inflate the join.
    valid_stats = country_stats.where(F.col("min_installs").isNotNull())
    weighted_installs = (
        valid_stats.groupBy("app_id", "country", "min_installs")
        .agg(F.count("*").alias(WEIGHT_COLUMN))
        .join(app_genres, "app_id")
    )
    map_entry = F.when(
        F.col("shown").isNotNull(),
        F.struct("shown", F.struct("app_count", "median_installs")),
    )
    country_profiles = (
        compute_install_profile(weighted_installs, ["shown", "country"])
        .groupBy("country")
        .agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("cells")
        )  # At most ``num_genres`` entries.
        .withColumn(
            "genres",
            F.array_distinct(
                F.flatten(F.collect_list(F.map_keys("cells")).over(summary_window()))
            ),
        )
    )
    genre_metrics = F.try_element_at("cells", "genre")
    return country_profiles.withColumn("genre", F.explode("genres")).select(
        "genre",
        "country",
        null_to_zero(genre_metrics["app_count"]).alias("row_count"),
        null_to_zero(genre_metrics["median_installs"]).alias("median_installs"),
        log_count(null_to_zero(genre_metrics["median_installs"])).alias("log_installs"),
    )


def compute_discovery_lift(discovered_apps: DataFrame) -> DataFrame:
    """Compute lift: a genre's share of a country's discovery signals divided by its share of all signals.

    Expects ``aggregate_discovered_apps`` output by country. A lift above 1 means the genre is over-represented there.
    """
    signal_counts = (
        discovered_apps.dropna(subset=["country", "genre"])
        .groupBy("country", "genre")
        .agg(F.sum(WEIGHT_COLUMN).alias("signal_count"))
        .withColumn("all_signals", F.sum("signal_count").over(summary_window()))
    )
    shares = {
        "country_share": share_of_total("signal_count", "country"),
        "overall_share": F.sum("signal_count").over(summary_window("genre"))
        / F.col("all_signals"),
    }
    return (
        signal_counts.withColumns(shares)
        .withColumn("lift", F.expr("country_share / overall_share"))
        .drop("all_signals")
    )
