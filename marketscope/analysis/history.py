"""Track app changes over time: listing history (SCD Type 2) and growth in the daily per-country metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.functions.labels import get_matching_labels
from marketscope.functions.numeric import positive_or_null, nan_to_null
from marketscope.ingest.payloads import parse_payloads
from marketscope.operators.ranking import descending_order, rank_all
from marketscope.sources.scratch import checkpoint

# A change in any of these listing columns starts a new validity period.
TRACKED_COLUMNS = ("title", "developer", "genre", "price", "min_installs")


def _build_observations(apps: DataFrame, payloads: DataFrame) -> DataFrame:
    """Union and deduplicate saved listings and valid baseline payloads, adding an ``is_end`` sentinel row per app."""
    valid_baselines = parse_payloads(
        payloads.where("baseline_id IS NULL AND error IS NULL"), TRACKED_COLUMNS
    ).where("failure IS NULL")
    fetched_listings = valid_baselines.select(
        "app_id", F.col("fetched_at").alias("seen_at"), "fetch_id", "listing.*"
    )
    saved_listings = apps.withColumn("price", nan_to_null("price")).select(
        "app_id", "scraped_at", F.lit(None), *TRACKED_COLUMNS
    )
    observations = fetched_listings.union(saved_listings).select(
        "app_id", F.struct(*fetched_listings.columns[1:]).alias("row")
    )
    with_sentinels_df = observations.selectExpr(
        "app_id", "explode(array(row, NULL)) AS row"
    ).distinct()
    return with_sentinels_df.selectExpr("app_id", "row IS NULL AS is_end", "row.*")


def build_listing_history(apps: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build each app's SCD Type 2 history of ``TRACKED_COLUMNS`` from its saved listing and valid baseline payloads.

    Observations are ordered by time, with ties broken by saved listing first and then by fetch id. Each period is valid
    until the next one starts, and lists the columns that changed from the previous period. Rows are numbered with a
    range-partitioned sort and self-joined to adjacent rows, which avoids a large window partition for apps with many
    observations.
    """
    sort_keys = ["app_id", "is_end", "seen_at", "fetch_id"]
    observations = checkpoint(
        rank_all(checkpoint(_build_observations(apps, payloads)), sort_keys, "position")
    )
    previous_values = observations.where("NOT is_end").select(
        F.expr("position + 1 AS position"), F.struct(*TRACKED_COLUMNS).alias("before")
    )
    change_conditions = {
        name: F.expr(f"before IS NOT NULL AND NOT {name} <=> before.{name}")
        for name in TRACKED_COLUMNS
    }
    with_changes_df = observations.join(previous_values, "position", "left").withColumn(
        "changed_columns", get_matching_labels(change_conditions)
    )
    period_starts = with_changes_df.where(
        "is_end OR before IS NULL OR size(changed_columns) > 0"
    ).drop("before")
    periods = rank_all(period_starts, ["position"], "period_no", by=["app_id"])
    next_periods = periods.selectExpr(
        "app_id",
        "period_no - 1 AS period_no",
        "seen_at AS valid_to",
        "position AS next",
    )
    return periods.join(next_periods, ["app_id", "period_no"]).selectExpr(
        "app_id",
        "int(period_no) AS period_no",
        "seen_at AS valid_from",
        "valid_to",
        *TRACKED_COLUMNS,
        "next - position AS observation_count",
        "changed_columns",
    )


def compute_momentum(country_stats: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute growth between the first and last day with ratings, per app and country with at least two such days.

    Rows for the same day are deduplicated by keeping the highest id. ``rank`` orders the apps within each country by
    ratings gained per day.
    """
    metrics = F.struct(
        "scrape_date",
        "ratings",
        "min_installs",
        positive_or_null(nan_to_null("score")).alias("score"),
    )
    daily_stats = country_stats.groupBy("app_id", "country", "scrape_date").agg(
        F.max_by(metrics, "id").alias("day")
    )
    first_last_stats = (
        daily_stats.where("day.ratings > 0")
        .groupBy("app_id", "country")
        .agg(
            F.count("*").alias("day_count"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
    )
    ratings_per_day_sql = (
        "(last.ratings - first.ratings) / datediff(last.scrape_date, first.scrape_date)"
    )
    enriched_df = first_last_stats.where("day_count >= 2").join(
        catalog.select("app_id", "title", "genre"), "app_id", "left"
    )
    growth = enriched_df.selectExpr(
        "app_id",
        "country",
        "title",
        "genre",
        "day_count",
        "first.scrape_date AS first_date",
        "last.scrape_date AS last_date",
        f"{ratings_per_day_sql} AS ratings_per_day",
        f"{ratings_per_day_sql} / first.ratings AS daily_growth",
        "last.min_installs - first.min_installs AS installs_change",
        "last.score - first.score AS score_change",
    )
    return rank_all(
        growth, descending_order("ratings_per_day", "app_id"), by=["country"]
    ).select(*growth.columns, "rank")
