"""Analysis of app store tags, which can span multiple genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.installs import compute_install_profile
from marketscope.functions.numeric import positive_or_null, nan_to_null


def tags_by_market(apps: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Compute app count, median installs and mean rating per tag and country, using each app's latest record there."""
    latest = F.max_by(
        F.struct("min_installs", "score"), F.struct("scrape_date", "id")
    ).alias("latest")
    latest_stats = (
        country_stats.groupBy("app_id", "country")
        .agg(latest)
        .select("app_id", "country", "latest.*")
    )
    tags = apps.select(
        "app_id", F.array_distinct(F.array_compact("categories.name")).alias("tags")
    )
    tagged = latest_stats.join(tags, "app_id").withColumn("tag", F.explode("tags"))
    profile = compute_install_profile(
        tagged,
        ["tag", "country"],
        {"avg_score": positive_or_null(nan_to_null("score"))},
    )
    return profile.select("tag", "country", "app_count", "median_installs", "avg_score")
