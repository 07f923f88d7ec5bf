"""Niches: clusters of search keywords that return the same indie apps. They are more granular than store genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.installs import compute_install_profile
from marketscope.analysis.opportunity import opportunity_score
from marketscope.functions.numeric import min_max_scale_table
from marketscope.operators.components import connected_components
from marketscope.operators.joins import spread_lookup
from marketscope.operators.overlap import find_overlap_edges


def get_keyword_apps(signals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct (``keyword``, ``app_id``) pairs for catalog apps found in search results in any market."""
    search_results = signals.where("source = 'search' AND keyword IS NOT NULL").select(
        "keyword", "app_id"
    )
    return spread_lookup(
        search_results, catalog.select("app_id"), ["app_id"], ["keyword"]
    ).distinct()


def cluster_keywords(keyword_apps: DataFrame, min_overlap: float) -> DataFrame:
    """Assign each keyword to a ``niche``, named after the smallest keyword in its connected component.

    ``keyword_apps`` is the materialized output of ``get_keyword_apps``. Two keywords share an edge if the Jaccard
    similarity of their app sets is at least ``min_overlap``.
    """
    components = connected_components(
        find_overlap_edges(keyword_apps, min_overlap)
    ).toDF("keyword", "niche")
    keywords = (
        keyword_apps.select("keyword").distinct().join(components, "keyword", "left")
    )
    return keywords.select("keyword", F.coalesce("niche", "keyword").alias("niche"))


def get_niche_apps(keyword_apps: DataFrame, keyword_niches: DataFrame) -> DataFrame:
    """Return the distinct (``niche``, ``app_id``) pairs across each niche's keywords."""
    return (
        spread_lookup(keyword_apps, keyword_niches, ["keyword"], ["app_id"])
        .select("niche", "app_id")
        .distinct()
    )


def compute_niche_stats(
    keyword_niches: DataFrame, niche_apps: DataFrame, catalog: DataFrame, min_apps: int
) -> DataFrame:
    """Compute size, demand, rating and top-three install share for niches with at least ``min_apps`` apps."""
    enriched_apps = spread_lookup(
        niche_apps,
        catalog.select("app_id", "min_installs", "score"),
        ["app_id"],
        ["niche"],
    )
    stats = compute_install_profile(
        enriched_apps, ["niche"], {"avg_score": F.col("score")}
    ).where(F.col("app_count") >= min_apps)
    return stats.join(
        keyword_niches.groupBy("niche").agg(F.count("*").alias("keyword_count")),
        "niche",
    ).selectExpr(
        "niche",
        "keyword_count",
        "app_count",
        "median_installs",
        "avg_score",
        "if(total_installs > 0, cr3_share, 0) AS cr3_share",
    )


def score_niches(stats: DataFrame) -> DataFrame:
    """Add the ``opportunity_score`` used to rank genres to the materialized output of ``compute_niche_stats``."""
    return stats.withColumn(
        "opportunity_score",
        opportunity_score(lambda value: min_max_scale_table(stats, value)),
    )
