"""App visibility by chart category and search keyword. The cardinality of both grows with the crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.condensed import WEIGHT_COLUMN
from marketscope.analysis.installs import compute_install_profile
from marketscope.analysis.market import SKETCH_BITS
from marketscope.functions.numeric import is_true, softsign_scale
from marketscope.functions.temporal import utc_date
from marketscope.operators.ranking import (
    descending_order,
    row_number_over,
    rank_all,
    top_k,
)
from marketscope.sources.scratch import checkpoint


def chart_visibility(signals: DataFrame) -> DataFrame:
    """Rank all categories by their number of chart signals."""
    chart_signals = signals.where("source = 'chart_page' AND category IS NOT NULL")
    counts = chart_signals.groupBy("category").agg(F.count("*").alias("signal_count"))
    ranked = rank_all(counts, descending_order("signal_count", "category"))
    return ranked.select("category", "signal_count", F.col("rank").cast("int"))


def keyword_competition(signals: DataFrame, k: int = 25, quiet: int = 5) -> DataFrame:
    """Return the top ``k`` keywords by distinct app count, flagging the ``quiet`` least competitive among them."""
    keywords = (
        signals.where("source = 'search' AND keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(
            F.countDistinct("app_id").alias("app_count"),
            F.avg("chart_rank").alias("avg_rank"),
        )
    )
    top_keywords = top_k(keywords, descending_order("app_count", "keyword"), k)
    return top_keywords.withColumn(
        "is_quiet", row_number_over(["app_count", "keyword"]) <= quiet
    )


def aggregate_discovered_apps(
    signals: DataFrame, catalog: DataFrame, *group_cols: str
) -> DataFrame:
    """Count signals per catalog app and value of each of the ``group_cols``, storing the count as ``weight``.

    Each row has one grouping column set and the others null. Aggregating before the join limits skew: even the most
    popular app has only one row per market.
    """
    signal_counts = signals.groupingSets(
        [["app_id", column] for column in group_cols], "app_id", *group_cols
    ).agg(F.count("*").alias(WEIGHT_COLUMN))
    return signal_counts.dropna("all", subset=group_cols).join(
        catalog.select("app_id", "genre", "min_installs", "score"), "app_id"
    )


def compute_keyword_metrics(
    discovered_apps: DataFrame, min_signals: int = 5, k: int = 20
) -> DataFrame:
    """Score each keyword's demand, quality and competition from the result of ``aggregate_discovered_apps``.

    Apps are weighted by their signal count. ``quality_score`` averages demand, quality and inverted competition on a
    0..1 scale. A keyword scores 0.5 with a median of about 100,000 installs, four stars and 50 signals.
    """
    profile = compute_install_profile(
        discovered_apps.dropna(subset="keyword"),
        ["keyword"],
        {"avg_score": F.col("score")},
    )
    keywords = checkpoint(
        profile.where(F.col("app_count") >= min_signals).selectExpr(
            "keyword", "app_count AS signal_count", "median_installs", "avg_score"
        )
    )
    top_keywords = top_k(
        keywords, descending_order("signal_count", "keyword"), k
    ).select("keyword", F.lit(True).alias("busy"))
    demand = softsign_scale(F.asinh("median_installs"), middle=12.2, spread=4.6)
    quality = softsign_scale("avg_score", middle=4.0, spread=0.5)
    competition = softsign_scale(F.log10("signal_count"), middle=1.7, spread=1.0)
    return keywords.join(F.broadcast(top_keywords), "keyword", "left").select(
        *keywords.columns,
        is_true("busy").alias(f"in_top_{k}"),
        ((demand + quality + 1 - competition) / 3).alias("quality_score"),
    )


def daily_reach(signals: DataFrame) -> DataFrame:
    """Build search signal counts and mergeable HLL sketches of app IDs per UTC day: by keyword, by market and overall."""
    searches = signals.where("source = 'search'").select(
        utc_date("discovered_at").alias("day"),
        "app_id",
        "keyword",
        "country",
        F.lit("").alias("all"),
    )
    return (
        searches.unpivot(
            ["day", "app_id"], ["keyword", "country", "all"], "level", "name"
        )
        .where(F.col("name").isNotNull())
        .groupBy("day", "level", "name")
        .agg(
            F.count("*").alias("signal_count"),
            F.hll_sketch_agg("app_id", SKETCH_BITS).alias("apps"),
        )
    )


def merge_reach_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge any subset of ``daily_reach`` rows into approximate distinct app counts.

    The result always includes level 'all'.
    """
    default_row = daily_sketches.sparkSession.sql(
        "SELECT 'all' AS level, '' AS name, 0L AS signal_count"
    )
    return (
        daily_sketches.unionByName(default_row, allowMissingColumns=True)
        .groupBy("level", "name")
        .agg(
            F.sum("signal_count").alias("signal_count"),
            F.hll_sketch_estimate(F.hll_union_agg("apps")).alias("app_estimate"),
        )
    )
