"""Market structure: size, competition and concentration of the store and its genres, and changes between snapshots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.big_tech import explode_scopes
from marketscope.analysis.catalog import SNAPSHOTS, filter_known_genre
from marketscope.analysis.condensed import (
    BUSINESS_MODEL_COLUMNS,
    WeightedAggregator,
    preaggregate_catalog,
)
from marketscope.analysis.installs import (
    aggregate_install_buckets,
    compute_install_profile,
    summarize_install_buckets,
)
from marketscope.functions.numeric import (
    summary_window,
    positive_or_null,
    share_of_total,
    total,
)
from marketscope.operators.distributions import count_frequencies
from marketscope.operators.joins import fill_grid
from marketscope.operators.order_stats import run_quantile, build_sorted_runs
from marketscope.operators.ranking import (
    first_per_key,
    descending_order,
    row_number_over,
    top_k,
)

# An HLL sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14
# Grouping columns of the pre-aggregated catalog views used for the headline metrics.
HEADLINE_VIEWS = {
    "genres": ["genre", "min_installs", *BUSINESS_MODEL_COLUMNS],
    "years": ["released_year", "min_installs", *BUSINESS_MODEL_COLUMNS],
    "scores": ["score"],
}


def compute_headline_metrics(
    catalog: DataFrame, snapshots: Sequence[str] = SNAPSHOTS
) -> DataFrame:
    """Return one row per snapshot with its size, business model, rating, install and release year metrics."""
    # Count distinct developers separately so that their shuffle carries only IDs, not every partial sum.
    developers = catalog.select("snapshot", "developer_id").distinct()
    return compute_headline_metrics_from_views(
        preaggregate_catalog(catalog, HEADLINE_VIEWS), developers, snapshots
    )


def compute_headline_metrics_from_views(
    views: Mapping[str, DataFrame], developers: DataFrame, snapshots: Sequence[str]
) -> DataFrame:
    """Compute the headline metrics from the pre-aggregated ``HEADLINE_VIEWS``.

    ``developers`` must have one row per snapshot and ``developer_id``.
    """
    years_view = views["years"]
    aggregator = WeightedAggregator(views["years"])
    grouped_scores = (
        views["scores"]
        .dropna(subset="score")
        .groupBy("snapshot", F.col("score").alias("value"))
    )
    score_runs = build_sorted_runs(
        grouped_scores.agg(aggregator.count().alias("run_rows")), ["snapshot"]
    )
    metric_dfs = [
        developers.groupBy("snapshot").agg(
            F.count("developer_id").alias("developer_count")
        ),
        views["genres"]
        .groupBy("snapshot")
        .agg(F.countDistinct("genre").alias("genre_count")),
        score_runs.groupBy("snapshot").agg(run_quantile(0.5).alias("median_score")),
        years_view.groupBy("snapshot").agg(
            aggregator.yes_percent("free").alias("pct_free"),
            aggregator.yes_percent("contains_ads").alias("pct_ads"),
            aggregator.yes_percent("in_app_purchases").alias("pct_iap"),
            aggregator.mean("score").alias("avg_score"),
            aggregator.mean(positive_or_null("score")).alias("rated_avg_score"),
            F.min("released_year").alias("first_year"),
            F.max("released_year").alias("last_year"),
        ),
    ]
    metrics = compute_install_profile(years_view, ["snapshot"])
    for metric_df in metric_dfs:
        metrics = metrics.join(metric_df, "snapshot", "left")
    count_columns = ["app_count", "developer_count", "genre_count"]
    filled = fill_grid(
        metrics,
        [{"snapshot": name} for name in snapshots],
        ["snapshot"],
        [*count_columns, "total_installs"],
    )
    return filled.selectExpr(
        "snapshot",
        *count_columns,
        *["pct_free", "100 - pct_free AS pct_paid", "pct_ads", "pct_iap"],
        *["avg_score", "median_score", "rated_avg_score"],
        *["median_installs", "total_installs", "first_year", "last_year"],
    )


def compare_snapshots(headlines: DataFrame) -> DataFrame:
    """Add ``score_direction`` to the live headline row, indicating whether the mean score exceeds the archive's."""
    archive_score = F.max(
        F.when(F.col("snapshot") == "archive", F.col("avg_score"))
    ).over(summary_window())
    direction = F.when(F.col("avg_score") > archive_score, "risen").otherwise("fallen")
    return headlines.withColumn(
        "score_direction", F.when(F.col("snapshot") == "live", direction)
    )


def build_genre_mean_columns(rated_only: bool = False) -> dict[str, Column]:
    """Return the expressions that ``genre_stats`` averages, keyed by output column name."""
    return {
        "avg_score": positive_or_null("score") if rated_only else F.col("score"),
        "free_share": F.col("free"),
        "ads_share": F.col("contains_ads"),
        "iap_share": F.col("in_app_purchases"),
        "avg_paid_price": F.when(~F.col("free"), F.col("price")),
    }


def genre_stats(catalog: DataFrame, rated_only: bool = False) -> DataFrame:
    """Compute competition, demand, quality, monetization and the top three apps' share of installs per genre.

    The mean score counts unrated apps as 0 unless ``rated_only`` is set.
    """
    return compute_install_profile(
        filter_known_genre(catalog), ["genre"], build_genre_mean_columns(rated_only)
    )


def compute_scoped_genre_stats(
    flagged_catalog: DataFrame, rated_only: bool = False
) -> DataFrame:
    """Compute genre stats per snapshot and scope, exploding scopes after aggregation so that one scan serves all."""
    buckets = aggregate_install_buckets(
        filter_known_genre(flagged_catalog),
        ["snapshot", "is_indie", "genre"],
        build_genre_mean_columns(rated_only),
    )
    return summarize_install_buckets(
        explode_scopes(buckets), ["snapshot", "scope", "genre"]
    )


def flag_matrix_genres(
    stats: DataFrame, archive_min_apps: int = 3000, live_genres: int = 15
) -> DataFrame:
    """Flag the genres in the ``compute_scoped_genre_stats`` output that are large enough for the opportunity matrix."""
    is_top_genre = (
        row_number_over(descending_order("app_count", "genre"), ["snapshot", "scope"])
        <= live_genres
    )
    in_matrix = F.when(
        F.col("snapshot") == "archive", F.col("app_count") >= archive_min_apps
    ).otherwise(is_top_genre)
    return stats.withColumn("in_matrix", in_matrix)


def opportunity_matrix(
    stats: DataFrame, archive_min_apps: int = 3000, live_genres: int = 15
) -> DataFrame:
    """Return competition (app count), demand (median installs) and concentration (percent) for the larger genres."""
    matrix_genres = flag_matrix_genres(stats, archive_min_apps, live_genres).where(
        "in_matrix"
    )
    return matrix_genres.selectExpr(
        "snapshot",
        "scope",
        "genre",
        "app_count",
        "median_installs",
        "cr3_share * 100 AS cr3_pct",
    )


def largest_genres(catalog: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` genres by app count, breaking ties by name."""
    genre_counts = (
        filter_known_genre(catalog)
        .groupBy("genre")
        .agg(WeightedAggregator(catalog).count().alias("app_count"))
    )
    return genre_counts.orderBy(descending_order("app_count", "genre")).limit(k)


def filter_to_largest_genres(catalog: DataFrame, k: int) -> DataFrame:
    """Filter the catalog to the ``k`` largest genres."""
    return catalog.join(F.broadcast(largest_genres(catalog, k)), "genre", "left_semi")


def count_apps_by_genre(catalog: DataFrame) -> DataFrame:
    """Return ``app_count`` per snapshot and genre."""
    return (
        filter_known_genre(catalog)
        .groupBy("snapshot", "genre")
        .agg(F.count("*").alias("app_count"))
    )


def most_crowded(sizes: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` largest genres per snapshot from the output of ``count_apps_by_genre``."""
    return top_k(
        sizes.select("snapshot", "genre", "app_count"),
        descending_order("app_count", "genre"),
        k,
        ["snapshot"],
    )


def genre_presence(sizes: DataFrame) -> DataFrame:
    """Pivot the output of ``count_apps_by_genre`` to one row per genre with ``archive_apps`` and ``live_apps``."""
    return sizes.groupBy("genre").agg(
        *[
            total(F.when(F.col("snapshot") == name, F.col("app_count"))).alias(
                f"{name}_apps"
            )
            for name in SNAPSHOTS
        ]
    )


def share_shift(sizes: DataFrame, movers: int = 6) -> DataFrame:
    """Compute the change in each genre's percentage of apps between snapshots and flag the top gainers and losers.

    Genres present in only one snapshot count towards the totals but are excluded from the output.
    """
    shares = genre_presence(sizes).withColumns(
        {f"{s}_pct": share_of_total(f"{s}_apps") * 100 for s in SNAPSHOTS}
    )
    delta = F.col("live_pct") - F.col("archive_pct")
    return shares.where("archive_apps > 0 AND live_apps > 0").select(
        "genre",
        "archive_pct",
        "live_pct",
        delta.alias("delta"),
        (row_number_over(descending_order(delta, "genre")) <= movers).alias(
            "top_gainer"
        ),
        (row_number_over([delta, "genre"]) <= movers).alias("top_loser"),
    )


def compute_genre_saturation(catalog: DataFrame, min_rated: int = 100) -> DataFrame:
    """Compute supply, demand and rating per genre, and assign quadrants split at the median competition and demand.

    ``benchmark_score`` is the unweighted mean score of the genres with at least ``min_rated`` rated apps.
    """
    aggregator = WeightedAggregator(catalog)
    genre_stats = (
        filter_known_genre(catalog)
        .groupBy("genre")
        .agg(
            aggregator.count().alias("app_count"),
            aggregator.total("min_installs").alias("total_installs"),
            aggregator.mean("min_installs").alias("avg_installs"),
            aggregator.mean(positive_or_null("score")).alias("avg_score"),
            aggregator.yes_percent("free").alias("pct_free"),
            aggregator.yes_percent("in_app_purchases").alias("pct_iap"),
            aggregator.count(F.col("score") > 0).alias("rated"),
        )
    )
    high_competition, high_demand = (
        F.col(name) >= F.median(name).over(summary_window())
        for name in ("app_count", "avg_installs")
    )
    quadrant = (
        F.when(high_demand & high_competition, "Saturated")
        .when(high_demand, "Opportunity")
        .when(~high_demand & ~high_competition, "Niche")
        .otherwise("Crowded & Weak")
    )
    benchmark = F.avg(F.when(F.col("rated") >= min_rated, F.col("avg_score"))).over(
        summary_window()
    )
    return genre_stats.withColumns(
        {"benchmark_score": benchmark, "quadrant": quadrant}
    ).drop("rated")


def approximate_genre_profile(catalog: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate distinct developers and percentiles per genre.

    Fixed-size sketches need only one scan and one small shuffle. A percentile's rank error is at most
    1 / ``accuracy`` of the genre's row count.
    """
    review_percentiles = F.percentile_approx("reviews", [0.5, 0.9, 0.99], accuracy)
    return (
        filter_known_genre(catalog)
        .groupBy("genre")
        .agg(
            F.count("*").alias("app_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("developer_id", SKETCH_BITS)).alias(
                "developer_estimate"
            ),
            F.percentile_approx("min_installs", 0.5, accuracy).alias("median_installs"),
            *[
                review_percentiles[index].alias(f"reviews_{name}")
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )


def top_apps(catalog: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` apps by installs, breaking ties by rating count."""
    apps = catalog.select(
        "app_id", "title", "genre", "min_installs", "ratings", "score"
    )
    return top_k(
        apps,
        [F.desc_nulls_last("min_installs"), *descending_order("ratings", "app_id")],
        k,
    )


def get_top_genres(catalog: DataFrame, k: int = 25) -> DataFrame:
    """Return the ``k`` largest genres with their mean score. Apps without a genre form their own group."""
    genre_stats = catalog.groupBy("genre").agg(
        F.avg("score").alias("score"), F.count("*").alias("app_count")
    )
    return top_k(genre_stats, descending_order("app_count", "genre"), k)


def content_rating_mix(catalog: DataFrame) -> DataFrame:
    """Return the count and percentage of apps per content rating."""
    counts = count_frequencies(catalog, "content_rating").withColumnRenamed(
        "row_count", "app_count"
    )
    return counts.withColumn("pct", share_of_total("app_count") * 100)


def summarize_audience_segments(catalog: DataFrame) -> DataFrame:
    """Aggregate size, score and installs per content rating (level 'rating') and per genre in it (level 'genre')."""
    aggregator = WeightedAggregator(catalog)
    segments = (
        catalog.where(F.col("content_rating").isNotNull())
        .groupingSets(
            [["content_rating"], ["content_rating", "genre"]], "content_rating", "genre"
        )
        .agg(
            F.when(F.grouping("genre") == 1, "rating")
            .otherwise("genre")
            .alias("level"),
            aggregator.count().alias("app_count"),
            aggregator.mean(positive_or_null("score")).alias("avg_score"),
            aggregator.total("min_installs").alias("total_installs"),
            aggregator.mean("min_installs").alias("avg_installs"),
        )
    )
    is_rating_level = F.col("level") == "rating"
    share = F.when(is_rating_level, share_of_total("app_count", "level")).otherwise(
        share_of_total("app_count", "level", "content_rating")
    )
    labelled = segments.withColumns(
        {
            "pct": share * 100,
            "genre": F.when(is_rating_level, "").otherwise(F.col("genre")),
        }
    )
    return filter_known_genre(labelled).select(
        "level",
        "content_rating",
        "genre",
        "app_count",
        "pct",
        "avg_score",
        "total_installs",
        "avg_installs",
    )


def diff_snapshots(archive: DataFrame, live: DataFrame) -> DataFrame:
    """Full outer join the snapshots on ``app_id`` and compute install, score and genre changes for apps in both.

    The archive is deduplicated by ``app_id``, keeping the row with the most installs, then the highest score.
    """

    def nulls_last(*columns: Column) -> list[Column]:
        return [
            sort_key for column in columns for sort_key in (column.isNull(), column)
        ]

    def prepare_join_side(df: DataFrame, snapshot: str) -> DataFrame:
        renamed = df.toDF(
            "app_id", f"{snapshot}_genre", f"{snapshot}_installs", f"{snapshot}_score"
        )
        return renamed.withColumn(f"in_{snapshot}", F.lit(True))

    diff_columns = ["app_id", "genre", "min_installs", "score"]
    dedup_order = nulls_last(-F.col("min_installs"), -F.col("score"), F.col("genre"))
    deduped_archive = prepare_join_side(
        first_per_key(archive.select(diff_columns), ["app_id"], dedup_order), "archive"
    )
    return deduped_archive.join(
        prepare_join_side(live.select(diff_columns), "live"), "app_id", "full"
    ).selectExpr(
        "app_id",
        "if(in_live, if(in_archive, 'both', 'live_only'), 'archive_only') AS presence",
        *[
            f"{snapshot}_{name}"
            for name in ("genre", "installs", "score")
            for snapshot in SNAPSHOTS
        ],
        "live_installs - archive_installs AS installs_change",
        "if(archive_score > 0 AND live_score > 0, live_score - archive_score, NULL) AS score_change",
        "archive_genre != live_genre AS genre_changed",
    )
