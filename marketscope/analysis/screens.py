"""App-level screens for poorly rated or abandoned apps to rebuild, proven apps to replicate, and outliers.

A screen filters the catalog and adds a score column. ``rank_poorly_rated`` and ``rank_abandoned`` rank all matching
rows, while the shortlists keep only the top rows. A ``flagged_apps`` argument expects a catalog with big-tech flags
from substring matching.
"""

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import (
    ARCHIVE_DATE,
    passes_loose_cleaning,
    with_update_age,
)
from marketscope.functions.labels import get_matching_labels
from marketscope.functions.numeric import summary_window, is_true, log_count
from marketscope.functions.text import tokenize
from marketscope.operators.joins import fill_grid
from marketscope.operators.ranking import (
    first_per_key,
    descending_order,
    row_number_over,
    rank_all,
    top_k,
)
from marketscope.operators.sampling import repeatable_sample

# Genres simple enough for a small team, grouped by build effort.
EFFORT_GENRES = {
    "LOW": ("Tools", "Utilities", "Personalization", "Weather"),
    "MEDIUM": ("Productivity", "Finance", "Photography", "Health & Fitness"),
    "HIGH": ("Lifestyle", "Shopping", "Travel & Local", "Food & Drink"),
}
SIMPLE_GENRES = tuple(genre for genres in EFFORT_GENRES.values() for genre in genres)
# Genres and stop words for title keyword extraction.
KEYWORD_GENRES = (
    "Tools",
    "Productivity",
    "Finance",
    "Health & Fitness",
    "Photography",
    "Shopping",
)
STOP_WORDS = ("best", "easy", "free", "from", "lite", "with", "your")
# Minimum installs for sampling and keyword extraction. No other screen in their respective jobs has a lower threshold.
SAMPLE_MIN_INSTALLS = 10_000
POPULAR_MIN_INSTALLS = 500_000
# Maximum number of genres in each screen's summary. Unlisted screens have no limit.
SUMMARY_GENRE_LIMITS = {"clone": 15, "stale": 12}
# SQL predicates on the catalog that identify anomalous listings.
OUTLIER_RULES = {
    "viral_but_poor": "min_installs >= 1000000 AND score > 0 AND score < 3.5",
    "inflated_rating": "score >= 4.9 AND ratings <= 50",
    "overpriced": "marked_paid AND price > 20 AND min_installs < 1000",
}

# App columns included in screen results. Also used as tie-breakers, in this order.
_APP_COLUMNS = ("app_id", "title", "developer", "genre", "min_installs", "score")


def _meets_thresholds(min_installs: int, min_score: float) -> Column:
    return (F.col("min_installs") >= min_installs) & (F.col("score") >= min_score)


def _filter_clean_indie_apps(flagged_apps: DataFrame, condition: Column) -> DataFrame:
    """Filter to clean indie apps matching ``condition``. Name matching runs last: it is costliest and least selective."""
    return flagged_apps.where(passes_loose_cleaning() & condition & F.col("is_indie"))


def is_poorly_rated(min_installs: int = 100_000, score_ceiling: float = 3.5) -> Column:
    """Match popular apps with a low score, excluding those at one star or below as not worth rebuilding."""
    return (
        (F.col("min_installs") >= min_installs)
        & (F.col("score") > 1)
        & (F.col("score") < score_ceiling)
    )


def is_abandoned(
    min_installs: int = 500_000, min_score: float = 3.0, min_months: float = 24.0
) -> Column:
    """Match popular, adequately rated apps not updated for at least ``min_months``. Requires ``with_update_age``."""
    return _meets_thresholds(min_installs, min_score) & (
        F.col("months_stale") >= min_months
    )


def is_proven(
    min_installs: int = 1_000_000,
    min_score: float = 4.2,
    genres: Sequence[str] = SIMPLE_GENRES,
) -> Column:
    """Match free, widely installed, well-rated apps in the given genres."""
    return (
        F.col("free")
        & _meets_thresholds(min_installs, min_score)
        & F.col("genre").isin(*genres)
    )


def classify_build_effort(
    effort_genres: Mapping[str, Sequence[str]] = EFFORT_GENRES,
) -> Column:
    """Map an app's genre to its build effort level. Unlisted genres default to ``HIGH``."""
    genre = F.col("genre")
    return (
        F.when(genre.isin(*effort_genres["LOW"]), "LOW")
        .when(genre.isin(*effort_genres["MEDIUM"]), "MEDIUM")
        .otherwise("HIGH")
    )


def find_poorly_rated_apps(flagged_apps: DataFrame, **thresholds: float) -> DataFrame:
    """Find indie apps matching ``is_poorly_rated``. More installs and a lower score increase ``clone_score``."""
    clone_score = log_count("min_installs") * (4 - F.col("score"))
    poorly_rated = _filter_clean_indie_apps(flagged_apps, is_poorly_rated(**thresholds))
    return poorly_rated.select(
        *_APP_COLUMNS, "reviews", clone_score.alias("clone_score")
    )


def find_abandoned_apps(
    flagged_apps: DataFrame, as_of: date = ARCHIVE_DATE, **thresholds: float
) -> DataFrame:
    """Find indie apps matching ``is_abandoned``. ``stale_score`` increases with installs and months since update."""
    stale_score = log_count("min_installs") * F.col("months_stale")
    abandoned = _filter_clean_indie_apps(
        with_update_age(flagged_apps, as_of), is_abandoned(**thresholds)
    )
    return abandoned.select(
        *_APP_COLUMNS, "months_stale", stale_score.alias("stale_score")
    )


def find_proven_apps(
    flagged_apps: DataFrame, genres: Sequence[str] = SIMPLE_GENRES, **thresholds: float
) -> DataFrame:
    """Find indie apps matching ``is_proven`` and add their ``clone_appeal`` and build ``effort``."""
    clone_appeal = log_count("min_installs") * F.col("score")
    proven = _filter_clean_indie_apps(
        flagged_apps, is_proven(genres=genres, **thresholds)
    )
    return proven.select(
        *_APP_COLUMNS,
        clone_appeal.alias("clone_appeal"),
        classify_build_effort().alias("effort"),
    )


def rank_poorly_rated(poorly_rated: DataFrame) -> DataFrame:
    """Rank all rows from ``find_poorly_rated_apps`` by descending ``clone_score``."""
    return rank_all(
        poorly_rated, descending_order("clone_score", *_APP_COLUMNS, "reviews")
    )


def rank_abandoned(abandoned: DataFrame) -> DataFrame:
    """Rank all rows from ``find_abandoned_apps`` by descending ``stale_score``."""
    return rank_all(abandoned, descending_order("stale_score", *_APP_COLUMNS))


def build_improvement_shortlist(
    poorly_rated: DataFrame,
    abandoned: DataFrame,
    poorly_rated_limit: int = 40,
    abandoned_limit: int = 20,
    k: int = 30,
) -> DataFrame:
    """Return the top poorly rated apps followed by the top abandoned apps, deduplicated by title, with a ``reason``."""

    def select_top_apps(
        apps: DataFrame, score_col: str, limit: int, priority: int, reason: str
    ) -> DataFrame:
        ranked = top_k(
            apps,
            descending_order(score_col, "app_id", "title", "genre", "score", "reviews"),
            limit,
        )
        sort_key = F.struct(F.lit(priority).alias("list"), "rank").alias("slot")
        return ranked.select(
            *_APP_COLUMNS, "reviews", F.lit(reason).alias("reason"), sort_key
        ).drop("developer")

    abandoned_aligned = abandoned.withColumn("reviews", F.lit(None).cast("bigint"))
    candidates = select_top_apps(
        poorly_rated,
        "clone_score",
        poorly_rated_limit,
        1,
        "High installs + poor rating",
    ).union(
        select_top_apps(
            abandoned_aligned,
            "stale_score",
            abandoned_limit,
            2,
            "Abandoned (2+ years no update)",
        )
    )
    return top_k(
        first_per_key(candidates, ["title"], ["slot"]).select(candidates.columns),
        ["slot"],
        k,
    ).drop("slot")


def build_replication_shortlist(proven: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` rows from ``find_proven_apps`` by ``clone_appeal``."""
    return top_k(proven, descending_order("clone_appeal", *_APP_COLUMNS), k)


def _summarize_apps(apps: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    aggs = {
        "app_count": F.count("*"),
        "avg_installs": F.avg("min_installs"),
        "avg_score": F.avg("score"),
        **extra_aggs,
    }
    return apps.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])


def summarize_by_genre(apps: DataFrame) -> DataFrame:
    """Compute app count, mean installs and mean score per genre for one screen's results."""
    return _summarize_apps(apps, "genre")


def summarize_by_effort(proven: DataFrame) -> DataFrame:
    """Compute the count, mean installs and mean score of proven apps per effort level, with nulls for empty levels."""
    return fill_grid(
        _summarize_apps(proven, "effort"),
        [{"effort": level} for level in EFFORT_GENRES],
        ["effort"],
    )


def _explode_matching_rules(
    apps: DataFrame, output_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per app and matching rule, using a single scan."""
    return apps.where(reduce(operator.or_, rules.values())).withColumn(
        output_col, F.explode(get_matching_labels(rules))
    )


def apply_all_screens(flagged_apps: DataFrame, as_of: date = ARCHIVE_DATE) -> DataFrame:
    """Return one row per indie app and matching ``screen``: poorly rated ('clone'), abandoned ('stale'), proven ('gold')."""
    screens = {"clone": is_poorly_rated(), "stale": is_abandoned(), "gold": is_proven()}
    return _explode_matching_rules(
        with_update_age(flagged_apps.where(passes_loose_cleaning()), as_of),
        "screen",
        screens,
    ).where("is_indie")


def screens_by_genre(screened_apps: DataFrame) -> DataFrame:
    """Summarize the top genres by app count for each ``screen``, including mean months stale for abandoned apps."""
    screen = F.col("screen")
    genres = _summarize_apps(
        screened_apps,
        "screen",
        "genre",
        avg_months=F.avg(F.when(screen == "stale", F.col("months_stale"))),
    )
    ranked = genres.withColumn(
        "rank", row_number_over(descending_order("app_count", "genre"), ["screen"])
    )
    for name, limit in SUMMARY_GENRE_LIMITS.items():
        ranked = ranked.where((screen != name) | (F.col("rank") <= limit))
    return ranked.drop("rank")


def find_genre_leaders(
    flagged_apps: DataFrame, min_installs: int = 10_000, weak_threshold: float = 4.0
) -> DataFrame:
    """Find each genre's most installed indie app, and rank those scoring below ``weak_threshold`` by installs."""
    candidates = _filter_clean_indie_apps(
        flagged_apps, F.col("min_installs") >= min_installs
    ).select(*_APP_COLUMNS, "reviews")
    leaders = first_per_key(candidates, ["genre"], [-F.col("min_installs"), "app_id"])
    is_weak = F.col("score") < weak_threshold
    weak_rank = F.when(
        is_weak,
        row_number_over([is_weak.desc(), *descending_order("min_installs", "genre")]),
    )
    return leaders.withColumns({"is_weak": is_weak, "weak_rank": weak_rank})


def validated_genres(
    flagged_apps: DataFrame,
    min_installs: int = 1_000_000,
    min_score: float = 4.0,
    min_apps: int = 5,
) -> DataFrame:
    """Find genres where at least ``min_apps`` indie apps meet the install and score thresholds, ranked by app count."""
    successful_apps = _filter_clean_indie_apps(
        flagged_apps, _meets_thresholds(min_installs, min_score)
    )
    genres = _summarize_apps(
        successful_apps, "genre", total_installs=F.sum("min_installs")
    )
    return genres.where(F.col("app_count") >= min_apps).select(
        row_number_over(descending_order("app_count", "genre")).alias("rank"),
        "genre",
        F.col("app_count").alias("winners"),
        "avg_score",
        "avg_installs",
        "total_installs",
    )


def unhappy_demand(
    catalog: DataFrame,
    min_installs: int = 100_000,
    score_ceiling: float = 3.5,
    k: int = 15,
) -> DataFrame:
    """Return the top ``k`` genres by total installs of popular, poorly rated apps, including big-tech apps."""
    poorly_rated = catalog.where(
        passes_loose_cleaning()
        & (F.col("min_installs") >= min_installs)
        & (F.col("score") < score_ceiling)
    )
    genres = _summarize_apps(
        poorly_rated, "genre", total_installs=F.sum("min_installs")
    ).drop("avg_installs")
    return top_k(genres, descending_order("total_installs", "genre"), k)


def title_keywords(
    flagged_apps: DataFrame,
    genres: Sequence[str] = KEYWORD_GENRES,
    stop_words: Sequence[str] = STOP_WORDS,
    k: int = 12,
) -> DataFrame:
    """Return the ``k`` most frequent words of four or more letters in the titles of each genre's proven indie apps.

    A genre with no such apps falls back to all of its popular, well-rated apps, including big-tech apps. Both groups
    are counted in a single scan, and the fallback is resolved after selecting each group's top words.
    """
    popular_apps = flagged_apps.where(
        F.col("genre").isin(*genres)
        & F.col("title").isNotNull()
        & _meets_thresholds(POPULAR_MIN_INSTALLS, 4.0)
    )
    is_proven_indie = is_true(is_proven(genres=genres) & F.col("is_indie"))
    # explode_outer emits a null word for a title with no tokens, so its group still counts as non-empty.
    word_counts = (
        popular_apps.withColumn("proven", is_proven_indie)
        .select(
            "genre",
            "proven",
            F.explode_outer(tokenize("title", 4, stop_words)).alias("word"),
        )
        .groupBy("genre", "proven", "word")
        .agg(F.count("word").alias("word_count"))
    )
    top_words = top_k(
        word_counts, descending_order("word_count", "word"), k, by=["genre", "proven"]
    )
    return (
        top_words.withColumn(
            "has_proven", F.max("proven").over(summary_window("genre"))
        )
        .where("proven = has_proven AND word IS NOT NULL")
        .select("genre", "rank", "word", "word_count")
    )


def big_tech_benchmark(
    flagged_apps: DataFrame, min_installs: int = 50_000_000, k: int = 15
) -> DataFrame:
    """Return the ``k`` most installed big-tech apps, as a reference for what to avoid competing with."""
    big_tech_apps = flagged_apps.where(
        passes_loose_cleaning()
        & (F.col("min_installs") >= min_installs)
        & F.col("is_big_tech")
    )
    return top_k(
        big_tech_apps.select(*_APP_COLUMNS),
        descending_order("min_installs", *_APP_COLUMNS),
        k,
    )


def sample_apps(
    catalog: DataFrame,
    size: int = 10_000,
    seed: int = 42,
    min_installs: int = SAMPLE_MIN_INSTALLS,
) -> DataFrame:
    """Return a deterministic sample of established apps, small enough for a scatter plot."""
    eligible_apps = catalog.where(
        passes_loose_cleaning() & (F.col("min_installs") >= min_installs)
    )
    return repeatable_sample(
        eligible_apps.select("app_id", "title", "genre", "min_installs", "score"),
        size,
        seed,
    )


def find_outliers(
    catalog: DataFrame, rules: Mapping[str, str] = OUTLIER_RULES
) -> DataFrame:
    """Return one row per app and matching outlier rule (by default: viral but poor, inflated rating or overpriced)."""
    conditions = {name: F.expr(condition) for name, condition in rules.items()}
    return _explode_matching_rules(catalog, "rule", conditions).select(
        "rule", *_APP_COLUMNS, "ratings", "reviews", "price"
    )
