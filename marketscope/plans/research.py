"""Research jobs for choosing what to build: an original app, an improved clone, a direct clone or a niche app."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.analysis import big_tech, niches, opportunity, screens
from marketscope.analysis.catalog import (
    ARCHIVE_DATE,
    passes_loose_cleaning,
    add_cleaning_flags,
)
from marketscope.analysis.condensed import WEIGHT_COLUMN
from marketscope.analysis.inputs import MarketData
from marketscope.functions.parsing import ISO_ONLY
from marketscope.operators.joins import union_with_label
from marketscope.sources.scratch import lazy_checkpoint, staging
from marketscope.sources.store import TableSource, Store

_SCREENED_COLUMNS = [
    "app_id",
    "title",
    "developer",
    "genre",
    "min_installs",
    "score",
    "reviews",
    "free",
    "updated_at",
]


def _build_cleaning_tables(
    data: MarketData, cleaning_flag: str
) -> dict[str, TableSource]:
    """Return builders for the cleaning funnel and big tech's per-genre share of the clean rows, sharing one scan."""
    flagged_apps = add_cleaning_flags(data.flagged_by_substring(data.both))
    grouped = flagged_apps.groupBy(
        "snapshot",
        "genre",
        "min_installs",
        "strict_clean",
        "loose_clean",
        *big_tech.FLAG_COLUMNS,
    )
    counts = lazy_checkpoint(
        lambda: grouped.count().withColumnRenamed("count", WEIGHT_COLUMN)
    )
    return {
        "cleaning_funnel": lambda: big_tech.cleaning_funnel(counts()),
        "big_tech_share": lambda: big_tech.compute_share_by_genre(
            counts().where(cleaning_flag)
        ).where("big_tech_apps > 0"),
    }


def _prepare_screening_input(
    data: MarketData, min_installs: int
) -> Callable[[], DataFrame]:
    """Lazily checkpoint the clean archive apps with at least ``min_installs``, flagged once for all a job's screens."""
    eligible_apps = data.archive.where(
        passes_loose_cleaning() & (F.col("min_installs") >= min_installs)
    )
    return lazy_checkpoint(
        lambda: data.flagged_by_substring(eligible_apps.select(_SCREENED_COLUMNS))
    )


def run_original_ideas(
    spark: SparkSession, input_dir: str, output_dir: str, *, min_apps: int = 200
) -> Store:
    """Recommend genres for an original app and write each signal used in the recommendation.

    A genre is a candidate if it has at least ``min_apps`` established indie apps in the archive.
    """
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    # All signals derive from these two genre-level aggregates, so each catalog is scanned only once for them.
    archive_profile = lazy_checkpoint(
        lambda: opportunity.score_profile(data.established_indies(data.archive))
    )
    live_demand = lazy_checkpoint(
        lambda: opportunity.genre_demand(data.established_indies(data.live))
    )
    genre_quality = lazy_checkpoint(
        lambda: opportunity.underserved_genres(archive_profile(), min_apps)
    )
    store.commit(
        replace={
            **_build_cleaning_tables(data, "strict_clean"),
            "genre_quality": genre_quality,
            "underserved_genres": lambda: genre_quality().where("underserved"),
            "niche_genres": lambda: genre_quality().where("niche_rank <= 20"),
            "growing_genres": lambda: opportunity.growing_genres(
                archive_profile(), live_demand(), min_apps
            ),
            "no_clear_winner_genres": lambda: opportunity.no_clear_winner(
                archive_profile()
            ),
            "recommendation": lambda: opportunity.build_recommendation(
                archive_profile(), live_demand(), min_apps
            ),
        }
    )
    return store


def run_clone_improve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    as_of: str = ARCHIVE_DATE.isoformat(),
    date_formats: Sequence[str] = ISO_ONLY,
) -> Store:
    """Shortlist popular apps that are poorly rated or abandoned, and write their breakdown by genre.

    Time since the last update is measured up to ``as_of``, which should be the archive's snapshot date.
    """
    data = MarketData(spark, input_dir, date_formats)
    store = Store(spark, output_dir)
    flagged_apps = _prepare_screening_input(data, screens.SAMPLE_MIN_INSTALLS)
    poorly_rated = lazy_checkpoint(
        lambda: screens.find_poorly_rated_apps(flagged_apps())
    )
    abandoned = lazy_checkpoint(
        lambda: screens.find_abandoned_apps(flagged_apps(), date.fromisoformat(as_of))
    )
    store.commit(
        replace={
            **_build_cleaning_tables(data, "loose_clean"),
            "clone_candidates": lambda: screens.rank_poorly_rated(poorly_rated()),
            "stale_apps": lambda: screens.rank_abandoned(abandoned()),
            "genre_leaders": lambda: screens.find_genre_leaders(
                data.flagged_by_substring(data.live)
            ),
            "unhappy_demand": lambda: screens.unhappy_demand(flagged_apps()),
            "scatter_sample": lambda: screens.sample_apps(flagged_apps()),
            "screens_by_genre": lambda: screens.screens_by_genre(
                union_with_label(
                    "screen", {"clone": poorly_rated(), "stale": abandoned()}
                )
            ),
            "shortlist": lambda: screens.build_improvement_shortlist(
                poorly_rated(), abandoned()
            ),
        }
    )
    return store


def run_direct_clone(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Shortlist simple, proven indie apps to replicate, and write summaries of their common traits."""
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    flagged_apps = _prepare_screening_input(data, screens.POPULAR_MIN_INSTALLS)
    proven_apps = lazy_checkpoint(lambda: screens.find_proven_apps(flagged_apps()))
    store.commit(
        replace={
            "big_tech_benchmark": lambda: screens.big_tech_benchmark(flagged_apps()),
            "candidates": proven_apps,
            "candidates_by_genre": lambda: screens.summarize_by_genre(proven_apps()),
            "candidates_by_effort": lambda: screens.summarize_by_effort(proven_apps()),
            "validated_genres": lambda: screens.validated_genres(flagged_apps()),
            "title_keywords": lambda: screens.title_keywords(flagged_apps()),
            "shortlist": lambda: screens.build_replication_shortlist(proven_apps()),
        }
    )
    return store


def run_keyword_niches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    min_overlap: float = 0.1,
    min_apps: int = 20,
) -> Store:
    """Cluster search keywords into niches by their shared indie apps, and give each niche an opportunity score.

    Two keywords are linked if they share at least a ``min_overlap`` fraction of their apps. Only niches with at least
    ``min_apps`` apps are scored.
    """
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    with staging(spark) as stage:
        indie_apps = stage(
            big_tech.filter_indie_apps(data.flagged(data.live)).select(
                "app_id", "min_installs", "score"
            )
        )
        keyword_apps = stage(niches.get_keyword_apps(data.signals, indie_apps))
        keyword_clusters = stage(niches.cluster_keywords(keyword_apps, min_overlap))
        niche_apps = stage(niches.get_niche_apps(keyword_apps, keyword_clusters))
        scored_niches = niches.score_niches(
            stage(
                niches.compute_niche_stats(
                    keyword_clusters, niche_apps, indie_apps, min_apps
                )
            )
        )
        store.commit(
            replace={
                "keyword_niches": keyword_clusters,
                "niche_apps": niche_apps,
                "niches": scored_niches,
            }
        )
    return store
