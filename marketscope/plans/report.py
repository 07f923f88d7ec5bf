"""Market report pipeline: builds the base tables, then the nine standard sections and any custom sections.

Each table declares its inputs. Later runs reuse tables that are complete and up to date, so new market data rebuilds
only the tables that depend on it, and an interrupted run resumes where it stopped.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from pkgutil import resolve_name
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.analysis import (
    big_tech,
    developers,
    geography,
    market,
    monetization,
    opportunity,
    ratings,
    timeline,
    visibility,
)
from marketscope.analysis.catalog import SNAPSHOTS
from marketscope.analysis.condensed import preaggregate_catalog
from marketscope.analysis.inputs import MarketData
from marketscope.plans.transforms import Transform, refresh_stale_tables
from marketscope.sources.schemas import TABLE_SCHEMAS
from marketscope.sources.scratch import run_once, lazy_checkpoint
from marketscope.sources.store import Store

_Builders = dict[str, Callable[[], DataFrame]]
_Step = Callable[[DataFrame], DataFrame]

_PER_SNAPSHOT_TABLES = (
    "genre_stats",
    "genre_stats_indie",
    "big_tech_share",
    "developer_portfolio",
    "developer_portfolio_indie",
)
BASE_TABLES = (
    *(f"{snapshot}_{name}" for snapshot in SNAPSHOTS for name in _PER_SNAPSHOT_TABLES),
    "archive_headline",
    "archive_score_histogram",
    "archive_release_trend",
    "archive_paid_prices",
    "live_apps",
    "live_signals",
    "live_country_stats",
    "live_opportunity",
)
# Headline metrics that the evolution section compares across snapshots.
_COMPARISON_METRICS = (
    "pct_free",
    "pct_paid",
    "pct_ads",
    "pct_iap",
    "avg_score",
    "rated_avg_score",
)


class Section(NamedTuple):
    """A report section. Its ``tables`` are stored, and referenced by other transforms, as ``<name>_<table>``."""

    name: str
    tables: Mapping[str, Transform]


def _snapshot_builders(snapshot: str, flagged_apps: DataFrame) -> _Builders:
    """Return builders for a snapshot's summary tables, using one scan for developers and one for everything else."""
    view_columns = market.HEADLINE_VIEWS | {
        "genres": [*market.HEADLINE_VIEWS["genres"], *big_tech.FLAG_COLUMNS]
    }
    views = run_once(lambda: preaggregate_catalog(flagged_apps, view_columns))
    genre_stats = lazy_checkpoint(
        lambda: market.compute_scoped_genre_stats(views()["genres"])
    )
    portfolios = lazy_checkpoint(lambda: developers.aggregate_portfolios(flagged_apps))
    builders = {
        "developer_portfolio": lambda: portfolios().where("scope = 'all'"),
        "headline": lambda: market.compute_headline_metrics_from_views(
            views(), portfolios().where("scope = 'all'"), [snapshot]
        ),
        "genre_stats": lambda: genre_stats().where("scope = 'all'"),
        "big_tech_share": lambda: big_tech.compute_share_by_genre(views()["genres"]),
        "genre_stats_indie": lambda: genre_stats().where("scope = 'indie'"),
        "developer_portfolio_indie": lambda: portfolios().where("scope = 'indie'"),
    }
    if snapshot == "archive":
        builders["score_histogram"] = lambda: ratings.score_histogram(views()["scores"])
        builders["release_trend"] = lambda: timeline.compute_release_trend(
            views()["years"]
        )
    return {f"{snapshot}_{name}": build for name, build in builders.items()}


def _archive_builders(data: MarketData) -> _Builders:
    return {
        **_snapshot_builders("archive", data.flagged(data.archive)),
        "archive_paid_prices": lambda: monetization.paid_prices(
            data.archive.where("marked_paid")
        ),
    }


def _live_builders(data: MarketData) -> _Builders:
    flagged_apps = data.flagged(data.live)
    builders = _snapshot_builders("live", flagged_apps)
    return {
        **builders,
        "live_apps": lambda: flagged_apps,
        "live_opportunity": lambda: opportunity.rank_genres(
            builders["live_genre_stats_indie"]()
        ),
    }


def _base_transforms(data: MarketData) -> dict[str, Transform]:
    """Return the base table transforms. A snapshot's tables read from ``data`` so that they can share scans."""

    def to_transforms(
        inputs: Sequence[str], builders: _Builders
    ) -> dict[str, Transform]:
        return {
            name: Transform(inputs, lambda *_, build=build: build())
            for name, build in builders.items()
        }

    return {
        **to_transforms(["archive_apps", "big_tech_names"], _archive_builders(data)),
        **to_transforms(["apps", "big_tech_names"], _live_builders(data)),
        "live_signals": Transform(["discovery_signals"], lambda signals: signals),
        "live_country_stats": Transform(["app_country_stats"], lambda stats: stats),
    }


def _transform_both_snapshots(build: _Step, *table_names: str) -> Transform:
    """Return a transform that applies ``build`` to the union of the named base tables from both snapshots."""
    inputs = [f"{snapshot}_{name}" for snapshot in SNAPSHOTS for name in table_names]
    return Transform(
        inputs, lambda *tables: build(reduce(DataFrame.unionByName, tables))
    )


def _transform_archive_with_live(
    build: _Step, table_name: str, compute_live: _Step
) -> Transform:
    """Return a transform over the union of an archive base table and its equivalent computed from the live apps."""
    return Transform(
        [f"archive_{table_name}", "live_apps"],
        lambda archive, live: build(archive.unionByName(compute_live(live))),
    )


def _transform_table(table_name: str, build: _Step) -> Transform:
    return Transform([table_name], build)


def _unpivot_comparison_metrics(headlines: DataFrame) -> DataFrame:
    return headlines.unpivot("snapshot", _COMPARISON_METRICS, "figure", "value")


def _filter_charted_years(trend: DataFrame) -> DataFrame:
    return trend.where(F.col("released_year").between(*timeline.CHART_YEAR_RANGE))


_DEVELOPER_PORTFOLIO_TABLES = ("developer_portfolio", "developer_portfolio_indie")
_STANDARD_TABLES = {
    "market": {
        "largest_genres": _transform_both_snapshots(market.most_crowded, "genre_stats"),
        "big_tech_genres": _transform_table(
            "archive_big_tech_share", lambda genres: genres.where("rank <= 15")
        ),
        "opportunity_matrix": _transform_both_snapshots(
            market.opportunity_matrix, "genre_stats", "genre_stats_indie"
        ),
        "share_shift": _transform_both_snapshots(
            market.share_shift, "genre_stats_indie"
        ),
    },
    "evolution": {
        "figures": _transform_both_snapshots(_unpivot_comparison_metrics, "headline"),
        "ratings": _transform_archive_with_live(
            ratings.rating_shift, "score_histogram", ratings.score_histogram
        ),
    },
    "explorer": {
        "points": _transform_table("live_apps", ratings.explorer_points),
        "big_tech": _transform_table(
            "live_apps",
            lambda live: big_tech.compute_share_by_snapshot(
                live.dropna(subset=["score", "min_installs"])
            ),
        ),
    },
    "quality": {
        "content_ratings": _transform_table("live_apps", market.content_rating_mix),
        "best_worst_genres": _transform_table(
            "live_apps", ratings.best_and_worst_genres
        ),
    },
    "monetization": {
        "mix": _transform_table("live_apps", monetization.monetization_mix),
        "prices": _transform_archive_with_live(
            monetization.price_histogram, "paid_prices", monetization.paid_prices
        ),
    },
    "developers": {
        "install_counts": _transform_both_snapshots(
            developers.install_counts, *_DEVELOPER_PORTFOLIO_TABLES
        ),
        "concentration": _transform_table(
            "developers_install_counts", developers.concentration
        ),
        "lorenz_curves": _transform_table(
            "developers_install_counts", developers.lorenz_curves
        ),
        "top": Transform(
            [f"live_{name}" for name in _DEVELOPER_PORTFOLIO_TABLES],
            lambda all_df, indie_df: developers.top_developers(all_df.union(indie_df)),
        ),
    },
    "freshness": {
        "releases": _transform_table("archive_release_trend", _filter_charted_years),
        "updates": _transform_table("live_apps", timeline.update_recency),
    },
    "geography": {
        "countries": Transform(
            ["live_country_stats", "markets"], geography.country_scores
        ),
        "charts": _transform_table("live_signals", visibility.chart_visibility),
        "keywords": _transform_table("live_signals", visibility.keyword_competition),
    },
    "opportunity": {
        "ranking": _transform_table(
            "live_opportunity",
            lambda ranking: ranking.selectExpr("*", "cr3_share * 100 AS cr3_pct"),
        )
    },
}
STANDARD_SECTIONS = tuple(
    Section(name, tables) for name, tables in _STANDARD_TABLES.items()
)


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    refresh: bool = False,
    sections: Sequence[Section | str] = (),
) -> Store:
    """Write all market report tables and a manifest, reusing up-to-date tables unless ``refresh`` is set.

    ``sections`` are added to the standard sections. Each is a ``Section`` or a ``module:name`` reference to one.
    """
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    transforms = {
        **_base_transforms(data),
        "headline": _transform_both_snapshots(market.compare_snapshots, "headline"),
    }
    for section in (
        *STANDARD_SECTIONS,
        *[resolve_name(spec) if isinstance(spec, str) else spec for spec in sections],
    ):
        section_transforms = {
            f"{section.name}_{name}": transform
            for name, transform in section.tables.items()
        }
        if conflicting_names := section_transforms.keys() & {
            *transforms,
            *TABLE_SCHEMAS,
        }:
            raise ValueError(
                f"the names {', '.join(sorted(conflicting_names))} are taken"
            )
        transforms |= section_transforms
    refresh_stale_tables(data.store, store, transforms, refresh)
    return store
