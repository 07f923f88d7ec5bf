"""Exploratory analysis jobs, one per catalog. Reruns skip completed tables unless the inputs have changed."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketscope.analysis import (
    developers,
    geography,
    installs,
    market,
    monetization,
    opportunity,
    ratings,
    screens,
    statistics,
    storefronts,
    timeline,
    visibility,
)
from marketscope.analysis.catalog import get_latest_update_time
from marketscope.analysis.condensed import BUSINESS_MODEL_COLUMNS, preaggregate_catalog
from marketscope.analysis.inputs import MarketData
from marketscope.operators import profiling
from marketscope.operators.joins import union_with_label
from marketscope.sources.scratch import checkpoint, run_once, lazy_checkpoint
from marketscope.sources.snapshot_csv import SNAPSHOT_TABLES, CsvStore
from marketscope.sources.store import DerivedTable, Store

# Grouping columns of the pre-aggregated views from which each study computes its summaries.
_ARCHIVE_VIEWS = {
    "genres": ["genre", "min_installs", "free", "in_app_purchases"],
    "years": ["released_year", "min_installs", *BUSINESS_MODEL_COLUMNS],
    "screenshots": ["screenshot_count", "min_installs"],
    "prices": ["marked_paid", "paid_price", "min_installs"],
}
_LIVE_VIEWS = {
    "genres": ["genre", "min_installs", "is_indie", *BUSINESS_MODEL_COLUMNS],
    "audiences": ["content_rating", "genre", "min_installs"],
    "scores": ["genre", "score"],
}


def run_archive_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, refresh: bool = False
) -> Store:
    """Analyze the archive: data quality, distributions, monetization, correlations, outliers, developers, genres."""
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    raw_archive = data.delivered_archive
    archive = data.archive
    # Eight scans in total: these three shared aggregates, plus one for each table that needs row-level data.
    developer_stats = lazy_checkpoint(
        lambda: developers.aggregate_by_developer_name(archive)
    )
    distributions = run_once(
        lambda: statistics.compute_distributions(archive, "metrics", "boxes", "success")
    )
    with_paid_price = archive.withColumn(
        "paid_price", F.when(F.col("marked_paid"), F.col("price"))
    )
    rating_histogram = F.array(*[F.sum(F.get("histogram", star)) for star in range(5)])
    views = run_once(
        lambda: preaggregate_catalog(
            with_paid_price, _ARCHIVE_VIEWS, histogram=rating_histogram
        )
    )
    table_builders = {
        "missing_values": lambda: profiling.missing_values(raw_archive),
        "duplicate_listings": lambda: profiling.duplicate_keys(raw_archive, "app_id"),
        "correlation_matrix": lambda: statistics.correlation_matrix(archive),
        "listing_outliers": lambda: screens.find_outliers(archive),
        "developer_type_comparison": lambda: developers.compare_developer_types(
            archive, developer_stats()
        ),
        "install_distribution": lambda: installs.compute_install_distribution(
            views()["years"]
        ),
        "metric_quantiles": lambda: statistics.metric_quantiles(distributions()),
        "metric_histograms": lambda: statistics.metric_histograms(
            distributions(), developer_stats()
        ),
        "metric_densities": lambda: statistics.metric_densities(
            distributions(), developer_stats()
        ),
        "box_statistics": lambda: statistics.box_statistics(distributions()),
        "success_profile": lambda: statistics.success_profile(distributions()),
        "release_trend": lambda: timeline.compute_release_trend(views()["years"]),
        "yearly_change": lambda: timeline.compute_year_over_year_change(
            views()["years"]
        ),
        "installs_by_age": lambda: timeline.installs_by_age(views()["years"]),
        "monetization_performance": lambda: monetization.compare_revenue_models(
            views()["years"]
        ),
        "install_tier_profile": lambda: monetization.summarize_install_tiers(
            views()["years"]
        ),
        "price_brackets": lambda: monetization.summarize_price_brackets(
            views()["prices"].withColumn("price", F.col("paid_price"))
        ),
        "screenshot_trend": lambda: statistics.fit_screenshot_trend(
            views()["screenshots"]
        ),
        "genre_saturation": lambda: market.compute_genre_saturation(views()["genres"]),
        "developer_size_profile": lambda: developers.summarize_portfolio_sizes(
            developer_stats()
        ),
        "most_published_developers": lambda: developers.get_top_developers_by_app_count(
            developer_stats()
        ),
        "prolific_developers": lambda: developers.rank_prolific_developers(
            developer_stats()
        ),
    }
    input_fingerprint = data.store.fingerprint("archive_apps")
    store.materialize(
        {
            name: DerivedTable(build, input_fingerprint)
            for name, build in table_builders.items()
        },
        refresh,
    )
    return store


def run_live_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, refresh: bool = False
) -> Store:
    """Analyze the collected tables: markets, audiences, publishers, regions, keywords, freshness, opportunities."""
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    collected_tables = data.store.read_all(SNAPSHOT_TABLES)
    live = data.live
    signals = data.signals
    # Eight scans of the apps in total: these three shared aggregates, plus one for each table that needs row-level data.
    portfolios = lazy_checkpoint(
        lambda: developers.aggregate_portfolios(data.flagged(live))
    )
    discovered_apps = lazy_checkpoint(
        lambda: visibility.aggregate_discovered_apps(
            signals, live, "country", "keyword"
        ).drop("app_id")
    )
    views = run_once(
        lambda: preaggregate_catalog(
            data.flagged(live), _LIVE_VIEWS, updated_at=F.max("updated_at")
        )
    )
    genre_stats = lazy_checkpoint(
        lambda: market.compute_scoped_genre_stats(views()["genres"])
    )
    install_counts = run_once(lambda: developers.install_counts(portfolios()))
    table_builders = {
        "missing_values": lambda: union_with_label(
            "table_name",
            {
                name: profiling.missing_values(df)
                for name, df in collected_tables.items()
            },
        ),
        "duplicate_listings": lambda: profiling.duplicate_keys(
            collected_tables["apps"], "app_id"
        ),
        "country_discovery_lift": lambda: geography.compute_discovery_lift(
            discovered_apps()
        ),
        "keyword_landscape": lambda: visibility.compute_keyword_metrics(
            discovered_apps()
        ),
        "publisher_landscape": lambda: developers.classify_publishers(portfolios()),
        "developer_concentration": lambda: developers.concentration(
            install_counts(), ["live"]
        ),
        "lorenz_curves": lambda: developers.lorenz_curves(install_counts()),
        "regional_demand": lambda: geography.compute_regional_demand(
            data.country_stats, live, views()["genres"]
        ),
        "freshness_tiers": lambda: timeline.summarize_freshness_tiers(
            live, signals, get_latest_update_time(views()["genres"])
        ),
        "master_opportunity": lambda: opportunity.master_opportunity(
            live, views()["genres"], signals
        ),
        "install_distribution": lambda: installs.compute_install_distribution(
            views()["genres"]
        ),
        "monetization_mix": lambda: monetization.monetization_mix(views()["genres"]),
        "audience_segments": lambda: market.summarize_audience_segments(
            views()["audiences"]
        ),
        "rating_density": lambda: ratings.rating_density(views()["scores"]),
        "opportunity_matrix": lambda: market.opportunity_matrix(genre_stats()),
        "genre_opportunity": lambda: opportunity.rank_genres(
            genre_stats().where("scope = 'indie'")
        ),
    }
    input_fingerprint = data.store.fingerprint(*SNAPSHOT_TABLES, "big_tech_names")
    store.materialize(
        {
            name: DerivedTable(build, input_fingerprint)
            for name, build in table_builders.items()
        },
        refresh,
    )
    return store


def run_storefront_study(
    spark: SparkSession, input_dir: str, output_dir: str, *, csv: bool = False
) -> Store:
    """Analyze how much higher or lower each market rates the same apps: per app, per genre and overall.

    With ``csv``, the input is a CSV snapshot, which needs only the columns that the study reads.
    """
    source = (
        CsvStore(spark, input_dir, storefronts.RATING_COLUMNS)
        if csv
        else Store(spark, input_dir)
    )
    rating_gaps = checkpoint(
        storefronts.compute_rating_gaps(
            source.read("app_country_stats"), source.read("apps")
        )
    )
    summary = lazy_checkpoint(lambda: storefronts.summarize_rating_gaps(rating_gaps))
    store = Store(spark, output_dir)
    store.commit(
        replace={
            "app_gaps": rating_gaps,
            "market_gaps": lambda: summary().where("level = 'country'"),
            "genre_gaps": lambda: summary().where("level = 'genre'"),
        }
    )
    return store
