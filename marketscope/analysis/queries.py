"""Read-only query entry points that run each analysis on a data directory with its default thresholds."""

from pyspark.sql import DataFrame, SparkSession

from marketscope.analysis import (
    big_tech,
    developers,
    geography,
    history,
    installs,
    market,
    monetization,
    rivals,
    screens,
    statistics,
    storefronts,
    timeline,
    visibility,
)
from marketscope.analysis.catalog import add_cleaning_flags, with_update_age
from marketscope.analysis.inputs import MarketData
from marketscope.operators.joins import union_with_label
from marketscope.sources.scratch import checkpoint

# Data quality


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each catalog that pass the two cleaning filters, split into big tech and indie."""
    data = MarketData(spark, data_dir)
    return big_tech.cleaning_funnel(
        add_cleaning_flags(data.flagged_by_substring(data.both))
    )


# Big tech


def big_tech_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each developer name by whole-word and substring matching, to help validate the brand list."""
    data = MarketData(spark, data_dir)
    return big_tech.classify_developer_names(data.both, data.brands)


def big_tech_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute big tech's share of apps and installs in each catalog."""
    data = MarketData(spark, data_dir)
    return big_tech.compute_share_by_snapshot(data.flagged(data.both))


def big_tech_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute big tech's share of apps and installs in each genre."""
    data = MarketData(spark, data_dir)
    return big_tech.compute_share_by_genre(data.flagged(data.both))


def big_tech_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most installed big-tech archive apps as a benchmark for the shortlists."""
    data = MarketData(spark, data_dir)
    return screens.big_tech_benchmark(data.flagged_by_substring(data.archive))


# Market structure


def snapshot_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archive and live catalogs, with one row of headline metrics for each."""
    return market.compare_snapshots(
        market.compute_headline_metrics(MarketData(spark, data_dir).both)
    )


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per genre for both catalogs, with and without big tech."""
    data = MarketData(spark, data_dir)
    return market.flag_matrix_genres(
        market.compute_scoped_genre_stats(data.flagged(data.both))
    )


def opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the larger genres by competition, demand and concentration."""
    return market.opportunity_matrix(genre_stats(spark, data_dir))


def largest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 genres by app count in each catalog."""
    return market.most_crowded(
        market.count_apps_by_genre(MarketData(spark, data_dir).both)
    )


def genre_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare app counts for every genre in either catalog, to reveal renamed and misspelt genres."""
    return market.genre_presence(
        market.count_apps_by_genre(MarketData(spark, data_dir).both)
    )


def genre_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each genre's share of indie apps between the archive and live catalogs."""
    data = MarketData(spark, data_dir)
    return market.share_shift(
        market.count_apps_by_genre(big_tech.filter_indie_apps(data.flagged(data.both)))
    )


def genre_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archive genres as saturated, opportunity, niche, or crowded and weak."""
    return market.compute_genre_saturation(MarketData(spark, data_dir).archive)


def approx_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive genre with sketch-based approximations, for when exact aggregation is too slow."""
    return market.approximate_genre_profile(MarketData(spark, data_dir).archive)


def install_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of apps across install buckets in each catalog."""
    return installs.compute_install_distribution(MarketData(spark, data_dir).both)


def content_rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of live apps with each content rating."""
    return market.content_rating_mix(MarketData(spark, data_dir).live)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live app performance by audience segment, overall and per genre."""
    return market.summarize_audience_segments(MarketData(spark, data_dir).live)


def app_changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-app diff of the archive and live catalogs, including new listings."""
    data = MarketData(spark, data_dir)
    return market.diff_snapshots(data.archive, data.live)


# Ratings


# Monetization


def monetization_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue model breakdown for the 10 largest live genres."""
    return monetization.monetization_mix(MarketData(spark, data_dir).live)


def revenue_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps included in the monetization mix, with their revenue model under each of the two ad flags."""
    return monetization.add_revenue_models(
        market.filter_to_largest_genres(MarketData(spark, data_dir).live, 10)
    )


def monetization_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare installs and ratings of archive apps by revenue model."""
    return monetization.compare_revenue_models(MarketData(spark, data_dir).archive)


def install_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue models and star ratings of archive apps by install tier."""
    return monetization.summarize_install_tiers(MarketData(spark, data_dir).archive)


def paid_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of paid app prices for each catalog."""
    return monetization.price_histogram(
        monetization.paid_prices(MarketData(spark, data_dir).both)
    )


def price_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and sales performance of paid archive apps by price bracket."""
    return monetization.summarize_price_brackets(MarketData(spark, data_dir).archive)


def price_install_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of price against installs for paid archive apps."""
    return monetization.build_price_scatter(MarketData(spark, data_dir).archive)


# Developers


def developer_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each developer account's portfolio per catalog, with and without big-tech apps."""
    data = MarketData(spark, data_dir)
    return developers.aggregate_portfolios(data.flagged(data.both))


def _compute_install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return developers.install_counts(
        developers.aggregate_portfolios(data.flagged(data.both), named=False)
    )


def developer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure install concentration across all developers and across indie developers only."""
    return developers.concentration(_compute_install_counts(spark, data_dir))


def lorenz_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curves for the Gini coefficients: cumulative installs against cumulative developers."""
    return developers.lorenz_curves(_compute_install_counts(spark, data_dir))


def top_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 live developer accounts by reach, overall and among indie developers."""
    data = MarketData(spark, data_dir)
    return developers.top_developers(
        developers.aggregate_portfolios(data.flagged(data.live))
    )


def publisher_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live accounts as big tech, indie studios or single-app indies, with their reach and rating."""
    data = MarketData(spark, data_dir)
    return developers.classify_publishers(
        developers.aggregate_portfolios(data.flagged(data.live))
    )


def publisher_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account to a publisher by linking accounts that share names across both catalogs."""
    return developers.publisher_groups(MarketData(spark, data_dir).both)


def developer_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize archive portfolio sizes and their relationship to scores."""
    return developers.summarize_portfolio_sizes(
        developers.aggregate_by_developer_name(MarketData(spark, data_dir).archive)
    )


def developer_quality_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return app count, mean rating and installs per archive developer, to find well-rated, low-reach publishers."""
    return developers.build_quality_scatter(MarketData(spark, data_dir).archive)


def most_published_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 archive developers by app count, with their performance metrics."""
    return developers.get_top_developers_by_app_count(
        developers.aggregate_by_developer_name(MarketData(spark, data_dir).archive)
    )


def prolific_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank archive developers with at least 50 apps, flagging high-volume, low-quality portfolios."""
    return developers.rank_prolific_developers(
        developers.aggregate_by_developer_name(MarketData(spark, data_dir).archive)
    )


def developer_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archive app performance by developer type: solo, boutique, studio or factory."""
    archive = MarketData(spark, data_dir).archive
    return developers.compare_developer_types(
        archive,
        checkpoint(
            developers.aggregate_by_developer_name(archive).select(
                "developer", "app_count"
            )
        ),
    )


# Time trends


def release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize archive releases by year and identify the peak year."""
    return timeline.compute_release_trend(MarketData(spark, data_dir).archive)


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year changes in archive releases."""
    return timeline.compute_year_over_year_change(MarketData(spark, data_dir).archive)


def installs_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize archive installs by app age."""
    return timeline.installs_by_age(MarketData(spark, data_dir).archive)


def update_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since each live app's last update, relative to the latest update in the catalog."""
    apps_with_age = with_update_age(MarketData(spark, data_dir).live)
    return apps_with_age.select(
        "app_id", "updated_at", "updated_year", "days_stale", "months_stale"
    )


def update_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much of the live catalog is actively maintained and how much is stale."""
    return timeline.update_recency(MarketData(spark, data_dir).live)


def freshness_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings, installs and visibility of live apps by update recency."""
    data = MarketData(spark, data_dir)
    return timeline.summarize_freshness_tiers(data.live, data.signals)


# Markets and discovery


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat map data of typical installs by market for the 15 largest live genres."""
    data = MarketData(spark, data_dir)
    return geography.compute_regional_demand(
        data.country_stats, data.live, by_genre=data.live
    )


def country_discovery_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's lift in a market's charts and searches relative to other markets."""
    data = MarketData(spark, data_dir)
    return geography.compute_discovery_lift(
        visibility.aggregate_discovered_apps(data.signals, data.live, "country")
    )


def market_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid app's USD price per market and the price spread across markets."""
    data = MarketData(spark, data_dir)
    return storefronts.compute_price_spread(
        data.country_stats, data.store.read("exchange_rates")
    )


def app_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discovered app's 10 closest rivals by co-occurrence in searches and charts."""
    data = MarketData(spark, data_dir)
    return rivals.get_competitor_details(data.signals, data.live)


def app_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating and install growth per app and market, and rank the growing apps."""
    data = MarketData(spark, data_dir)
    return history.compute_momentum(data.country_stats, data.live)


def keyword_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's rank change between consecutive crawls of each search and chart."""
    data = MarketData(spark, data_dir)
    return rivals.build_rank_history(
        data.store.read_spread("discovery_fetches"), data.signals
    )


def chart_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by their visibility in the store's charts."""
    return visibility.chart_visibility(MarketData(spark, data_dir).signals)


def keyword_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 search keywords by number of competing apps."""
    return visibility.keyword_competition(MarketData(spark, data_dir).signals)


def keyword_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by the demand and quality of the apps they return, with a penalty for competition."""
    data = MarketData(spark, data_dir)
    return visibility.compute_keyword_metrics(
        visibility.aggregate_discovered_apps(data.signals, data.live, "keyword")
    )


# Statistics


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the archive's scores, review counts and in-app prices."""
    return statistics.metric_quantiles(
        statistics.compute_distributions(MarketData(spark, data_dir).archive, "metrics")
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the archive's scores, review counts and portfolio sizes."""
    archive = MarketData(spark, data_dir).archive
    return statistics.metric_histograms(
        statistics.compute_distributions(archive, "metrics"),
        developers.aggregate_by_developer_name(archive),
    )


def metric_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves to overlay on the archive's score, review count and portfolio size histograms."""
    archive = MarketData(spark, data_dir).archive
    return statistics.metric_densities(
        statistics.compute_distributions(archive, "metrics"),
        developers.aggregate_by_developer_name(archive),
    )


def engagement_install_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of reviews and ratings against installs, for spotting outliers in the archive."""
    return statistics.build_engagement_scatter(MarketData(spark, data_dir).archive)


def app_genre_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's rating, install and review percentiles within its genre, for both catalogs."""
    return statistics.compute_genre_percentiles(MarketData(spark, data_dir).both)


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for archive apps with and without a price, ads and in-app purchases."""
    return statistics.box_statistics(
        statistics.compute_distributions(MarketData(spark, data_dir).archive, "boxes")
    )


def success_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare archive apps that reached 10 million installs with the remaining apps."""
    return statistics.success_profile(
        statistics.compute_distributions(MarketData(spark, data_dir).archive, "success")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the archive's numeric metrics, including installs."""
    return statistics.correlation_matrix(MarketData(spark, data_dir).archive)


def screenshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend of installs against screenshot count for archive listings."""
    return statistics.fit_screenshot_trend(MarketData(spark, data_dir).archive)


def install_drivers_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of installs on archive listing features."""
    return statistics.fit_install_regression(MarketData(spark, data_dir).archive)


def listing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive listings with anomalous combinations of installs, rating and price."""
    return screens.find_outliers(MarketData(spark, data_dir).archive)


def sample_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 established archive apps for plotting."""
    return screens.sample_apps(MarketData(spark, data_dir).archive)


# Opportunities


def _load_flagged_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return data.flagged_by_substring(data.archive)


def clone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all popular but poorly rated indie archive apps by descending ``clone_score``."""
    return screens.rank_poorly_rated(
        checkpoint(
            screens.find_poorly_rated_apps(_load_flagged_archive(spark, data_dir))
        )
    )


def stale_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all popular indie archive apps not updated for at least two years by descending ``stale_score``."""
    return screens.rank_abandoned(
        checkpoint(screens.find_abandoned_apps(_load_flagged_archive(spark, data_dir)))
    )


def screens_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the poorly rated, abandoned and proven app screens by genre."""
    return screens.screens_by_genre(
        screens.apply_all_screens(_load_flagged_archive(spark, data_dir))
    )


def validated_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive genres with multiple successful indie apps."""
    return screens.validated_genres(_load_flagged_archive(spark, data_dir))


def build_effort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the performance of proven indie apps by low, medium and high build effort."""
    return screens.summarize_by_effort(
        screens.find_proven_apps(_load_flagged_archive(spark, data_dir))
    )


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent title keywords of proven apps in each genre."""
    return screens.title_keywords(_load_flagged_archive(spark, data_dir))


def weak_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most installed indie app in each live genre, flagging those with a low score."""
    data = MarketData(spark, data_dir)
    return screens.find_genre_leaders(data.flagged_by_substring(data.live))


def unhappy_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 archive genres by total installs of popular, poorly rated apps."""
    return screens.unhappy_demand(MarketData(spark, data_dir).archive)
