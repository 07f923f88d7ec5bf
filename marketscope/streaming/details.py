"""Streaming job that builds listings, daily market stats and baseline outcomes from detail payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketscope.ingest import details
from marketscope.sources.scratch import staging
from marketscope.sources.store import Store
from marketscope.streaming.runner import (
    ChangeLog,
    TriggerConfig,
    read_file_stream,
    commit_batch,
    start,
)

LISTINGS = ChangeLog("listings", details.combine_listings)
DAILY_METRICS = ChangeLog("daily_figures", details.earliest_figures)
# The outcome of every processed baseline: saved, skipped or failed.
OUTCOMES = ChangeLog("baseline_outcomes", lambda outcomes: outcomes.distinct())
# Market fetches that arrived before their baseline. They are not removed once it arrives; see ``get_pending_fetches``.
EARLY_FIGURES = ChangeLog("waiting_figures", lambda stats: stats.distinct())
CHANGE_LOGS = (LISTINGS, DAILY_METRICS, OUTCOMES, EARLY_FIGURES)


def _build_changes(
    baselines: DataFrame, matched_stats: DataFrame, pending_stats: DataFrame
) -> dict[ChangeLog, DataFrame]:
    return {
        OUTCOMES: baselines.select(
            "fetch_id", "app_id", *details.OUTCOME_COLUMNS
        ).distinct(),
        LISTINGS: details.fetched_listings(
            details.filter_accepted_baselines(baselines)
        ),
        DAILY_METRICS: matched_stats,
        EARLY_FIGURES: pending_stats.distinct(),
    }


def record_payloads(
    store: Store, payloads: DataFrame, install_floor: int = details.INSTALL_FLOOR
) -> None:
    """Process one micro-batch, buffering each market fetch until its baseline arrives to accept or reject it."""
    with staging(store.spark) as stage:
        baselines = stage(details.classify_baselines(payloads, install_floor))
        stats = stage(details.parse_market_stats(payloads))
        matched_and_pending = details.match_stats_to_baselines(
            baselines, stats, store.read(OUTCOMES.name), store.read(EARLY_FIGURES.name)
        )
        commit_batch(store, _build_changes(baselines, *matched_and_pending))


def get_pending_fetches(store: Store) -> DataFrame:
    """Return the market fetches whose baseline has not arrived yet."""
    return details.filter_by_baselines(
        EARLY_FIGURES.read(store), store.read(OUTCOMES.name), "left_anti"
    )


def start_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> StreamingQuery:
    """Start the stream that maintains listings and daily market stats for apps meeting the install threshold.

    Payloads may arrive in any order.
    """
    store = Store(spark, output_dir)
    payloads = read_file_stream(spark, input_dir, "detail_payloads", pace)
    baselines = details.classify_baselines(payloads)
    stats = details.parse_market_stats(payloads)
    schema_templates = _build_changes(
        baselines, details.deduplicate_daily_stats(stats, baselines), stats
    )
    store.declare({log.name: df for log, df in schema_templates.items()})
    return start(
        payloads,
        store,
        LISTINGS.name,
        lambda batch_df: record_payloads(store, batch_df, install_floor),
        pace,
    )


def current_apps(store: Store) -> DataFrame:
    """Return the streamed listings in the ``apps`` schema."""
    return LISTINGS.read(store).drop("first_fetch", "last_fetch")


def current_country_stats(store: Store) -> DataFrame:
    """Return the streamed market stats in the ``app_country_stats`` schema, without the serial id."""
    return DAILY_METRICS.read(store).drop("fetch_id")


def app_overview(store: Store) -> DataFrame:
    """Return each streamed app's key metrics and its number of daily market rows as ``country_rows``."""
    apps = current_apps(store).select(
        "app_id",
        "genre",
        "developer",
        "price",
        "title",
        "min_installs",
        "score",
        "ratings",
        "scraped_at",
    )
    row_counts = (
        current_country_stats(store)
        .groupBy("app_id")
        .agg(F.count("*").alias("country_rows"))
    )
    return apps.join(row_counts, "app_id", "left").fillna(0, ["country_rows"])
