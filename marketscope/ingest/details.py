"""Filtering, deduplication and upsert rules for detail extraction.

A visit to an app is one *baseline* fetch, which determines whether the app is saved, followed by one *market* fetch
per country that references it through ``baseline_id``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.numeric import null_to_zero
from marketscope.functions.temporal import utc_date
from marketscope.ingest.fetches import ERROR_LENGTH, FETCH_ORDER
from marketscope.ingest.payloads import parse_payloads
from marketscope.operators.changes import paired, revised
from marketscope.operators.joins import skew_safe_lookup
from marketscope.operators.ranking import first_per_key, descending_order, rank_all
from marketscope.sources.schemas import LISTING_SCHEMA, MARKET_METRICS

INSTALL_FLOOR = 100_000
# Columns that a later visit overwrites, even with null. Price, genre and the rest keep their initial values.
REFRESH_COLUMNS = (
    "title",
    "installs",
    "min_installs",
    "max_installs",
    "score",
    "ratings",
    "reviews",
    "scraped_at",
)
COUNTRY_STATS_KEY = ("app_id", "country", "scrape_date")
# Columns that a baseline updates in the app's queue row.
OUTCOME_COLUMNS = ("status", "min_installs", "processed_at", "last_error")


def needs_fetch() -> Column:
    """Return whether a queue row is pending or failed."""
    return F.col("status").isin("pending", "failed")


def filter_apps_to_fetch(queue: DataFrame) -> DataFrame:
    """Return the queue rows that still need to be fetched."""
    return queue.where(needs_fetch())


def prioritize_backlog(queue: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank the backlog into ``position`` by highest source count, then earliest discovery. ``limit`` 0 returns all."""
    backlog = filter_apps_to_fetch(queue).select(
        "app_id", "status", "source_count", "first_discovered_at"
    )
    ranked = rank_all(
        backlog,
        descending_order("source_count", "first_discovered_at", "app_id"),
        "position",
    )
    return ranked.where(F.col("position") <= limit) if limit else ranked


def classify_baselines(
    payloads: DataFrame,
    install_floor: int = INSTALL_FLOOR,
    columns: Iterable[str] = LISTING_SCHEMA,
) -> DataFrame:
    """Parse the baselines and add ``OUTCOME_COLUMNS``, classifying each as failed, skipped for low installs, or done.

    ``listing`` is null unless the status is done.
    """
    is_failed = F.col("failure").isNotNull()
    installs = null_to_zero("listing.min_installs")
    status = (
        F.when(is_failed, "failed")
        .when(installs < install_floor, "skipped_low_installs")
        .otherwise("done")
    )
    return parse_payloads(
        payloads.where(F.col("baseline_id").isNull()), columns
    ).select(
        *FETCH_ORDER,
        "app_id",
        status.alias("status"),
        F.when(~is_failed, installs).alias("min_installs"),
        F.col("fetched_at").alias("processed_at"),
        F.substring("failure", 1, ERROR_LENGTH).alias("last_error"),
        F.when(status == "done", F.col("listing")).alias("listing"),
    )


def filter_accepted_baselines(baselines: DataFrame) -> DataFrame:
    """Return the classified baselines whose app should be saved."""
    return baselines.where(F.col("status") == "done")


def deduplicate_baselines(baselines: DataFrame) -> DataFrame:
    """Keep the baseline that determines each app's queue row: the earliest non-failed one, or else the latest."""
    row = F.struct(*[name for name in baselines.columns if name != "app_id"])
    sort_key = F.struct(*FETCH_ORDER)
    selected_row = F.coalesce(
        F.min_by(row, F.when(F.col("status") != "failed", sort_key)),
        F.max_by(row, sort_key),
    )
    return (
        baselines.groupBy("app_id")
        .agg(selected_row.alias("deciding"))
        .select("app_id", "deciding.*")
    )


def build_visit_listings(
    accepted_baselines: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Build an ``apps`` row per accepted baseline, with its sort key as both ``first_fetch`` and ``last_fetch``."""
    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    return accepted_baselines.selectExpr(
        "app_id",
        *[
            f"listing.{name}"
            for name in accepted_baselines.schema["listing"].dataType.names
            if name != "app_id"
        ],
        "fetched_at AS scraped_at",
        f"{sort_key} AS first_fetch",
        f"{sort_key} AS last_fetch",
        *passthrough_columns,
    )


def fetched_listings(accepted_baselines: DataFrame) -> DataFrame:
    """Merge accepted baselines into one ``apps`` row per app, with ``first_fetch`` and ``last_fetch`` sort keys."""
    return combine_listings(build_visit_listings(accepted_baselines))


def combine_listings(listings: DataFrame) -> DataFrame:
    """Reduce listings to one row per app, taking ``REFRESH_COLUMNS`` from the last fetch and the rest from the first.

    Row order and duplicates do not affect the result, so ``fetched_listings`` batches can be combined in any
    grouping.
    """
    last_fetch_columns = [
        name for name in listings.columns if name in (*REFRESH_COLUMNS, "last_fetch")
    ]
    first_fetch_columns = [
        name for name in listings.columns if name not in (*last_fetch_columns, "app_id")
    ]
    aggregated = listings.groupBy("app_id").agg(
        F.expr(
            f"min_by(struct({', '.join(first_fetch_columns)}), first_fetch) AS early"
        ),
        F.expr(f"max_by(struct({', '.join(last_fetch_columns)}), last_fetch) AS late"),
    )
    return aggregated.select("app_id", "early.*", "late.*").selectExpr(
        *listings.columns
    )


def build_listing_upserts(apps: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the changes that upsert the output of ``fetched_listings`` into ``apps``.

    Stored rows track their first and last fetch, so a late-arriving fetch updates only the columns that it would have
    set had it arrived in order. A ``withdrawn`` visit is rolled back first, unless another visit has also been
    upserted: an app that it inserted is deleted, and one that predates all fetches is restored to its ``given`` values.
    """
    pairs = paired(apps, listings, ["app_id"]).where("new IS NOT NULL")
    flags = {
        "undone": "old.last_fetch.fetch_id = new.withdrawn AND nvl(old.first_fetch, old.last_fetch) = old.last_fetch",
        "stands": "old IS NOT NULL AND NOT (undone AND old.first_fetch IS NOT NULL)",
        "offered": "new.scraped_at IS NOT NULL",
        "is_first": "offered AND (NOT stands OR new.first_fetch < old.first_fetch)",
        "is_last": "offered AND (undone OR old.last_fetch IS NULL OR new.last_fetch > old.last_fetch)",
    }
    pairs = pairs.selectExpr(
        "*", *[f"({condition}) IS TRUE AS {name}" for name, condition in flags.items()]
    )
    update_exprs = {
        **{
            name: f"if(is_first, new.{name}, old.{name})"
            for name in (*LISTING_SCHEMA, "first_fetch")
        },
        **{
            name: f"if(is_last, new.{name}, if(undone, old.given.{name}, old.{name}))"
            for name in REFRESH_COLUMNS
        },
        "last_fetch": "if(is_last, new.last_fetch, if(undone, NULL, old.last_fetch))",
        "given": f"if(stands AND old.last_fetch IS NULL, ({', '.join(f'old.{c}' for c in REFRESH_COLUMNS)}), old.given)",
    }
    return revised(pairs, update_exprs, "stands OR offered")


def parse_market_stats(payloads: DataFrame) -> DataFrame:
    """Parse successful market fetches into ``app_country_stats`` rows, with their ``fetch_id`` and ``baseline_id``."""
    parsed = parse_payloads(
        payloads.where("baseline_id IS NOT NULL AND error IS NULL"), MARKET_METRICS
    )
    return parsed.where(F.col("failure").isNull()).select(
        "app_id",
        "country",
        utc_date("fetched_at").alias("scrape_date"),
        "listing.*",
        F.col("fetched_at").alias("scraped_at"),
        "fetch_id",
        "baseline_id",
    )


def filter_by_baselines(
    figures: DataFrame, baselines: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the ``parse_market_stats`` rows that match one of the baselines or, with ``left_anti``, none of them."""
    return skew_safe_lookup(
        figures,
        baselines.selectExpr("fetch_id AS baseline_id").distinct(),
        ["baseline_id"],
        how,
    )


def deduplicate_daily_stats(
    figures: DataFrame, accepted_baselines: DataFrame
) -> DataFrame:
    """Filter market stats to the accepted baselines and keep the earliest row per app, country and day."""
    return earliest_figures(
        filter_by_baselines(figures, accepted_baselines).drop("baseline_id")
    )


def _filter_by_fetch_ids(df: DataFrame, column: str, fetch_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in ``fetch_ids``. Ids increase over time, so a range filter skips old files."""
    fetch_ids = fetch_ids.toDF(column)
    min_id, max_id = fetch_ids.agg(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(min_id, max_id)).join(
        fetch_ids.distinct(), column, "left_semi"
    )


def match_stats_to_baselines(
    baselines: DataFrame,
    figures: DataFrame,
    prior_baselines: DataFrame,
    pending_stats: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Match market fetches to their baselines, regardless of arrival order.

    Takes a batch's classified ``baselines`` and market stats (``figures``), plus the ``prior_baselines`` and unmatched
    ``pending_stats`` of earlier batches. Returns the deduplicated daily stats that this batch resolves, and the batch's
    stats whose baseline has not arrived yet.
    """
    batch_statuses = baselines.select("fetch_id", "status")
    known_baselines = _filter_by_fetch_ids(
        prior_baselines.select("fetch_id", "status"),
        "fetch_id",
        figures.select("baseline_id"),
    ).union(batch_statuses)
    resolved_stats = _filter_by_fetch_ids(
        pending_stats,
        "baseline_id",
        filter_accepted_baselines(batch_statuses).select("fetch_id"),
    )
    return deduplicate_daily_stats(
        figures.unionByName(resolved_stats), filter_accepted_baselines(known_baselines)
    ), filter_by_baselines(figures, known_baselines, "left_anti")


def earliest_figures(figures: DataFrame) -> DataFrame:
    """Deduplicate daily stats from any number of batches, keeping the earliest row per key."""
    return first_per_key(figures, COUNTRY_STATS_KEY, ["scraped_at", "fetch_id"])
