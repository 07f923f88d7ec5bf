"""Incremental jobs that apply landed fetches to the collected tables.

On the first run, the output folder is initialized from the input folder's tables, or with empty ones. Every job ends
in a single atomic commit, so an interrupted run leaves no partial results. A job reads only the files that have landed
since its last run, and after the first run rewrites only the affected buckets. Apart from serial ids, the final tables
match those of a single run, regardless of how the fetches are batched or the order in which they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.analysis import big_tech, genre_view, history, opportunity
from marketscope.analysis.catalog import build_live_catalog
from marketscope.ingest import details, discovery, health
from marketscope.ingest.payloads import parse_payloads
from marketscope.ingest.sightings import (
    ListLengths,
    distinct_fetches,
    parse_fetches,
    sightings,
)
from marketscope.ingest.tables import CollectionTables
from marketscope.operators.changes import signed_rows
from marketscope.plans import replay
from marketscope.plans.overview import build_summary_sections
from marketscope.sources.landing import Landed, unread
from marketscope.sources.schemas import COLLECTED_TABLES, LISTING_SCHEMA
from marketscope.sources.scratch import staging
from marketscope.sources.store import DerivedTable, Store

# State tables of the market backfill: processed baselines, and market stats that arrived before their baseline.
JUDGED_BASELINES = "judged_baselines"
UNPAIRED_FIGURES = "unpaired_figures"
# Partial aggregates for the genre statistics, and the metadata key for the app folders and brands they were built from.
GENRE_CELLS = "genre_cells"
_GENRE_INPUTS = "genre_cell_inputs"


def _prepare_run(
    spark: SparkSession, input_dir: str, output_dir: str, table_name: str, job_name: str
) -> tuple[Store, Landed]:
    """Initialize the output store and return it with the input table's fetches that the job has not processed yet."""
    source = Store(spark, input_dir)
    store = Store(spark, output_dir)
    batch = unread(
        source, table_name, store, f"{job_name}_files"
    )  # Fail on a bad input path before initializing the output.
    store.start_from(source, create=COLLECTED_TABLES)
    return store, batch


def _as_backfill_changes(df: DataFrame) -> DataFrame:
    """Mark every row as an insert (weight 1), since a backfill never retracts rows."""
    return df.withColumn("weight", F.lit(1))


def run_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    chart_length: int = ListLengths.chart,
    search_length: int = ListLengths.search,
) -> Store:
    """Apply chart and search fetches to the signals, the app queue and the task ledger, skipping finished tasks.

    If a task's first success arrives late, any later attempts already applied are retracted, along with their signals
    and sightings, and logged in ``overturned_attempts``. Apps found only by those attempts are removed from the queue.
    """
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "discovery_fetches", "discovery"
    )
    if batch.receipt:
        run_id = store.note("discovery_runs", 0)
        list_lengths = ListLengths(chart_length, search_length)
        with staging(spark) as stage:
            writes, log_appends = replay.discover(
                CollectionTables(store, stage), batch.rows, list_lengths, run_id
            )
            store.commit(
                writes, {**log_appends, **batch.receipt}, {"discovery_runs": run_id + 1}
            )
    return store


def run_signal_merge(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Append new signals from all landed fetches with new serial ids, regardless of task status."""
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "discovery_fetches", "signal_merge"
    )
    if batch.receipt:
        with staging(spark) as stage:
            tables = CollectionTables(store, stage)
            candidate_signals = _as_backfill_changes(
                discovery.as_signals(sightings(stage(parse_fetches(batch.rows))))
            )
            store.commit(
                {
                    tables.signals.name: lambda: replay.add_signals(
                        tables, candidate_signals
                    )
                },
                batch.receipt,
            )
    return store


def run_queue_merge(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Merge sighting counts from all landed fetches into the queue, regardless of task status."""
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "discovery_fetches", "queue_merge"
    )
    if batch.receipt:
        with staging(spark) as stage:
            fetches = _as_backfill_changes(stage(distinct_fetches(batch.rows)))
            store.commit(
                replay.count_sightings(CollectionTables(store, stage), fetches),
                batch.receipt,
            )
    return store


def run_extraction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
    backlog_limit: int = 0,
) -> Store:
    """Process pending apps' detail payloads, saving listings and market stats for those that meet ``install_floor``.

    A positive ``backlog_limit`` processes only that many apps from the head of the backlog. Payloads of apps that are
    not queued or not due yet, and market fetches that precede their baseline, are buffered for a later run. A
    late-arriving baseline can supersede the one that determined its app's status, in which case the app's listing and
    market rows are retracted. ``app_changes`` logs each run's changes per app.
    """
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "detail_payloads", "extraction"
    )
    with staging(spark) as stage:
        tables = CollectionTables(store, stage)
        run_id = store.note("extraction_runs", 0)
        if batch.receipt or replay.has_unsettled_apps(tables):
            writes, log_appends = replay.extract(
                tables, batch.rows, install_floor, backlog_limit, run_id
            )
            store.commit(
                writes,
                {**log_appends, **batch.receipt},
                {"extraction_runs": run_id + 1},
            )
    return store


def compact_logs(store: Store) -> Store:
    """Compact the replay logs in one commit, dropping retracted entries. Results of later runs are unaffected."""
    with staging(store.spark) as stage:
        store.commit(replay.compact(CollectionTables(store, stage)))
    return store


def run_catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
    compact: bool = False,
) -> Store:
    """Apply all landed data, including late arrivals: chart and search fetches first, then detail payloads.

    With ``compact``, the run ends with ``compact_logs``, which scans the full logs and is best used occasionally.
    """
    run_discovery(spark, input_dir, output_dir)
    store = run_extraction(spark, input_dir, output_dir, install_floor=install_floor)
    return compact_logs(store) if compact else store


def run_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> Store:
    """Run discovery and extraction, then write the collection status and summary tables.

    Each step commits separately and is idempotent, so an interrupted run can simply be restarted.
    """
    store = run_catch_up(spark, input_dir, output_dir, install_floor=install_floor)
    summary = build_summary_sections(spark, output_dir)
    input_fingerprint = store.fingerprint(*COLLECTED_TABLES)
    store.materialize(
        {
            "collection_status": DerivedTable(
                lambda: health.compute_status_counts(store.read_all(COLLECTED_TABLES)),
                input_fingerprint,
            ),
            "top_apps": DerivedTable(lambda: summary["top_apps"], input_fingerprint),
            "largest_genres": DerivedTable(
                lambda: summary["genres"], input_fingerprint
            ),
        }
    )
    return store


def _build_listing_changes(
    tables: CollectionTables, batch: Landed, install_floor: int
) -> DataFrame:
    accepted = details.filter_accepted_baselines(
        details.classify_baselines(batch.rows, install_floor)
    )
    return replay.upsert_changes(tables, details.fetched_listings(accepted))


def run_app_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> Store:
    """Upsert a listing for every baseline that meets ``install_floor``, regardless of queue status."""
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "detail_payloads", "app_upsert"
    )
    if batch.receipt:
        with staging(spark) as stage:
            tables = CollectionTables(store, stage)
            changes = _build_listing_changes(tables, batch, install_floor)
            store.commit(
                {tables.apps.name: lambda: tables.apps.patch(changes)}, batch.receipt
            )
    return store


def run_country_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> Store:
    """Append the market stats of every visit whose baseline meets ``install_floor``, regardless of queue status."""
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "detail_payloads", "country_append"
    )
    if not batch.receipt:
        return store
    with staging(spark) as stage:
        tables = CollectionTables(store, stage)
        classified = details.classify_baselines(
            batch.rows, install_floor, ["min_installs"]
        )
        baselines = stage(classified.select("fetch_id", "status"))
        market_stats = stage(details.parse_market_stats(batch.rows))
        stored_baselines = store.read_or(JUDGED_BASELINES, baselines)
        pending_stats = store.read_or(UNPAIRED_FIGURES, market_stats)
        matched_stats, unmatched_stats = details.match_stats_to_baselines(
            baselines, market_stats, stored_baselines, pending_stats
        )
        changes = replay.figure_changes(
            tables, _as_backfill_changes(stage(matched_stats))
        )
        store.commit(
            replace={
                tables.country_stats.name: lambda: tables.country_stats.patch(changes)
            },
            append={
                JUDGED_BASELINES: baselines,
                UNPAIRED_FIGURES: unmatched_stats,
                **batch.receipt,
            },
        )
    return store


def run_serial_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> Store:
    """Append new signals and market stats, assigning serial ids as the collector's database would.

    Existing rows keep their ids. New rows are numbered in timestamp order, above the table's id high-water mark.
    """
    run_signal_merge(spark, input_dir, output_dir)
    return run_country_append(spark, input_dir, output_dir, install_floor=install_floor)


def run_genre_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    install_floor: int = details.INSTALL_FLOOR,
) -> Store:
    """Upsert listings and incrementally refresh the indie genre statistics and the ranking derived from them.

    All three tables are updated in one commit, so the statistics never lag behind the apps. Only upserted apps and
    buckets that other jobs have since rewritten are aggregated. A change to the brand list triggers a full recompute.
    """
    store, batch = _prepare_run(
        spark, input_dir, output_dir, "detail_payloads", "genre_refresh"
    )
    current_inputs = {
        "brands": store.fingerprint("big_tech_names"),
        "apps": store.folders("apps"),
    }
    previous_inputs = store.note(_GENRE_INPUTS, {})
    if not batch.receipt and previous_inputs == current_inputs:
        return store
    brand_matcher = big_tech.BrandMatcher(store.read("big_tech_names"))

    def build_indie_catalog(apps: DataFrame, *extra_cols: str) -> DataFrame:
        return big_tech.filter_indie_apps(
            big_tech.flag_big_tech(build_live_catalog(apps, *extra_cols), brand_matcher)
        )

    def read_weighted_apps(folders: set[str], weight: int) -> DataFrame:
        return build_indie_catalog(
            store.read("apps", folders).withColumn("weight", F.lit(weight)), "weight"
        )

    with staging(spark) as stage:
        tables = CollectionTables(store, stage)
        changes = _build_listing_changes(tables, batch, install_floor)
        patched_apps = tables.apps.patch(changes)

        is_incremental = previous_inputs.get("brands") == current_inputs["brands"]
        previous_folders = set(previous_inputs["apps"] if is_incremental else ())
        current_folders = set(current_inputs["apps"])
        external_changes = read_weighted_apps(
            current_folders - previous_folders, 1
        ).union(read_weighted_apps(previous_folders - current_folders, -1))
        cell_deltas = genre_view.cells_of(
            build_indie_catalog(signed_rows(changes), "weight").union(external_changes)
        )
        cells = stage(
            genre_view.adjusted(
                store.read(GENRE_CELLS) if is_incremental else cell_deltas.limit(0),
                cell_deltas,
            )
        )

        upsert_counts = (
            build_indie_catalog(
                changes.selectExpr("after.*", "before IS NULL AS is_new"), "is_new"
            )
            .groupBy("genre")
            .agg(
                F.count_if("is_new").alias("new_apps"),
                F.count_if(~F.col("is_new")).alias("refreshed_apps"),
            )
        )
        stats = genre_view.stats_of(cells)
        writes = {
            tables.apps.name: lambda: patched_apps,
            GENRE_CELLS: cells,
            "live_genre_stats_indie": stats.join(upsert_counts, "genre", "left").fillna(
                0, upsert_counts.columns[1:]
            ),
            "live_opportunity": opportunity.rank_genres(stats),
        }
        folders = patched_apps.folders if patched_apps else current_inputs["apps"]
        store.commit(
            writes, batch.receipt, {_GENRE_INPUTS: {**current_inputs, "apps": folders}}
        )
    return store


def run_listing_history(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Write the validity periods of each app's listing versions, including those the upsert overwrites or ignores."""
    source = Store(spark, input_dir)
    store = Store(spark, output_dir)
    periods = history.build_listing_history(
        source.read("apps"), source.read("detail_payloads")
    )
    store.commit(replace={"listing_history": periods})
    return store


def run_normalization(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Write valid detail fetches as typed listings, and quarantine the rest with their failure reason."""
    payloads = Store(spark, input_dir).read("detail_payloads")
    store = Store(spark, output_dir)
    fetch_cols = ["fetch_id", "country", "fetched_at"]
    with staging(spark) as stage:
        # Duplicates are rare. Find them by id first, so that deduplication sorts only their payloads.
        duplicate_ids = stage(
            payloads.groupBy("fetch_id").count().where("count > 1").select("fetch_id")
        )
        deduplicated = payloads.join(
            duplicate_ids, "fetch_id", "left_semi"
        ).dropDuplicates(["fetch_id"])
        parsed = parse_payloads(
            payloads.join(duplicate_ids, "fetch_id", "left_anti").unionByName(
                deduplicated
            )
        )
        store.commit_routed(
            parsed.selectExpr(
                *fetch_cols,
                "app_id AS requested_app_id",
                "failure AS reason",
                "listing.*",
            ),
            F.when(F.col("reason").isNull(), "fetched_listings").otherwise(
                "unusable_fetches"
            ),
            {
                "fetched_listings": [*fetch_cols, *LISTING_SCHEMA],
                "unusable_fetches": [*fetch_cols, "requested_app_id", "reason"],
            },
        )
    return store


def run_audit(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Run integrity checks across the collected tables, and write the offending keys and a count per check."""
    source = Store(spark, input_dir)
    store = Store(spark, output_dir)
    with staging(spark) as stage:
        checks = health.build_integrity_checks(
            source.read_all(COLLECTED_TABLES), source.read("markets"), stage
        )
        store.commit(replace={"offending_keys": health.offending_keys(checks)})
    store.commit(
        replace={
            "audit_summary": health.audit_summary(checks, store.read("offending_keys"))
        }
    )
    return store
