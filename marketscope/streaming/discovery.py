"""Streaming jobs that derive new signals, sighting counts and task status from chart and search fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketscope.ingest.discovery import (
    earliest_signals,
    first_signals,
    sighting_counts,
)
from marketscope.ingest.sightings import distinct_fetches, parse_fetches, sightings
from marketscope.operators.joins import unseen
from marketscope.sources.schemas import TASK_FIELDS
from marketscope.sources.scratch import staging
from marketscope.sources.store import DerivedTable, Store
from marketscope.streaming.runner import (
    ChangeLog,
    TriggerConfig,
    read_file_stream,
    commit_batch,
    start,
)
from marketscope.streaming.seen import SeenFetchBitmap


def _aggregate_sighting_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("app_id").agg(
        F.sum("sighting_count").alias("sighting_count"),
        F.sum("chart_sightings").alias("chart_sightings"),
        F.min("first_discovered_at").alias("first_discovered_at"),
        F.max("last_discovered_at").alias("last_discovered_at"),
    )


def _aggregate_task_attempts(tasks: DataFrame) -> DataFrame:
    return tasks.groupBy(*TASK_FIELDS).agg(
        F.sum("fetch_count").alias("fetch_count"),
        F.sum("error_count").alias("error_count"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


# Signals and tasks are partitioned by source and market. Signals take both from ``signal_key``, their unique key.
NEW_SIGNALS = ChangeLog(
    "new_signals",
    earliest_signals,
    sliced_by="hash(split_part(signal_key, '|', 2), split_part(signal_key, '|', 3))",
)
SIGHTING_COUNTS = ChangeLog("sighting_counts", _aggregate_sighting_counts)
TASK_ATTEMPTS = ChangeLog(
    "task_attempts", _aggregate_task_attempts, sliced_by="hash(source, country)"
)
CHANGE_LOGS = (NEW_SIGNALS, SIGHTING_COUNTS, TASK_ATTEMPTS)
COUNTED_FETCHES = SeenFetchBitmap("counted_fetch_ids")
MONITORED_FETCHES = SeenFetchBitmap("monitored_fetch_ids")
TASK_STATUS = "task_status"
# Keys of the signals already stored in the input, partitioned like ``NEW_SIGNALS``.
KNOWN_KEYS = "known_signal_keys"


def record_signals(store: Store, fetches: DataFrame) -> None:
    """Append a micro-batch's new signals. A recorded signal is appended again only if this sighting is earlier."""
    with staging(store.spark) as stage:
        signals = stage(first_signals(sightings(parse_fetches(fetches))))
        sort_key = F.struct("discovered_at", "fetch_id")
        affected_partitions = NEW_SIGNALS.slices_of(signals)
        known_keys = store.read_slices(KNOWN_KEYS, affected_partitions)
        recorded = store.read_slices(NEW_SIGNALS.name, affected_partitions).join(
            signals, "signal_key", "left_semi"
        )
        recorded_keys = recorded.select(
            F.col("signal_key").alias("rival_key"), sort_key.alias("rival_turn")
        )
        is_duplicate = (F.col("signal_key") == F.col("rival_key")) & (
            F.col("rival_turn") <= sort_key
        )
        commit_batch(
            store,
            {
                NEW_SIGNALS: unseen(signals, known_keys, ["signal_key"]).join(
                    recorded_keys, is_duplicate, "left_anti"
                )
            },
        )


def start_signals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start the stream that records the first sighting of each signal missing from the input's ``discovery_signals``.

    Deduplication uses the table itself rather than streaming state, because the keys never expire.
    """
    store = Store(spark, output_dir)
    input_store = Store(spark, input_dir)
    if input_store.has("discovery_signals"):
        known_keys = NEW_SIGNALS.laid_out(
            input_store.read("discovery_signals").select("signal_key")
        )
        store.materialize(
            {
                KNOWN_KEYS: DerivedTable(
                    lambda: known_keys, input_store.fingerprint("discovery_signals")
                )
            }
        )
    fetches = read_file_stream(spark, input_dir, "discovery_fetches", pace)
    signals = first_signals(sightings(parse_fetches(fetches)))
    store.declare({NEW_SIGNALS.name: signals, KNOWN_KEYS: signals.select("signal_key")})
    return start(
        fetches,
        store,
        NEW_SIGNALS.name,
        lambda batch_df: record_signals(store, batch_df),
        pace,
    )


def new_signals(store: Store) -> DataFrame:
    """Return the signals that the stream has found so far."""
    return NEW_SIGNALS.read(store).drop("fetch_id")


def record_sightings(store: Store, fetches: DataFrame) -> None:
    """Update the sighting counts from a micro-batch, skipping fetches that were already processed."""
    with staging(store.spark) as stage:
        new_fetches = COUNTED_FETCHES.unseen(store, stage(distinct_fetches(fetches)))
        counts = sighting_counts(sightings(new_fetches))
        seen_bitmap = COUNTED_FETCHES.bitmap(new_fetches)
        commit_batch(store, {SIGHTING_COUNTS: counts, COUNTED_FETCHES.log: seen_bitmap})


def start_sighting_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start the stream that tracks each app's sighting count and first and last sighting, counting each fetch once."""
    store = Store(spark, output_dir)
    fetches = read_file_stream(spark, input_dir, "discovery_fetches", pace)
    store.declare(
        {SIGHTING_COUNTS.name: sighting_counts(sightings(parse_fetches(fetches)))}
    )
    return start(
        fetches,
        store,
        SIGHTING_COUNTS.name,
        lambda batch_df: record_sightings(store, batch_df),
        pace,
    )


def fetches_to_attempts(fetches: DataFrame) -> DataFrame:
    """Convert each fetch to a ``task_attempts`` row, keeping its ``fetch_id``."""
    task_exprs = [f"coalesce({name}, '') AS {name}" for name in TASK_FIELDS]
    count_exprs = ["1L AS fetch_count", "bigint(error IS NOT NULL) AS error_count"]
    return fetches.selectExpr(
        "fetch_id", *task_exprs, *count_exprs, "fetched_at AS last_fetched_at"
    )


def aggregate_task_status(attempts: DataFrame) -> DataFrame:
    """Aggregate ``task_attempts`` by source and market. A task is done once any of its fetches has succeeded."""
    is_done = F.col("fetch_count") > F.col("error_count")
    return attempts.groupBy("source", "country").agg(
        F.count_if(is_done).alias("done_tasks"),
        F.count_if(~is_done).alias("failed_tasks"),
        F.sum("fetch_count").alias("fetch_count"),
        F.sum("error_count").alias("error_count"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def record_attempts(store: Store, fetches: DataFrame) -> None:
    """Add a micro-batch's unprocessed fetches to the task attempts and recompute the status of affected partitions."""
    with staging(store.spark) as stage:
        new_attempts = MONITORED_FETCHES.unseen(
            store, stage(fetches_to_attempts(fetches).distinct())
        )
        task_deltas = stage(TASK_ATTEMPTS.fold(new_attempts))
        affected_partitions = TASK_ATTEMPTS.slices_of(task_deltas)
        updated_status = aggregate_task_status(
            TASK_ATTEMPTS.fold(
                store.read_slices(TASK_ATTEMPTS.name, affected_partitions).unionByName(
                    task_deltas
                )
            )
        )
        unchanged_status = store.read(TASK_STATUS).where(
            ~F.expr(TASK_ATTEMPTS.sliced_by).isin(affected_partitions)
        )
        changes = {
            TASK_ATTEMPTS: task_deltas,
            MONITORED_FETCHES.log: MONITORED_FETCHES.bitmap(new_attempts),
        }
        commit_batch(
            store,
            changes,
            **{TASK_STATUS: unchanged_status.unionByName(updated_status)},
        )


def start_task_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start the stream that counts done and still-failing tasks per source and market."""
    store = Store(spark, output_dir)
    fetches = read_file_stream(spark, input_dir, "discovery_fetches", pace)
    attempts = TASK_ATTEMPTS.fold(fetches_to_attempts(fetches))
    store.declare(
        {TASK_ATTEMPTS.name: attempts, TASK_STATUS: aggregate_task_status(attempts)}
    )
    return start(
        fetches,
        store,
        TASK_STATUS,
        lambda batch_df: record_attempts(store, batch_df),
        pace,
    )
