"""Snapshot streaming output into the tables used by the batch analyses."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketscope.ingest.tables import CollectionTables
from marketscope.plans import replay
from marketscope.sources.schemas import COLLECTED_TABLES
from marketscope.sources.scratch import staging
from marketscope.sources.store import Store
from marketscope.streaming import details, discovery


def run_snapshot(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Merge a stream's signals, listings and market stats into the collected tables of a data directory.

    ``input_dir`` is the output directory of the signal or detail stream, which can keep running during the snapshot.
    """
    stream_store = Store(spark, input_dir)
    store = Store(spark, output_dir)
    has_signals = stream_store.has(discovery.NEW_SIGNALS.name)
    has_details = stream_store.has(details.LISTINGS.name)
    if not (has_signals or has_details):
        raise FileNotFoundError(
            f"{stream_store.root} holds neither streamed signals nor streamed listings"
        )
    store.start_from(stream_store, create=COLLECTED_TABLES)
    with staging(spark) as stage:
        tables = CollectionTables(store, stage)
        writes = {}
        if has_signals:
            signals = stage(discovery.NEW_SIGNALS.read(stream_store)).withColumn(
                "weight", F.lit(1)
            )
            writes[tables.signals.name] = lambda: replay.add_signals(tables, signals)
        if has_details:
            listings = details.LISTINGS.read(stream_store)
            daily_stats = stage(details.DAILY_METRICS.read(stream_store)).withColumn(
                "weight", F.lit(1)
            )
            writes[tables.apps.name] = lambda: tables.apps.patch(
                replay.upsert_changes(tables, listings)
            )
            stats_table = tables.country_stats
            writes[stats_table.name] = lambda: stats_table.patch(
                replay.figure_changes(tables, daily_stats)
            )
        store.commit(writes)
    return store
