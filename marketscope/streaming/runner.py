"""Shared utilities for streaming jobs: the file source, trigger configuration and change log tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketscope.sources.schemas import TABLE_SCHEMAS, to_ddl
from marketscope.sources.store import SLICE, TableSource, Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. With ``interval``, a stream runs until stopped; otherwise it processes available data and exits."""

    interval: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table: each micro-batch appends its changed rows, and ``fold`` reduces them to the current state.

    ``fold`` must be order-independent and, unless the stream deduplicates with ``SeenFetchBitmap``, unaffected by
    duplicates. This makes replaying a batch after a failure idempotent. The log is compacted after ``compact_after``
    batches. ``sliced_by`` is a SQL expression that partitions the rows so a batch reads only the partitions it affects.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    compact_after: int = 32
    sliced_by: str | None = None

    def read(self, store: Store) -> DataFrame:
        """Return the current state of the table."""
        df = store.read(self.name)
        return df if store.writes(self.name) <= 1 else self.fold(df)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column if ``sliced_by`` is set."""
        return df.withColumn(SLICE, F.expr(self.sliced_by)) if self.sliced_by else df

    def slices_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return df.agg(F.collect_set(F.expr(self.sliced_by))).first()[0]


def commit_batch(
    store: Store, changes: Mapping[ChangeLog, DataFrame], **replace: TableSource
) -> None:
    """Commit a micro-batch's changes together with the tables in ``replace``. The changes must already be folded."""
    appends = {}
    for log, df in changes.items():
        if store.has(log.name) and store.writes(log.name) >= log.compact_after:
            replace[log.name] = log.laid_out(
                log.fold(store.read(log.name).unionByName(df))
            )
        else:
            appends[log.name] = log.laid_out(df)
    store.commit(replace, appends)


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read ``<input_dir>/<table>.parquet`` as a file stream."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # By default Spark skips files more than a week older than the newest it has seen.
    # The braces turn the path into a glob, which unlike a plain path can also match a single file.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{input_dir}/{{{table}.parquet}}"
    )


def start(
    stream_df: DataFrame,
    store: Store,
    name: str,
    on_batch: Callable[[DataFrame], None],
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch and checkpoints to the store, so a restart resumes."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("append")
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .foreachBatch(lambda batch_df, _: on_batch(batch_df))
        .trigger(**trigger)
        .start()
    )
