"""Shared Spark utilities for the corpus operators: row keys, checkpointed results and bounded sampling."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketscope.operators.joins import spread_lookup
from marketscope.sources.files import HadoopFiles, escape_glob
from marketscope.sources.scratch import new_scratch_path

# Materializes a DataFrame to shared storage and reads it back; see ``scratch.staging``.
Stage = Callable[[DataFrame], DataFrame]

ROW_KEY = ["doc", "version"]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_ROWS = 500_000
_BROADCAST_BYTES = 48 * 1024 * 1024
_scoped_checkpoints: ContextVar[list[str]] = ContextVar("kept_in_scope")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MB, unless the session already configures a size.

    With Spark's default of 64 MB, the executor and each Python worker retain several times that much off-heap memory,
    even during later steps that need all of it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


@contextmanager
def corpus_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up after the operators that the current thread called within the block.

    The checkpoints backing their results are deleted, so write or collect those results inside the block. The
    session's Arrow batch size is restored. Outputs such as token shards, and results created before the block, are
    preserved.
    """
    checkpoint_paths: list[str] = []
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    token = _scoped_checkpoints.set(checkpoint_paths)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        for folder in checkpoint_paths:
            HadoopFiles(spark).remove(folder)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it outlives the tables it was derived from."""
    folder = new_scratch_path(df.sparkSession, label)
    _scoped_checkpoints.get([]).append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of an output folder, which must be new or empty to avoid overwriting files."""
    files = HadoopFiles(spark)
    if files.matches(f"{escape_glob(str(folder))}/*", last=1):
        raise FileExistsError(f"{folder} is not empty")
    return files.absolute(str(folder))


def row_key(docs: DataFrame) -> list[Column]:
    """Build two non-null key columns that identify a document even if ``doc_id`` is null or reused for another text.

    Rows with the same id and text share a key.
    """
    doc_id = docs["doc_id"].cast("long")
    text = docs["text"]
    return [
        F.coalesce(doc_id, F.xxhash64(text)).alias("doc"),
        F.xxhash64(doc_id, text).alias("version"),
    ]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small; otherwise return it unchanged.

    Adaptive query execution would make the same choice, but only after shuffling the other side of the join, which
    here contains the text.
    """
    if df.count() > _BROADCAST_ROWS:
        return df
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= _BROADCAST_BYTES else df


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], salt_by: list[str]
) -> DataFrame:
    """Inner-join rows to a materialized lookup table on non-null keys, without sending a skewed key to a single task.

    The lookup table is broadcast if its measured size is small. Otherwise the join is salted by the ``salt_by``
    columns.
    """
    hinted = broadcast_if_small(lookup_df)
    return (
        spread_lookup(rows, lookup_df, keys, salt_by)
        if hinted is lookup_df
        else rows.join(hinted, keys)
    )


def filter_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the documents whose row key is (``left_semi``) or is not (``left_anti``) in a materialized table."""
    keys = broadcast_if_small(keys.select(ROW_KEY))
    return docs.join(
        keys,
        [key_col == keys[name] for key_col, name in zip(row_key(docs), ROW_KEY)],
        how,
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Unlike ``rand``, it is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, limit: int, random_value: Column, stratum: Column | None = None
) -> list[Row]:
    """Collect at most ``limit`` rows, sampled by a ``uniform`` value, with an equal quota for each non-null stratum.

    The strata are counted first, so tasks send only the rows that fall within their stratum's quota, regardless of
    the number of tasks.
    """
    stratum = F.lit("") if stratum is None else stratum.cast("string")
    stratum_counts = df.where(stratum.isNotNull()).groupBy(stratum).count().collect()
    if not stratum_counts:
        return []
    approx_rank = (
        random_value
        * F.create_map(*[F.lit(value) for pair in stratum_counts for value in pair])[
            stratum
        ]
    )
    return (
        df.where(approx_rank < limit / len(stratum_counts))
        .orderBy(approx_rank)
        .limit(limit)
        .collect()
    )
