"""Ranking and top-k operators. Choose by input size: a small aggregate, a table's top rows, or a full table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName
from marketscope.sources.scratch import checkpoint


def descending_order(measure: ColumnOrName, *tiebreakers: ColumnOrName) -> list[Column]:
    """Return sort columns for ``measure`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]


def row_number_over(order: Sequence[ColumnOrName], by: Sequence[str] = ()) -> Column:
    """Return a 1-based row number for small aggregates. Use ``rank_all`` for tables that grow with the data."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows with their ``rank``, per group if ``by`` is given.

    Each task keeps only its local top ``k`` before the shuffle, so a skewed group costs no more than a small one.
    """
    candidates = df if by else df.orderBy(*order).limit(k)
    value_cols = [name for name in df.columns if name not in by]
    return candidates.select(
        *by, row_number_over(order, by).alias("rank"), *value_cols
    ).where(F.col("rank") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the smallest ``order`` values per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*")


def rank_all(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_col: str = "rank",
    by: Sequence[str] = (),
) -> DataFrame:
    """Number every row from 1 in the given order, restarting for each group of ``by``.

    A window would send a whole group to one task. Instead, the rows are range-partitioned, numbered within
    each partition, and offset by the row count of the preceding partitions. ``by`` is intended for a few large
    groups; use a window for many small ones.
    """
    # Break ties on the source partition id, so that heavily duplicated rows still spread over several ranges.
    # Unlike a random salt, it is deterministic across task retries.
    sort_keys = [*by, *order, "_source"]
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*sort_keys)
        .drop("_source")
    )
    # Range boundaries are sampled, so checkpoint to keep the numbering consistent across both reads.
    numbered = checkpoint(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*by, "_range").agg(
        F.count("*").alias("rows"), F.max("_slot").alias("last_slot")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(*by).orderBy("_range"))
    offsets = partition_stats.select(
        F.struct(*by, "_range").alias("_span"),
        (cumulative_rows - F.col("last_slot")).alias("_shift"),
    )
    if not by:
        offsets = F.broadcast(offsets)  # One row per partition.
    with_offsets = numbered.join(offsets, F.struct(*by, "_range") == F.col("_span"))
    return with_offsets.select(
        (F.col("_slot") + F.col("_shift")).alias(rank_col), *df.columns
    )
