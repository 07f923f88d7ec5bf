"""Join, union and upsert helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.labels import explode_rows

_NUM_SALTS = 1024


def union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, with each table's name in a leading ``label_col``. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def skew_safe_lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only when both join sides come directly from a shuffle.
    A side that was just aggregated on the join key needs no shuffle, so a plain join leaves the hot key in a single
    task. Null-safe equality partitions on derived keys, which forces a shuffle on both sides and enables the split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(per_key.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def deterministic_salt(*columns: str) -> Column:
    """Hash the columns into a fixed number of salt buckets, so that a retried task produces the same salts."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("short")


def spread_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts_from: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``skew_safe_lookup`` that distributes every hot key across many tasks, even without AQE.

    Rows are salted by the ``spread_by`` columns, which should vary within a key. Each lookup row is replicated only
    for the salts that occur with its key, so no hot-key detection or broadcast is needed. The key and ``spread_by``
    columns of ``rows`` are read twice, so they should be cheap to compute or be supplied separately in ``salts_from``.
    If ``spread_by`` is empty, this falls back to ``skew_safe_lookup``.
    """
    if not spread_by:
        return skew_safe_lookup(rows, per_key, keys, how)
    salted_df = rows.withColumn("_salt", deterministic_salt(*spread_by))
    key_salts_df = (rows if salts_from is None else salts_from).select(
        *keys, deterministic_salt(*spread_by).alias("_salt")
    )
    salted_lookup_df = skew_safe_lookup(key_salts_df.distinct(), per_key, keys)
    return skew_safe_lookup(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def salted_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    count_col: str,
    hot_keys: int = 200,
    num_salts: int = 256,
) -> DataFrame:
    """Inner-join rows to a lookup table with one row per key, salting the hot keys.

    ``count_col`` is the column of ``per_key`` that holds each key's row count. Rows of the ``hot_keys`` largest keys
    are salted into ``num_salts`` buckets by source partition ID, and only those keys are replicated on the lookup side.
    No other key can hold more than ``1 / hot_keys`` of the rows. ``per_key`` is read twice, so it should be materialized.
    """
    hot_keys_df = (
        per_key.orderBy(F.desc(count_col), key)
        .limit(hot_keys)
        .select(key, F.lit(num_salts).alias("_salts"))
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys_df), key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    all_salts = F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    return (
        add_salt(rows, F.spark_partition_id() % salts_per_key)
        .join(add_salt(per_key, all_salts), [key, "_salt"])
        .drop("_salt")
    )


def unseen(batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in the target. The batch is read twice, so it should be materialized.

    The target keys are first semi-joined to the batch. When the batch is small enough for Spark to broadcast,
    the large target table is scanned but never shuffled.
    """
    keys = list(keys)
    existing_keys_df = (
        target_df.select(keys).join(batch_df.select(keys), keys, "left_semi").distinct()
    )
    return batch_df.join(existing_keys_df, keys, "left_anti")


def fill_grid(
    summary_df: DataFrame,
    grid: Iterable[Mapping[str, Any]],
    keys: Sequence[str],
    zero_fill_cols: Sequence[str] = (),
) -> DataFrame:
    """Left-join a fixed grid to a summary. Missing rows get 0 in ``zero_fill_cols`` and null in other columns."""
    grid_df = summary_df.sparkSession.range(1, numPartitions=1).select(
        explode_rows(grid)
    )
    return grid_df.join(summary_df, list(keys), "left").fillna(0, list(zero_fill_cols))


def update(
    target_df: DataFrame, batch_df: DataFrame, key: str, on_match: Mapping[str, Column]
) -> DataFrame:
    """Update columns of the target rows that match a batch row. The batch must have one row per key.

    In ``on_match`` expressions, an unqualified name refers to the target and ``incoming.<name>`` refers to the batch.
    """
    incoming_df = batch_df.select(key, F.struct("*").alias("incoming"))
    is_matched = F.col(f"incoming.{key}").isNotNull()
    updates = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in on_match.items()
    }
    return (
        target_df.join(incoming_df, key, "left").withColumns(updates).drop("incoming")
    )


def upsert(
    target_df: DataFrame, batch_df: DataFrame, key: str, on_match: Mapping[str, Column]
) -> DataFrame:
    """Update existing keys and insert new ones. Columns missing from the batch are null in inserted rows.

    A full outer join would always shuffle the target table. This plan avoids that shuffle when the batch is small.
    """
    inserts_df = unseen(batch_df, target_df, [key])
    return update(target_df, batch_df, key, on_match).unionByName(
        inserts_df, allowMissingColumns=True
    )


def overwrite_columns(*columns: str) -> dict[str, Column]:
    """Build an ``on_match`` mapping that overwrites the given columns with the batch values, including nulls."""
    return {name: F.col(f"incoming.{name}") for name in columns}
