"""Deterministic uniform sampling, independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.operators.profiling import row_fingerprint
from marketscope.sources.scratch import checkpoint

_MANTISSA_BITS = 52
_FINGERPRINT_COLUMNS = ["_high", "_low"]


def _waiting_time_cutoff(fingerprint_counts: DataFrame, size: int) -> Column:
    """Return a waiting time cutoff that retains at least ``size`` rows, with a failure probability below 1e-30.

    Evaluates to null (no cutoff) if the table is too small to discard any rows safely.
    """
    expected_rows = size + 12 * math.sqrt(size) + 144
    return -F.log(
        1
        - F.try_divide(
            F.lit(expected_rows), fingerprint_counts.agg(F.sum("_copies")).scalar()
        )
    )


def repeatable_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are at most ``size``.

    Each row gets an exponential waiting time from a hash of its content, and the smallest times are selected.
    Duplicates would hash identically and be selected together, so they are counted instead, and their times generated
    in ascending order from independent spacings (Renyi's representation). This shuffles only 16 bytes per row.
    Rows above the cutoff are pruned before the final sort, and a second scan retrieves the selected rows.
    """
    fingerprinted = df.withColumns(dict(zip(_FINGERPRINT_COLUMNS, row_fingerprint(df))))
    fingerprint_counts = checkpoint(
        fingerprinted.groupBy(_FINGERPRINT_COLUMNS).agg(F.count("*").alias("_copies"))
    )
    cutoff = _waiting_time_cutoff(fingerprint_counts, size)

    def exponential_spacing(copy_index: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *_FINGERPRINT_COLUMNS, copy_index.cast("bigint")),
            64 - _MANTISSA_BITS,
        )
        return -F.log((bits + 0.5) / 2.0**_MANTISSA_BITS) / (
            F.col("_copies") - copy_index + 1
        )

    def is_within_cutoff(waiting_time: Column) -> Column:
        return F.coalesce(waiting_time <= cutoff, F.lit(True))

    candidates = fingerprint_counts.where(
        is_within_cutoff(exponential_spacing(F.lit(1)))
    )
    copies = candidates.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(size))))
    )
    copy_window = Window.partitionBy(_FINGERPRINT_COLUMNS).orderBy("_copy")
    with_times = copies.withColumn(
        "_time", F.sum(exponential_spacing(F.col("_copy"))).over(copy_window)
    )
    earliest = (
        with_times.where(is_within_cutoff(F.col("_time")))
        .orderBy("_time", *_FINGERPRINT_COLUMNS)
        .limit(size)
    )
    sampled_keys = F.broadcast(checkpoint(earliest.select(_FINGERPRINT_COLUMNS)))
    return (
        fingerprinted.join(sampled_keys, _FINGERPRINT_COLUMNS, "left_semi")
        .distinct()
        .join(sampled_keys, _FINGERPRINT_COLUMNS)
        .select(df.columns)
    )
