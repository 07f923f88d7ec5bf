"""Globally ordered operations that use range partitioning so that no single task processes the whole table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm.tables import Stage, uniform

_SAMPLES_PER_RANGE = 24
_MIN_RANGE_BYTES = 256 * 1024


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    stage: Stage,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of ``value``, ordered by ``order_by`` within each group of ``by``.

    Rows are range-partitioned, summed within each partition, and offset by the total of the preceding partitions, so a
    large group can span many partitions. ``order_by`` should be unique, and ``df`` should be materialized because range
    sampling reads it twice.
    """
    partitioned = df.repartitionByRange(*by, *order_by)
    partition_key = F.struct(*by, F.spark_partition_id().alias("range"))
    # Range boundaries come from a sample, so materialize the rows to keep them stable across the two reads below.
    rows = stage(
        partitioned.withColumns({"_span": partition_key, "_value": value.cast("long")})
    )
    totals = rows.groupBy("_span").agg(F.sum("_value").alias("total"))
    offset_window = Window.partitionBy(*[f"_span.{column}" for column in by]).orderBy(
        "_span.range"
    )
    offsets = totals.select(
        "_span", (F.sum("total").over(offset_window) - F.col("total")).alias("_shift")
    )
    running_window = (
        Window.partitionBy("_span")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.join(offsets, "_span").select(
        *df.columns,
        (F.col("_shift") + F.sum("_value").over(running_window)).alias(output_col),
    )


def compute_id_range_bounds(docs: DataFrame, range_bytes: int) -> list[int]:
    """Return the lower bounds of ``doc_id`` ranges that each hold at most about ``range_bytes`` of text.

    Smaller tables are split more finely, up to one range per shuffle partition. There is always at least one range.
    """
    id_count, min_id, total_bytes = docs.agg(
        F.count("doc_id"), F.min("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    if not id_count:
        return [0]
    total_bytes = total_bytes or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        1,
        math.ceil(total_bytes / range_bytes),
        min(num_partitions, total_bytes // _MIN_RANGE_BYTES),
    )
    sample = (
        docs.select("doc_id")
        .dropna()
        .where(uniform("doc_id") < _SAMPLES_PER_RANGE * num_ranges / id_count)
        .distinct()
    )
    ids = sorted({min_id, *sample.toArrow()["doc_id"].to_pylist()})
    return sorted({ids[index * len(ids) // num_ranges] for index in range(num_ranges)})


def _array_literal(ids: Sequence[int]) -> Column:
    """Build an array from a single string literal, which is much faster for long lists than one literal per element."""
    return F.split(F.lit(",".join(map(str, ids))), ",").cast("array<bigint>")


def find_range_index(doc_id: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the range containing ``doc_id``, using binary search. Null maps to the last range."""
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(_array_literal(lower_bounds), index + stride) <= doc_id,
            index + stride,
        ).otherwise(index)

    return F.when(doc_id.isNull(), len(lower_bounds) - 1).otherwise(
        F.aggregate(strides, F.lit(0), advance)
    )


def with_next_text(docs: DataFrame, range_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in ascending id order, wrapping around from last to first.

    Null ids sort last, and ties are broken by text. Texts are shuffled only once: the first document of each range is
    also replicated to the end of the preceding range.
    """
    docs = docs.select("doc_id", "text")
    lower_bounds = compute_id_range_bounds(docs, range_bytes)
    doc_id = F.col("doc_id")
    range_index = F.col("home")
    all_ids_null = len(lower_bounds) == 1 and docs.select("doc_id").dropna().isEmpty()
    is_range_start = (
        F.get(_array_literal(lower_bounds), range_index) == doc_id
    ) | F.lit(all_ids_null)
    assigned = (
        docs.withColumn("home", find_range_index(doc_id, lower_bounds))
        .withColumn(
            "lent",
            F.explode(F.when(is_range_start, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .withColumn(
            "range", F.pmod(range_index - F.col("lent"), F.lit(len(lower_bounds)))
        )
    )
    next_text = F.lead("text").over(
        Window.partitionBy("range").orderBy("lent", doc_id.asc_nulls_last(), "text")
    )
    paired = assigned.repartitionById(len(lower_bounds), "range").withColumn(
        "next_text", next_text
    )
    return paired.where("lent = 0").select("doc_id", "text", "next_text")
