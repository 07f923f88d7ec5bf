"""Exact set connectivity by Jaccard similarity, without a full self-join on popular items.

Candidate pairs come from a self-join on non-popular items. That would be quadratic for the most popular items, so each
set stores those in a bitmask instead. Two sets that share only popular items are matched on the rarest one they share.
Sets with the same mask from that item up to the most popular form an equivalence class and differ only in size. Only
the smallest set of each class enters the self-join. The others are compared with its match that allows the largest set
size: a set that misses the threshold with that match would miss it with all of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.operators.joins import spread_lookup
from marketscope.operators.ranking import descending_order, top_k
from marketscope.sources.scratch import checkpoint

_BLOCK_HOLDERS = 500


def _pairs(holders: DataFrame, threshold: float) -> DataFrame:
    """Self-join sets (``holder``) on ``item``, pairing each ``a`` with every ``b`` that passes the size filter.

    ``b`` must be no larger than ``a``, but large enough to reach ``threshold``. The sets containing a frequent item
    are salted into blocks, so that its pairs are generated across many tasks.
    """
    block_counts = holders.groupBy("item").agg(
        F.ceil(F.count("*") / _BLOCK_HOLDERS).alias("blocks")
    )
    with_block_counts = checkpoint(
        spread_lookup(holders, block_counts, ["item"], ["holder"])
    )
    salted = with_block_counts.selectExpr(
        "item", "pmod(xxhash64(holder), blocks) AS block", "holder AS a"
    )
    replicated = with_block_counts.selectExpr(
        "item", "explode(sequence(0, blocks - 1)) AS block", "holder AS b"
    )
    return salted.join(replicated, ["item", "block"]).where(
        f"b < a AND b.size / a.size >= {threshold}D"
    )


def _count_shared_popular_items() -> Column:
    return F.expr("bit_count(a.mask & b.mask)")


def _meets_jaccard_threshold(shared: Column, threshold: float) -> Column:
    return shared / (F.col("a.size") + F.col("b.size") - shared) >= threshold


def _find_edges_by_popular_items(
    sets: DataFrame, threshold: float, num_popular_items: int
) -> DataFrame:
    set_bits_expr = f"filter(sequence(0, {num_popular_items}), bit -> bit_get(holder.mask, bit) = 1)"
    set_items = sets.selectExpr("holder", f"explode({set_bits_expr}) AS item")
    set_items = set_items.withColumn(
        "class", F.expr("holder.mask & ~shiftleft(-2L, item)")
    )
    representatives = checkpoint(
        set_items.groupBy("item", "class").agg(F.min("holder").alias("holder"))
    )
    pairs = _pairs(representatives, threshold).where(
        _meets_jaccard_threshold(_count_shared_popular_items(), threshold)
    )
    self_pairs = representatives.select("item", "holder", "holder")
    symmetric_pairs = pairs.selectExpr("item", "stack(2, a, b, b, a) AS (a, b)").union(
        self_pairs
    )
    max_set_size = _count_shared_popular_items() * (1 + 1 / threshold) - F.col("b.size")
    best_matches = symmetric_pairs.groupBy(
        F.expr("a.mask & ~shiftleft(-2L, item) AS class")
    ).agg(F.max_by("b", F.struct(max_set_size, "b")).alias("b"))
    candidates = spread_lookup(
        set_items.withColumnRenamed("holder", "a"), best_matches, ["class"], ["a"]
    )
    return pairs.select("a", "b").union(
        candidates.where(
            _meets_jaccard_threshold(_count_shared_popular_items(), threshold)
        ).select("a", "b")
    )


def find_overlap_edges(
    members: DataFrame, threshold: float, num_popular_items: int = 63
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs with similarity >= ``threshold``.

    ``members`` must be a materialized two-column DataFrame of distinct (set, item) rows. ``num_popular_items`` is a
    tuning parameter and does not affect the components.
    """
    if not (0 < threshold <= 1 and 0 <= num_popular_items < 64):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a mask holds at most 63 popular items"
        )
    members = members.toDF("name", "item")
    popular_items = top_k(
        members.groupBy("item").count(),
        descending_order("count", "item"),
        num_popular_items,
    )
    with_bits = members.join(
        F.broadcast(popular_items.selectExpr("item", "shiftleft(1L, rank - 1) AS bit")),
        "item",
        "left",
    )
    set_summary = F.struct(
        F.count("*").alias("size"),
        "name",
        F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask"),
    )
    sets = checkpoint(with_bits.groupBy("name").agg(set_summary.alias("holder")))

    non_popular = checkpoint(
        spread_lookup(with_bits.where("bit IS NULL"), sets, ["name"], ["item"]).select(
            "item", "holder"
        )
    )
    overlap_counts = _pairs(non_popular, threshold).groupBy("a", "b").count()
    edges = overlap_counts.where(
        _meets_jaccard_threshold(
            F.col("count") + _count_shared_popular_items(), threshold
        )
    ).select("a", "b")
    return edges.union(
        _find_edges_by_popular_items(sets, threshold, num_popular_items)
    ).selectExpr("a.name AS a", "b.name AS b")
