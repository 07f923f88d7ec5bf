"""Approximate minimum set cover, computed in parallel greedy passes.

Sets that contain a unique item are selected first, which usually covers most items. The rest are selected greedily in
batches: a set whose gain beats every other set sharing one of its uncovered items would also be picked by the
sequential algorithm, so all such sets are selected in the same pass. Finally, redundant sets are pruned.

The number of passes equals the longest dependency chain between sets. After a dozen passes, once the remaining input
is small enough, the same greedy selection is finished on the driver.
"""

import heapq
import json
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.operators.joins import spread_lookup
from marketscope.sources.scratch import checkpoint

_PARALLEL_PASSES = 12
_MAX_LOCAL_MEMBERS = 200_000


def _filter_by_sets(
    members: DataFrame, sets: DataFrame, how: str = "inner"
) -> DataFrame:
    return spread_lookup(members, sets, ["name"], ["item"], how)


def _assign_items_to_sets(
    members: DataFrame, sets: DataFrame, *order: Column
) -> DataFrame:
    """Assign each item to its first set by ``order`` and then name, and count the items per set as ``votes``."""
    best_set = F.min_by(F.struct(*sets.columns), F.struct(*order, "name")).alias(
        "favourite"
    )
    assignments = _filter_by_sets(members, sets).groupBy("item").agg(best_set)
    return (
        assignments.select("favourite.*")
        .groupBy(sets.columns)
        .agg(F.count("*").alias("votes"))
    )


def compute_set_sizes(members: DataFrame) -> DataFrame:
    """Count the total items (``items``) and the items found in no other set (``alone``) per set ``name``."""
    unique_items = (
        members.groupBy("item")
        .agg(F.min("name").alias("name"), F.count("*").alias("holders"))
        .where("holders = 1")
    )
    flagged = members.selectExpr("name", "false AS alone").union(
        unique_items.selectExpr("name", "true")
    )
    return flagged.groupBy("name").agg(
        F.count_if(~F.col("alone")).alias("items"), F.count_if("alone").alias("alone")
    )


def _greedy_cover_local(members: DataFrame) -> DataFrame:
    """Run sequential greedy set cover on the driver, for inputs of at most ``_MAX_LOCAL_MEMBERS`` rows."""
    items_by_set = defaultdict(set)
    covered = set()
    selected = []
    for name, item in members.collect():
        items_by_set[name].add(item)
    heap = sorted((-len(items), name) for name, items in items_by_set.items())
    while heap:
        neg_cached_gain, name = heapq.heappop(heap)
        if len(new_items := items_by_set[name] - covered) == -neg_cached_gain:
            covered |= new_items
            selected.append(name)
        elif new_items:
            heapq.heappush(heap, (-len(new_items), name))
    names = F.from_json(
        F.lit(json.dumps(selected)), f"array<{dict(members.dtypes)['name']}>"
    )
    return members.sparkSession.range(1, numPartitions=1).select(
        F.explode(names).alias("name")
    )


def _greedy_cover(members: DataFrame, required_sets: DataFrame) -> DataFrame:
    selected = [required_sets]
    while True:
        covered = _filter_by_sets(members, selected[-1]).select("item").distinct()
        members = checkpoint(
            spread_lookup(members, covered, ["item"], ["name"], "left_anti")
        )
        if not (remaining_rows := members.count()):
            return reduce(DataFrame.union, selected)
        if len(selected) > _PARALLEL_PASSES and remaining_rows <= _MAX_LOCAL_MEMBERS:
            return reduce(DataFrame.union, selected, _greedy_cover_local(members))
        gains = members.groupBy("name").agg(F.count("*").alias("gain"))
        selected.append(
            checkpoint(
                _assign_items_to_sets(members, gains, -F.col("gain"))
                .where("votes = gain")
                .select("name")
            )
        )


def _prune_redundant_sets(members: DataFrame) -> DataFrame:
    """Drop sets until each has a unique item. Every pass keeps each item's assigned set, preserving coverage."""
    while True:
        members = checkpoint(members)
        set_sizes = checkpoint(compute_set_sizes(members))
        if set_sizes.where("alone = 0").isEmpty():
            return set_sizes.select("name")
        members = _filter_by_sets(
            members,
            _assign_items_to_sets(
                members, set_sizes, F.col("alone") == 0, -F.col("items")
            ).select("name"),
        )


def approximate_set_cover(members: DataFrame) -> DataFrame:
    """Return ``compute_set_sizes`` of a two-column (set, item) DataFrame, with ``is_kept`` marking the cover.

    The selected sets cover every item, and none of them is redundant. Duplicates and row order do not affect the result.
    """
    members = checkpoint(members.toDF("name", "item").distinct())
    set_sizes = checkpoint(compute_set_sizes(members))
    cover = _prune_redundant_sets(
        _filter_by_sets(
            members, _greedy_cover(members, set_sizes.where("alone > 0").select("name"))
        )
    )
    return set_sizes.join(
        cover.withColumn("is_kept", F.lit(True)), "name", "left"
    ).fillna(False, "is_kept")
