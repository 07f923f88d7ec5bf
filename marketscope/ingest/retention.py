"""Retention rules for the replay logs that keep enough state to apply any late-arriving fetch exactly.

Retention is not time-based. A row is pruned only if no future fetch could make it relevant again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.ingest.fetches import FETCH_ORDER
from marketscope.operators.joins import spread_lookup


def compact_delta_log(delta_log: DataFrame) -> DataFrame:
    """Compact an additive log by summing ``weight`` per distinct entry and dropping entries that sum to zero."""
    key_columns = [name for name in delta_log.columns if name != "weight"]
    return (
        delta_log.groupBy(key_columns)
        .agg(F.sum("weight").cast("int").alias("weight"))
        .where("weight != 0")
    )


def prune_attempts(attempts: DataFrame) -> DataFrame:
    """Drop each task's attempts after its first success. That cutoff can only move earlier, so they are never needed."""
    sort_key = F.struct(*FETCH_ORDER)
    cutoffs = (
        attempts.where("error IS NULL")
        .groupBy("task_key")
        .agg(F.min(sort_key).alias("success"))
    )
    with_cutoff = spread_lookup(attempts, cutoffs, ["task_key"], ["fetch_id"], "left")
    return with_cutoff.where(
        F.col("success").isNull() | (sort_key <= F.col("success"))
    ).drop("success")


def prune_market_stats(
    market_stats: DataFrame, visits: DataFrame, prior_decisions: DataFrame
) -> DataFrame:
    """Keep the market stats whose visit is saved or could still be saved, given each app's stored row in ``visits``.

    ``prior_decisions`` has the ``app_id`` and ``deciding_fetch`` of earlier decisions. A superseded baseline is never
    selected again, and one that is not done is never saved. Stats of unknown baselines are kept, since their baseline
    may still arrive.
    """
    known_baselines = prior_decisions.select("app_id", "deciding_fetch").union(
        visits.select("app_id", "baseline.fetch_id")
    )
    known_baselines = known_baselines.toDF("app_id", "baseline_id").dropna().distinct()
    retain_condition = "baseline_id <=> saved_visit OR baseline_id <=> if(baseline.status = 'done', baseline.fetch_id, NULL)"
    retain_flags = known_baselines.join(visits, "app_id").selectExpr(
        "app_id", "baseline_id", f"{retain_condition} AS matters"
    )
    flagged_stats = spread_lookup(
        market_stats, retain_flags, ["app_id", "baseline_id"], ["fetch_id"], "left"
    )
    return flagged_stats.where("matters IS NOT FALSE").drop("matters")
