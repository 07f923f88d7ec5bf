"""Progress metrics and integrity checks for the collected tables."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.labels import get_matching_labels
from marketscope.functions.numeric import is_true
from marketscope.functions.text import build_composite_key
from marketscope.ingest.sightings import signal_key
from marketscope.operators.joins import spread_lookup, union_with_label
from marketscope.operators.profiling import row_counts
from marketscope.sources.schemas import TASK_FIELDS

# Maps each queue status to the funnel column that counts it.
_STATUS_COLUMNS = {
    "pending": "pending_apps",
    "failed": "failed_apps",
    "skipped_low_installs": "skipped_apps",
    "done": "done_apps",
}
# Broadcast threshold for orphaned ids. Each id's size is estimated as its byte length plus a per-row overhead.
_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_BYTES = 64


class IntegrityCheck(NamedTuple):
    """The rows that an integrity check examines, and the keys of those that fail it."""

    examined: DataFrame
    failing: DataFrame


def compute_status_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per collected table, per queue status and per task status."""
    sections = {
        "table": row_counts(tables),
        "queue_status": tables["app_queue"].groupBy("status").count(),
        "task_status": tables["discovery_tasks"].groupBy("status").count(),
    }
    return union_with_label(
        "section",
        {
            section: counts.toDF("name", "row_count")
            for section, counts in sections.items()
        },
    )


def compute_discovery_funnel(
    signals: DataFrame, queue: DataFrame, apps: DataFrame, country_stats: DataFrame
) -> DataFrame:
    """Count the apps discovered, discovered exclusively, and at each funnel stage, per discovery source and market."""
    signal_counts = signals.groupBy(
        "app_id", "source", F.coalesce("country", F.lit("")).alias("country")
    ).count()
    local_stats = country_stats.select(
        "app_id", "country", F.lit(True).alias("has_local_stats")
    ).distinct()
    # After aggregation each app has at most one row per source and market, so popular apps cause no skew.
    progress = (
        signal_counts.join(local_stats, ["app_id", "country"], "left")
        .withColumn("exclusive", F.count("*").over(Window.partitionBy("app_id")) == 1)
        .join(queue.select("app_id", "status"), "app_id", "left")
        .join(apps.select("app_id", F.lit(True).alias("saved")), "app_id", "left")
    )
    return progress.groupBy("source", "country").agg(
        F.sum("count").alias("signal_count"),
        F.count("*").alias("discovered_apps"),
        F.count_if("exclusive").alias("exclusive_apps"),
        *[
            F.count_if(F.col("status") == status).alias(name)
            for status, name in _STATUS_COLUMNS.items()
        ],
        F.count_if("saved").alias("saved_apps"),
        F.count_if("has_local_stats").alias("local_stats_apps"),
    )


def find_app_inconsistencies(
    tables: Mapping[str, DataFrame], markets: DataFrame
) -> DataFrame:
    """Return an ``app_id`` and ``fault`` row for each cross-table inconsistency.

    The tables are unioned and aggregated once, because a join per check would shuffle the same tables
    repeatedly.
    """
    crawled_markets = markets.select("country", F.lit(True).alias("crawled"))
    projections = {
        "queue": tables["app_queue"].select(
            "app_id", (F.col("status") == "done").alias("done"), "source_count"
        ),
        "signals": tables["discovery_signals"].select("app_id"),
        "apps": tables["apps"].select("app_id"),
        "stats": tables["app_country_stats"]
        .select("app_id", "country")
        .distinct()
        .join(crawled_markets, "country", "left"),
    }
    queue_count, signal_count, app_count, stats_count = (
        F.count_if(F.col("table") == name) for name in projections
    )
    is_done = is_true(F.max("done"))
    violation_conditions = {
        "signal_not_queued": (signal_count > 0) & (queue_count == 0),
        "stats_without_app": (stats_count > 0) & (app_count == 0),
        "saved_not_done": (app_count > 0) & ~is_done,
        "saved_missing_market": (app_count > 0)
        & (F.count("crawled") < markets.count()),
        "count_below_signals": F.max("source_count") < signal_count,
        "done_not_saved": is_done & (app_count == 0),
    }
    per_app = (
        union_with_label("table", projections)
        .groupBy("app_id")
        .agg(get_matching_labels(violation_conditions).alias("faults"))
    )
    return per_app.select("app_id", F.explode("faults").alias("fault"))


def build_integrity_checks(
    tables: Mapping[str, DataFrame],
    markets: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> dict[str, IntegrityCheck]:
    """Build checks for key and foreign key constraints, and for partial writes left by interrupted runs."""
    queue = tables["app_queue"]
    signals = tables["discovery_signals"]
    tasks = tables["discovery_tasks"]
    apps = tables["apps"]
    stats = tables["app_country_stats"]
    violations = materialize(find_app_inconsistencies(tables, markets))
    # Broadcast the orphaned ids to avoid a shuffle if their measured size allows it. Otherwise use a salted join.
    orphans = materialize(
        violations.where(F.col("fault").isin("signal_not_queued", "stats_without_app"))
    )
    orphan_bytes = (
        orphans.agg(F.sum(F.octet_length("app_id") + _ROW_BYTES)).first()[0] or 0
    )

    def get_failing_app_ids(check_name: str) -> DataFrame:
        return violations.where(F.col("fault") == check_name).select("app_id")

    def filter_orphaned_rows(df: DataFrame, check_name: str) -> DataFrame:
        orphan_ids = orphans.where(F.col("fault") == check_name).select("app_id")
        if orphan_bytes <= _BROADCAST_BYTES:
            return df.join(F.broadcast(orphan_ids), "app_id", "left_semi")
        return spread_lookup(df, orphan_ids, ["app_id"], ["id"])

    stats_key = build_composite_key("app_id", "country", "scrape_date")
    return {
        "signal_not_queued": IntegrityCheck(
            signals,
            filter_orphaned_rows(signals, "signal_not_queued").select("signal_key"),
        ),
        "signal_key_mismatch": IntegrityCheck(
            signals,
            signals.where(F.col("signal_key") != signal_key()).select("signal_key"),
        ),
        "task_key_mismatch": IntegrityCheck(
            tasks,
            tasks.where(F.col("task_key") != build_composite_key(*TASK_FIELDS)).select(
                "task_key"
            ),
        ),
        "stats_without_app": IntegrityCheck(
            stats, filter_orphaned_rows(stats, "stats_without_app").select(stats_key)
        ),
        "stats_unknown_market": IntegrityCheck(
            stats, stats.join(markets, "country", "left_anti").select(stats_key)
        ),
        "saved_not_done": IntegrityCheck(apps, get_failing_app_ids("saved_not_done")),
        "saved_missing_market": IntegrityCheck(
            apps, get_failing_app_ids("saved_missing_market")
        ),
        "count_below_signals": IntegrityCheck(
            queue, get_failing_app_ids("count_below_signals")
        ),
        "done_not_saved": IntegrityCheck(
            queue.where(F.col("status") == "done"),
            get_failing_app_ids("done_not_saved"),
        ),
    }


def offending_keys(checks: Mapping[str, IntegrityCheck]) -> DataFrame:
    """Return the ``check_name`` and ``key`` of every violation."""
    return union_with_label(
        "check_name",
        {name: check.failing.toDF("key") for name, check in checks.items()},
    )


def audit_summary(
    checks: Mapping[str, IntegrityCheck], violations: DataFrame
) -> DataFrame:
    """Count the rows ``checked`` and the ``violations`` per check, given the output of ``offending_keys``."""
    checked_counts = row_counts(
        {name: check.examined for name, check in checks.items()}
    ).toDF("check_name", "checked")
    violation_counts = violations.groupBy("check_name").agg(
        F.count("*").alias("violations")
    )
    return checked_counts.join(violation_counts, "check_name", "left").fillna(
        0, ["violations"]
    )
