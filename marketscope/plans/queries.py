"""Jobs exposed as predefined queries over a data directory.

A job that writes output runs against a new directory under ``spark.checkpoint.dir``, and its main result is read back.
The data directory is never modified, so these queries are a safe way to dry-run a job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscope.ingest.details import COUNTRY_STATS_KEY
from marketscope.operators.joins import union_with_label
from marketscope.plans import (
    collection,
    dashboards,
    estimates,
    exploration,
    overview,
    report,
    research,
)
from marketscope.plans.transforms import MANIFEST
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA, MARKET_METRICS, TASK_FIELDS
from marketscope.sources.scratch import checkpoint, new_scratch_path
from marketscope.sources.store import Store

# The listing columns used by the analyses, followed by the two free-text columns hardest to round-trip through CSV.
_CSV_EXCHANGE_COLUMNS = (
    "app_id title genre categories min_installs score ratings reviews price free currency developer developer_id "
    "content_rating ad_supported contains_ads in_app_purchases size updated version description summary"
).split()


def _run_in_scratch_folder(
    job: Callable[[SparkSession, str, str], Store], spark: SparkSession, data_dir: str
) -> Store:
    return job(spark, data_dir, new_scratch_path(spark, job.__name__))


def discovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the task table after the discovery job has applied the landed chart and search results."""
    return _run_in_scratch_folder(collection.run_discovery, spark, data_dir).read(
        "discovery_tasks"
    )


def detail_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app queue after the extraction job has applied the landed detail payloads."""
    queue = _run_in_scratch_folder(collection.run_extraction, spark, data_dir).read(
        "app_queue"
    )
    input_type = (
        Store(spark, data_dir).read("app_queue", []).schema["source_count"].dataType
    )
    return queue.withColumn("source_count", F.col("source_count").cast(input_type))


def collection_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's queue status after discovery and extraction, with flags for new and saved apps."""
    store = _run_in_scratch_folder(collection.run_cycle, spark, data_dir)
    existing = (
        Store(spark, data_dir)
        .read("app_queue")
        .select("app_id", F.lit(False).alias("is_new"))
    )
    saved = store.read("apps").select("app_id", F.lit(True).alias("is_saved"))
    queue = store.read("app_queue").select("app_id", "status", "source_count")
    return (
        queue.join(existing, "app_id", "left")
        .join(saved, "app_id", "left")
        .fillna({"is_new": True, "is_saved": False})
    )


def merge_app_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app queue after merging in the counts of the landed sightings."""
    return _run_in_scratch_folder(collection.run_queue_merge, spark, data_dir).read(
        "app_queue"
    )


def normalize_detail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid detail payload as a typed listing."""
    return _run_in_scratch_folder(collection.run_normalization, spark, data_dir).read(
        "fetched_listings"
    )


def upsert_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps table after inserting new listings and updating existing ones."""
    return _run_in_scratch_folder(collection.run_app_upsert, spark, data_dir).read(
        "apps"
    )


def refresh_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indie genre statistics after applying the landed listings, with counts of new and refreshed apps."""
    stats = _run_in_scratch_folder(collection.run_genre_refresh, spark, data_dir).read(
        "live_genre_stats_indie"
    )
    count_columns = ("app_count", "new_apps", "refreshed_apps")
    return stats.select(
        "genre",
        *count_columns,
        "median_installs",
        "total_installs",
        "avg_score",
        "cr3_share"
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each app's title, developer, genre, price and installs, with validity periods."""
    return _run_in_scratch_folder(collection.run_listing_history, spark, data_dir).read(
        "listing_history"
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quick summary's two lists: the 25 most installed apps and the 25 largest genres."""
    sections = overview.build_summary_sections(spark, data_dir)
    return union_with_label(
        "section", {name: sections[name] for name in ("top_apps", "genres")}
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows in the collected tables that violate each integrity rule."""
    return _run_in_scratch_folder(collection.run_audit, spark, data_dir).read(
        "audit_summary"
    )


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report and return the row count of each base table."""
    manifest = _run_in_scratch_folder(report.run_report, spark, data_dir).read(MANIFEST)
    return manifest.where(F.col("table_name").isin(*report.BASE_TABLES)).select(
        "table_name", "row_count"
    )


def original_idea_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 genres recommended for an original app."""
    return _run_in_scratch_folder(research.run_original_ideas, spark, data_dir).read(
        "recommendation"
    )


def clone_improve_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 apps shortlisted for cloning and improving."""
    return _run_in_scratch_folder(research.run_clone_improve, spark, data_dir).read(
        "shortlist"
    )


def direct_clone_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 apps shortlisted for direct replication."""
    return _run_in_scratch_folder(research.run_direct_clone, spark, data_dir).read(
        "shortlist"
    )


def keyword_niche_research(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of search keywords that surface the same indie apps, each with an opportunity score."""
    return _run_in_scratch_folder(research.run_keyword_niches, spark, data_dir).read(
        "niches"
    )


def apps_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings dashboard as one table, omitting the top genre because it is the genre panel's first row."""
    store = _run_in_scratch_folder(dashboards.run_apps_dashboard, spark, data_dir)
    panels = store.read_all(name for name in store.written() if name != "top_genre")
    return union_with_label("panel", panels).select(
        "panel", "label", "value", "avg_score", "avg_installs"
    )


def country_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-storefront table that backs the markets dashboard."""
    return _run_in_scratch_folder(
        dashboards.run_country_dashboard, spark, data_dir
    ).read("countries")


def discovery_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discovery dashboard as one table."""
    store = _run_in_scratch_folder(dashboards.run_discovery_dashboard, spark, data_dir)
    return union_with_label("panel", store.read_all(store.written()))


def storefront_rating_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's ratings with other markets' ratings of the same apps, overall and by genre."""
    store = _run_in_scratch_folder(exploration.run_storefront_study, spark, data_dir)
    return store.read("market_gaps").union(store.read("genre_gaps"))


def approx_keyword_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of apps in search results per keyword, per market and overall."""
    return _run_in_scratch_folder(estimates.run_keyword_reach, spark, data_dir).read(
        "reach"
    )


def hit_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live app by its similarity to archive apps that reached ten million installs."""
    return _run_in_scratch_folder(estimates.run_hit_model, spark, data_dir).read(
        "hit_scores"
    )
