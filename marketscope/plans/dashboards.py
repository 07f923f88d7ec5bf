"""Dashboards over the collected tables: one small table per panel, all replaced together on every run."""

from pyspark.sql import SparkSession

from marketscope.analysis import geography, panels
from marketscope.analysis.inputs import MarketData
from marketscope.sources.scratch import checkpoint
from marketscope.sources.store import Store


def run_apps_dashboard(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Write the KPIs and frequency tables for the saved listings."""
    store = Store(spark, output_dir)
    store.commit(replace=panels.build_app_panels(MarketData(spark, input_dir).live))
    return store


def run_country_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Store:
    """Write per-storefront metrics, their totals, and the rankings by installs and by score."""
    data = MarketData(spark, input_dir)
    store = Store(spark, output_dir)
    summary = checkpoint(
        geography.summarize_countries(data.country_stats, data.markets)
    )
    store.commit(replace={"countries": summary, **panels.build_country_panels(summary)})
    return store


def run_discovery_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Store:
    """Write the KPIs and frequency tables for the discovery signals."""
    store = Store(spark, output_dir)
    store.commit(
        replace=panels.build_signal_panels(MarketData(spark, input_dir).signals)
    )
    return store
