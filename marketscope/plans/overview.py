"""Summary of a data folder's collected tables. It is read-only, so it can run concurrently with any job."""

from pyspark.sql import DataFrame, SparkSession

from marketscope.analysis import market
from marketscope.analysis.inputs import MarketData
from marketscope.operators.distributions import count_frequencies
from marketscope.operators.profiling import row_counts
from marketscope.sources.schemas import COLLECTED_TABLES


def build_summary_sections(
    spark: SparkSession, data_dir: str, k: int = 25
) -> dict[str, DataFrame]:
    """Return table row counts, app counts per queue status, and the ``k`` most installed apps and largest genres."""
    data = MarketData(spark, data_dir)
    collected_tables = data.store.read_all(COLLECTED_TABLES)
    return {
        "tables": row_counts(collected_tables),
        "queue_status": count_frequencies(collected_tables["app_queue"], "status"),
        "top_apps": market.top_apps(data.live, k),
        "genres": market.get_top_genres(data.live, k),
    }
