"""Dashboard panels: small ``label``/``value`` tables, one per tile or chart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.installs import INSTALL_TIERS
from marketscope.functions.labels import Buckets, explode_rows
from marketscope.functions.numeric import percent, total
from marketscope.operators.joins import fill_grid
from marketscope.operators.ranking import descending_order
from marketscope.sources.scratch import checkpoint

SCORE_BANDS = Buckets(
    edges=(0.0, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0),
    labels=("0-1", "1-2", "2-3", "3-3.5", "3.5-4", "4-4.5", "4.5-5"),
    closed="right",
)
# Maximum number of title characters that fit on a tile.
_TILE_WIDTH = 40


def _count_by_label(
    df: DataFrame, labels: dict[str, Column], **metrics: Column
) -> DataFrame:
    """Aggregate the row count (``value``) and ``metrics`` per panel and label in one scan, including null labels."""
    labelled = df.select(
        "*",
        explode_rows(
            {"panel": name, "label": label.cast("string")}
            for name, label in labels.items()
        ),
    )
    aggregates = [
        metric.alias(name)
        for name, metric in {"value": F.count("*"), **metrics}.items()
    ]
    return checkpoint(labelled.groupBy("panel", "label").agg(*aggregates))


def _matches_panel(panel: str, label: str | None = None) -> Column:
    return (F.col("panel") == panel) & (
        F.col("label").isNotNull() if label is None else F.col("label") == label
    )


def _sum_panel_counts(panel: str, label: str | None = None) -> Column:
    return total(F.when(_matches_panel(panel, label), F.col("value")))


def _build_kpi_panel(counts: DataFrame, **metrics: Column) -> DataFrame:
    wide_df = counts.agg(*[metric.alias(label) for label, metric in metrics.items()])
    return wide_df.unpivot([], list(metrics), "label", "value")


def _build_frequency_panel(
    counts: DataFrame, panel: str, k: int | None = None, *metric_columns: str
) -> DataFrame:
    panel_df = counts.where(_matches_panel(panel)).select(
        "label", "value", *metric_columns
    )
    return (
        panel_df
        if k is None
        else panel_df.orderBy(descending_order("value", "label")).limit(k)
    )


def _build_bucket_panel(counts: DataFrame, panel: str, buckets: Buckets) -> DataFrame:
    filled = fill_grid(
        _build_frequency_panel(counts, panel).toDF("bucket", "value"),
        buckets.rows(),
        ["bucket"],
        ["value"],
    )
    return filled.selectExpr("bucket AS label", "value", "bucket_order")


def _get_top_label(panel_df: DataFrame) -> DataFrame:
    """Return a frequency panel's most frequent label and its count, or 'N/A' and 0 if the panel is empty."""
    return panel_df.selectExpr(
        "nvl(min_by(label, struct(-value, label)), 'N/A') AS label",
        "nvl(max(value), 0) AS value",
    )


def build_app_panels(catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the KPI and frequency panels for the saved app listings."""
    most_installed = (
        catalog.where("min_installs IS NOT NULL")
        .orderBy(descending_order("min_installs", "app_id"))
        .limit(1)
    )
    labels = {
        "all": F.lit(""),
        **{
            name: F.col(name)
            for name in (
                "genre",
                "developer",
                "content_rating",
                "ad_supported",
                "in_app_purchases",
            )
        },
        "pricing": F.expr("CASE WHEN free THEN 'Free' WHEN NOT free THEN 'Paid' END"),
        "installs": INSTALL_TIERS.label_of("min_installs"),
        "score": SCORE_BANDS.label_of("score"),
    }
    counts = _count_by_label(
        catalog, labels, avg_score=F.avg("score"), avg_installs=F.avg("min_installs")
    )
    genre_panel = _build_frequency_panel(counts, "genre", 20)
    return {
        "kpi": _build_kpi_panel(
            counts,
            total_apps=_sum_panel_counts("all"),
            unique_genres=F.count_if(_matches_panel("genre")),
            unique_developers=F.count_if(_matches_panel("developer")),
            avg_score=F.max(F.when(_matches_panel("all"), F.col("avg_score"))),
            free_apps=_sum_panel_counts("pricing", "Free"),
            free_pct=percent(
                _sum_panel_counts("pricing", "Free"), _sum_panel_counts("pricing")
            ),
            ad_supported_apps=_sum_panel_counts("ad_supported", "true"),
            iap_apps=_sum_panel_counts("in_app_purchases", "true"),
        ),
        "top_app": most_installed.selectExpr(
            f"nvl(left(title, {_TILE_WIDTH}), '') AS label", "min_installs AS value"
        ),
        "top_genre": _get_top_label(genre_panel),
        "genre": genre_panel,
        "content_rating": _build_frequency_panel(counts, "content_rating"),
        "pricing": _build_frequency_panel(counts, "pricing"),
        "installs": _build_bucket_panel(counts, "installs", INSTALL_TIERS),
        "score": _build_bucket_panel(counts, "score", SCORE_BANDS),
        "developer": _build_frequency_panel(
            counts, "developer", 15, "avg_score", "avg_installs"
        ),
    }


def build_signal_panels(signals: DataFrame) -> dict[str, DataFrame]:
    """Build the KPI and frequency panels for the discovery signals."""
    label_columns = ("app_id", "keyword", "category", "country", "source")
    counts = _count_by_label(
        signals, {"all": F.lit(""), **{name: F.col(name) for name in label_columns}}
    )
    keyword_panel = _build_frequency_panel(counts, "keyword", 30)
    return {
        "kpi": _build_kpi_panel(
            counts,
            total_signals=_sum_panel_counts("all"),
            unique_apps=F.count_if(_matches_panel("app_id")),
            unique_keywords=F.count_if(_matches_panel("keyword")),
            unique_countries=F.count_if(_matches_panel("country")),
            unique_sources=F.count_if(_matches_panel("source")),
        ),
        "keyword": keyword_panel,
        "top_keyword": _get_top_label(keyword_panel),
        "category": _build_frequency_panel(counts, "category", 20),
        "country": _build_frequency_panel(counts, "country", 20),
        "source": _build_frequency_panel(counts, "source"),
    }


def build_country_panels(summary: DataFrame, k: int = 20) -> dict[str, DataFrame]:
    """Build the KPI panel and the top ``k`` rankings by installs and score from the ``summarize_countries`` output."""
    country_columns = ["country", "country_name"]
    return {
        "kpi": summary.selectExpr(
            "nvl(max(total_rows), 0) AS total_rows",
            "count(*) AS countries",
            "nvl(max(total_apps), 0) AS total_apps",
            "max(if(is_top_country, country, NULL)) AS top_country",
        ),
        "top_by_installs": summary.where(F.col("installs_rank") <= k).select(
            "installs_rank", *country_columns, "total_installs"
        ),
        "top_by_score": summary.where(F.col("score_rank") <= k).select(
            "score_rank", *country_columns, "avg_score"
        ),
    }
