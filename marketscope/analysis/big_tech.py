"""Classify developers as dominant publishers ("big tech") or independent, and compute big tech's market share.

Big tech's pre-installed apps would skew any estimate of what an independent developer can expect, so most analyses
exclude them. Market statistics use whole-word brand matching. Shortlists use the broader substring matching, because
wrongly excluding an independent app is less costly there than recommending a big tech app.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.catalog import filter_known_genre
from marketscope.analysis.condensed import WeightedAggregator
from marketscope.functions.labels import explode_rows
from marketscope.functions.numeric import is_true, null_to_zero, percent
from marketscope.functions.text import build_literal_pattern
from marketscope.operators.ranking import descending_order, row_number_over

SCOPES = ("all", "indie")
FLAG_COLUMNS = ("is_big_tech", "is_indie")
_MATCH_COLUMNS = ("word_match", "substring_match")


class BrandMatcher:
    """Match developer names against a single-column table of brands, case-insensitively, using a constant regex."""

    def __init__(self, brands: DataFrame) -> None:
        self._brands = [
            brand
            for brand, in brands.select(F.lower(brands.columns[0])).collect()
            if brand
        ]

    def match(self, df: DataFrame) -> DataFrame:
        """Add ``word_match`` and ``substring_match`` for ``developer``. Both are false for a null name."""
        name = F.lower("developer")
        return df.withColumns(
            {
                "word_match": is_true(
                    name.rlike(build_literal_pattern(self._brands, whole_word=True))
                ),
                "substring_match": is_true(
                    name.rlike(build_literal_pattern(self._brands))
                ),
            }
        )


def flag_big_tech(catalog: DataFrame, brands: BrandMatcher) -> DataFrame:
    """Add ``is_big_tech`` and ``is_indie`` using whole-word matching.

    A live app with a null developer counts as independent. For an archive row with a null developer, both are false.
    """
    is_big_tech = F.col("word_match")
    is_unattributed = F.expr("snapshot = 'archive' AND developer IS NULL")
    return (
        brands.match(catalog)
        .withColumns(
            {"is_big_tech": is_big_tech, "is_indie": ~is_big_tech & ~is_unattributed}
        )
        .drop(*_MATCH_COLUMNS)
    )


def flag_big_tech_substring(catalog: DataFrame, brands: BrandMatcher) -> DataFrame:
    """Add ``is_big_tech`` and ``is_indie`` using substring matching. Exactly one is true for each row."""
    is_big_tech = F.col("substring_match")
    return (
        brands.match(catalog)
        .withColumns({"is_big_tech": is_big_tech, "is_indie": ~is_big_tech})
        .drop(*_MATCH_COLUMNS)
    )


def filter_indie_apps(flagged_catalog: DataFrame) -> DataFrame:
    """Return only the independent apps."""
    return flagged_catalog.where("is_indie")


def explode_scopes(flagged_catalog: DataFrame) -> DataFrame:
    """Emit every row with ``scope`` 'all' and independent rows again with 'indie', so one scan covers both scopes."""
    return flagged_catalog.withColumn(
        "scope", F.expr("explode(if(is_indie, array('all', 'indie'), array('all')))")
    )


def classify_developer_names(catalog: DataFrame, brands: BrandMatcher) -> DataFrame:
    """Return each developer name with its row count per snapshot and its whole-word and substring match flags."""
    row_counts = [
        F.count_if(F.col("snapshot") == snapshot).alias(f"{snapshot}_rows")
        for snapshot in ("archive", "live")
    ]
    return brands.match(
        catalog.where(F.col("developer").isNotNull())
        .groupBy("developer")
        .agg(*row_counts)
    )


def _aggregate_big_tech_share(flagged_catalog: DataFrame, *keys: str) -> DataFrame:
    aggregator = WeightedAggregator(flagged_catalog)
    big_tech_installs = aggregator.total(
        F.when(F.col("is_big_tech"), F.col("min_installs"))
    )
    return flagged_catalog.groupBy(*keys).agg(
        aggregator.count().alias("app_count"),
        aggregator.count("is_big_tech").alias("big_tech_apps"),
        percent(aggregator.count("is_big_tech"), aggregator.count()).alias("pct_apps"),
        null_to_zero(
            percent(big_tech_installs, aggregator.total("min_installs"))
        ).alias("pct_installs"),
    )


def compute_share_by_genre(flagged_catalog: DataFrame) -> DataFrame:
    """Compute big tech's percentage of apps and installs per genre, ranked by install share within each snapshot."""
    shares = _aggregate_big_tech_share(
        filter_known_genre(flagged_catalog), "snapshot", "genre"
    )
    return shares.withColumn(
        "rank", row_number_over(descending_order("pct_installs", "genre"), ["snapshot"])
    )


def compute_share_by_snapshot(flagged_catalog: DataFrame) -> DataFrame:
    """Compute big tech's percentage of apps and installs per snapshot, and the number of ``other_apps``."""
    return _aggregate_big_tech_share(flagged_catalog, "snapshot").withColumn(
        "other_apps", F.col("app_count") - F.col("big_tech_apps")
    )


def cleaning_funnel(flagged_catalog: DataFrame) -> DataFrame:
    """Count the rows that pass each cleaning filter per snapshot, with a big tech and independent breakdown.

    Expects a catalog with the big tech flags and the columns added by ``add_cleaning_flags``.
    """
    aggregator = WeightedAggregator(flagged_catalog)
    stages = [
        {
            "cleaning": name,
            "input_rows": aggregator.count(),
            "kept_rows": aggregator.count(passes_filter),
            "big_tech_rows": aggregator.count(passes_filter & F.col("is_big_tech")),
            "indie_rows": aggregator.count(passes_filter & F.col("is_indie")),
        }
        for name, passes_filter in (
            ("strict", F.col("strict_clean")),
            ("loose", F.col("loose_clean")),
        )
    ]
    return (
        flagged_catalog.groupBy("snapshot")
        .agg(explode_rows(stages))
        .withColumn("pct_kept", percent("kept_rows", "input_rows"))
    )
