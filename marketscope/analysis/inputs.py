"""Load the catalogs and configuration tables of a data directory as inputs for the analyses."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketscope.analysis.big_tech import (
    BrandMatcher,
    flag_big_tech,
    flag_big_tech_substring,
    filter_indie_apps,
)
from marketscope.analysis.catalog import (
    build_archive_catalog,
    build_live_catalog,
    passes_strict_cleaning,
)
from marketscope.functions.parsing import ISO_ONLY
from marketscope.sources.schemas import ARCHIVE_APPS_SCHEMA
from marketscope.sources.store import Store


class MarketData:
    """Lazily loaded views of a data directory. A table only needs to exist if it is accessed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ISO_ONLY
    ) -> None:
        self.store = Store(spark, data_dir)
        self._date_formats = date_formats

    @cached_property
    def delivered_archive(self) -> DataFrame:
        """The archive's source columns, without the lineage columns added by the CSV loader."""
        return self.store.read("archive_apps").selectExpr(*ARCHIVE_APPS_SCHEMA)

    @cached_property
    def archive(self) -> DataFrame:
        """The archive, mapped to the catalog schema."""
        return build_archive_catalog(
            self.store.read("archive_apps"), self._date_formats
        )

    @cached_property
    def live(self) -> DataFrame:
        """The saved listings, mapped to the catalog schema."""
        return build_live_catalog(self.store.read("apps"))

    @cached_property
    def both(self) -> DataFrame:
        """The union of the archive and live catalogs, distinguished by the ``snapshot`` column."""
        return self.archive.unionByName(self.live)

    @cached_property
    def signals(self) -> DataFrame:
        """Deduplicated discovery signals: app appearances in charts and search results."""
        return self.store.read("discovery_signals")

    @cached_property
    def country_stats(self) -> DataFrame:
        """Daily metrics per app and country."""
        return self.store.read("app_country_stats")

    @cached_property
    def markets(self) -> DataFrame:
        """The codes and names of the crawled countries."""
        return self.store.read("markets")

    @cached_property
    def brands(self) -> BrandMatcher:
        """The matcher for big tech brand names, loaded once."""
        return BrandMatcher(self.store.read("big_tech_names"))

    def flagged(self, catalog: DataFrame) -> DataFrame:
        """Add big tech flags using whole-word matching, for market statistics."""
        return flag_big_tech(catalog, self.brands)

    def flagged_by_substring(self, catalog: DataFrame) -> DataFrame:
        """Add big tech flags using substring matching, for opportunity research."""
        return flag_big_tech_substring(catalog, self.brands)

    def established_indies(self, catalog: DataFrame) -> DataFrame:
        """Return the independent apps that pass the strict cleaning filter."""
        return filter_indie_apps(
            self.flagged_by_substring(catalog.where(passes_strict_cleaning()))
        )
