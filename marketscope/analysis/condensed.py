"""Pre-aggregate a catalog so that many summaries can share a single scan.

Most summaries only need low-cardinality columns plus mean scores and prices. Apps with the same values in those
columns can therefore be collapsed into one row with a ``weight``. An analysis that uses ``WeightedAggregator`` returns
the same result for a pre-aggregated catalog as for the full catalog.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName, as_column, total
from marketscope.operators.distributions import aggregate_grouping_sets

WEIGHT_COLUMN = "weight"
# Columns that describe how an app is monetized.
BUSINESS_MODEL_COLUMNS = ("free", "contains_ads", "ad_supported", "in_app_purchases")


def preaggregate_catalog(
    catalog: DataFrame, views: Mapping[str, Sequence[str]], **extra_aggs: Column
) -> dict[str, DataFrame]:
    """Build one pre-aggregated catalog per view in a single scan, grouped by ``snapshot`` and the view's columns.

    Each row also has the mean ``score`` and ``price`` of its apps, plus any ``extra_aggs``. Rated, unrated and
    null-score apps are always grouped separately, as are apps with and without a price. A view that includes ``score``
    is grouped by the exact score instead of averaging it.
    """
    flags = {"is_rated": F.col("score") > 0, "has_price": F.col("price").isNotNull()}
    aggs = {
        WEIGHT_COLUMN: F.count("*"),
        "mean_score": F.avg("own_score"),
        "price": F.avg("price"),
        **extra_aggs,
    }
    grouping_sets = {
        name: ["snapshot", *flags, *columns] for name, columns in views.items()
    }
    aggregated_views = aggregate_grouping_sets(
        catalog.withColumns({**flags, "own_score": F.col("score")}), grouping_sets, aggs
    )
    return {
        name: (
            df.drop("mean_score")
            if "score" in views[name]
            else df.withColumnRenamed("mean_score", "score")
        )
        for name, df in aggregated_views.items()
    }


class WeightedAggregator:
    """Build weighted aggregate expressions that work on both full and pre-aggregated catalogs."""

    def __init__(self, catalog: DataFrame) -> None:
        self.weight = (
            F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in catalog.columns else F.lit(1)
        )

    def count(self, condition: ColumnOrName | None = None) -> Column:
        """Return the number of apps, optionally counting only those that satisfy ``condition``."""
        return total(
            self.weight
            if condition is None
            else F.when(as_column(condition), self.weight)
        )

    def total(self, value: ColumnOrName) -> Column:
        """Return the weighted sum, or zero if there are no non-null values."""
        return total(as_column(value) * self.weight)

    def mean(self, value: ColumnOrName) -> Column:
        """Return the weighted mean of the non-null values."""
        value = as_column(value)
        return F.sum(value.cast("double") * self.weight) / F.sum(
            F.when(value.isNotNull(), self.weight)
        )

    def yes_percent(self, flag: ColumnOrName) -> Column:
        """Return the weighted percentage of non-null ``flag`` values that are true."""
        return self.mean(flag) * 100.0
