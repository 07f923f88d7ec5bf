"""Crawl planning: keywords per market, the full task grid and the tasks still open."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscope.functions.numeric import is_true, percent, total
from marketscope.functions.text import build_composite_key
from marketscope.operators.ranking import rank_all
from marketscope.operators.set_cover import approximate_set_cover
from marketscope.sources.schemas import TASK_FIELDS

# The store's chart collections; each category is crawled in all of them.
CHART_COLLECTIONS = ("topselling_free", "topselling_paid", "topgrossing")
# Modifiers appended to core terms when a market does not configure its own.
DEFAULT_MODIFIERS = ("free",)
# Keyword kinds, in search order.
KEYWORD_KINDS = ("common", "local", "core")


class Market(NamedTuple):
    """A country storefront and the modifiers appended to its core search terms."""

    country: str
    modifiers: tuple[str, ...]


def load_markets(markets: DataFrame) -> list[Market]:
    """Collect the market settings to the driver, so that query plans can embed them as literals."""
    rows = markets.select("country", "modifiers").collect()
    return [
        Market(
            country,
            (
                DEFAULT_MODIFIERS
                if modifiers is None
                else tuple(m for m in modifiers if m is not None)
            ),
        )
        for country, modifiers in rows
    ]


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _expand_keywords(terms: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Expand terms into ``country`` and ``keyword`` rows, including duplicates, with ``slot`` as the sort key."""
    countries = _string_array_literal([market.country for market in markets])
    modifiers = F.array(
        *[_string_array_literal(market.modifiers) for market in markets]
    ).cast("array<array<string>>")
    kind = F.col("kind")
    target_countries = F.when(
        kind == "local", F.array_intersect(F.array("country"), countries)
    ).otherwise(countries)
    phrases = F.transform(
        F.map_from_arrays(countries, modifiers)[F.col("country")],
        lambda modifier: F.concat("term", F.lit(" "), modifier),
    )
    keywords = F.when(kind == "core", phrases).otherwise(F.array("term"))
    kind_order = F.array_position(_string_array_literal(KEYWORD_KINDS), kind).alias(
        "kind_order"
    )
    return (
        terms.where(kind.isin(*KEYWORD_KINDS))
        .withColumn("country", F.explode(target_countries))
        .select("*", F.posexplode(keywords).alias("variant", "keyword"))
        .select(
            "country",
            "keyword",
            F.struct(kind_order, "term_id", "variant", "kind").alias("slot"),
        )
    )


def build_keyword_plan(terms: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Rank each market's keywords in search order: common terms, local terms, then core terms with each modifier.

    Duplicate keywords keep their first occurrence. ``market_count`` is the number of markets that search for a keyword.
    """
    deduplicated = (
        _expand_keywords(terms, markets)
        .groupBy("country", "keyword")
        .agg(F.min("slot").alias("slot"))
    )
    # Each keyword now has at most one row per market, so the window partitions are small.
    with_market_count = deduplicated.withColumn(
        "market_count", F.count("*").over(Window.partitionBy("keyword"))
    )
    return rank_all(with_market_count, ["slot"], "position", by=["country"]).select(
        "country",
        "keyword",
        "position",
        F.col("slot.kind").alias("origin"),
        "market_count",
    )


def build_task_grid(
    terms: DataFrame,
    markets: Sequence[Market],
    collections: Sequence[str] = CHART_COLLECTIONS,
) -> DataFrame:
    """Build all planned tasks: a chart per market, category and collection, and a search per market and keyword."""
    charts = (
        terms.where(F.col("kind") == "category")
        .select(F.lit("chart_page").alias("source"), F.col("term").alias("category"))
        .distinct()
        .withColumn(
            "country",
            F.explode(_string_array_literal([market.country for market in markets])),
        )
        .withColumn("collection", F.explode(_string_array_literal(collections)))
    )
    searches = _expand_keywords(terms, markets).select(
        F.lit("search").alias("source"), "country", "keyword"
    )
    tasks = charts.unionByName(searches.distinct(), allowMissingColumns=True)
    return tasks.select(
        build_composite_key(*TASK_FIELDS).alias("task_key"), *TASK_FIELDS
    )


def get_open_tasks(task_grid: DataFrame, discovery_tasks: DataFrame) -> DataFrame:
    """Return the planned tasks that are not done, with the outcome of the previous attempt if there was one."""
    attempts = discovery_tasks.select(
        "task_key", F.col("status").alias("previous_status"), "last_error"
    )
    return task_grid.join(attempts, "task_key", "left").where(
        ~is_true(F.col("previous_status") == "done")
    )


def compute_plan_coverage(
    task_grid: DataFrame, discovery_tasks: DataFrame
) -> DataFrame:
    """Count the planned, done, failed and untried tasks per source and market."""
    is_done = F.col("status") == "done"
    return (
        task_grid.join(
            discovery_tasks.select("task_key", "status", "app_count"),
            "task_key",
            "left",
        )
        .groupBy("source", "country")
        .agg(
            F.count("*").alias("planned_tasks"),
            F.count_if(is_done).alias("done_tasks"),
            F.count_if(~is_done).alias("failed_tasks"),
            F.count_if(F.col("status").isNull()).alias("untried_tasks"),
            total(F.when(is_done, F.col("app_count"))).alias("sightings"),
        )
        .withColumn("pct_done", percent("done_tasks", "planned_tasks"))
    )


def compute_task_set_cover(signals: DataFrame) -> DataFrame:
    """Return the total and exclusive app counts of each task with signals, and whether it ``is_kept`` in the set cover.

    The kept tasks cover every app, and none of them is redundant.
    """
    tasks = approximate_set_cover(
        signals.select(build_composite_key(*TASK_FIELDS), "app_id")
    )
    return tasks.toDF("task_key", "app_count", "exclusive_apps", "is_kept")
