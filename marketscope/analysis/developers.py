"""Developer analysis: portfolios, install concentration, prolific developers and linked accounts.

Install metrics are grouped by account (``developer_id``) and publishing metrics by display name (``developer``). These
keys are heavily skewed, since one developer can own a large share of the store. App-level rows are therefore never
windowed by developer, and joins on those rows are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.analysis.big_tech import SCOPES
from marketscope.analysis.catalog import SNAPSHOTS
from marketscope.functions.labels import Buckets
from marketscope.functions.numeric import (
    summary_window,
    is_true,
    log_count,
    pearson,
    percent,
    positive_or_null,
    total,
)
from marketscope.operators.components import connected_components
from marketscope.operators.inequality import compute_inequality_metrics, lorenz_curve
from marketscope.operators.joins import fill_grid, salted_lookup, spread_lookup
from marketscope.operators.order_stats import quantiles, value_counts
from marketscope.operators.ranking import descending_order, rank_all, top_k
from marketscope.sources.scratch import checkpoint

DEVELOPER_TYPES = Buckets(
    edges=(0, 1, 5, 20, None),
    labels=("Single-App (1)", "Boutique (2-5)", "Studio (6-20)", "Factory (20+)"),
    closed="right",
)
# Conditions on ``app_count`` reported by ``summarize_portfolio_sizes``.
SIZE_RULES = ("=1", ">=10", ">1", ">2", ">5", ">10", ">20", ">50", ">100")
_GROUP_KEYS = ["snapshot", "scope"]


def aggregate_portfolios(flagged_catalog: DataFrame, named: bool = True) -> DataFrame:
    """Aggregate app count, installs and mean score by snapshot, scope and account. Both scopes share one shuffle.

    An account with multiple names gets the lexicographically smallest. Setting ``named=False`` omits the name, which
    allows a faster hash aggregation.
    """

    def build_scope_metrics(scope: str) -> Column:
        in_scope = F.col("is_indie") if scope == "indie" else F.lit(True)
        name, installs, score = (
            F.when(in_scope, F.col(column))
            for column in ("developer", "min_installs", "score")
        )
        return F.struct(
            F.lit(scope).alias("scope"),
            *([F.min(name).alias("developer")] if named else []),
            F.count_if(in_scope).alias("app_count"),
            total(installs).alias("total_installs"),
            F.avg(score).alias("avg_score"),
        )

    scope_metrics = F.array(*map(build_scope_metrics, SCOPES)).alias("scopes")
    accounts = (
        flagged_catalog.where(F.col("developer_id").isNotNull())
        .groupBy("snapshot", "developer_id")
        .agg(scope_metrics)
    )
    portfolios = accounts.select("snapshot", "developer_id", F.inline("scopes")).where(
        "app_count > 0"
    )
    return portfolios.select(*_GROUP_KEYS, "developer_id", *portfolios.columns[3:])


def install_counts(accounts: DataFrame) -> DataFrame:
    """Count all and single-app accounts per non-negative install total, given ``aggregate_portfolios`` output."""
    valid_accounts = accounts.where("total_installs >= 0")
    return value_counts(
        valid_accounts,
        _GROUP_KEYS,
        "total_installs",
        single_apps=F.count_if(F.col("app_count") == 1),
    )


def concentration(counts: DataFrame, snapshots: Sequence[str] = SNAPSHOTS) -> DataFrame:
    """Compute install concentration and the share of installs each scope excludes, given ``install_counts`` output."""
    totals = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("run_rows").alias("developer_count"),
        F.sum(F.col("value") * F.col("run_rows")).alias("total_installs"),
        percent(F.sum("single_apps"), F.sum("run_rows")).alias("single_app_pct"),
    )
    metrics = totals.join(compute_inequality_metrics(counts, _GROUP_KEYS), _GROUP_KEYS)
    grid = [
        {"snapshot": snapshot, "scope": scope}
        for snapshot in snapshots
        for scope in SCOPES
    ]
    snapshot_installs = F.max(
        F.when(F.col("scope") == "all", F.col("total_installs"))
    ).over(summary_window("snapshot"))
    return fill_grid(
        metrics, grid, _GROUP_KEYS, ["developer_count", "total_installs", "gini"]
    ).select(
        *_GROUP_KEYS,
        "developer_count",
        "total_installs",
        "gini",
        "top_percent_pct",
        "single_app_pct",
        percent(snapshot_installs - F.col("total_installs"), snapshot_installs).alias(
            "excluded_installs_pct"
        ),
    )


def lorenz_curves(counts: DataFrame, points: int = 2000) -> DataFrame:
    """Compute cumulative install share against developer share, smallest first, given ``install_counts`` output."""
    curves = lorenz_curve(counts, _GROUP_KEYS, points)
    return curves.withColumnsRenamed(
        {"row_share": "developer_share", "value_share": "install_share"}
    )


def top_developers(accounts: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` accounts by installs per scope, given ``aggregate_portfolios`` output for one snapshot."""
    return top_k(
        accounts.drop("snapshot"),
        descending_order("total_installs", "developer_id"),
        k,
        by=["scope"],
    )


def classify_publishers(accounts: DataFrame) -> DataFrame:
    """Segment live accounts that have a score and installs into 'giant', 'multi_app_indie' and 'solo_indie'.

    Expects ``aggregate_portfolios`` output. An account is a 'giant' if any of its apps is not independent.
    """
    all_scope_metrics = F.max(
        F.when(
            F.col("scope") == "all",
            F.struct("developer", "app_count", "total_installs", "avg_score"),
        )
    )
    account_metrics = accounts.groupBy("snapshot", "developer_id").agg(
        all_scope_metrics.alias("everything"),
        total(F.when(F.col("scope") == "indie", F.col("app_count"))).alias(
            "indie_apps"
        ),
    )
    app_count = F.col("everything.app_count")
    segment = (
        F.when(app_count > F.col("indie_apps"), "giant")
        .when(app_count > 1, "multi_app_indie")
        .otherwise("solo_indie")
    )
    segmented_df = account_metrics.select(
        "developer_id", "everything.*", segment.alias("segment")
    )
    return segmented_df.where("avg_score IS NOT NULL AND total_installs > 0")


def aggregate_by_developer_name(
    catalog: DataFrame, rated_only: bool = True
) -> DataFrame:
    """Aggregate app count, mean score, mean installs and total reviews by developer name."""
    return (
        catalog.where(F.col("developer").isNotNull())
        .groupBy("developer")
        .agg(
            F.count("*").alias("app_count"),
            F.avg(positive_or_null("score") if rated_only else "score").alias(
                "avg_score"
            ),
            F.avg("min_installs").alias("avg_installs"),
            total("reviews").alias("total_reviews"),
        )
    )


def build_quality_scatter(catalog: DataFrame) -> DataFrame:
    """Aggregate app count, mean score of rated apps and total installs by developer name."""
    return (
        catalog.dropna(subset="developer")
        .groupBy("developer")
        .agg(
            F.count("*").alias("app_count"),
            F.avg(positive_or_null("score")).alias("avg_score"),
            total("min_installs").alias("total_installs"),
        )
    )


def get_top_developers_by_app_count(
    developer_stats: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` developers by app count, given ``aggregate_by_developer_name`` output."""
    return top_k(developer_stats, descending_order("app_count", "developer"), k)


def summarize_portfolio_sizes(
    developer_stats: DataFrame, rules: Sequence[str] = SIZE_RULES
) -> DataFrame:
    """Count the developers matching each size rule, and correlate app count with mean score.

    Expects ``aggregate_by_developer_name`` output.
    """
    map_entries_sql = ", ".join(
        f"'{rule}', count_if(app_count {rule})" for rule in rules
    )
    summary = developer_stats.agg(
        F.expr(f"map({map_entries_sql}) AS counts"),
        F.count("*").alias("total_developers"),
        pearson("app_count", "avg_score").alias("size_score_r"),
    )
    return summary.selectExpr(
        "*", "explode(counts) AS (size_rule, developer_count)"
    ).select(
        "size_rule",
        "developer_count",
        percent("developer_count", "total_developers").alias("pct"),
        "total_developers",
        "size_score_r",
    )


def rank_prolific_developers(
    developer_stats: DataFrame, min_apps: int = 50, low_score_threshold: float = 3.0
) -> DataFrame:
    """Rank developers with at least ``min_apps`` apps by app count, flagging those with a low mean score.

    Expects ``aggregate_by_developer_name`` output.
    """
    ranked_df = rank_all(
        developer_stats.where(F.col("app_count") >= min_apps),
        descending_order("app_count", "developer"),
    )
    is_low_quality = is_true(F.col("avg_score") < low_score_threshold)
    return ranked_df.withColumns(
        {"rank": F.col("rank").cast("int"), "low_quality": is_low_quality}
    )


def compare_developer_types(
    catalog: DataFrame,
    developer_stats: DataFrame,
    size_buckets: Buckets = DEVELOPER_TYPES,
) -> DataFrame:
    """Compute quartiles of app score and log installs for each developer size bucket.

    ``developer_stats`` should be the checkpointed output of ``aggregate_by_developer_name``.
    """
    developer_sizes = developer_stats.select(
        "developer",
        F.col("app_count").alias("row_count"),
        size_buckets.label_of("app_count"),
    )
    bucket_counts = developer_sizes.groupBy("bucket").agg(
        F.count("*").alias("developer_count"), F.sum("row_count").alias("app_count")
    )
    apps = catalog.select(
        "developer",
        positive_or_null("score").alias("score"),
        log_count("min_installs").alias("log_installs"),
    )
    quartile_specs = {
        f"{metric}_{name}": (metric, p)
        for metric in ("score", "log_installs")
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
    }
    bucket_quartiles = quantiles(
        salted_lookup(apps, developer_sizes, "developer", "row_count"),
        ["bucket"],
        quartile_specs,
    )
    return bucket_counts.join(bucket_quartiles, "bucket", "left").withColumnRenamed(
        "bucket", "developer_type"
    )


def publisher_groups(catalog: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared developer names, using connected components.

    Each account gets a ``group_id`` (the group's smallest account id) and the group's account and distinct app counts.
    """
    account_apps = catalog.where(F.col("developer_id").isNotNull())
    aliases = checkpoint(account_apps.groupBy("developer_id", "developer").count())
    non_empty_aliases = aliases.where("developer != ''")
    # Link each account to the smallest account id with the same name, so the edge count is linear, not quadratic.
    anchors = non_empty_aliases.groupBy("developer").agg(
        F.min("developer_id").alias("anchor"), F.count("*").alias("accounts")
    )
    edges = spread_lookup(
        non_empty_aliases,
        anchors.where("accounts > 1"),
        ["developer"],
        ["developer_id"],
    )
    components = connected_components(edges.select("developer_id", "anchor")).toDF(
        "developer_id", "component"
    )

    accounts = (
        aliases.groupBy("developer_id")
        .agg(F.sum("count").alias("rows"))
        .join(components, "developer_id", "left")
    )
    members = checkpoint(
        accounts.selectExpr(
            "developer_id", "nvl(component, developer_id) AS group_id", "rows"
        )
    )
    group_apps = salted_lookup(
        account_apps.select("developer_id", "app_id"), members, "developer_id", "rows"
    )
    group_sizes = (
        group_apps.select("group_id", "app_id")
        .distinct()
        .unionByName(members, allowMissingColumns=True)
        .groupBy("group_id")
        .agg(
            F.count("developer_id").alias("group_accounts"),
            F.count("app_id").alias("group_apps"),
        )
    )
    return spread_lookup(
        members.drop("rows"), group_sizes, ["group_id"], ["developer_id"]
    )
