"""Competitor detection from co-occurrence in lists (charts and searches), and rank history across crawls."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.ingest.fetches import FETCH_ORDER
from marketscope.ingest.sightings import distinct_fetches, sightings
from marketscope.operators.joins import skew_safe_lookup, spread_lookup
from marketscope.operators.ranking import descending_order, rank_all, top_k
from marketscope.sources.schemas import TASK_FIELDS
from marketscope.sources.scratch import checkpoint

# App profile columns: the app ID, its list count, and the array of list IDs used to compute intersections.
_APP_COLUMNS = ("app_id", "lists", "carried")
_RIVAL_COLUMNS = ("rival_id", "rival_lists", "rival_carried")


def _list_key() -> Column:
    """Build the composite key that identifies a chart or search, treating null fields as empty strings."""
    return F.struct(
        *[F.coalesce(name, F.lit("")).alias(name) for name in TASK_FIELDS]
    ).alias("list")


def _explode_subsets(apps: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty ``subset`` of its ``long_lists``."""
    with_masks = apps.withColumn(
        "mask", F.expr("explode(sequence(1, shiftleft(1, size(long_lists)) - 1))")
    )
    return with_masks.withColumn(
        "subset", F.expr("filter(long_lists, (list, bit) -> bit_get(mask, bit) = 1)")
    )


def _met_on_long_lists(apps: DataFrame, k: int, few_lists: int) -> DataFrame:
    """Generate candidate (``app_id``, ``rival_id``) pairs that could rank in the top ``k`` on long lists alone.

    Among the apps on a given set of long lists, only the ``k + 1`` with the fewest total lists can qualify. An app on
    at most ``few_lists`` long lists is joined to those candidates on each subset of its long lists, which bounds the
    fan-out. An app on more would have too many subsets, so it is joined on ``list_id`` to the top candidates of each
    distinct set of long lists instead.
    """
    apps = apps.where("size(long_lists) > 0")
    has_few_lists = F.size("long_lists") <= few_lists
    top_per_set = checkpoint(
        top_k(apps, ["lists", "app_id"], k + 1, by=["long_lists"]).drop("rank")
    )
    top_per_subset = top_k(
        _explode_subsets(top_per_set.where(has_few_lists)),
        ["lists", "app_id"],
        k + 1,
        by=["subset"],
    )
    top_per_subset = top_per_subset.selectExpr("subset", "app_id AS rival_id")
    candidate_pairs = [
        spread_lookup(
            _explode_subsets(apps.where(has_few_lists)),
            top_per_subset,
            ["subset"],
            ["app_id"],
        )
    ]
    for left, right in (
        (apps.where(~has_few_lists), top_per_set),
        (apps.where(has_few_lists), top_per_set.where(~has_few_lists)),
    ):
        left, right = (
            side.select("app_id", F.explode("long_lists").alias("list_id"))
            for side in (left, right)
        )
        candidate_pairs.append(
            spread_lookup(
                left, right.toDF("rival_id", "list_id"), ["list_id"], ["app_id"]
            )
        )
    return reduce(
        DataFrame.union,
        [pairs.select("app_id", "rival_id") for pairs in candidate_pairs],
    )


def _build_candidate_sql(rival_id: str, shared: str, total: str) -> str:
    """Build SQL for a candidate struct that sorts most similar first. ``total`` is the sum of both apps' list counts."""
    shared = f"bigint({shared})"
    return f"struct(-{shared} / ({total} - {shared}) AS similarity, -{shared} AS shared_lists, {rival_id} AS rival_id)"


def _get_top_candidates_per_list(memberships: DataFrame, k: int) -> DataFrame:
    """Return each short-list member's ``app_id`` and the ``k`` most similar other members as ``contenders``.

    Both profiles include all their list IDs, so pairs are scored, and nearly all pruned, within the list's own row.
    """
    members_by_list = memberships.groupBy("list_id").agg(
        F.collect_list(F.struct(*_APP_COLUMNS)).alias("roster")
    )
    others_sql = "filter(roster, other -> other.app_id != own.app_id)"
    shared = "size(array_intersect(own.carried, other.carried))"
    overlaps_sql = f"transform({others_sql}, other -> struct(other.app_id AS id, other.lists AS lists, {shared} AS shared))"
    scored_sql = f"transform({overlaps_sql}, rival -> {_build_candidate_sql('rival.id', 'rival.shared', 'own.lists + rival.lists')})"
    exploded = members_by_list.where("size(roster) > 1").select(
        "roster", F.explode("roster").alias("own")
    )
    return exploded.selectExpr(
        "own.app_id", f"slice(sort_array({scored_sql}), 1, {k}) AS contenders"
    )


def _closest_of_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar ``contenders`` per ``app_id``, treating profile pairs as undirected.

    Each pair must have one row with a ``list_id`` for every shared list missing from either ``carried`` array. It may
    also have any number of rows with a null ``list_id``.
    """
    pair_key = F.least("app_id", "rival_id").alias("a"), F.greatest(
        "app_id", "rival_id"
    ).alias("b")
    pair_counts = pairs.groupBy(*pair_key).agg(
        F.expr(
            "count(list_id) + max(size(array_intersect(carried, rival_carried))) AS shared"
        ),
        F.expr("max(lists + rival_lists) AS total"),
    )
    symmetric_pairs = pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (app_id, rival_id)", "shared", "total"
    )
    order = [
        F.expr("shared / (total - shared)").desc(),
        *descending_order("shared", "rival_id"),
    ]
    closest = top_k(symmetric_pairs, order, k, by=["app_id"])
    return closest.selectExpr(
        "app_id",
        f"array({_build_candidate_sql('rival_id', 'shared', 'total')}) AS contenders",
    )


def _build_list_memberships(
    signals: DataFrame, long_list: int, many_lists: int
) -> DataFrame:
    """Return distinct (``app_id``, ``list_id``) rows, with ``is_long`` for the list and ``is_common`` for the app."""
    valid_signals = signals.where(
        "app_id IS NOT NULL AND (category IS NOT NULL OR keyword IS NOT NULL)"
    )
    app_lists = valid_signals.select("app_id", _list_key()).distinct()
    list_flags = app_lists.groupBy("list").agg(
        (F.count("*") > long_list).alias("is_long")
    )
    list_lookup = checkpoint(
        list_flags.withColumn("list_id", F.monotonically_increasing_id())
    )
    common_apps = (
        app_lists.groupBy("app_id")
        .agg((F.count("list") > many_lists).alias("is_common"))
        .where("is_common")
    )
    memberships = skew_safe_lookup(
        skew_safe_lookup(app_lists, list_lookup, ["list"]).drop("list"),
        common_apps,
        ["app_id"],
        "left",
    )
    return checkpoint(memberships.fillna(False, "is_common"))


def find_closest_rivals(
    signals: DataFrame,
    k: int = 10,
    long_list: int = 500,
    few_lists: int = 6,
    many_lists: int = 64,
) -> DataFrame:
    """Find each app's exact top ``k`` rivals by the Jaccard ``similarity`` of the lists they appear on.

    All-pairs comparison is quadratic, so it is limited to lists of at most ``long_list`` apps. Members of longer lists
    are compared only with a pruned set of candidates. Each app profile includes its list IDs, so a list emits at most
    ``k`` rivals per member. For a common app (one on more than ``many_lists`` lists), the profile includes only long
    lists, and shared short lists are counted per pair. ``long_list``, ``few_lists`` and ``many_lists`` affect
    performance only, not the result.
    """
    memberships = _build_list_memberships(signals, long_list, many_lists)
    apps = checkpoint(
        memberships.groupBy("app_id").agg(
            F.count("*").alias("lists"),
            F.expr(
                "sort_array(collect_list(if(is_long, list_id, NULL))) AS long_lists"
            ),
            F.expr(
                "collect_list(if(is_long OR is_common, NULL, list_id)) AS short_lists"
            ),
        )
    ).withColumn("carried", F.concat("long_lists", "short_lists"))
    short_list_id = F.explode("short_lists").alias("list_id")

    short_list_members = apps.select(*_APP_COLUMNS, short_list_id)
    common_members = memberships.where("is_common AND NOT is_long").select(
        "app_id", "list_id"
    )
    common_members = spread_lookup(
        common_members,
        apps.where(F.col("lists") > many_lists).select(*_APP_COLUMNS),
        ["app_id"],
        ["list_id"],
    )
    # Common app profiles omit short lists, so the other side of the join can omit them too.
    regular_members = apps.select(
        "app_id", "lists", F.col("long_lists").alias("carried"), short_list_id
    )
    common_pairs = common_members.join(
        regular_members.unionByName(common_members).toDF(*_RIVAL_COLUMNS, "list_id"),
        "list_id",
    )
    common_pairs = common_pairs.where(
        f"rival_lists <= {many_lists} OR app_id < rival_id"
    )

    candidate_pairs = _met_on_long_lists(
        apps.select("app_id", "lists", "long_lists"), k, few_lists
    )
    candidate_pairs = checkpoint(candidate_pairs.where("app_id != rival_id").distinct())
    profiles = apps.where("size(long_lists) > 0").select(*_APP_COLUMNS)
    with_app_profile = spread_lookup(
        candidate_pairs, profiles, ["app_id"], ["rival_id"]
    )
    long_list_pairs = spread_lookup(
        with_app_profile,
        profiles.toDF(*_RIVAL_COLUMNS),
        ["rival_id"],
        ["app_id"],
        salts_from=candidate_pairs,
    )

    pairs = common_pairs.unionByName(long_list_pairs, allowMissingColumns=True)
    candidates = _get_top_candidates_per_list(short_list_members, k).union(
        _closest_of_pairs(pairs, k)
    )
    closest = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("contenders")))), 1, k
    )
    ranked = (
        candidates.groupBy("app_id")
        .agg(closest.alias("closest"))
        .select("app_id", F.posexplode("closest"))
    )
    return ranked.selectExpr(
        "app_id",
        "pos + 1 AS rank",
        "col.rival_id",
        *[f"-col.{name} AS {name}" for name in ("shared_lists", "similarity")],
    )


def get_competitor_details(
    signals: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Left join the ``find_closest_rivals`` result to the catalog to add each rival's title, installs and score."""
    rivals = find_closest_rivals(signals, k)
    rival_details = catalog.selectExpr(
        "app_id AS rival_id",
        "title AS rival_title",
        "min_installs AS rival_installs",
        "score AS rival_score",
    )
    return rivals.join(rival_details, "rival_id", "left").select(
        *rivals.columns, *rival_details.columns[1:]
    )


def build_rank_history(fetches: DataFrame, signals: DataFrame) -> DataFrame:
    """Return each app's best rank per successful crawl, its rank in the list's previous crawl, and the places gained.

    A list's first crawl is compared with its stored signals. New entries have a null ``previous_rank``, and apps that
    dropped off the list have a null ``chart_rank``. Crawls are numbered with one range-partitioned sort, which avoids
    a large window partition for frequently crawled lists.
    """
    successful_fetches = checkpoint(distinct_fetches(fetches.where("error IS NULL")))
    crawls = checkpoint(
        rank_all(
            successful_fetches.select(_list_key(), *FETCH_ORDER, *TASK_FIELDS),
            ["list", *FETCH_ORDER],
            "turn",
        )
    )
    previous_crawls = crawls.selectExpr(
        "list", "turn + 1 AS turn", "fetch_id AS previous_id"
    )
    linked_crawls = crawls.select("list", "turn", "fetch_id").join(
        previous_crawls, ["list", "turn"], "left"
    )

    ranks = sightings(successful_fetches).select("fetch_id", "app_id", "chart_rank")
    previous_ranks = ranks.toDF("previous_id", "app_id", "previous_rank").join(
        linked_crawls, "previous_id"
    )
    stored_ranks = signals.dropna(subset="chart_rank").select(
        _list_key(), "app_id", F.col("chart_rank").alias("previous_rank")
    )
    baseline_ranks = skew_safe_lookup(
        stored_ranks, linked_crawls.where("previous_id IS NULL"), ["list"]
    )
    all_ranks = ranks.unionByName(
        previous_ranks.unionByName(baseline_ranks), allowMissingColumns=True
    )
    best_ranks = all_ranks.groupBy("fetch_id", "app_id").agg(
        *[F.min(name).alias(name) for name in ("chart_rank", "previous_rank")]
    )
    return best_ranks.join(crawls, "fetch_id").selectExpr(
        "fetch_id",
        "app_id",
        *TASK_FIELDS,
        "fetched_at",
        "chart_rank",
        "previous_rank",
        "previous_rank - chart_rank AS rank_change",
    )
