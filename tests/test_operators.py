"""Test the generic operators against brute-force results on skewed, multi-partition data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscope.operators import (
    components,
    distributions,
    joins,
    moments,
    order_stats,
    ranking,
)
from marketscope.operators.components import connected_components
from marketscope.operators.inequality import compute_inequality_metrics, lorenz_curve
from marketscope.operators.sampling import repeatable_sample
from tests.support import create_df, records

pytestmark = pytest.mark.usefixtures("spread_out")


def create_grouped_df(spark, groups: dict, dtype: str = "double"):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_df(spark, f"name string, x {dtype}", rows).repartition(5)


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = random.Random(1)
    groups = {
        "one": [3.0],
        "hot": [7.0] * 500 + [rng.uniform(0, 14) for _ in range(1000)],
        "signed": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(999)
        ],
        "within one band": [1e12 + step for step in range(100)],
    }
    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    df = create_grouped_df(
        spark,
        {
            **{name: [*values, None] for name, values in groups.items()},
            "no values": [None],
            None: [1.0],
        },
    )
    result = order_stats.quantiles(
        df, ["name"], {f"q{index}": ("x", p) for index, p in enumerate(probabilities)}
    )
    expected = {
        name: pytest.approx(np.quantile(values, probabilities), rel=1e-13)
        for name, values in groups.items()
    }
    assert {name: quantiles for name, *quantiles in records(result)} == expected


def test_sorted_runs_support_extra_aggregates_mean_and_stddev(spark):
    df = create_df(
        spark,
        "name string, x int, other int",
        [("a", 1, 10), ("a", 1, 20), ("a", 7, 30), ("b", 2, 40)],
    )
    runs_df = order_stats.build_sorted_runs(
        order_stats.value_counts(df, ["name"], "x", other=F.sum("other")), ["name"]
    )
    stats_df = runs_df.groupBy("name").agg(
        F.sum("other"), order_stats.run_mean(), order_stats.run_stddev()
    )
    assert records(stats_df) == [
        ("a", 60, 3.0, pytest.approx(12**0.5)),
        ("b", 40, 2.0, None),
    ]


def grouped_value_counts(spark, groups: dict, dtype: str = "bigint"):
    return order_stats.value_counts(
        create_grouped_df(spark, groups, dtype), ["name"], "x"
    )


def test_gini_and_top_share_match_known_values(spark):
    groups = {
        "steps": [1, 2, 3, 4],
        "equal": [5, 5, 5],
        "winner": [0, 0, 0, 10, None],
        "zeros": [0, 0],
    }
    actual = {
        name: metrics
        for name, *metrics in records(
            compute_inequality_metrics(grouped_value_counts(spark, groups), ["name"])
        )
    }
    assert actual == {
        "steps": [0.25, 40.0],
        "equal": [0, pytest.approx(100 / 3)],
        "winner": [0.75, 100],
        "zeros": [0, None],
    }


def test_gini_matches_pairwise_definition_without_overflow(spark):
    rng = random.Random(2)
    values = [rng.choice([0, 10, 10**16, rng.randrange(10**15)]) for _ in range(450)]
    expected_gini = sum(abs(a - b) for a in values for b in values) / (
        2 * len(values) * sum(values)
    )
    expected_top_share = 100 * sum(sorted(values)[-4:]) / sum(values)
    result = compute_inequality_metrics(
        grouped_value_counts(spark, {"all": values}), ["name"]
    )
    assert records(result) == [
        ("all", pytest.approx(expected_gini), pytest.approx(expected_top_share))
    ]


@pytest.mark.parametrize("points", [2, 4, 50])
def test_lorenz_curve_matches_cumulative_shares(spark, points):
    groups = {
        "one": [4],
        "few": [1, 2, 3, 4],
        "tied": [0] * 70 + [5] * 200 + list(range(60)),
    }
    expected = []
    for name, values in sorted(groups.items()):
        last_index = len(values) - 1
        for point in range(points):
            index = point * last_index // (points - 1)
            share = sum(sorted(values)[: index + 1]) / sum(values)
            expected.append(
                (
                    name,
                    point,
                    pytest.approx(index / (last_index or 1)),
                    pytest.approx(share),
                )
            )
    assert (
        records(lorenz_curve(grouped_value_counts(spark, groups), ["name"], points))
        == expected
    )


def test_rank_all_matches_sort_order(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([1, 1, None, rng.randrange(99)]),
            tiebreaker,
        )
        for tiebreaker in range(2000)
    ]
    df = create_df(spark, "name string, x int, tie int", rows).repartition(5)
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))
    order = ranking.descending_order("x", "tie")
    assert records(ranking.rank_all(df, order)) == [
        (rank, *row) for rank, row in enumerate(sorted_rows, start=1)
    ]

    group_ranks = {
        (name, tiebreaker): rank
        for rank, name, _, tiebreaker in records(
            ranking.rank_all(df, order, by=["name"])
        )
    }
    for name in ("a", "b", None):
        ranks = [
            group_ranks[name, tiebreaker]
            for group, _, tiebreaker in sorted_rows
            if group == name
        ]
        assert ranks == list(range(1, len(ranks) + 1))


def test_rank_all_distributes_identical_rows_across_partitions(spark):
    ranked_df = ranking.rank_all(
        spark.range(8000, numPartitions=8).select(F.lit("same").alias("x")), ["x"]
    )
    assert records(ranked_df, "rank") == [(rank,) for rank in range(1, 8001)]
    assert (
        max(
            row_count
            for _, row_count in records(
                ranked_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 2000
    )


def test_top_k_per_group_and_first_per_key(spark):
    df = create_df(
        spark,
        "name string, x int, note string",
        [("a", 1, "low"), ("a", 3, None), ("a", None, "?"), ("b", 2, "b")],
    )
    assert records(ranking.top_k(df, ranking.descending_order("x"), 1, ["name"])) == [
        ("a", 1, 3, None),
        ("b", 1, 2, "b"),
    ]
    assert records(
        ranking.first_per_key(df.dropna(subset="x"), ["name"], [-F.col("x")])
    ) == [("a", 3, None), ("b", 2, "b")]


def test_connected_components_of_chain_hub_and_cycle(spark):
    rng = random.Random(4)
    chain_nodes = [f"c{i}" for i in rng.sample(range(3000), 3000)]
    hub_edges = [("h9", f"h{i}") for i in range(2000)]
    cycle_edges = [("y", "z"), ("z", "x"), ("x", "y"), ("y", "x")]
    edges_df = create_df(
        spark,
        "a string, b string",
        [
            *zip(chain_nodes, chain_nodes[1:]),
            *hub_edges,
            *cycle_edges,
            ("alone", "alone"),
        ],
    ).repartition(5)
    expected = {
        **dict.fromkeys(chain_nodes, "c0"),
        **{spoke: "h0" for _, spoke in hub_edges},
        **dict.fromkeys("xyz", "x"),
    }
    assert records(connected_components(edges_df)) == sorted(expected.items())


def test_connected_components_converges_quickly_on_large_hubs(spark, monkeypatch):
    iteration_seeds = []
    original_merge_targets = components._merge_targets

    def merge_targets_spy(edges, **kwargs):
        iteration_seeds.append(kwargs["seed"])
        return original_merge_targets(edges, **kwargs)

    monkeypatch.setattr(components, "_merge_targets", merge_targets_spy)
    edges_df = spark.range(5, 5000).selectExpr("id", "id % 5 AS hub")
    assert records(connected_components(edges_df)) == [
        (node, node % 5) for node in range(5000)
    ]
    assert len(iteration_seeds) <= 3


def test_connected_components_stages_per_job_stay_bounded(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    sc = spark.sparkContext
    chain_df = spark.range(60).selectExpr("id", "id + 1 AS next")
    sc.addJobTag("chain")
    try:
        assert records(connected_components(chain_df)) == [
            (node, 0) for node in range(61)
        ]
    finally:
        sc.removeJobTag("chain")
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag("chain")
    assert (
        max(len(sc.statusTracker().getJobInfo(job_id).stageIds) for job_id in job_ids)
        <= 8
    )


def test_sample_is_uniform_with_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(60_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("x"),
        (F.col("id") % 3).alias("kind"),
    )
    sample = records(repeatable_sample(df, 5000, seed=42))
    assert len(sample) == 5000
    assert all(
        abs(count / 5000 - 1 / 3) < 0.025
        for count in Counter(kind for _, kind in sample).values()
    )
    assert all(count == 1 for (x, _), count in Counter(sample).items() if x is not None)
    assert (
        records(
            repeatable_sample(
                df.repartition(3).sortWithinPartitions(F.desc("x")), 5000, seed=42
            )
        )
        == sample
    )
    assert records(repeatable_sample(df, 5000, seed=43)) != sample


def test_sample_of_small_table_returns_all_rows(spark):
    df = create_df(spark, "x int", [(1,), (1,), (1,), (None,), (2,)])
    assert records(repeatable_sample(df, 5, seed=1)) == records(df)


def test_histogram_includes_upper_bound_and_widens_constant_range(spark):
    counts_df = grouped_value_counts(
        spark,
        {
            "range": [0.0, 0.5, 3.0, 4.0, 4.0, None],
            "flat": [2.0, 2.0],
            "unlisted": [1.0],
        },
        "double",
    )
    assert records(
        distributions.histogram(counts_df, "name", {"range": 4, "flat": 2, "absent": 3})
    ) == [
        ("flat", 0, 1.5, 2.0, 0),
        ("flat", 1, 2.0, 2.5, 2),
        *[
            ("range", index, index, index + 1, count)
            for index, count in enumerate([2, 0, 0, 3])
        ],
    ]


def test_box_plot_whiskers_end_at_last_value_within_iqr_fences(spark):
    counts_df = grouped_value_counts(
        spark, {"a": [-9.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 12.5]}, "double"
    )
    assert records(distributions.box_stats(counts_df, ["name"])) == [
        ("a", 9, 2.0, 4.0, 6.0, 1.0, 12.0, 2)
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = random.Random(5)
    rows = [
        (x, rng.choice([None, x + rng.gauss(0, 40)]), 0.1, None)
        for x in map(float, range(200))
    ]
    df = create_df(
        spark, "x double, y double, flat double, void double", rows
    ).repartition(5)
    actual = {
        (a, b): (count, r)
        for a, b, count, r in records(moments.correlations(df, df.columns))
    }
    complete_pairs = np.array([row[:2] for row in rows if row[1] is not None])
    assert len(actual) == 12
    assert (
        actual["x", "y"]
        == actual["y", "x"]
        == (len(complete_pairs), pytest.approx(np.corrcoef(complete_pairs.T)[0, 1]))
    )
    assert actual["x", "flat"] == (200, None)
    assert actual["void", "x"] == (0, None)


@pytest.mark.parametrize("offset", [10**8, 10**10])
def test_moments_are_numerically_stable_with_large_offset(spark, offset):
    df = spark.range(5000).selectExpr(
        f"{offset} + id % 10 AS a", "id % 10 AS b", "if(id % 10 < 3, NULL, id) AS gappy"
    )
    ((r,),) = records(
        moments.correlations(df, df.columns).where(
            "feature_a = 'a' AND feature_b = 'b'"
        ),
        "r",
    )
    assert r == pytest.approx(1, abs=1e-6)
    assert records(moments.fit_least_squares(df, "b", ["a"]), "term", "coefficient")[
        0
    ] == ("a", pytest.approx(1, abs=1e-5))


@pytest.mark.parametrize("distant_first", [True, False])
def test_correlation_is_independent_of_row_order(spark, distant_first):
    complete_df = spark.range(5000).selectExpr("1e10 + id % 10 AS a", "id % 10 AS b")
    outliers_df = spark.range(100).selectExpr("0D AS a", "bigint(NULL) AS b")
    df = (
        outliers_df.union(complete_df)
        if distant_first
        else complete_df.union(outliers_df)
    )
    assert (
        records(moments.correlations(df, df.columns), "r")
        == [(pytest.approx(1, abs=1e-6),)] * 2
    )


def test_least_squares_handles_constant_and_collinear_features(spark):
    rows = [(3 + 2 * a - b, a, b, a, 0.1) for a in range(9) for b in range(7)] + [
        (99, None, 1, 1, 0.1)
    ]
    df = create_df(
        spark, "y int, a int, b int, twin int, flat double", rows
    ).repartition(5)
    fit = records(moments.fit_least_squares(df, "y", ["a", "b", "twin", "flat"]))
    assert {term: coefficient for term, coefficient, *_ in fit} == pytest.approx(
        {"a": 1, "twin": 1, "b": -1, "flat": 0, "intercept": 3}
    )
    assert {(count, round(r_squared, 9)) for *_, count, r_squared in fit} == {(63, 1.0)}


def test_salted_lookup_matches_plain_join_and_distributes_hot_key(spark):
    df = spark.range(9000, numPartitions=30).selectExpr(
        "id", "if(id % 3 = 0, id % 100, -1) AS key"
    )
    key_counts_df = df.groupBy("key").count()
    joined_df = joins.salted_lookup(df, key_counts_df, "key", "count", hot_keys=5)
    assert records(joined_df) == records(df.join(key_counts_df, "key"))
    assert (
        max(
            count
            for _, count in records(joined_df.groupBy(F.spark_partition_id()).count())
        )
        < 3000
    )


def test_upsert_overwrites_with_null_and_preserves_other_columns(spark):
    target_df = create_df(
        spark,
        "key string, kept int, changed int",
        [("known", 1, 1), ("untouched", 2, 2)],
    )
    updates_df = create_df(
        spark, "key string, kept int, changed int", [("known", 9, None), ("new", 3, 3)]
    )
    merged_df = joins.upsert(
        target_df, updates_df, "key", joins.overwrite_columns("changed")
    )
    assert records(merged_df) == [
        ("known", 1, None),
        ("new", 3, 3),
        ("untouched", 2, 2),
    ]


def test_connected_components_are_unchanged_by_salting(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    edges_df = spark.range(2, 12).selectExpr("id", "id % 2 AS hub")
    assert records(connected_components(edges_df, task_edges=0)) == [
        (node, node % 2) for node in range(12)
    ]
