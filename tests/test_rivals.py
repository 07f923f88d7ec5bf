"""Test the closest-competitor search against an all-pairs SQL query and check its shuffle cost."""

import random

import pytest

from marketscope.analysis import rivals
from marketscope.analysis.rivals import find_closest_rivals
from marketscope.registry import load_sql_specifications
from marketscope.sources.store import Store
from tests.support import (
    assert_results_equal,
    create_df,
    write_input_file,
    records,
    run_sql,
    stages_run,
)


def assert_competitors_match_sql(
    spark, data_dir, app_keywords: list[tuple[int, int]], **kwargs
) -> None:
    signals = [
        {"app_id": f"app.n{app}", "keyword": f"k{keyword}", "source": "search"}
        for app, keyword in app_keywords
    ]
    for name, rows in {
        "discovery_signals": signals,
        "apps": [],
        "archive_apps": [],
    }.items():
        write_input_file(data_dir, name, rows)
    actual_df = find_closest_rivals(
        Store(spark, data_dir).read("discovery_signals"), **kwargs
    )
    assert_results_equal(
        actual_df,
        run_sql(data_dir, load_sql_specifications()["app_competitors"]).select(
            actual_df.columns
        ),
    )


def test_pairs_within_a_list_are_not_shuffled(spark, tmp_path):
    rng = random.Random(1)
    app_keywords = [
        (app, keyword) for keyword in range(6) for app in rng.sample(range(2000), 200)
    ]
    with stages_run(spark) as stages:
        assert_competitors_match_sql(spark, tmp_path, app_keywords)
    assert (
        len(app_keywords)
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 20 * len(app_keywords)
    )


def test_short_lists_are_not_joined_to_frequent_apps_or_top_apps_of_long_lists(
    spark, tmp_path, monkeypatch
):
    pair_dfs = []
    lookup_dfs = []
    original_closest = rivals._closest_of_pairs
    original_lookup = rivals.spread_lookup
    monkeypatch.setattr(
        rivals,
        "_closest_of_pairs",
        lambda df, k: pair_dfs.append(df) or original_closest(df, k),
    )
    monkeypatch.setattr(
        rivals,
        "spread_lookup",
        lambda *args, **kwargs: lookup_dfs.append(args[1])
        or original_lookup(*args, **kwargs),
    )
    assert_competitors_match_sql(
        spark,
        tmp_path,
        [(app, keyword) for keyword in range(4) for app in (0, 1 + keyword)],
        many_lists=2,
    )
    assert records(pair_dfs[0].selectExpr("size(rival_carried)")) == [(0,)] * 4
    assert lookup_dfs[-1].isEmpty()


def test_deduplicates_signals_and_ignores_those_without_app_or_list(spark):
    rows = [("a", "k", None)] * 3 + [
        ("a", "k", ""),
        ("b", "k", ""),
        ("b", "l", None),
        (None, "k", None),
    ]
    signals_df = create_df(
        spark,
        "app_id string, keyword string, category string",
        [*rows, ("c", None, None)],
    )
    signals_df = signals_df.selectExpr(
        "*",
        "'search' AS source",
        "string(NULL) AS country",
        "string(NULL) AS collection",
    )
    assert records(find_closest_rivals(signals_df)) == [
        ("a", 1, "b", 1, 0.5),
        ("b", 1, "a", 1, 0.5),
    ]
    assert find_closest_rivals(signals_df.limit(0)).isEmpty()


@pytest.mark.parametrize("many_lists", [0, 3])
def test_results_are_exact_for_frequent_apps_in_long_and_short_lists(
    spark, tmp_path, many_lists
):
    rng = random.Random(2)
    app_keywords = [
        (app, int(40 * rng.random() ** 2))
        for app in range(200)
        for _ in range(40 if app < 3 else 1 + app % 5)
    ]
    assert_competitors_match_sql(
        spark, tmp_path, app_keywords, long_list=20, few_lists=2, many_lists=many_lists
    )
