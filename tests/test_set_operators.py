"""Test overlap edges against all-pairs Jaccard similarity, and set cover against the greedy algorithm."""

import random
from collections import Counter
from itertools import combinations

import pytest

from marketscope.ingest.queries import minimal_crawl_plan
from marketscope.operators import overlap, set_cover
from marketscope.operators.set_cover import approximate_set_cover
from marketscope.sources.schemas import TASK_FIELDS
from marketscope.sources.store import Store
from tests.support import create_df, records, sample_data_dir


def create_membership_df(spark, sets: dict[int, set[int]]):
    return create_df(
        spark,
        "name int, item int",
        [(name, item) for name, items in sets.items() for item in items],
    )


def connected_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        incident = {component for component in components if component & set(edge)}
        components = components - incident | {frozenset(edge).union(*incident)}
    return {component for component in components if len(component) > 1}


@pytest.mark.parametrize(
    ("threshold", "popular_items"), [(0.1, 63), (0.5, 63), (0.5, 4), (0.6, 0)]
)
def test_overlap_edges_yield_same_components_as_all_similar_pairs(
    spark, monkeypatch, threshold, popular_items
):
    monkeypatch.setattr(overlap, "_BLOCK_HOLDERS", 20)
    rng = random.Random(popular_items)
    sizes = [1, 2, 3, 5, 8, 12] if threshold > 0.1 else [3, 20, 40, 60]
    sets = {
        name: {int(3000 ** rng.random()) for _ in range(rng.choice(sizes))}
        for name in range(400)
    }
    similar_pairs = {
        (b, a)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    }
    edges = records(
        overlap.find_overlap_edges(
            create_membership_df(spark, sets), threshold, popular_items
        ).where("a != b")
    )
    assert {
        (max(edge), min(edge)) for edge in edges
    } <= similar_pairs and connected_components(edges) == connected_components(
        similar_pairs
    ) != set()


def test_frequent_items_do_not_cause_candidate_pair_explosion(spark, monkeypatch):
    pair_dfs, original_pairs = [], overlap._pairs
    monkeypatch.setattr(
        overlap,
        "_pairs",
        lambda *args: pair_dfs.append(original_pairs(*args)) or pair_dfs[-1],
    )
    sets = {
        name: {-1, -2 - name % 3, *range(30 * name, 30 * name + name % 30)}
        for name in range(3000)
    }
    edges = records(overlap.find_overlap_edges(create_membership_df(spark, sets), 0.1))
    assert sum(df.count() for df in pair_dfs) < 100
    assert connected_components(edges) == {
        frozenset(name for name in sets if len(sets[name]) + name % 3 <= 20)
    }


def greedy_cover_size(sets: dict) -> int:
    uncovered_by_set, cover_size = dict(sorted(sets.items())), 0
    while uncovered_by_set:
        largest_set = max(uncovered_by_set.values(), key=len)
        uncovered_by_set, cover_size = {
            name: remaining
            for name, items in uncovered_by_set.items()
            if (remaining := items - largest_set)
        }, cover_size + 1
    return cover_size


def assert_small_cover(actual: list[tuple], sets: dict) -> None:
    item_counts = Counter(item for items in sets.values() for item in items)
    expected_sizes = [
        (name, len(items), sum(item_counts[item] == 1 for item in items))
        for name, items in sorted(sets.items())
    ]
    assert [row[:3] for row in actual] == expected_sizes
    selected_sets = [sets[name] for name, *_, is_selected in actual if is_selected]
    coverage_counts = Counter(item for items in selected_sets for item in items)
    greedy_size = greedy_cover_size(sets)
    assert coverage_counts.keys() == item_counts.keys() and all(
        1 in map(coverage_counts.get, items) for items in selected_sets
    )
    assert len(selected_sets) <= max(1.02 * greedy_size, greedy_size + 2)


@pytest.mark.parametrize("data", ["sf0.1", "sample", "awkward", "empty"])
def test_minimal_crawl_plan_covers_all_apps_with_near_greedy_task_count(
    spark, data_dirs, data
):
    data_dir = data_dirs.get(data) or sample_data_dir(data)
    apps_by_task = {}
    for app_id, *task_fields in records(
        Store(spark, data_dir).read("discovery_signals"), "app_id", *TASK_FIELDS
    ):
        apps_by_task.setdefault(
            "|".join(field or "" for field in task_fields), set()
        ).add(app_id)
    assert_small_cover(records(minimal_crawl_plan(spark, data_dir)), apps_by_task)


def test_cover_without_essential_sets_is_small_and_independent_of_row_order_and_pass_count(
    spark, monkeypatch
):
    ring_sets = {
        name: {name, (name + 1) % 120, (name + 2 + name % 5) % 120}
        for name in range(120)
    }
    sets = ring_sets | {name: {-1, -2} for name in range(200, 300)}
    cover = records(approximate_set_cover(create_membership_df(spark, sets)))
    assert_small_cover(cover, sets)
    monkeypatch.setattr(set_cover, "_PARALLEL_PASSES", 0)
    reversed_df = create_membership_df(spark, dict(reversed(sets.items())))
    assert (
        records(approximate_set_cover(reversed_df.union(reversed_df).repartition(5)))
        == cover
    )
