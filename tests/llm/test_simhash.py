"""Test SimHash connected components against an all-pairs reference. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketscope.llm import queries, simhash
from marketscope.llm.tables import read_table
from marketscope.llm.vantage_trees import (
    Forest,
    ShardTree,
    iter_leaves,
    label_components,
)
from marketscope.sources.scratch import staging
from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support import records, sample_data_dir


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(points: np.ndarray) -> list[tuple[int, int]]:
    return points[
        np.argwhere(np.triu(np.bitwise_count(points[:, None] ^ points) <= 4, 1))
    ].tolist()


def min_node_by_component(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(component) for node, component in components.items()}


def reference_components(rows: list[tuple]) -> Counter:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = min_node_by_component(
        fingerprints, find_close_pairs(np.array(fingerprints, np.uint64))
    )
    root_id_pairs = [
        (roots[fp], doc_id)
        for fp, (doc_id, _) in zip(fingerprints, rows)
        if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return Counter(
        (doc_id, f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for fp, (doc_id, _) in zip(fingerprints, rows)
    )


def generate_fingerprints(rng: random.Random) -> np.ndarray:
    """Generate pairs on both sides of the Hamming distance threshold, a long chain and a dense cluster.

    The cluster holds about a third of all points.
    """

    def flip_bits(point: int, count: int, width: int = 64) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(width), count))

    points = [rng.getrandbits(64) for _ in range(900)]
    points += [flip_bits(point, rng.choice([1, 4, 4, 4, 5])) for point in points]
    for _ in range(200):
        points.append(flip_bits(points[-1], 4))
    points += [flip_bits(2**64 - 1, rng.randrange(7), width=24) for _ in range(1300)]
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize(
    "forest", [Forest(), Forest(1, 1), Forest(2, 1), Forest(5, 1), Forest(6, 3)]
)
def test_forest_components_match_brute_force(forest):
    points = generate_fingerprints(random.Random(1))
    edges = []
    for view in forest.views(4):
        shards, routed_points = map(
            np.concatenate, zip(*ShardTree(view, points[::5], 150).route(points))
        )
        assert len(set(shards)) > 1
        for shard_points in (routed_points[shards == shard] for shard in set(shards)):
            edges += zip(
                shard_points.tolist(),
                shard_points[label_components(shard_points, view, 4)].tolist(),
            )
    assert min_node_by_component(points.tolist(), edges) == min_node_by_component(
        points.tolist(), find_close_pairs(points)
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = np.random.default_rng(1).integers(2**64, size=100_000, dtype=np.uint64)
    num_comparisons = sum(
        len(leaf) ** 2
        for view in Forest().views(4)
        for leaf in iter_leaves(points, view)
    )
    assert num_comparisons < 0.05 * len(points) ** 2


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("sample_points", [0, 10_000])
def test_unsplittable_shard_is_tiled_without_losing_connectivity(spark, sample_points):
    points = generate_fingerprints(random.Random(2))
    config = simhash.SimHashConfig(shard_points=150, sample_points=sample_points)
    with staging(spark) as stage:
        fingerprints_df = stage(
            spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)}))
        )
        tile_sizes_df = (
            simhash._tiles(fingerprints_df, Forest().views(4), config, stage)
            .groupBy("tree", "shard", "tile")
            .count()
        )
        ((max_tile_id, max_tile_size),) = records(
            tile_sizes_df.groupBy().max("tile", "count")
        )
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in records(
                simhash.find_fingerprint_edges(fingerprints_df, config, stage)
            )
        ]
    assert max_tile_id > 1 and max_tile_size < 400
    assert min_node_by_component(points.tolist(), edges) == min_node_by_component(
        points.tolist(), find_close_pairs(points)
    )


def corpus() -> list[tuple]:
    rng = random.Random(3)
    originals = [random_text(rng, 600) for _ in range(6)]
    texts = [
        f"{rng.choice(originals)} {random_text(rng, rng.randrange(30))}"
        for _ in range(90)
    ]
    texts += [originals[0]] * 50 + [
        "One",
        " one\n",
        "a B\tc",
        "A b c d",
        "a b c d e",
        "É",
        "é",
        "a\xa0b \x1fc",
    ]
    return [*enumerate(texts, -3), *edge_case_rows()]


def test_components_match_brute_force(spark):
    assert Counter(
        records(simhash.find_simhash_components(create_documents_df(spark, corpus())))
    ) == reference_components(corpus())
    assert (
        simhash.find_simhash_components(create_documents_df(spark, [])).collect() == []
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_keeps_one_document_per_component(spark):
    docs = create_documents_df(spark, corpus())
    deduplicated_df = simhash.drop_simhash_duplicates(docs)
    representatives = [
        (doc_id,)
        for doc_id, _, min_id in reference_components(corpus()).elements()
        if doc_id == min_id
    ]
    assert deduplicated_df.columns == docs.columns and Counter(
        records(deduplicated_df, "doc_id")
    ) == Counter(representatives)


def test_query_matches_brute_force_on_sample_data(spark):
    rows = records(
        read_table(spark, sample_data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    actual = records(queries.simhash_duplicates(spark, sample_data_dir("sf0.001")))
    assert Counter(actual) == reference_components(rows) and any(
        doc_id != min_id for doc_id, _, min_id in actual
    )
