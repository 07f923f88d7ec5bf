"""Test weighted MinHash against Jaccard similarity and near-duplicate classes against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketscope.llm import bag_minhash, near_dedup
from marketscope.llm.near_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from marketscope.llm.prefix_filter import find_candidate_bags
from marketscope.sources.scratch import staging
from tests.llm.support import create_documents_df, edge_case_rows, random_text, tokenize
from tests.support import create_df, records


def sign(*bags: dict[int, int], slots: int = 4096) -> np.ndarray:
    rows = [
        (bag_index, element, weight)
        for bag_index, bag in enumerate(bags)
        for element, weight in bag.items()
    ]
    bag_indices, elements, weights = map(np.array, zip(*rows))
    return bag_minhash.compute_signatures(
        bag_indices, elements.astype(np.uint64), weights, slots
    )


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def brute_force(rows: list[tuple], threshold: float = 0.8) -> Counter:
    """Compare all pairs and return a multiset of (document ID, minimum ID in its class, class size) tuples."""

    def count_shingles(text: str | None) -> Counter:
        words = tokenize(text) or [text or ""]
        return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))

    bags = [count_shingles(text) for _, text in rows]
    classes = [{n} for n in range(len(rows))]
    totals = [bag.total() for bag in bags]
    for a, b in combinations(range(len(rows)), 2):
        sizes = sorted([totals[a], totals[b]])
        if (
            classes[a] is not classes[b]
            and sizes[0] >= threshold * sizes[1]
            and jaccard(bags[a], bags[b]) >= threshold
        ):
            classes[a] |= classes[b]
            for member in classes[b]:
                classes[member] = classes[a]
    min_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return Counter(zip((row[0] for row in rows), min_ids, map(len, classes)))


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1, 3: 7}, {1: 6, 2: 9, 4: 1}),
        ({1: 700_001, 2: 10}, {1: 1_000_000, 2: 300_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_slot_match_rate_approximates_weighted_jaccard_similarity(a, b):
    similarity, (left, right) = jaccard(Counter(a), Counter(b)), sign(a, b)
    assert (
        abs((left == right).mean() - similarity)
        <= 4 * (similarity * (1 - similarity) / 4096) ** 0.5
    )


def test_signature_is_independent_of_batch():
    bags = [{n: 1 + n % size for n in range(size)} for size in range(1, 400, 7)]
    assert np.array_equal(
        sign(*bags, slots=180), [sign(bag, slots=180)[0] for bag in bags]
    )


def test_pairwise_jaccard_counts_repeated_elements():
    rng = np.random.default_rng(0)
    bags = [
        np.sort(rng.integers(limit, size=size, dtype=np.uint64))
        for limit in (3, 9000)
        for size in (1, 40, 9000, 9001)
    ]
    counters = [Counter(bag.tolist()) for bag in bags]
    assert bag_minhash.compute_pairwise_jaccard(bags).tolist() == [
        [jaccard(a, b) for b in counters] for a in counters
    ]


def test_tiles_are_bounded_and_cover_all_probe_member_pairs(spark):
    members = [(7, bytes([n]), 100, n < 30) for n in range(200)]
    groups = create_df(
        spark, "group bigint, bag binary, load bigint, probe boolean", members
    )
    tiles = {}
    for bag, tile in records(near_dedup._tiles(groups, block_bytes=1000)):
        tiles.setdefault(tile, []).append(bag[0])
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs >= {
        (probe, other) for probe in range(30) for other in range(probe + 1, 200)
    }
    assert max(map(len, tiles.values())) <= 40


def test_classes_match_brute_force(spark):
    rng = random.Random(1)
    words = random_text(rng, 400).split()
    template = random_text(rng, 150).split()
    phrase = random_text(rng, 10)
    texts = [
        *[
            " ".join(words[shift : shift + 100]) for shift in range(0, 100, 8)
        ],  # Transitive chain with disjoint ends.
        *[" ".join([*template[:n], "changed", *template[n + 1 :]]) for n in range(60)],
        *[
            " ".join(words[300 : 300 + length]) for length in (44, 36, 29)
        ],  # Similarity exactly 0.8, then just below.
        *[
            " ".join([phrase] * repeats) for repeats in (3, 20, 21)
        ],  # Same shingle set with different counts.
        *["Short one.", "SHORT, one", "short two"],
    ]
    rows = [*enumerate(rng.sample(texts, len(texts))), *edge_case_rows()]
    classes_df = find_near_duplicate_classes(
        create_documents_df(spark, rows), MinHashConfig(block_bytes=30_000)
    )
    assert Counter(
        records(classes_df, "doc_id", "class_id", "class_size")
    ) == brute_force(rows)


@pytest.mark.usefixtures("nothing_is_small")
def test_finds_non_pivot_edges_in_large_buckets(spark, monkeypatch):
    # Put every document in one bucket so that the exact pass has to find nearly all edges.
    monkeypatch.setattr(
        near_dedup,
        "band_keys",
        lambda bags, bands, rows: np.zeros((len(bags), bands), np.int64),
    )
    rng = random.Random(2)
    prefix = random_text(rng, 60)
    texts = [
        f"{prefix} {body} {end}"
        for body in [random_text(rng, 30) for _ in range(25)]
        for end in ("one", "two")
    ]
    rows = list(enumerate(texts))
    classes_df = find_near_duplicate_classes(
        create_documents_df(spark, rows), MinHashConfig(bands=1, block_bytes=20_000)
    )
    assert Counter(
        records(classes_df, "doc_id", "class_id", "class_size")
    ) == brute_force(rows)
    assert records(classes_df.where("is_representative"), "doc_id") == [
        (n,) for n in range(0, 50, 2)
    ]


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = create_documents_df(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, in records(deduplicated_df, "doc_id")] == [
        9000,
        *range(9002, 9008),
        9007,
        None,
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefix_filter_keeps_both_endpoints_of_cross_class_edges(spark, threshold):
    rng = random.Random(3)
    template = random_text(rng, 44).split()
    texts = [
        *[
            " ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(120)
        ],  # Few shingles, often repeated.
        *[
            " ".join([*template, random_text(rng, rng.randint(11, 60))])
            for _ in range(40)
        ],
        " ".join(template),
        " ".join(template[:36]),  # Similarity to the previous text is exactly 0.8.
        None,
    ]
    rows = [(n, n // 2 if n < 120 else n, text) for n, text in enumerate(texts)]
    is_similar = (
        bag_minhash.compute_pairwise_jaccard(
            bag_minhash.build_shingle_bags(pa.array(texts), 5)
        )
        >= threshold
    )
    endpoints = {
        a for a, b in np.argwhere(is_similar).tolist() if rows[a][1] != rows[b][1]
    }
    with staging(spark) as stage:
        candidates = records(
            find_candidate_bags(
                create_df(spark, "bag int, class int, text string", rows),
                5,
                threshold,
                stage,
            )
        )
    assert (
        {160, 161}
        <= endpoints
        <= {bag for bag, in candidates}
        < set(range(len(texts) - 1))
    )


def test_avoids_pairwise_comparison_of_pages_sharing_a_template(spark, monkeypatch):
    tile_row_counts = []
    original_tiles = near_dedup._tiles

    def spy_tiles(groups, block_bytes):
        tile_row_counts.append(original_tiles(groups, block_bytes).count())
        return original_tiles(groups, block_bytes)

    monkeypatch.setattr(near_dedup, "_tiles", spy_tiles)
    rng = random.Random(4)
    template = random_text(rng, 144)
    # Any two pages have a similarity of 0.7, except for the first ten and their near duplicates.
    pages = [f"{template} {random_text(rng, 30)}" for _ in range(600)]
    rows = list(enumerate(pages + [f"{page} again" for page in pages[:10]]))
    classes_df = find_near_duplicate_classes(
        create_documents_df(spark, rows), MinHashConfig(block_bytes=50_000)
    )
    assert records(classes_df, "doc_id", "class_id") == [(n, n % 600) for n, _ in rows]
    pivot_pass_rows, exact_pass_rows = tile_row_counts
    assert pivot_pass_rows < 8 * len(rows) and exact_pass_rows < len(rows)
