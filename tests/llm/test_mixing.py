"""Tests for source mixing by weighted fair queueing: per-source targets, fairness throughout the mix and determinism."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from marketscope.llm import queries
from marketscope.llm.mixing import (
    MixConfig,
    mix_documents,
    build_mix_schedule,
    compute_mix_allocations,
    reading_order,
)
from marketscope.llm.tables import keep, read_table, row_key
from tests.llm.support import create_documents_df, edge_case_rows
from tests.support import records, sample_data_dir


def corpus(docs_per_source: dict[str | None, int], longest: int) -> list[tuple]:
    rng = random.Random(1)
    sources = Counter(docs_per_source).elements()
    return [
        (n, "w\t" * rng.randint(10, longest), None, source)
        for n, source in enumerate(sources)
    ]


def test_redistributes_shortfall_from_small_sources(spark, stored_plans):
    # In code point order the sources are B, a, é and null, with weights 5, 2, 1 and 5. B is capped at 60 of 3,000 words.
    # That raises the target for a from 462 to 735, above its cap of 600, so the last two split the remaining 2,340 at 1:5.
    docs_df = create_documents_df(
        spark, corpus({"a": 20, None: 200, "B": 2, "é": 78}, longest=10)
    )
    allocations_df = compute_mix_allocations(docs_df, MixConfig((5, 2, 1)))
    assert records(
        allocations_df.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        ("B", 20, 60.0, 60),
        ("a", 200, 600.0, 600),
        ("é", 780, 390.0, 390),
        (None, 2000, 1950.0, 1950),
    ]
    assert records(allocations_df.groupBy("source").max("repeats")) == [
        ("B", 3),
        ("a", 3),
        ("é", 1),
        (None, 1),
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


def test_schedule_is_ordered_by_virtual_finish_time_regardless_of_partitioning(spark):
    weights = {"hot": 1, "mid": 2, None: 1}
    rows = corpus({"hot": 400, "mid": 150, None: 100, "unwanted": 20}, longest=60)
    budget = 0.9 * sum(len(row[1].split()) for row in rows)

    def collect_schedule(partitions: int, seed: int) -> list[tuple]:
        schedule_df = build_mix_schedule(
            create_documents_df(spark, rows, partitions),
            MixConfig(weights, budget=0.9, seed=seed),
        )
        return records(schedule_df, "start", "size", "source", "epoch", "doc_id")

    schedule = collect_schedule(3, seed=0)
    words_by_source = Counter()
    finish_times = []
    for _, size, source, *_ in schedule:
        words_by_source[source] += size
        finish_times.append(words_by_source[source] / weights[source])
    assert finish_times == sorted(finish_times)
    assert [entry[0] for entry in schedule] == list(
        accumulate((entry[1] for entry in schedule[:-1]), initial=0)
    )
    assert budget - 60 < words_by_source.total() <= budget
    assert all(
        abs(words_by_source[source] - budget * weight / 4) < 120
        for source, weight in weights.items()
    )

    first_epoch, second_epoch = (
        [entry[4] for entry in schedule if entry[2:4] == ("mid", epoch)]
        for epoch in (0, 1)
    )
    assert (
        len(set(first_epoch)) == 150
        and first_epoch != sorted(first_epoch)
        and first_epoch[:20] != second_epoch[:20]
    )
    assert collect_schedule(5, seed=0) == schedule != collect_schedule(3, seed=1)


@pytest.mark.usefixtures("nothing_is_small")
def test_edge_case_rows_are_repeated_as_allocated(spark):
    rows = (
        [(*row, None, "odd") for row in edge_case_rows()]
        + corpus({"plain": 30, None: 5}, 20)
        + [(1, "", None, "void")]
    )
    docs_df = create_documents_df(spark, rows)
    config = MixConfig((5, 2, 1), budget=2.0)
    allocations = records(
        compute_mix_allocations(docs_df, config), "doc_id", "size", "repeats", "taken"
    )
    assert Counter(row[:2] for row in allocations) == Counter(
        (row[0], len((row[1] or "").encode().split())) for row in rows
    )
    assert all(
        taken == size * repeats and repeats <= (3 if size else 0)
        for _, size, repeats, taken in allocations
    )

    mixed_df = mix_documents(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert records(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, _, repeats, _ in allocations for _ in range(repeats)
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert compute_mix_allocations(
        create_documents_df(spark, []), MixConfig((1,))
    ).isEmpty()
    with pytest.raises(ValueError):
        compute_mix_allocations(create_documents_df(spark, []), MixConfig((1, -1)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_source_mix_matches_reference_queue_and_meets_targets(spark, scale):
    allocations = records(
        queries.source_mix(spark, sample_data_dir(scale)),
        "doc_id",
        "source",
        "size",
        "target",
        "taken",
    )
    docs_df = read_table(spark, sample_data_dir(scale), "documents")
    sort_keys = dict(
        records(
            docs_df,
            "doc_id",
            F.array(
                *[F.xxhash64(F.lit(0), F.lit(n), *row_key(docs_df)) for n in range(3)]
            ),
        )
    )
    words_by_source = Counter()
    words_by_doc = Counter()
    for epoch in range(3):
        for doc_id, source, size, target, _ in sorted(
            allocations, key=lambda row: sort_keys[row[0]][epoch]
        ):
            n_words = min(size, int(target + 1e-9) - words_by_source[source])
            words_by_source[source] += n_words
            words_by_doc[doc_id] += n_words
    assert all(n_words == words_by_doc[doc_id] for doc_id, *_, n_words in allocations)
    assert all(
        abs(words_by_source[source] - target) < 1
        for _, source, _, target, _ in allocations
    )


def test_reading_order_of_materialized_mix_follows_source_queues(spark):
    docs_df = create_documents_df(
        spark, corpus({"hot": 200, "mid": 40, None: 30}, longest=60)
    )
    config = MixConfig({"hot": 1, "mid": 1, None: 1}, seed=4)
    schedule = records(
        build_mix_schedule(docs_df, config), "start", "size", "source", "doc_id"
    )
    words_by_source, expected_order = Counter(), []
    for _, size, source, doc_id in schedule:
        words_by_source[source] += size
        expected_order.append((words_by_source[source], source, doc_id))
    expected_order.sort(
        key=lambda entry: (entry[0] / words_by_source[entry[1]], entry[1] or "")
    )
    actual = records(
        reading_order(keep(mix_documents(docs_df, config), "mix"), config.seed),
        "position",
        "doc_id",
    )
    assert actual == list(enumerate(doc_id for *_, doc_id in expected_order))
    assert len(actual) > len({doc_id for _, doc_id in actual})
