"""Test periodic runs and longest common extensions against word-by-word comparison. All texts are synthetic."""

import random

import numpy as np
import pytest

from marketscope.llm import periodic_runs
from marketscope.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.support import create_documents_df, edge_case_rows, random_text


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Try every period and return (start, length, period) runs, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in bounds.reshape(-1, 2)[
            np.diff(bounds)[::2] >= max(period, min_length - period)
        ].tolist():
            periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def fibonacci_word(length: int) -> list[int]:
    """Return a Fibonacci word prefix, which has close to the maximum number of runs for its length."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def random_repetitive_sequence(rng: random.Random) -> list[int]:
    words = [rng.randrange(3)]
    for _ in range(rng.randrange(12)):
        words += words[-rng.randint(1, 20) :] * rng.randrange(4) + rng.choices(
            range(3), k=rng.randrange(4)
        )
    return words


@pytest.mark.parametrize("seed", range(6))
def test_extensions_are_exact_in_both_directions(seed):
    sequence = [
        7,
        *[
            fibonacci_word(120),
            [1] * 90,
            *(random_repetitive_sequence(random.Random(n)) for n in range(4)),
        ][seed],
        8,
    ]
    pairs = [
        (a, b)
        for a in range(1, len(sequence))
        for b in range(1, len(sequence))
        if a != b
    ]

    def common_prefix_length(left: list[int], right: list[int]) -> int:
        return next(i for i, (x, y) in enumerate(zip(left, right)) if x != y)

    grammar, (first, second) = Grammar(np.array(sequence)), np.array(pairs).T
    assert grammar.extensions(first, second, FORWARD).tolist() == [
        common_prefix_length(sequence[a:], sequence[b:]) for a, b in pairs
    ]
    assert grammar.extensions(first, second, BACKWARD).tolist() == [
        common_prefix_length(sequence[a - 1 :: -1], sequence[b - 1 :: -1])
        for a, b in pairs
    ]


def test_grammar_has_bounded_depth_and_linear_size():
    for words in (
        fibonacci_word(100_000),
        np.random.default_rng(1).integers(5, size=100_000),
    ):
        levels = Grammar(np.array([7, *words, 8])).levels
        assert len(levels) < 100 and sum(
            len(level.symbols) for level in levels
        ) < 10 * len(words)


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_finds_all_runs_without_crossing_text_boundaries(monkeypatch, min_length):
    monkeypatch.setattr(periodic_runs, "_GRID_POINTS_AT_ONCE", 5000)
    rng = random.Random(min_length)
    texts = [
        [],
        [0] * 11,
        [0] * 12,
        [],
        [0],
        fibonacci_word(700),
        *(random_repetitive_sequence(rng) for _ in range(300)),
        [],
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs.find_runs(np.array(sum(texts, [])), offsets, min_length)
    assert runs.T.tolist() == [
        [offset + start, *rest]
        for offset, text in zip(offsets, texts)
        for start, *rest in reference_runs(text, min_length)
    ]


def test_collapse_runs_matches_reference_without_shuffle(spark):
    rng = random.Random(2)
    nested = (
        f"{random_text(rng, 5)} " + ("ha " * 14 + "stop\n") * 3 + random_text(rng, 2)
    )
    texts = [
        nested,
        "a b\t" * 6,
        "a b " * 5 + "a",
        "A a " * 6,
        "é\xa0é \v🌱\f" * 7,
        f"{random_text(rng, 300)} " * 2,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    collapsed_df = periodic_runs.collapse_runs(
        create_documents_df(spark, rows).withColumnRenamed("lang", "runs")
    )
    result = collapsed_df.collect()
    assert len(result) == len(rows) and all(row["a.b"] == "extra" for row in result)
    for row in result:
        words = (row.text or "").encode().split()
        assert (row.n_words, list(map(tuple, row.runs))) == (
            len(words),
            reference_runs(words),
        )
        assert row.collapsed.encode() == reference_collapse(words, row.runs)
    empty_df = periodic_runs.collapse_runs(
        spark.range(0).selectExpr("string(id) AS text")
    )
    assert (
        empty_df.collect() == []
        and "Exchange" not in empty_df._jdf.queryExecution().executedPlan().toString()
    )


def test_long_repetition_is_a_single_run(spark):
    (row,) = periodic_runs.collapse_runs(
        create_documents_df(spark, [(1, "go " + "round and about " * 150_000)])
    ).collect()
    assert (list(map(tuple, row.runs)), row.collapsed) == (
        [(1, 450_000, 3)],
        "go round and about",
    )
