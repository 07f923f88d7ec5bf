"""Tests for phrase and proximity search on the positional index, against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from marketscope.llm import decontamination
from marketscope.llm.decontamination import contamination, drop_contaminated
from tests.llm.support import create_documents_df, edge_case_rows, random_text, tokenize
from tests.support import create_df, records

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(
    rows: list[tuple], items: list[tuple], width: int, slop: int = 0
) -> Counter:
    windows = [
        (item_id, words[pos : pos + width])
        for item_id, text in items
        if (words := tokenize(text))
        for pos in range(max(1, len(words) - width + 1))
    ]
    results = Counter()
    for doc_id, text in rows:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in [
            pair
            for vocabulary in [set(words)]
            for pair in windows
            if vocabulary >= set(pair[1])
        ]:
            for start in range(-slop, len(words)):
                if all(
                    term in words[max(0, pos) : pos + slop + 1]
                    for pos, term in enumerate(window, start)
                ):
                    hit_positions.update(
                        range(
                            max(0, start), min(len(words), start + len(window) + slop)
                        )
                    )
                    matched_ids.add(item_id)
        results[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(hit_positions)),
            tuple(sorted(map(str, matched_ids - {None}))),
        ] += 1
    return results


def measured(
    spark, rows: list[tuple], items: list[tuple], width: int, slop: int = 0
) -> Counter:
    results = records(
        contamination(
            create_documents_df(spark, rows),
            create_df(spark, ITEMS_SCHEMA, items),
            width,
            slop,
        )
    )
    return Counter(
        (
            *fields,
            tuple(pos for span in spans for pos in range(span["start"], span["end"])),
            tuple(item_ids),
        )
        for *fields, spans, item_ids in results
    )


def test_exact_search_handles_short_items_and_edge_cases(spark, stored_plans):
    rng = random.Random(1)
    question = random_text(rng, 25).split()
    passage = " ".join(question)
    items = [
        (10, passage),
        (9, passage),
        (9, "Émile said"),
        (3, "the"),
        (4, "?!"),
        (5, None),
        (None, "la la la"),
    ]
    rows = [
        (1, "Intro. " + ", ".join(question[3:16]).upper() + "\noutro"),
        (2, " ".join([*question[:9], "gap", *question[9:18]])),
        (3, "émile said; Émile_SAID the"),
        (4, "la la, la la - lala la"),
        (None, passage),
        (None, passage),
        *edge_case_rows(),
    ]
    actual = measured(spark, rows, items, 10)
    assert actual == brute_force(rows, items, 10)
    assert {row[:3] + row[4:] for row in actual if row[0] in (1, 2)} == {
        (1, 15, 13, ("10", "9")),
        (2, 19, 0, ()),
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(stored_plans)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("slop", [0, 2])
def test_matches_brute_force_when_all_words_are_frequent(spark, slop):
    rng = random.Random(2)
    rows, items = (
        [(n, " ".join(rng.choices("aaabbcde", k=size))) for n in range(count)]
        for size, count in [(40, 40), (8, 4)]
    )
    expected = brute_force(rows, items, 5, slop)
    assert any(0 < n_hit < n_words for _, n_words, n_hit, *_ in expected)
    assert measured(spark, rows, items, 5, slop) == expected


def test_passage_with_inserted_word_matches_only_with_slop(spark):
    docs_df = create_documents_df(
        spark, [(1, "one two three um four five six"), (1, "unrelated"), (None, None)]
    )
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "one two three four five six")])
    assert drop_contaminated(docs_df, items_df).count() == 3
    clean_df = drop_contaminated(docs_df, items_df, slop=1)
    assert clean_df.columns == docs_df.columns and records(
        clean_df, "doc_id", "text"
    ) == [(1, "unrelated"), (None, None)]


def test_empty_benchmark_has_no_matches(spark):
    assert measured(spark, [(1, "a b")], [], 10) == Counter([(1, 2, 0, (), ())])


@pytest.mark.usefixtures("nothing_is_small")
def test_uses_salted_join_when_benchmark_is_too_large_to_broadcast(
    spark, settings, stored_plans, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": False})
    # A saturated Bloom filter yields many false positives, which must not affect the result.
    monkeypatch.setattr(decontamination, "_FILTER_BLOCKS", 1)
    rng = random.Random(3)
    items = [(n, f"the {random_text(rng, 12)}") for n in range(6)]
    rows = [
        (n, f"the {random_text(rng, 20)} {items[0][1] if n % 3 else ''}")
        for n in range(60)
    ]
    assert measured(spark, rows, items, 10) == brute_force(rows, items, 10)
    shuffle_join_keys = re.findall(
        r"(?:SortMerge|ShuffledHash)Join \[(.*?)\]", "".join(stored_plans)
    )
    is_salted = [
        "_salt#" in keys
        for keys in shuffle_join_keys
        if re.search("term#|phrase#", keys) and "doc#" not in keys
    ]
    # Each salted join has an unsalted child join that replicates a key's row across a bounded number of salts.
    assert is_salted == [True, False] * 4
