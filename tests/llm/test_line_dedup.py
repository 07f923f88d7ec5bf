"""Tests for line deduplication against brute force, covering inserts, upserts and deletes."""

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketscope.llm.cuckoo import CuckooFilter
from marketscope.llm.line_dedup import LineIndex
from marketscope.sources.store import Store
from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support import create_df, records


def find_frequent_lines(indexed_rows: list[tuple]) -> dict[bytes, set]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if len(line.strip(string.whitespace)) >= 20:
                doc_ids_by_line[line.encode().strip().lower()].add(doc_id)
    return {key: ids for key, ids in doc_ids_by_line.items() if len(ids) >= 3}


def brute_force(indexed_rows: list[tuple], rows: list[tuple]) -> Counter:
    canonical_doc_ids = {
        key: max(ids - {None}) for key, ids in find_frequent_lines(indexed_rows).items()
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(line.encode().strip().lower(), doc_id) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def run_dedup(spark, index: LineIndex, rows: list[tuple]) -> Counter:
    return Counter(
        (*row[:3], len(row[3]))
        for row in records(index.dedup(create_documents_df(spark, rows), salts=2))
    )


def test_cuckoo_filter_removes_only_deleted_keys():
    keys, absent_keys = np.random.default_rng(0).integers(-(2**63), 2**63, (2, 100_000))
    cuckoo = CuckooFilter(CuckooFilter.holding(keys).image())
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 3e-4
    assert len(cuckoo.image()) < 3 * len(keys)
    cuckoo.delete(keys[::2])
    assert (
        cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).mean() < 3e-4
    )
    assert not cuckoo.insert(absent_keys)


def test_keys_with_same_fingerprint_are_deleted_one_at_a_time():
    duplicate_keys = np.array([12345 << 32, 12345 << 32])
    cuckoo = CuckooFilter.holding(duplicate_keys)
    for is_present in (True, False):
        cuckoo.delete(duplicate_keys[:1])
        assert cuckoo.contains(duplicate_keys).tolist() == [is_present] * 2
    with pytest.raises(KeyError):
        cuckoo.delete(duplicate_keys[:1])


def test_key_normalization_thresholds_and_edge_cases(spark, tmp_path):
    min_length_line = "Twenty code points 🌱"
    short_line = "Nineteen of them 🌱🌱"
    infrequent_line = "a line that just two documents have"
    accented_line = "Étude in two cases of É"
    rows = [
        (
            1,
            f" \t{min_length_line.upper()}\r\n{short_line}\n{infrequent_line}\n{infrequent_line}\n{accented_line}",
        ),
        (
            2,
            f"{min_length_line}\n\n{short_line}\n{infrequent_line}\n{min_length_line}\n{accented_line}",
        ),
        (
            3,
            f"{min_length_line}\n{short_line}\n{min_length_line}\n{accented_line.lower()}\n",
        ),
        (None, min_length_line),
        *edge_case_rows(),
    ]
    index = LineIndex(spark, str(tmp_path))
    index.insert(create_documents_df(spark, rows))
    actual = run_dedup(spark, index, rows)
    assert actual == brute_force(rows, rows)
    assert {row[0]: row[2:] for row in actual if row[0] in (1, 2, 3, 9000)} == {
        1: (5, 1),
        2: (6, 2),
        3: (5, 0),
        9000: (1, 0),
    }


@pytest.mark.usefixtures("nothing_is_small")
def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    rng = random.Random(1)
    lines = [random_text(rng, 6) for _ in range(150)]

    def generate_batch(ids: range, pool_size: int) -> dict[int, str]:
        return {
            n: "\n".join([lines[0], *rng.choices(lines[:pool_size], k=5)]) for n in ids
        }

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), shards=2)

    # The second batch replaces some documents and overflows the filters that were sized for the first.
    first_batch = generate_batch(range(10), 10)
    second_batch = generate_batch(range(5, 150), 150)
    deleted_ids = range(100, 200)
    for batch in (first_batch, second_batch, second_batch):
        open_index().insert(create_documents_df(spark, batch.items()))
    open_index().delete(create_df(spark, "doc_id bigint", [(n,) for n in deleted_ids]))
    all_rows = list((first_batch | second_batch).items())
    remaining_rows = [row for row in all_rows if row[0] not in deleted_ids]
    assert run_dedup(spark, open_index(), all_rows) == brute_force(
        remaining_rows, all_rows
    )

    serialized_filters = [
        image for image, in records(Store(spark, tmp_path).read("filters"), "image")
    ]
    assert sum(
        np.count_nonzero(np.frombuffer(image, "<u2")) for image in serialized_filters
    ) == len(find_frequent_lines(remaining_rows))
    open_index().compact()
    assert run_dedup(spark, open_index(), remaining_rows) == brute_force(
        remaining_rows, remaining_rows
    )
    with pytest.raises(ValueError, match="was made with"):
        LineIndex(spark, str(tmp_path), shards=3)


def test_empty_index_drops_no_lines(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.insert(create_documents_df(spark, []))
    assert run_dedup(spark, index, []) == Counter()
    assert run_dedup(spark, index, [(1, "x" * 30)]) == Counter([(1, "x" * 30, 1, 0)])
