"""Tests for Merkle fingerprints (against a reference implementation) and tree-based edit detection."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import product, zip_longest

import pytest
from pyspark.sql import functions as F

from marketscope.llm.merkle import (
    fingerprint_documents,
    find_first_difference,
    locate_edits,
    build_merkle_tree,
    tree_similarity,
)
from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support import create_df, records


def reference_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", paragraph))
        if zlib.crc32(paragraph.encode()) % 8 == 0:
            sections.append([])
    return digest(
        "root", *[digest("section", *leaves) for leaves in sections if leaves]
    )


def test_roots_are_equal_iff_texts_are_equal(spark):
    rows = [
        *enumerate(
            ["a\nb", "b\na", "a\nb\n", "a\n\nb", "a\nb ", "A\nb", "a\nb", "\n" * 50_000]
        ),
        *edge_case_rows(),
    ]
    fingerprints_df = fingerprint_documents(create_documents_df(spark, rows))
    assert Counter(records(fingerprints_df, "doc_id", "fingerprint")) == Counter(
        (n, reference_merkle_root(text)) for n, text in rows
    )
    assert len({reference_merkle_root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )
    assert fingerprint_documents(create_documents_df(spark, [])).isEmpty()


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    def reference_similarity(left: str | None, right: str | None) -> float:
        a, b = (Counter((text or "").split("\n")) for text in (left, right))
        return (
            2
            * sum(len(line) + 1 for line in (a & b).elements())
            / sum(len(line) + 1 for line in (a + b).elements())
        )

    pairs = list(
        product(
            [None, "", "aaa\nb", "b\naaa", "aaa\naaa\naaa\né🌱", "aaa\naaa", "other"],
            repeat=2,
        )
    )
    pairs_df = create_df(spark, "left string, right string", pairs)
    result_df = pairs_df.select(
        "left",
        "right",
        tree_similarity(
            build_merkle_tree(F.col("left")), build_merkle_tree(F.col("right"))
        ),
    )
    assert {row[:2]: row[2] for row in records(result_df)} == pytest.approx(
        {pair: reference_similarity(*pair) for pair in pairs}
    )


def test_locate_edits_finds_added_and_removed_paragraphs(spark):
    rng = random.Random(1)
    before = [random_text(rng, 5) for _ in range(200)]
    after = [*before[:20], "inserted", *before[20:150], "rewritten", *before[151:]]
    unchanged_rows = [(2, "same\ntext"), (None, "no id")]
    old_df = fingerprint_documents(
        create_documents_df(
            spark, [(1, "\n".join(before)), (3, "gone"), *unchanged_rows]
        )
    )
    new_df = fingerprint_documents(
        create_documents_df(spark, [(1, "\n".join(after)), *unchanged_rows])
    )
    assert records(locate_edits(old_df, new_df), "doc_id", "change", "paragraph") == [
        (1, "added", 20),
        (1, "added", 151),
        (1, "removed", 150),
        (3, "removed", 0),
    ]
    old_sections, new_sections = (
        set(df.where("doc_id = 1").select("tree.sections.hash").first()[0])
        for df in (old_df, new_df)
    )
    assert len(old_sections) > 15 and len(old_sections - new_sections) <= 3


def test_first_difference_matches_linear_scan(spark):
    def reference_first_difference(left: str | None, right: str | None) -> dict | None:
        section = 0
        for index, (a, b) in enumerate(
            zip_longest(*((text or "").split("\n") for text in (left, right)))
        ):
            if a != b:
                return {"section": section, "paragraph": index}
            section += zlib.crc32(a.encode()) % 8 == 0
        return None

    lines = random_text(random.Random(2), 60).split()
    versions = [
        lines,
        lines[:41],
        [*lines[:33], "changed", *lines[34:]],
        [*lines, ""],
        [*lines, "", "more"],
    ]
    pairs = list(product([None, "", *map("\n".join, versions)], repeat=2))
    pairs_df = create_df(spark, "left string, right string", pairs)
    result_df = pairs_df.select(
        "left",
        "right",
        find_first_difference(
            build_merkle_tree(F.col("left")), build_merkle_tree(F.col("right"))
        ),
    )
    assert {row[:2]: row[2] for row in records(result_df)} == {
        pair: reference_first_difference(*pair) for pair in pairs
    }
