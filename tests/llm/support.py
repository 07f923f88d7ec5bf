"""Helpers for building small synthetic corpora and the edge-case rows that every corpus operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "size",
    "score",
    "keep",
    "position",
    "term",
    "row",
    "range",
    "count",
    "identity",
    "a.b",
)


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate ``num_words`` random words separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, null ids, a duplicate row and an id with two texts."""
    rng = random.Random(first_id)
    long_text = "\n".join(random_text(rng, 12) for _ in range(4000))
    texts = [
        None,
        "",
        " \n\t\n",
        "?! --",
        "\0é🌱",
        long_text,
        "x" * 100_000,
        duplicate_text := random_text(rng, 30),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows of id, text and optional language and source, and add ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def tokenize(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words, lowercasing only ASCII letters."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def sort_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by id (nulls last), then by the UTF-8 bytes of the text (nulls first)."""
    return sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            row[1] is not None,
            (row[1] or "").encode(),
        ),
    )
