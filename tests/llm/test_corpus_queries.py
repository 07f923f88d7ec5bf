"""Tests for the built-in corpus queries (against reference SQL) and the document-to-token-shard pipeline."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from marketscope.llm import queries
from marketscope.llm.mixing import reading_order
from marketscope.llm.tables import keep, read_table
from marketscope.llm.token_shards import read_positions, read_token_shards
from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support import assert_results_equal, create_df, records, sample_data_dir

CLEAN = range(60)
JUNK = range(100, 130)
COPIES = range(200, 204)
LEAKS = range(300, 302)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of clean documents, junk, duplicates, benchmark leaks and edge cases; return its path."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    footer = random_text(rng, 6) + "."
    question = random_text(rng, 20)

    def generate_article() -> str:
        return "".join(f"{random_text(rng, 40)}.\n" for _ in range(3)) + footer

    texts = {n: generate_article() for n in CLEAN}
    texts |= {n: f"{random_text(rng, 1).upper()}!!! $$$ " * 40 for n in JUNK}
    texts |= {n: texts[n % 2] + " indeed" * (n > 201) for n in COPIES}
    texts |= {n: f"{generate_article()}\n{question}." for n in LEAKS}
    rows = [(n, text, "en", f"source {n % 3}") for n, text in texts.items()]
    labels = [*[(n, 1) for n in CLEAN[:40]], *[(n, 0) for n in JUNK[:20]]]
    create_documents_df(spark, rows + edge_case_rows()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", [(1, question)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["lines", "benchmark"],
)
@pytest.mark.parametrize("data", ["sample", "planted"])
def test_query_matches_reference_sql(spark, planted, query, statement, data):
    data_dir = planted if data == "planted" else sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        assert_results_equal(
            query(spark, data_dir), pa.table(connection.sql(statement))
        )


def test_each_stage_removes_expected_documents(spark, planted):
    docs_df, remaining_ids = read_table(spark, planted, "documents"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = keep(stage(spark, docs_df, planted), name)
        remaining_ids[name] = [
            doc_id for doc_id, in records(docs_df.where("doc_id < 1000"), "doc_id")
        ]
        assert docs_df.columns == columns
    assert remaining_ids["quality"] == [*CLEAN, *COPIES, *LEAKS]
    assert remaining_ids["near_dedup"] == [*CLEAN, *LEAKS]
    assert remaining_ids["decontamination"] == [*CLEAN]
    assert set(remaining_ids["mixing"]) <= set(CLEAN) and len(
        remaining_ids["mixing"]
    ) > len(set(remaining_ids["mixing"]))


def test_pipeline_writes_contiguous_shards_that_survive_scratch_cleanup(
    spark, tmp_path
):
    output_rows = records(
        corpus_pipeline.run(spark, sample_data_dir("sf0.001"), str(tmp_path)),
        "start",
        "n_tokens",
        "doc_id",
    )
    assert [start for start, *_ in output_rows] == [
        0,
        *[start + size for start, size, _ in output_rows[:-1]],
    ]
    stored_df = read_token_shards(spark, str(tmp_path)).join(
        read_positions(spark, str(tmp_path)), "position"
    )
    assert (
        len(output_rows) > 100
        and records(stored_df, "start", "n_tokens", "doc_id") == output_rows
    )
    mixed_df = read_positions(spark, str(tmp_path)).join(
        read_table(spark, sample_data_dir("sf0.001"), "documents"), "doc_id"
    )
    assert records(reading_order(mixed_df), "position", "doc_id") == list(
        enumerate(row[2] for row in output_rows)
    )


def test_write_tokens_matches_id_ordered_tokenization_on_edge_cases(
    spark, planted, tmp_path
):
    docs_df = create_documents_df(spark, edge_case_rows())
    columns = ("doc_id", "n_tokens", "ids_crc32")
    written_df = corpus_pipeline.write_tokens(spark, docs_df, planted)
    id_ordered_df = queries.tokenize_and_verify(docs_df, str(tmp_path))
    assert Counter(records(written_df, *columns)) == Counter(
        records(id_ordered_df, *columns)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, planted, name, stage):
    assert stage(spark, keep(create_documents_df(spark, []), name), planted).isEmpty()
