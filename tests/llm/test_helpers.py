"""Tests for shared corpus helpers: global ordering, bounded sampling, size-checked broadcasts and task file I/O."""

import pickle
import random
import subprocess
import sys
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from marketscope.llm import batches, ordering, tables
from marketscope.llm.task_files import open_stream, publish
from marketscope.sources.files import HadoopFiles
from marketscope.sources.scratch import staging
from tests.llm.support import create_documents_df, sort_by_id, edge_case_rows, tokenize
from tests.support import create_df, records


def test_running_total_spans_range_partitions_and_resets_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), n, rng.randrange(9))
        for n in range(600)
    ]
    expected = {}
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == group]
        expected |= dict(
            zip(
                (n for _, n, _ in group_rows),
                accumulate(size for *_, size in group_rows),
            )
        )
    with staging(spark) as stage:
        df = create_df(spark, "name string, n int, size int", rows)
        totals_df = ordering.with_running_total(
            df, F.col("size"), ["n"], "total", stage, by=["name"]
        )
        assert dict(records(totals_df, "n", "total")) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [(n * n - 50, f"text {n}") for n in range(300)] + edge_case_rows(10**18),
        [(5, "only")],
        [(None, "b"), (None, "a")],
        [],
    ],
    ids=["many ranges", "one", "no ids", "none"],
)
def test_with_next_text_pairs_consecutive_rows_and_wraps_around(spark, rows):
    sorted_rows = sort_by_id(rows)
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert Counter(
        records(
            ordering.with_next_text(
                create_documents_df(spark, rows), range_bytes=40_000
            )
        )
    ) == Counter(expected)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).withColumn(
        "kind", F.when(F.col("id") % 50 == 0, "rare").otherwise("common")
    )
    samples = [
        tables.bounded_sample(input_df, 400, tables.uniform("id"), F.col("kind"))
        for input_df in (df, df.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) <= 400
    assert all(
        160 < count < 240 for count in Counter(row.kind for row in samples[0]).values()
    )


def test_broadcasts_only_tables_within_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(tables, "_BROADCAST_ROWS", 10)
    monkeypatch.setattr(tables, "_BROADCAST_BYTES", 1000)
    small_df = spark.range(10)
    long_df = spark.range(11)
    wide_df = spark.range(2).select(F.repeat(F.lit("x"), 600))
    assert [
        tables.broadcast_if_small(df) is df for df in (small_df, long_df, wide_df)
    ] == [False, True, True]


def test_preserves_configured_arrow_batch_size(spark):
    for configured, expected in [(None, "2m"), ("9m", "9m")]:
        session = spark.newSession()
        if configured:
            session.conf.set(tables._ARROW_BATCH_BYTES_KEY, configured)
        tables.limit_arrow_batch_size(session)
        assert session.conf.get(tables._ARROW_BATCH_BYTES_KEY) == expected


def test_word_hashes_match_tokenizer_on_sliced_array():
    texts = ["skipped", " Lead, trail ", None, "", "É é_É", "a\0b", "?!", "LEAD"]
    hashes_per_text = batches.word_hashes(pa.array(texts)[1:])
    pairs = {
        pair
        for text, hashes in zip(texts[1:], hashes_per_text)
        for pair in zip(tokenize(text), hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs}) == 6


def test_publish_is_atomic(tmp_path):
    uri = f"file:{tmp_path}/with space/a.bin"
    with pytest.raises(InterruptedError), publish(uri) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "with space/a.bin").exists()
    for _ in range(2):
        with publish(uri) as file:
            file.write(b"whole")
    assert open_stream(uri).read() == b"whole"


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['marketscope'] = None; f, x = pickle.load(sys.stdin.buffer); f(x)"
    pickled_task = cloudpickle.dumps(
        (batches.word_hashes, pa.array(["a b"])), pickle.HIGHEST_PROTOCOL
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=60,
    )


def test_corpus_scope_cleans_up_only_its_tables_and_config_on_error(spark):
    session = spark.newSession()
    outer_df = tables.keep(session.range(3), "earlier")
    with pytest.raises(InterruptedError), tables.corpus_scope(session):
        tables.limit_arrow_batch_size(session)
        inner_files = tables.keep(session.range(3), "inner").inputFiles()
        raise InterruptedError
    assert inner_files and not any(map(HadoopFiles(session).exists, inner_files))
    assert (
        outer_df.count() == 3
        and session.conf.get(tables._ARROW_BATCH_BYTES_KEY, None) is None
    )
