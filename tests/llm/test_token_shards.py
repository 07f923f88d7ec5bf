"""Exact round-trip tests for Elias-Fano sequences, per-word tokenization and token shards."""

import math
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketscope.llm.elias_fano import EliasFano, encode
from marketscope.llm.queries import TOKENIZER_FILE
from marketscope.llm.token_shards import (
    TokenShard,
    read_token_shards,
    write_token_shards,
)
from marketscope.llm.tokenizing import TextEncoder
from tests.llm.support import (
    create_documents_df,
    sort_by_id,
    edge_case_rows,
    random_text,
)
from tests.support import records


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=700))
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_sorted_sequences(values):
    values = sorted(values)
    sequence = EliasFano(encode(np.array(values, np.uint64)))
    assert sequence.take(np.arange(len(sequence))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    rng = np.random.default_rng(0)
    values = np.cumsum(
        np.where(rng.random(100_000) < 1e-4, 10**6, rng.integers(1, 2000, 100_000))
    )
    encoded = encode(values)
    indices = rng.integers(len(values), size=5000)
    assert 8 * len(encoded) / len(values) < math.log2(values[-1] / len(values)) + 2.25
    assert np.array_equal(EliasFano(encoded).take(indices), values[indices])
    with pytest.raises(IndexError):
        EliasFano(encoded).take([len(values)])
    with pytest.raises(ValueError):
        encode([2, 1])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(monkeypatch, name):
    # Synthetic text built to exercise edge cases of the pre-tokenizer's split pattern.
    rng = random.Random(1)
    parts = [
        *" " * 6,
        *"\n\r\t.,'-0aZéßж\xa0\x85 　\x1c中🌱́\0",
        "'s",
        "'ll",
        "the",
        "\n\n",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)],
    ]
    monkeypatch.setattr("marketscope.llm.tokenizing._REMEMBERED_WORDS", 1500)
    encoder = TextEncoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    expected = reference_token_ids(texts, name)
    for batch in (slice(1), slice(300), slice(300), slice(200, 2000), slice(None)):
        ids, offsets = encoder.encode(pa.array(texts)[batch])
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected[
            batch
        ]


def test_shards_contain_all_documents_in_id_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("marketscope.llm.token_shards._TOKENS_PER_READ", 2000)
    rng = random.Random(2)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 200)]
    rows = sort_by_id(
        [
            *[(n, random_text(rng, rng.randrange(200))) for n in doc_ids],
            *edge_case_rows(),
        ]
    )
    encoded = [
        np.array([*tokens, 2], "<u4")
        for tokens in reference_token_ids([text for _, text in rows])
    ]
    output_dir = tmp_path / "token shards"

    manifest = write_token_shards(
        create_documents_df(spark, rows),
        str(output_dir),
        tokenizer_path(),
        2,
        shard_bytes=120_000,
    )
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(tokens), tokens.tobytes())
        for row, offset, tokens in zip(rows, offsets, encoded)
    ]
    assert Counter(records(read_token_shards(spark, str(output_dir)))) == Counter(
        expected
    )

    shards = records(manifest, "file", "tokens")
    shard_tokens = [
        np.fromfile(output_dir / name, "<u2", count) for name, count in shards
    ]
    assert len(shards) > 3 and np.array_equal(
        np.concatenate(shard_tokens), np.concatenate(encoded)
    )
    first_shard = (output_dir / shards[0][0]).read_bytes()
    assert np.array_equal(
        TokenShard(pa.BufferReader(first_shard)).tokens(3, 4)[0], encoded[3]
    )
    with pytest.raises(ValueError, match="not a whole"):
        TokenShard(pa.BufferReader(first_shard[1:]))
    with pytest.raises(FileExistsError):
        write_token_shards(
            create_documents_df(spark, rows), str(output_dir), tokenizer_path(), 2
        )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_round_trips_empty_or_null_input_with_32_bit_token_ids(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))
    write_token_shards(
        create_documents_df(spark, rows), str(tmp_path), tokenizer_path(), end_id=70_000
    )
    assert records(read_token_shards(spark, str(tmp_path))) == [
        (None, 0, 1, (70_000).to_bytes(4, "little"))
    ] * len(rows)
