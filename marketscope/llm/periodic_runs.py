"""Detect and collapse consecutively repeated passages, such as those caused by generation loops or keyword stuffing.

A run with period q contains at least q words that equal the word q positions later, so sampling every q-th position
is enough to find it. Across all periods, this sampling grid has about n ln n points. At each point, the grammar in
``recompression`` gives the longest common extension in both directions. Texts are processed within their input
partitions, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import iter_chunk_slices
from marketscope.llm.recompression import BACKWARD, FORWARD, Grammar
from marketscope.llm.tables import limit_arrow_batch_size

_CHUNK_BYTES = 1 << 20
_GRID_POINTS_AT_ONCE = 1 << 19
_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the inclusive ranges 1..n for each n in ``counts``."""
    return np.arange(1, counts.sum() + 1) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = word_lists.flatten()
    non_empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy())
    return words.take(non_empty_indices), np.searchsorted(
        non_empty_indices, word_lists.offsets.to_numpy()
    )


def _iter_grid_matches(
    sequence: np.ndarray, starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of positions and periods for grid points whose word recurs one period later."""
    periods, starts, sizes = (
        _concat_ranges(sizes // 2),
        np.repeat(starts, sizes // 2),
        np.repeat(sizes, sizes // 2),
    )
    strides = np.maximum(periods, min_length - periods)
    counts = (sizes - periods) // strides
    batch_starts = np.searchsorted(
        np.cumsum(counts), np.arange(0, counts.sum(), _GRID_POINTS_AT_ONCE)
    ).tolist()
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        start, period, stride = (
            np.repeat(column[batch], counts[batch])
            for column in (starts, periods, strides)
        )
        positions = start + _concat_ranges(counts[batch]) * stride - 1
        match_indices = np.flatnonzero(
            sequence[positions] == sequence[positions + period]
        )
        yield positions[match_indices], period[match_indices]


def find_runs(word_ids: np.ndarray, offsets: np.ndarray, min_length: int) -> np.ndarray:
    """Find all runs in dictionary-encoded texts.

    Returns an array with three rows (start, length and period), with the runs sorted by start and period.
    """
    # Surround each text with unique sentinels so that extensions stop at text boundaries.
    sentinels = np.arange(len(offsets))
    sequence = np.insert(word_ids + len(sentinels), offsets, sentinels)
    starts = (offsets + sentinels + 1)[:-1]
    grammar = Grammar(sequence)
    run_batches = [np.empty((3, 0), np.int64)]
    for pos, period in _iter_grid_matches(
        sequence, starts, np.diff(offsets), min_length
    ):
        back_len = grammar.extensions(pos, pos + period, BACKWARD)
        min_match = np.maximum(period, min_length - period)
        # Report each run only from its first grid point.
        pos, period, back_len, min_match = np.stack([pos, period, back_len, min_match])[
            :, back_len < min_match
        ]
        match_len = back_len + grammar.extensions(pos, pos + period, FORWARD)
        run_batches.append(
            np.stack([pos - back_len, match_len + period, period])[
                :, match_len >= min_match
            ]
        )
    # Multiples of a run's period match the same span, so deduplicate and keep the smallest period.
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    runs[0] -= np.searchsorted(starts, runs[0], side="right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapse_batch(texts: pa.Array, min_length: int) -> pa.Array:
    words, offsets = _split_words(texts)
    start, length, period = find_runs(
        words.dictionary_encode().indices.to_numpy(), offsets, min_length
    )
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    keep_idx = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(
            np.searchsorted(keep_idx, offsets), words.take(keep_idx)
        ),
        " ",
    )
    run_offsets = np.searchsorted(start, offsets)
    columns = [start - np.repeat(offsets[:-1], np.diff(run_offsets)), length, period]
    runs = pa.ListArray.from_arrays(
        run_offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), runs, collapsed], ["n_words", "runs", "collapsed"]
    )


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, computed from the full ``text`` of each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` and
    a smallest ``period``. Its length is at least ``min_length`` and at least twice the period, and it cannot be
    extended in either direction. Runs may overlap or nest, and are sorted by start and then period. The collapsed
    text omits every word that falls after the first period of any run, and joins the rest with single spaces.

    A null, empty or blank text has no words or runs and collapses to an empty string. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through, and
    existing columns with the three output names are overwritten. Memory is linear in the length of the longest text,
    and runtime is slightly superlinear.
    """

    @F.arrow_udf(_RESULT_SCHEMA)
    def collapse_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_batch(texts[chunk], min_length)
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    result_col = collapse_udf("text")
    return docs.withColumns(
        {name: result_col[name] for name in ("n_words", "runs", "collapsed")}
    )
