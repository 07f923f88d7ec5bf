"""Language identification with a byte-level recurrent network.

Texts are split into fixed-size windows, so a task can batch hundreds of them regardless of document length. The
network predicts label probabilities for every byte, and these are mean-pooled over letter bytes to score the document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.llm.batches import iter_chunk_slices, to_utf8_buffers
from marketscope.llm.gru import PAD_TOKEN, BiGRUWeights, predict_probabilities, train
from marketscope.llm.tables import bounded_sample, limit_arrow_batch_size, uniform

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_CHUNK_BYTES = 4 * 1024 * 1024
# Small enough for the gate activations of one time step to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 768
# Pool over ASCII letters and all non-ASCII bytes; mask out ASCII digits, punctuation, whitespace and padding.
_LETTER_BYTE_MASK = np.array(
    [
        byte != PAD_TOKEN and (byte > 127 or chr(byte).isalpha())
        for byte in range(PAD_TOKEN + 1)
    ],
    np.float32,
)
_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
)


class LanguageModel(NamedTuple):
    """The language labels, the trained network (None if there are no languages) and the window size in bytes."""

    languages: list[str]
    network: BiGRUWeights | None
    window: int


def _sample_windows(num_windows: int, window_size: int) -> Column:
    """Sample one byte window from each of ``num_windows`` equal segments of ``text``, seeded by the row's ``draw``."""
    num_starts = F.greatest(F.octet_length("text") - window_size, F.lit(0)) + 1

    def sample_window(segment: Column) -> Column:
        start = ((segment + uniform("draw", segment)) / num_windows * num_starts).cast(
            "int"
        )
        return F.col("text").cast("binary").substr(start + 1, F.lit(window_size))

    return F.transform(F.sequence(F.lit(0), F.lit(num_windows - 1)), sample_window)


def train_language_model(
    docs: DataFrame,
    max_examples: int = 8000,
    windows_per_example: int = 16,
    units: int | None = None,
    window_size: int = 64,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping documents with no language or no letters.

    Training uses at most ``max_examples`` documents, roughly balanced across languages, with ``windows_per_example``
    windows sampled across the full text of each. Sampling is hash-based, so a rerun produces the same model.
    If there are no usable documents, the model has no languages.
    By default, the hidden ``units`` per direction and the training ``steps`` scale with the number of languages.
    """
    labelled = docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    with_sample_key = labelled.select(
        "lang", "text", uniform(F.lit(seed), "text", "lang", "doc_id").alias("draw")
    )
    examples = with_sample_key.select(
        "lang",
        "draw",
        _sample_windows(windows_per_example, window_size).alias("windows"),
    )
    sample = bounded_sample(examples, max_examples, F.col("draw"), F.col("lang"))
    languages = sorted({row.lang for row in sample})
    if not languages:
        return LanguageModel([], None, window_size)
    units = units or 8 * round(len(languages) ** 0.5 + 0.25)
    steps = steps or 30 + 30 * len(languages)
    labels = np.repeat(
        [languages.index(row.lang) for row in sample], windows_per_example
    )
    windows = [window for row in sample for window in row.windows]
    return LanguageModel(
        languages, train(windows, labels, units, window_size, steps, seed), window_size
    )


def _split_into_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as rows of ``window_size`` bytes, padding each text's last row, and the text index of each row."""
    data, offsets = to_utf8_buffers(texts)
    window_counts = -(-np.diff(offsets) // window_size)
    padded = np.full(window_counts.sum() * window_size, PAD_TOKEN, np.uint16)
    for padded_start, start, end in zip(
        (np.cumsum(window_counts) - window_counts) * window_size, offsets, offsets[1:]
    ):
        padded[padded_start : padded_start + end - start] = data[start:end]
    return padded.reshape(-1, window_size), np.repeat(
        np.arange(len(texts)), window_counts
    )


def _predict_batches(
    network: BiGRUWeights, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, the ``(time, batch)`` byte array and the label probabilities for each batch of windows."""
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        rows = slice(start, start + _WINDOW_BATCH_SIZE)
        batch = np.ascontiguousarray(windows[rows].T, np.intp)
        yield rows, batch, predict_probabilities(network, batch)


def _pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    windows, text_indices = _split_into_windows(texts, model.window)
    sums = np.zeros((len(texts), len(model.languages)))
    for rows, batch, probabilities in _predict_batches(model.network, windows):
        probabilities *= _LETTER_BYTE_MASK[batch][:, None, :]
        np.add.at(sums, text_indices[rows], probabilities.sum(axis=0).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most probable language of the whole ``text``, and its probability as ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, and existing columns with these names
    are overwritten. Empty input gives empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [
                _pool_probabilities(model, texts[chunk])
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
        )
        columns = [
            pa.array(model.languages).take(probabilities.argmax(axis=1)),
            pa.array(probabilities.max(axis=1).round(5)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    limit_arrow_batch_size(docs.sparkSession)
    prediction = predict_language("text")
    has_letter = F.col("text").rlike(_LETTER_PATTERN)
    return docs.withColumns(
        {
            "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": F.when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def _predict_spans(
    model: LanguageModel, texts: pa.Array
) -> Iterator[list[tuple[int, int, str]]]:
    windows, text_indices = _split_into_windows(texts, model.window)
    predictions = np.empty(windows.shape, np.int16)
    for rows, _, probabilities in _predict_batches(model.network, windows):
        predictions[rows] = probabilities.argmax(axis=1).T
    for first_window, num_bytes in zip(
        np.searchsorted(text_indices, range(len(texts))),
        np.diff(to_utf8_buffers(texts)[1]),
    ):
        labels = predictions[first_window:].ravel()[:num_bytes]
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        yield [
            (start, end, model.languages[labels[start]])
            for start, end in zip(starts, [*starts[1:], num_bytes])
        ]


def add_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans``: the byte ranges, from ``start`` to ``end`` (exclusive), with the same predicted ``lang``.

    Spans show where a multilingual text switches language. The array is empty if the text is null or empty, or if
    the model has no languages.
    """

    @F.arrow_udf("array<struct<start: bigint, end: bigint, lang: string>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([[]] * len(texts), _SPANS_TYPE)
        return pa.array(
            [
                spans
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
                for spans in _predict_spans(model, texts[chunk])
            ],
            _SPANS_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("spans", detect_spans("text"))
