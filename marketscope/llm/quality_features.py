"""Feature extraction for the two views used by the quality classifiers, stored as float16 vectors.

*Content* features cover hashed word frequencies, word and line repetition, compression ratio, terminal punctuation
and character-class bigrams.
*Metadata* features cover source, language, document size and line lengths.
"""

import string
import zlib

import numpy as np
import pyarrow as pa
import zstandard

from marketscope.llm.batches import iter_chunk_slices, to_utf8_buffers, word_hashes

_CHUNK_BYTES = 2 * 1024 * 1024
_WORD_BUCKETS = 128
_TAG_BUCKETS = 64
# Two more classes are implicit: one for all remaining ASCII characters and one for non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:?'\"()-",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES) + (byte > 127),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')


def _extract_style_features(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Return the fraction of text in lines ending a sentence, the distinct line ratio and a scaled compression ratio."""
    lines, size = text.split(b"\n"), len(text) + 1
    punctuated_bytes = sum(
        len(line) + 1 for line in lines if line.endswith(_SENTENCE_ENDS)
    )
    return [
        punctuated_bytes / size,
        len(set(lines)) / len(lines),
        4 * min(1.0, len(compressor.compress(text)) / size),
    ]


def _extract_content_features(
    text: bytes, hashes: np.ndarray, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_freqs = np.bincount(
        class_ids[:-1] * _NUM_CHAR_CLASSES + class_ids[1:],
        minlength=_NUM_CHAR_CLASSES**2,
    ) / max(1, len(class_ids) - 1)
    n_words = max(1, len(hashes))
    word_freqs = (
        np.bincount(
            hashes.view(np.int64) & (_WORD_BUCKETS - 1), minlength=_WORD_BUCKETS
        )
        / n_words
    )
    trigrams = hashes[:-2] * np.uint64(961) + hashes[1:-1] * np.uint64(31) + hashes[2:]
    repeat_rates = [
        np.count_nonzero(seq[1:] == seq[:-1]) / n_words
        for seq in (hashes, np.sort(hashes), np.sort(trigrams))
    ]
    return np.concatenate(
        [
            3 * np.sqrt(bigram_freqs),
            np.sqrt(word_freqs),
            np.multiply(repeat_rates, 3),
            _extract_style_features(text, compressor),
        ]
    )


def _extract_metadata_features(text: bytes, tags: list[str]) -> np.ndarray:
    lines, size = text.split(b"\n"), len(text) + 1
    max_line_len = max(map(len, lines)) + 1
    tag_features = np.zeros(_TAG_BUCKETS)
    tag_features[[zlib.crc32(tag.encode()) % _TAG_BUCKETS for tag in tags]] = 0.5
    return np.concatenate(
        [
            tag_features,
            np.log10([size, len(lines), size / len(lines), max_line_len]),
            [max_line_len / size],
        ]
    )


def describe(texts: pa.Array, languages: pa.Array, sources: pa.Array) -> pa.Array:
    """Compute the ``content`` and ``metadata`` feature vectors of each document.

    Null text is treated as empty. A null language or source is treated as its own category.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    content = []
    metadata = []
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        encoded_texts = texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()
        rows = zip(
            encoded_texts,
            word_hashes(texts[chunk]),
            languages[chunk].to_pylist(),
            sources[chunk].to_pylist(),
        )
        for text, hashes, language, source in rows:
            content.append(
                _extract_content_features(text, hashes, compressor)
                .astype("<f2")
                .tobytes()
            )
            metadata.append(
                _extract_metadata_features(
                    text, [f"lang {language}", f"source {source}"]
                )
                .astype("<f2")
                .tobytes()
            )
    return pa.StructArray.from_arrays(
        [pa.array(content), pa.array(metadata)], ["content", "metadata"]
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Deserialize one view's feature vectors into a float64 matrix with one row per document."""
    return (
        to_utf8_buffers(vectors)[0]
        .view("<f2")
        .reshape(len(vectors), -1)
        .astype(np.float64)
    )
