"""Shared helpers for the corpus operators' Python tasks: chunking, byte access and word hashing for Arrow strings."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Every ASCII character other than a letter or digit separates words.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(SEPARATORS)).encode(),
)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts that start in the same ``chunk_bytes`` range, to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, chunk_starts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True
    )
    bounds = [*chunk_starts.tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets, from 0 to the end. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 bytes and offsets."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's words, after lowercasing ASCII letters."""
    data, offsets = to_utf8_buffers(texts)
    words = pc.ascii_split_whitespace(
        from_utf8_buffers(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Splitting produces an empty token when a text begins or ends with a separator.
    empty_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    return [
        text_hashes[text_hashes != empty_hash]
        for text_hashes in np.split(
            hashes[encoded.indices.to_numpy()], words.offsets.to_numpy()[1:-1]
        )
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers into pseudorandom values with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
