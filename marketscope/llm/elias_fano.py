"""Elias-Fano encoding of a non-decreasing sequence, with random access (Elias, 1974; Vigna, 2013).

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. The high bits are stored in unary:
value i sets bit ``high + i`` in a vector of at most 3n bits. This takes about 2 + log2(u / n) bits per value. To read
value i, *select* finds the i-th set bit using a rank directory with one 32-bit count per 512 bits.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"  # number of values, low bits per value
_BLOCK_BYTES = 64
# Lookup table from byte value to the positions of its set bits, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit values as a header, low bits, high bits and rank directory."""
    values = np.asarray(values, "<u8")
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    count = len(values)
    low_width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), axis=1, bitorder="little"
    )[:, :low_width]
    set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(
        (set_positions[-1] // (8 * _BLOCK_BYTES) + 1 if count else 0, 8 * _BLOCK_BYTES),
        np.uint8,
    )
    high_bits.ravel()[set_positions] = 1
    block_popcounts = high_bits.sum(axis=1)
    directory = (np.cumsum(block_popcounts) - block_popcounts).astype("<u4")
    sections = [
        np.packbits(low_bits, bitorder="little"),
        np.packbits(high_bits, bitorder="little"),
        directory,
    ]
    return struct.pack(_HEADER_FORMAT, count, low_width) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Random access to an encoded sequence without decoding it in full."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._width = struct.unpack_from(_HEADER_FORMAT, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        self._lows, rest = np.split(body, [(self._count * self._width + 7) // 8])
        high_bits, directory = np.split(
            rest, [len(rest) // (_BLOCK_BYTES + 4) * _BLOCK_BYTES]
        )
        self._highs = high_bits.reshape(-1, _BLOCK_BYTES)
        self._ones_before = directory.view("<u4")

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        bits = (self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        low_values = (bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        ) | low_values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, locating its block (via the directory), byte and bit."""
        block_index = (
            np.searchsorted(self._ones_before, ranks.astype("<u4"), side="right") - 1
        )
        rank_in_block = ranks - self._ones_before[block_index]
        block_bytes = self._highs[block_index]
        cumulative_popcounts = np.bitwise_count(block_bytes).cumsum(
            axis=1, dtype=np.int16
        )
        rows = np.arange(len(ranks))
        byte_index = (cumulative_popcounts <= rank_in_block[:, None]).sum(axis=1)
        byte_value = block_bytes[rows, byte_index]
        bit_index = _SET_BIT_POSITIONS[
            byte_value,
            rank_in_block
            - cumulative_popcounts[rows, byte_index]
            + np.bitwise_count(byte_value),
        ]
        return (block_index * _BLOCK_BYTES + byte_index) * 8 + bit_index
