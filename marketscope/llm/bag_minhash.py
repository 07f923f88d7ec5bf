"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for bags of word shingles.

Weights are discretised into unit levels, which is lossless for counts. Every level of every element has a Poisson
process of rate 1, seeded by the element alone, whose points each map to a random slot of the signature. A bag includes
the levels up to its weights, and each slot keeps its earliest point. Two bags therefore match in a slot with
probability sum(min) / sum(max) of their weights: their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is one process with their combined rate, and is bisected only
while its next point is within the time limit. The cost is thus about the same for a weight of a million as for ten.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from marketscope.llm.batches import mix64, word_hashes

# Odd constants that separate the random streams used for different purposes.
_NEXT, _OCTAVE, _SPLIT = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
)
_HIGH_BITS_SHIFT = np.uint64(32)
_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)
_EMPTY_SLOT = np.iinfo(np.uint64).max
_POINT_BATCH_SIZE = 1 << 14
_COLUMN_BATCH_SIZE = 4096


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's shingles of ``shingle_size`` words, including duplicates.

    A shorter text yields one shingle, and a text without words yields the hash of its bytes. Null is treated as empty.
    """
    bags = []
    for index, words in enumerate(word_hashes(texts)):
        if not len(words):
            words = np.array(
                [xxhash.xxh3_64_intdigest((texts[index].as_py() or "").encode())],
                np.uint64,
            )
        num_shingles = max(1, len(words) - shingle_size + 1)
        shingles = words[:num_shingles].copy()
        for offset in range(1, min(shingle_size, len(words))):
            shingles *= _NEXT
            shingles += words[offset : offset + num_shingles]
        shingles.sort()
        bags.append(shingles)
    return bags


class _Processes(NamedTuple):
    """Poisson processes, each over a range of ``width`` levels of which the lowest ``owned`` belong to its bag."""

    bag: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    owned: np.ndarray
    time: np.ndarray  # arrival time of the first point

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def _concat_processes(parts: list[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _sample_exponential(bits: np.ndarray) -> np.ndarray:
    """Sample exponential variates with mean 1 from the high 32 bits of random 64-bit values."""
    return -np.log(((bits >> _HIGH_BITS_SHIFT).view(np.int64) + 0.5) * 2.0**-32)


def _init_level_ranges(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> _Processes:
    """Create one top-level process for each of the level ranges 1, 2, 3-4, 5-8, ... that a weight reaches."""
    ranges, lower_bound = [], 0
    while len(bag_ids):
        width = np.full(len(bag_ids), max(1, lower_bound))
        seed = mix64(elements * _OCTAVE + np.uint64(lower_bound))
        ranges.append(
            _Processes(
                bag_ids,
                seed,
                width,
                weights - lower_bound,
                _sample_exponential(seed) / width,
            )
        )
        lower_bound = max(1, 2 * lower_bound)
        exceeds_bound = weights > lower_bound
        bag_ids = bag_ids[exceeds_bound]
        elements = elements[exceeds_bound]
        weights = weights[exceeds_bound]
    return _concat_processes(ranges)


def _split_to_single_levels(ranges: _Processes, time_limits: np.ndarray) -> _Processes:
    """Bisect the ranges down to the owned levels that have a point within their bag's time limit.

    The pending point is assigned to either half with equal probability. The other half is reseeded and restarts from
    that time.
    """
    levels = []
    while len(ranges.bag):
        is_relevant = (ranges.owned > 0) & (ranges.time <= time_limits[ranges.bag])
        levels.append(ranges.where(is_relevant & (ranges.width == 1)))
        bag_ids, seed, width, owned, time = ranges.where(
            is_relevant & (ranges.width > 1)
        )
        half_width = width // 2
        new_seed = mix64(seed ^ (width.view(np.uint64) * _SPLIT))
        level_offset = (new_seed.view(np.int64) & 1) * half_width
        selected_half = _Processes(
            bag_ids, seed, half_width, owned - level_offset, time
        )
        other_half = _Processes(
            bag_ids,
            new_seed,
            half_width,
            owned - (half_width - level_offset),
            time + _sample_exponential(new_seed) / half_width,
        )
        ranges = _concat_processes([selected_half, other_half])
    return _concat_processes(levels)


def _update_slot_minima(
    levels: _Processes, time_limits: np.ndarray, slot_minima: np.ndarray
) -> None:
    """Generate points up to the time limits and update ``slot_minima`` in place with each slot's earliest point.

    A point is packed as its time in the high 32 bits and its id in the low 32 bits.
    """
    num_slots = slot_minima.shape[1]
    row_offset = levels.bag * num_slots
    seed = levels.seed
    time = levels.time
    limit = time_limits[levels.bag]
    while len(row_offset):
        # Small bags have few but long-running processes, so draw many points per iteration for them.
        steps = (
            np.arange(1, 2 + _POINT_BATCH_SIZE // len(row_offset), dtype=np.uint64)[
                :, None
            ]
            * _NEXT
        )
        bits = mix64(seed + steps)
        intervals = _sample_exponential(bits)
        next_times = time + (intervals.cumsum(axis=0) if len(steps) > 1 else intervals)
        times = next_times - intervals
        point_ids = bits & _LOW_BITS_MASK
        points = (
            times.astype(np.float32).view(np.uint32).astype(np.uint64)
            << _HIGH_BITS_SHIFT
            | point_ids
        )
        slot_indices = row_offset + (point_ids.view(np.int64) * num_slots >> 32)
        np.minimum.at(
            slot_minima.reshape(-1),
            slot_indices.ravel(),
            np.where(times <= limit, points, _EMPTY_SLOT).ravel(),
        )
        active = np.flatnonzero(next_times[-1] <= limit)
        row_offset = row_offset[active]
        seed = seed[active] + steps[-1]
        time = next_times[-1][active]
        limit = limit[active]


def compute_signatures(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` 32-bit values for each bag, one row per bag.

    The parallel arrays hold each bag's distinct 64-bit ``elements`` and their positive integer ``weights``.
    ``bag_ids`` must be consecutive from 0. Each signature is independent of the other bags.
    """
    total_weights = np.bincount(bag_ids, weights)
    slot_minima = np.full((len(total_weights), num_slots), _EMPTY_SLOT, np.uint64)
    # Most bags fill every slot within this limit. The rest are rerun with a higher limit, producing the same points.
    time_limits = num_slots * (np.log(num_slots) + 2.5) / total_weights
    ranges = _init_level_ranges(bag_ids, elements, weights)
    while len(ranges.bag):
        _update_slot_minima(
            _split_to_single_levels(ranges, time_limits), time_limits, slot_minima
        )
        ranges = ranges.where((slot_minima == _EMPTY_SLOT).any(axis=1)[ranges.bag])
        time_limits *= 1.5
    return slot_minima & _LOW_BITS_MASK


def _run_length_encode(
    bags: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode sorted bags as parallel arrays of bag ids, distinct elements and counts."""
    values = np.concatenate(bags)
    bag_ids = np.repeat(np.arange(len(bags)), list(map(len, bags)))
    run_starts = np.flatnonzero(
        np.append(True, (values[1:] != values[:-1]) | (bag_ids[1:] != bag_ids[:-1]))
    )
    return (
        bag_ids[run_starts],
        values[run_starts],
        np.diff(run_starts, append=len(values)),
    )


def band_keys(bags: list[np.ndarray], num_bands: int, rows_per_band: int) -> np.ndarray:
    """Compute one 64-bit LSH key per band of ``rows_per_band`` signature slots for each sorted bag."""
    signatures = compute_signatures(
        *_run_length_encode(bags), num_bands * rows_per_band
    ).reshape(len(bags), num_bands, rows_per_band)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + signatures[:, :, row])
    return keys.view(np.int64)


def bags_to_sets(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Convert sorted bags to arrays of bag ids and set members, making each occurrence of an element a distinct member.

    Any two of these sets have the same intersection size as their bags.
    """
    bag_ids, elements, counts = _run_length_encode(bags)
    occurrence_index = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    return (
        np.repeat(bag_ids, counts),
        np.repeat(elements, counts) + occurrence_index.view(np.uint64) * _SPLIT,
    )


def compute_pairwise_jaccard(bags: list[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity of a bounded number of sorted bags.

    Numbering each element's occurrences turns bags into sets, so all intersection sizes are one binary matrix product.
    """
    bag_ids, members = bags_to_sets(bags)
    order = np.argsort(members)
    members, bag_ids = members[order], bag_ids[order]
    is_duplicate = np.append(False, members[1:] == members[:-1])
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    bag_ids = bag_ids[is_shared]
    column_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    intersections = np.zeros((len(bags), len(bags)))
    for start in range(
        0, column_ids[-1] + 1 if len(column_ids) else 0, _COLUMN_BATCH_SIZE
    ):
        block = slice(*np.searchsorted(column_ids, [start, start + _COLUMN_BATCH_SIZE]))
        membership = np.zeros(
            (len(bags), column_ids[block][-1] - start + 1), np.float32
        )
        membership[bag_ids[block], column_ids[block] - start] = 1
        intersections += membership @ membership.T
    sizes = np.array(list(map(len, bags)))
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
