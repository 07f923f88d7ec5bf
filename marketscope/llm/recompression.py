"""Run-length grammar built by recompression (Jez, 2015), with longest common extension queries (I, CPM 2017).

Two steps alternate until one symbol remains. *Block compression* replaces each maximal run of a symbol with a new
symbol. *Pair compression* partitions the alphabet into left and right symbols, and replaces each adjacent left-right
pair with a new symbol. Both steps depend only on adjacent symbols, so equal substrings are parsed identically except
at their boundaries. An extension query therefore costs one comparison per level, regardless of the match length.
Symbol ids are assigned exactly, so hash collisions cannot affect the result.
"""

from typing import NamedTuple

import numpy as np

FORWARD, BACKWARD = 1, -1


class _Level(NamedTuple):
    """One grammar level: its ``symbols``, the ``bounds`` of the rules covering them, and each symbol's ``rule`` index."""

    symbols: np.ndarray
    bounds: np.ndarray
    rule: np.ndarray

    def advance(
        self, cursors: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance cursor pairs over matching symbols, without crossing the boundaries of their current rules.

        Returns the new cursors, a mask of the pairs that reached the end of both rules, and the positions of those
        ends in the parent level. All other pairs have stopped at a mismatch.
        """
        next_pos = cursors - (direction == BACKWARD)
        rule_ends = self.rule[next_pos] + (direction == FORWARD)
        remaining = (self.bounds[rule_ends] - cursors) * direction
        max_steps = np.minimum(*remaining)
        # A rule is either a run of one symbol or a pair, so comparing the first and last symbols in range is enough.
        first = self.symbols[next_pos]
        last = self.symbols[next_pos + (max_steps - 1) * direction]
        match_len = np.where(first[0] == first[1], max_steps - (last[0] != last[1]), 0)
        return (
            cursors + match_len * direction,
            match_len == np.maximum(*remaining),
            rule_ends,
        )


class Grammar:
    """Recompression grammar for a sequence of non-negative integers whose first and last values are unique."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.levels: list[_Level] = []
        symbols = sequence.astype(np.uint32)
        rng = np.random.default_rng(0)
        self._names = int(symbols.max()) + 1
        while len(symbols) > 1:
            symbols = self._compress(symbols, symbols[1:] == symbols[:-1], blocks=True)
            factor, shift = rng.integers(1 << 32, size=2, dtype=np.uint32)
            is_left = symbols * (factor | 1) + shift < 1 << 31
            symbols = self._compress(symbols, is_left[:-1] & ~is_left[1:], blocks=False)

    def _compress(
        self, symbols: np.ndarray, merge_mask: np.ndarray, blocks: bool
    ) -> np.ndarray:
        """Replace each group of adjacent symbols linked by ``merge_mask`` with a new symbol, shared by equal groups."""
        if not merge_mask.any():
            return symbols
        is_boundary = np.concatenate([[True], ~merge_mask, [True]])
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        self.levels.append(
            _Level(symbols, bounds, np.cumsum(is_boundary[:-1], dtype=np.int32) - 1)
        )
        parent_symbols = symbols[bounds[:-1]]
        sizes = np.diff(bounds)
        groups = np.flatnonzero(sizes > 1)
        key_suffix = sizes[groups] if blocks else symbols[bounds[groups] + 1]
        rules, rule_ids = np.unique(
            parent_symbols[groups].astype(np.int64) << 32 | key_suffix,
            return_inverse=True,
        )
        parent_symbols[groups] = self._names + rule_ids
        self._names += len(rules)
        return parent_symbols

    def extensions(
        self, first_pos: np.ndarray, second_pos: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct interior positions.

        Forward matches start at the given positions, and backward matches start just before them.
        """
        cursors = np.stack([first_pos, second_pos])
        level_stack = []
        for level in self.levels:
            if not cursors.size:
                break
            level_cursors, at_rule_end, parent_cursors = level.advance(
                cursors, direction
            )
            level_stack.append((level, level_cursors, at_rule_end))
            cursors = parent_cursors[:, at_rule_end]
        for level, level_cursors, at_rule_end in reversed(level_stack):
            level_cursors[:, at_rule_end] = level.advance(
                level.bounds[cursors], direction
            )[0]
            cursors = level_cursors
        return (cursors[0] - first_pos) * direction
