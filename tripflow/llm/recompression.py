"""A run-length grammar built by recompression, for longest-common-extension (LCE) queries on a sequence.

Two steps alternate until one symbol remains. Block compression replaces every run of a repeated symbol with a rule
X -> a^k. Pair compression partitions the alphabet into left and right symbols, and replaces every adjacent left-right
pair with a rule X -> ab. Equal right-hand sides get the same rule id, and neither step looks beyond a symbol's
neighbours. Two equal substrings are therefore parsed identically except for one rule at either end of each level, and
comparing them takes a few steps per level. See A. Jez, "Recompression" (2016), and T. I, "Longest Common Extensions
with Recompression" (2017).
"""

from dataclasses import dataclass

import numpy as np

from tripflow.llm.arrays import run_starts, splitmix64_hash

FORWARD, BACKWARD = 1, -1


@dataclass(frozen=True)
class _Level:
    """One level of the derivation tree. Rule r of the parent level expands to symbols[bounds[r]:bounds[r + 1]]."""

    symbols: np.ndarray
    bounds: np.ndarray
    rule_of: np.ndarray
    has_blocks: bool

    def opening(self, rules: np.ndarray, direction: int) -> np.ndarray:
        """Return the first position of each rule when scanning in `direction`."""
        return (
            self.bounds[rules] if direction == FORWARD else self.bounds[rules + 1] - 1
        )

    def opens_rule(self, places: np.ndarray, direction: int) -> np.ndarray:
        return self.opening(self.rule_of[places], direction) == places

    def shared(
        self, pos_a: np.ndarray, pos_b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count the repeats of one symbol guaranteed to match from both positions before either leaves its rule."""
        matches = (self.symbols[pos_a] == self.symbols[pos_b]).astype(np.int64)
        if not self.has_blocks:
            return matches
        remaining = [
            np.abs(self.opening(self.rule_of[pos], -direction) - pos) + 1
            for pos in (pos_a, pos_b)
        ]
        return matches * np.minimum(*remaining)


class RunLengthGrammar:
    """A grammar for a sequence of non-negative symbols. The first and last symbols must each occur only once.

    Pair compression removes a quarter of the symbols on average, so the total size of all levels is linear in the
    input. Hashing only partitions the alphabet. Rules are keyed by their exact right-hand sides, so results are exact.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        self._next_name = int(symbols.max()) + 1
        symbols, seed = symbols.astype(np.int64), 0
        while len(symbols) > 1:
            seed += 1
            symbols = self._compress_pairs(self._compress_blocks(symbols), seed)

    def extensions(
        self, pos_a: np.ndarray, pos_b: np.ndarray, direction: int, depth: int = 0
    ) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions, scanning FORWARD or BACKWARD."""
        if not len(pos_a):
            return np.zeros(0, np.int64)
        level = self.levels[depth]
        is_aligned = level.opens_rule(pos_a, direction) & level.opens_rule(
            pos_b, direction
        )
        match_lengths = np.where(is_aligned, 0, level.shared(pos_a, pos_b, direction))

        # Positions that still match are now both at the start of a rule, so compare whole rules at the parent level.
        next_a = pos_a + direction * match_lengths
        next_b = pos_b + direction * match_lengths
        active_idx = np.flatnonzero(level.symbols[next_a] == level.symbols[next_b])
        rules = level.rule_of[next_a[active_idx]]
        n_equal_rules = self.extensions(
            rules, level.rule_of[next_b[active_idx]], direction, depth + 1
        )

        # The first mismatching pair of rules may still have a common prefix.
        pos_a = pos_a[active_idx]
        pos_b = pos_b[active_idx]
        offset = level.opening(rules + direction * n_equal_rules, direction) - pos_a
        match_lengths[active_idx] = direction * offset + level.shared(
            pos_a + offset, pos_b + offset, direction
        )
        return match_lengths

    def _compress_blocks(self, symbols: np.ndarray) -> np.ndarray:
        return self._add_level(symbols, run_starts(symbols), has_blocks=True)

    def _compress_pairs(self, symbols: np.ndarray, seed: int) -> np.ndarray:
        is_left = (
            splitmix64_hash(symbols.view(np.uint64) + np.uint64(seed << 40)) >> 63 == 0
        )
        is_rule_start = np.ones(len(symbols), bool)
        is_rule_start[1:] = is_left[1:] | ~is_left[:-1]
        return self._add_level(symbols, is_rule_start, has_blocks=False)

    def _add_level(
        self, symbols: np.ndarray, is_rule_start: np.ndarray, has_blocks: bool
    ) -> np.ndarray:
        """Replace each span delimited by `is_rule_start` with its rule id. Single-symbol spans are unchanged."""
        if is_rule_start.all():
            return symbols
        bounds = np.append(np.flatnonzero(is_rule_start), len(symbols)).astype(np.int32)
        self.levels.append(
            _Level(
                symbols,
                bounds,
                np.cumsum(is_rule_start, dtype=np.int32) - 1,
                has_blocks,
            )
        )
        parent_symbols = symbols[is_rule_start]
        span_lengths = np.diff(bounds)
        replace_idx = np.flatnonzero(span_lengths > 1)
        second_operand = (
            span_lengths[replace_idx]
            if has_blocks
            else symbols[bounds[replace_idx] + 1]
        )
        unique_rhs, rule_ids = np.unique(
            parent_symbols[replace_idx] << 32 | second_operand, return_inverse=True
        )
        parent_symbols[replace_idx] = self._next_name + rule_ids
        self._next_name += len(unique_rhs)
        return parent_symbols
