"""An FM-index over a sequence of symbols (Ferragina and Manzini, 2000), with batched phrase search."""

import numpy as np

from flowwarden.llm.kernels.arrays import lengths_to_offsets

# Suffix array sampling interval. Locating an unsampled suffix takes fewer than this many steps.
SAMPLE_STEP = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            (self._blocks[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, with all left children first."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self._levels = []
        for bit in reversed(range(int(alphabet[-1]).bit_length())):
            goes_right = (symbols & (1 << bit)) != 0
            left_symbols = symbols.compress(~goes_right)
            self._levels.append((bit, RankBitVector(goes_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(goes_right)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros_like(alphabet)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Symbols must be in the sequence."""
        for bit, bit_vector, num_zeros in self._levels:
            ones_before = bit_vector.rank(positions)
            positions = np.where(
                symbols & (1 << bit), num_zeros + ones_before, positions - ones_before
            )
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros_like(positions)
        for _, bit_vector, num_zeros in self._levels:
            goes_right = bit_vector.get(positions)
            ones_before = bit_vector.rank(positions)
            symbols = 2 * symbols + goes_right
            positions = np.where(
                goes_right, num_zeros + ones_before, positions - ones_before
            )
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """An FM-index over positive integer symbols. A row is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self._first_row = lengths_to_offsets(np.bincount(terminated))
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the occurrence count of each phrase `symbols[start : start + length]`.

        Symbols that are not in the index must be passed as -1.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_row[-1])
        cumulative_unknown = lengths_to_offsets(symbols < 0)
        high[cumulative_unknown[starts + lengths] > cumulative_unknown[starts]] = 0
        active = np.arange(len(starts))
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (low[active] < high[active]) & (lengths[active] > num_matched)
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - num_matched]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.zeros_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    `symbols` must end with a 0 sentinel that occurs nowhere else.
    """
    size = len(symbols)
    bits_per_symbol = max(1, int(symbols.max()).bit_length())
    prefix_length = min(size, 63 // bits_per_symbol)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: size - shift] |= symbols[shift:]

    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size, dtype=np.int32)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
