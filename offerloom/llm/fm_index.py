"""A run-length compressed FM-index of one shard, with search vectorized across thousands of passages.

See Mäkinen and Navarro (2005) for the index, and Ohlebusch, Gog and Kügel (2010) for matching
statistics by backward search.
"""

import numpy as np

from offerloom.llm.arrays import (
    common_prefix_lengths,
    enumerate_groups,
    run_start_mask,
    sort_rotations,
)

LANE_SYMBOLS = 128


class BitVector:
    """A bit vector in 32-bit blocks, each stored with the count of preceding ones so a rank query takes one read."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(32 - len(bits) % 32, bool))
        blocks = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        popcounts = np.bitwise_count(blocks).astype(np.int64)
        self._cells = (np.cumsum(popcounts) - popcounts) << 32 | blocks

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and the bit at that position."""
        blocks = self._cells.take(positions >> 5)
        bitmask = 1 << (positions & 31)
        return (blocks >> 32) + np.bitwise_count(blocks & (bitmask - 1)), (
            blocks & bitmask
        ) != 0


class WaveletTree:
    """An integer sequence stored as one bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, values: np.ndarray, lowest_bit_first: bool):
        bits = [1 << shift for shift in range(int(values.max() + 1).bit_length())]
        self._levels = []
        for bit in bits if lowest_bit_first else reversed(bits):
            is_set = (values & bit) != 0
            self._levels.append(
                (bit, BitVector(is_set), len(values) - np.count_nonzero(is_set))
            )
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def sorted_places(
        self, values: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stable sort index of each (value, position) pair, and whether the value is at that position.

        The index counts all smaller entries plus equal entries before the position.
        Requires ``lowest_bit_first=True``.
        """
        is_match = np.ones(positions.shape, bool)
        for bit, vector, n_zeros in self._levels:
            query_bit = (values & bit) != 0
            rank1, is_set = vector.rank(positions)
            is_match &= is_set == query_bit
            positions = np.where(query_bit, n_zeros + rank1, positions - rank1)
        return positions, is_match

    def holds_smaller(self, thresholds: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return whether each range contains an entry below its threshold. Requires ``lowest_bit_first=False``."""
        has_smaller = np.zeros(len(thresholds), bool)
        for bit, vector, n_zeros in self._levels:
            query_bit = (thresholds & bit) != 0
            rank1, _ = vector.rank(ranges)
            rank0 = ranges - rank1
            has_smaller |= query_bit & (rank0[0] < rank0[1])
            ranges = np.where(query_bit, n_zeros + rank1, rank0)
        return has_smaller


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 if none. Intended for low-cardinality input."""
    result = np.zeros(len(values), np.int32)
    smaller_positions = np.zeros(1, np.int64)
    for value in np.unique(values):
        positions = np.flatnonzero(values == value)
        insertion_points = np.searchsorted(smaller_positions, positions)
        result[positions] = smaller_positions[np.maximum(insertion_points - 1, 0)]
        smaller_positions = np.insert(smaller_positions, insertion_points, positions)
    return result


class FMIndex:
    """An index for finding matches of up to ``depth`` symbols in passages terminated by the symbol 0.

    ``doc_ranks`` holds the zero-based rank of each symbol's document, oldest first. The Burrows-Wheeler
    transform (BWT) is run-length encoded, so more repetitive shards compress better. A match is
    represented as a range of BWT rows.
    """

    def __init__(self, symbols: np.ndarray, doc_ranks: np.ndarray, depth: int):
        self.size, self.depth = len(symbols), depth
        suffix_array, ranks = sort_rotations(symbols, depth)
        self._ages = WaveletTree(doc_ranks[suffix_array], lowest_bit_first=False)

        bwt = symbols[suffix_array - 1]
        is_head = np.append(run_start_mask(bwt), True)
        self._is_head = BitVector(is_head)
        self._head_rows = np.flatnonzero(is_head).astype(np.int32)
        run_heads = bwt[self._head_rows[:-1]]
        self._heads = WaveletTree(run_heads, lowest_bit_first=True)
        sorted_run_lengths = np.diff(self._head_rows)[
            np.argsort(run_heads, kind="stable")
        ]
        self._sorted_rows = np.cumsum(np.append(0, sorted_run_lengths), dtype=np.int32)

        levels = {
            width: (rank, np.roll(np.arange(self.size), -width))
            for width, rank in ranks.items()
        }
        lcp = common_prefix_lengths(
            np.stack([suffix_array[:-1], suffix_array[1:]]), levels, depth
        )
        self._common = np.concatenate([[-1], lcp, [-1]]).astype(
            np.min_scalar_type(-depth - 1)
        )
        next_smaller = self.size - _previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._common), next_smaller])

    def _prepended(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning each match's row range after prepending its symbol."""
        heads_before, is_head = self._is_head.rank(ranges)
        run_idx = heads_before + is_head - 1
        positions, in_run = self._heads.sorted_places(symbols, run_idx)
        return self._sorted_rows.take(positions) + in_run * (
            ranges - self._head_rows.take(run_idx)
        )

    def _parents(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval: the length and range of its longest prefix with more rows."""
        boundaries = np.where(
            self._common[ranges[0]] >= self._common[ranges[1]], ranges[0], ranges[1]
        )
        return self._common[boundaries], self._enclosing[:, boundaries]

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, doc_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an older document, starting at each query passage position.

        Passages are scanned backwards. Long ones are split into lanes that overlap by ``depth``.
        """
        statistics = np.zeros(len(symbols), np.int32)
        passage_idx, lane_idx = enumerate_groups(-(-np.diff(offsets) // LANE_SYMBOLS))
        starts = offsets[passage_idx] + lane_idx * LANE_SYMBOLS
        doc_ranks = doc_ranks[passage_idx]
        positions = (
            np.minimum(starts + LANE_SYMBOLS + self.depth - 1, offsets[passage_idx + 1])
            - 1
        )
        ranges = np.repeat([[0], [self.size]], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int32)
        while len(positions):
            extended_ranges = self._prepended(symbols[positions], ranges)
            matched = self._ages.holds_smaller(doc_ranks, extended_ranges)
            should_advance = matched | (lengths == 0)
            ranges = np.where(matched, extended_ranges, ranges)
            lengths = lengths + matched
            should_record = matched & (positions < starts + LANE_SYMBOLS)
            statistics[positions[should_record]] = lengths[should_record]

            # Truncate a match from the right if it failed to extend or reached the index depth.
            to_trim = np.flatnonzero(~should_advance | (lengths == self.depth))
            parent_lengths, parent_ranges = self._parents(ranges[:, to_trim])
            lengths[to_trim] = np.where(
                matched[to_trim], self.depth - 1, parent_lengths
            )
            ranges[:, to_trim] = np.where(
                lengths[to_trim] == parent_lengths, parent_ranges, ranges[:, to_trim]
            )

            positions = positions - should_advance
            active = positions >= starts
            positions = positions[active]
            starts = starts[active]
            doc_ranks = doc_ranks[active]
            ranges = ranges[:, active]
            lengths = lengths[active]
        return statistics
