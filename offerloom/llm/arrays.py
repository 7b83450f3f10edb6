"""NumPy kernels that process a batch of texts as one flat array, with ``offsets`` marking the text boundaries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerloom.llm.frames import Batches

RaggedArray = tuple[np.ndarray, np.ndarray]

CHUNK_BYTES = 1 << 17
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
# SplitMix64 constants.
GOLDEN = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def text_chunks(batches: Batches) -> Batches:
    """Yield slices whose ``text`` fits in the CPU cache. Texts are never split, so a long one yields a larger slice."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = np.flatnonzero(
            run_start_mask((np.cumsum(lengths) - lengths) // CHUNK_BYTES)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flat_bytes(texts: pa.Array) -> RaggedArray:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the group sizes, return each element's group index and its position within the group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - (np.cumsum(counts) - counts)[groups]


def find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position of the flat array."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def hash_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = NOT_SPACE
) -> RaggedArray:
    """Compute a 64-bit hash of each run of word bytes, reading eight bytes at a time."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = is_word_byte.take(data)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word[1:] ^ continues_word)
    ends = np.flatnonzero(in_word[:-1] ^ continues_word)

    word_idx, block_idx = enumerate_groups((ends - starts + 7) // 8)
    block_starts = starts[word_idx] + 8 * block_idx
    remaining = (ends[word_idx] - block_starts).astype(np.uint64)
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    block_hashes = mixed(
        mixed(blocks[block_starts] << (64 - 8 * np.minimum(remaining, 8))) + remaining
    )
    return np.add.reduceat(
        block_hashes, np.flatnonzero(block_idx == 0)
    ), np.searchsorted(starts, offsets)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` symbols by repeatedly doubling the window size."""
    hashes = symbols.astype(np.uint64, copy=False)
    span = 1
    multiplier = GOLDEN
    while span < width:
        step = min(span, width - span)
        combined = hashes[:-step] * multiplier
        combined += hashes[step:]
        hashes = combined
        span = span + step
        multiplier = multiplier * multiplier % 2**64
    return mixed(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def by_row(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter permuted values back to row order, so that ``result[order[i]] == values[i]``."""
    result = np.empty_like(values)
    result[order] = values
    return result


def sort_rotations(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the start positions of a text's cyclic rotations, sorted by at least their first ``depth`` symbols.

    Each pass packs as many ranks from the previous pass as fit into one integer sort key. Also returns
    a mapping from the prefix length at the start of each pass to every rotation's rank by that prefix.
    """
    ranks, width = {1: symbols.astype(np.int32)}, 1
    while True:
        rank_bits = max(int(ranks[width].max()).bit_length(), 8)
        keys = ranks[width].astype(np.int64)
        for part in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys |= np.roll(ranks[width], -part * width)
        order = np.argsort(keys)
        width = width * (63 // rank_bits)
        if width >= depth:
            return order, ranks
        ranks[width] = by_row(
            order, np.cumsum(run_start_mask(keys[order]), dtype=np.int32)
        )


def common_prefix_lengths(
    pairs: np.ndarray, levels: dict[int, tuple[np.ndarray, np.ndarray]], limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of the suffixes in each column of ``pairs``, capped at ``limit``.

    ``levels`` maps prefix widths, which must include 1, to two arrays: each suffix's rank by a prefix
    of that width, and the suffix that follows the prefix.
    """
    pairs, lcp, max_remaining = pairs.copy(), np.zeros(pairs.shape[1], np.int32), limit
    for width in sorted(levels, reverse=True):
        ranks, next_suffix = levels[width]
        active = np.arange(len(lcp))
        for _ in range(max_remaining // width):
            active = active.compress(np.equal(*ranks.take(pairs.take(active, axis=1))))
            pairs[:, active] = next_suffix.take(pairs.take(active, axis=1))
            lcp[active] += width
        max_remaining = min(max_remaining, width - 1)
    return np.minimum(lcp, limit)
