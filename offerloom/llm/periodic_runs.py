"""Detect and collapse periodic runs in text, such as a phrase that a generator repeated many times.

A run with period q matches itself when shifted by lag q. Runs have a minimum length, so this match
spans a guaranteed number of words k and appears as a k-gram that occurs twice, q words apart. These
pairs are used as seeds and extended at the same lag (seed-and-extend).

Pairing all occurrences of a k-gram would be quadratic within a run. However, a k-gram that spans a
full period cannot occur between two of its repeats, so for periods up to k only consecutive
occurrences are paired. Longer periods guarantee longer overlaps, so the index is widened and reused,
at least doubling in width each time. Words are compared exactly, never by hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offerloom.llm.arrays import find_text_indices, run_start_mask, text_chunks
from offerloom.llm.frames import (
    Batches,
    map_batches,
    pack_passthrough_columns,
    build_passthrough_schema,
)

RUN_SCHEMA = "struct<start: long, length: long, period: long>"
RESULT_TYPES = {
    "text": "string",
    "n_words": "long",
    "n_dropped": "long",
    "runs": f"array<{RUN_SCHEMA}>",
    "strongest": RUN_SCHEMA,
}


class _GramIndex:
    """An index of the start positions of repeated n-grams of ``width`` symbols, grouped by n-gram."""

    def __init__(self, symbols: np.ndarray):
        self.width, self._size = 1, len(symbols)
        self._group(np.arange(len(symbols)), symbols)

    def _group(self, positions: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        is_first = run_start_mask(keys[order])
        is_repeated = ~(is_first & np.roll(is_first, -1))
        self.places, self._grams = (
            positions[order][is_repeated],
            np.cumsum(is_first)[is_repeated],
        )

    def widen(self, width: int) -> None:
        """Extend the n-grams to ``width`` by prefix doubling. Positions stay sorted within each group."""
        while self.width < width and len(self.places):
            step = min(self.width, width - self.width)
            gram_ids = np.zeros(self._size + step, np.int64)
            gram_ids[self.places] = self._grams
            next_ids = gram_ids[self.places + step]
            keys = self._grams * (self._size + 1) + next_ids
            self._group(self.places[next_ids > 0], keys[next_ids > 0])
            self.width += step

    def seeds(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Return (position, lag to the n-gram's next occurrence) in text order, for lags from ``min_lag`` to ``width``."""
        lags = np.diff(self.places)
        seed_idx = np.flatnonzero(
            (np.diff(self._grams) == 0) & (lags >= min_lag) & (lags <= self.width)
        )
        seed_idx = seed_idx[np.argsort(self.places[seed_idx])]
        return zip(self.places[seed_idx].tolist(), lags[seed_idx].tolist(), strict=True)


def _min_self_overlap(min_period: int, min_length: int, min_repeats: int) -> int:
    """Return a run's minimum word overlap with itself shifted by one period, for periods of at least ``min_period``."""
    periods = range(min_period, max(min_period, min_length // min_repeats + 1) + 1)
    return min(max(min_length, min_repeats * period) - period for period in periods)


def _extended(symbols: np.ndarray, end: int, lag: int) -> int:
    """Extend a match at ``lag`` from ``end``, scanning in doubling strides, and return its exclusive end."""
    stride = 64
    while end < len(symbols):
        chunk = symbols[end : end + stride]
        mismatches = chunk != symbols[end - lag : end - lag + len(chunk)]
        if mismatches.any():
            return end + int(mismatches.argmax())
        end, stride = end + len(chunk), 2 * stride
    return end


def _find_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return sorted (start, period, length) rows for all runs. A run's first seed is at its start."""
    index = _GramIndex(symbols)
    min_period = 1
    runs = []
    while len(index.places):
        overlap = _min_self_overlap(min_period, min_length, min_repeats)
        end_by_lag = {}
        index.widen(overlap)
        for start, lag in index.seeds(min_period):
            if start + lag + overlap > end_by_lag.get(lag, 0):
                end_by_lag[lag] = _extended(symbols, start + lag + overlap, lag)
                if end_by_lag[lag] - start >= max(min_length, min_repeats * lag):
                    runs.append((start, lag, end_by_lag[lag] - start))
        min_period = overlap + 1
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the text index of each word."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _find_most_repeated_runs(
    text_idx: np.ndarray, lengths: np.ndarray, periods: np.ndarray, count: int
) -> pa.Array:
    """Return the index of the most repeated run for each of ``count`` texts, choosing the first on ties."""
    repeat_counts = map(Fraction, lengths.tolist(), periods.tolist())
    runs = zip(text_idx.tolist(), repeat_counts, range(len(text_idx)), strict=True)
    best_by_text = {
        i: max(text_runs, key=itemgetter(1))[2]
        for i, text_runs in groupby(runs, itemgetter(0))
    }
    return pa.array(map(best_by_text.get, range(count)), pa.int64())


def collapse_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Find the periodic ``runs`` of words in each text, and keep only the first period of each run.

    A run is a maximal span that repeats with its smallest ``period`` and has a ``length`` of at
    least ``min_length`` words and ``min_repeats`` periods. Words are split on ASCII whitespace and
    indexed from 0. Runs may overlap and are sorted by ``start``, then period. ``strongest`` is the
    run with the highest length-to-period ratio (the first on ties), or null if there are no runs.
    ``text`` is replaced by the remaining words joined with spaces; ``n_words`` is the original word
    count and ``n_dropped`` the number removed. No shuffle is required.

    A null text has no words. Long texts are searched in full, for any period. Every input row is
    returned, even if its id is null or duplicated. Other columns are handled as in
    ``pack_passthrough_columns``, and empty input yields empty output.
    """
    if min_length < 1 or min_repeats < 3:
        raise ValueError("a run needs a word, and at least three repeats")
    rows = docs.select(pack_passthrough_columns(docs, RESULT_TYPES), "text")

    def collapse_batches(batches: Batches) -> Batches:
        for batch in text_chunks(batches):
            words, word_text_idx = _split_words(batch["text"])
            bounds = np.arange(len(batch) + 1)
            offsets = np.searchsorted(word_text_idx, bounds)
            # Give each text its own symbol range so that seeds and extensions never cross text boundaries.
            symbols = (
                word_text_idx * len(words)
                + words.dictionary_encode().indices.to_numpy()
            )
            starts, periods, lengths = _find_runs(symbols, min_length, min_repeats).T
            text_idx = find_text_indices(offsets, starts)
            runs = pc.make_struct(
                starts - offsets[text_idx],
                lengths,
                periods,
                field_names=["start", "length", "period"],
            )

            drop_starts, drop_ends = (
                np.bincount(starts + shift, minlength=len(words) + 1)
                for shift in (periods, lengths)
            )
            kept_idx = np.flatnonzero(np.cumsum(drop_starts - drop_ends)[:-1] == 0)
            kept_offsets = np.searchsorted(kept_idx, offsets)
            kept_words = pa.LargeListArray.from_arrays(
                kept_offsets, words.take(kept_idx)
            )
            yield pa.record_batch(
                {
                    "other": batch["other"],
                    "text": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
                    "n_words": np.diff(offsets),
                    "n_dropped": np.diff(offsets - kept_offsets),
                    "runs": pa.ListArray.from_arrays(
                        np.searchsorted(text_idx, bounds), runs
                    ),
                    "strongest": runs.take(
                        _find_most_repeated_runs(text_idx, lengths, periods, len(batch))
                    ),
                }
            )

    return map_batches(
        rows, collapse_batches, build_passthrough_schema(rows, RESULT_TYPES)
    ).select("other.*", *RESULT_TYPES)
