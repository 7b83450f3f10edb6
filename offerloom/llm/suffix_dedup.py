"""Byte-level substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

Suffixes are sorted only within a shard. Shards that may share a substring are merged by refining the
interleave of their BWTs, which also yields the longest common prefix (LCP) of adjacent suffixes. See
Holt and McMillan (2014), and Egidi and Manzini (2017).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.arrays import (
    by_row,
    common_prefix_lengths,
    flat_bytes,
    run_start_mask,
    sort_rotations,
)
from offerloom.llm.frames import Batches, deduplicate_by_id, map_batches
from offerloom.llm.passages import (
    SPANS_TYPE,
    RepeatSearch,
    iter_covered_runs,
    complement_slices,
    with_repeat_marks,
)

SHARD_BYTES = 1 << 13
SHARDS_PER_MERGE = 4
STRIDE_GROWTH = 5
RESULT_SCHEMA = "doc_id long, kept binary, n_bytes long, removed array<struct<start: long, end: long>>"


def _gather(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    # The rows are a permutation, so use "wrap" mode to skip bounds checks that would double the run time.
    return values.take(rows, mode="wrap")


def merge_transforms(
    bwts: Sequence[np.ndarray], max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the concatenated BWTs in merged order, and each row's LCP with the previous row.

    The initial interleave lists the shards in order. Each pass moves every row back by one stride
    (LF mapping) and stably sorts the rows by the bytes traversed. This refines the blocks of equal
    suffixes by that many bytes, up to ``max_depth``. The first stride is one byte; longer strides
    use the block ids from earlier passes as symbols. The original texts are never read.
    """
    last_column = np.concatenate(bwts)
    rows = np.arange(len(last_column))
    shard_offsets = np.cumsum([0, *map(len, bwts)])
    next_rows = np.concatenate(
        [
            offset + np.argsort(bwt, kind="stable")
            for offset, bwt in zip(shard_offsets, bwts)
        ]
    )
    strides = {1: (last_column[next_rows], next_rows)}
    lf_mappings = {1: by_row(next_rows, rows)}

    interleave, block_ids, depth = rows, np.zeros(len(rows), np.int32), 0
    while depth < max_depth:
        stride = max(width for width in strides if width <= max_depth - depth)
        prev_rows = _gather(lf_mappings[stride], interleave)
        symbols = _gather(strides[stride][0], prev_rows)
        order = np.argsort(symbols, kind="stable")
        is_boundary = run_start_mask(_gather(symbols, order)) | run_start_mask(
            _gather(block_ids, order)
        )
        interleave = _gather(prev_rows, order)
        block_ids = np.cumsum(is_boundary, dtype=np.int32)
        depth += stride
        if depth == STRIDE_GROWTH * max(strides):
            next_rows = reduce(_gather, [next_rows] * STRIDE_GROWTH)
            strides[depth] = (
                by_row(interleave, block_ids.astype(np.min_scalar_type(block_ids[-1]))),
                next_rows,
            )
            lf_mappings[depth] = by_row(next_rows, rows)

    lcp = np.where(is_boundary, 0, max_depth)
    boundaries = np.flatnonzero(is_boundary)[1:]
    lcp[boundaries] = common_prefix_lengths(
        np.stack([interleave[boundaries - 1], interleave[boundaries]]),
        strides,
        max_depth - 1,
    )
    return interleave, lcp


def _flag_repeated_windows(passages: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag all but the earliest window in each interval of suffixes that share their first ``window`` bytes."""
    data, offsets = flat_bytes(passages["text"])
    shard_boundaries = [
        *offsets[:-1][run_start_mask(offsets[:-1] // SHARD_BYTES)],
        len(data),
    ]
    bwts, suffix_arrays = [], []
    for start, end in pairwise(shard_boundaries):
        order, _ = sort_rotations(data[start:end], window)
        bwts.append(data[start:end][order - 1])
        suffix_arrays.append(start + order)
    interleave, lcp = merge_transforms(bwts, window)

    positions = np.concatenate(suffix_arrays)[interleave]
    interval_ids = np.cumsum(lcp < window)
    fits_in_passage = (
        positions + window <= np.repeat(offsets[1:], np.diff(offsets))[positions]
    )
    positions = positions[fits_in_passage]
    interval_ids = interval_ids[fits_in_passage]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[positions] = True
    is_repeated[
        np.minimum.reduceat(positions, np.flatnonzero(run_start_mask(interval_ids)))
    ] = False
    return is_repeated


BYTE_SEARCH = RepeatSearch(
    symbols=flat_bytes,
    split=lambda text: text.cast("binary"),
    cut=lambda data, start, length: data.substr(start, length),
    search=_flag_repeated_windows,
    shard_symbols=SHARDS_PER_MERGE * SHARD_BYTES,
    within_document=True,
)


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every sequence of ``window`` consecutive bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Occurrences may
    overlap, never cross documents, and are matched against the original input. Returns the ``kept`` bytes,
    which may split a multi-byte character, the original length ``n_bytes``, and the ``removed`` spans.

    Null or empty text has no bytes. Long texts are not truncated. Among identical texts, the one with
    the smallest id is kept. See ``deduplicate_by_id`` for id handling. Other columns are dropped.
    Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))

    def remove_marked_spans(batches: Batches) -> Batches:
        for batch in batches:
            removed = list(iter_covered_runs(batch["marks"], window))
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            deduped = [
                b"".join(text[part] for part in complement_slices(spans))
                for text, spans in zip(texts, removed, strict=True)
            ]
            columns = [
                batch["doc_id"],
                pa.array(deduped),
                pa.array(map(len, texts)),
                pa.array(removed, SPANS_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "kept", "n_bytes", "removed"])

    return map_batches(
        with_repeat_marks(docs, BYTE_SEARCH, window), remove_marked_spans, RESULT_SCHEMA
    )
