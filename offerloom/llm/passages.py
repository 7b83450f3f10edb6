"""Partition a corpus into small shards so that identical text windows are always co-located.

A per-shard index can then find every repeat without cross-shard comparisons.

1. A window's *anchor* is its minimizer: the fixed-length substring with the smallest hash.
   Identical windows share an anchor, so a window whose anchor occurs once is unique and is skipped.
2. All occurrences of an anchor get the same partition key, ``home``, which identifies a block of one
   document containing it. Adjacent windows with the same key are shuffled together as one passage.
3. The passages of a *hot* anchor would cause partition skew. They are deduplicated, keeping the
   earliest occurrence, and partitioned again with each full window as its own anchor.

Hashes are used only for partitioning. Repeats are detected by comparing the text itself.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import evaluate_once
from offerloom.llm.arrays import (
    RaggedArray,
    find_text_indices,
    run_start_mask,
    find_true_runs,
    hash_windows,
    sliding_min,
)
from offerloom.llm.expressions import let
from offerloom.llm.frames import Batches, skew_join, map_batches, materialize
from offerloom.llm.sieve import RecordChunks, estimate_bucket_count, flag_duplicate_keys

HOT_ANCHOR_THRESHOLD = 64
BUCKET_SYMBOLS = 4096
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
OCCURRENCE_SCHEMA = "key long, doc_id long, offset int, first int, windows int"
OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("offset", "i4"),
        ("first", "i4"),
        ("windows", "i4"),
        ("shared", "?"),
    ]
)


@dataclass(frozen=True)
class RepeatSearch:
    """A strategy for tokenizing text into symbols and searching a shard for repeated windows.

    ``symbols`` tokenizes a batch of texts within a task. ``split`` and ``cut`` build column expressions
    that tokenize a text and extract a passage by 1-based start and length. ``search`` takes a shard's
    passages in corpus order and the window size, and flags the flattened positions where a repeat starts.
    """

    symbols: Callable[[pa.Array], RaggedArray]
    split: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    search: Callable[[pa.RecordBatch, int], np.ndarray]
    shard_symbols: int
    within_document: bool


def _find_shared_anchors(
    segments: DataFrame, strategy: RepeatSearch, window: int, anchor_size: int
) -> DataFrame:
    """Return each occurrence of a repeated anchor, with the ``first`` window and number of ``windows`` that use it."""

    def build_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        symbols, offsets = strategy.symbols(batch["text"])
        hashes = hash_windows(symbols, anchor_size)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
        minimizers = sliding_min(
            hashes << 32 | np.arange(len(hashes), dtype=np.uint64),
            window - anchor_size + 1,
        )
        is_start = run_start_mask(minimizers)
        is_start[offsets[offsets < len(minimizers)]] = True
        starts = np.flatnonzero(is_start)
        text_idx = find_text_indices(offsets, starts)
        records = np.zeros(len(starts), OCCURRENCE_DTYPE)
        records["key"] = hashes[minimizers[starts] & 0xFFFFFFFF]
        records["doc_id"], records["offset"] = (
            batch["doc_id"].to_numpy()[text_idx],
            batch["offset"].to_numpy()[text_idx],
        )
        records["first"] = starts - offsets[text_idx]
        records["windows"] = np.minimum(
            np.diff(starts, append=len(minimizers)),
            offsets[text_idx + 1] - window + 1 - starts,
        )
        return records.compress(records["windows"] > 0)

    def filter_shared(chunks: RecordChunks) -> Batches:
        for chunk in chunks:
            shared = chunk.compress(chunk["shared"])
            columns = {name: shared[name] for name in OCCURRENCE_DTYPE.names[1:-1]}
            yield pa.record_batch({"key": shared["key"].astype(np.int64), **columns})

    n_buckets = estimate_bucket_count(
        segments, bytes_per_record=(window - anchor_size + 2) / 2
    )
    return flag_duplicate_keys(
        segments,
        build_occurrences,
        OCCURRENCE_DTYPE,
        n_buckets,
        filter_shared,
        OCCURRENCE_SCHEMA,
    )


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs of windows that have the same ``home``. The input must be sorted."""

    def can_merge(left: Column, right: Column) -> Column:
        return F.coalesce(
            (left.end == right.start) & (left.home == right.home), F.lit(False)
        )

    heads = F.filter(runs, lambda run, i: ~can_merge(F.get(runs, i - 1), run))
    tails = F.filter(runs, lambda run, i: ~can_merge(run, F.get(runs, i + 1)))
    return F.zip_with(heads, tails, lambda head, tail: head.withField("end", tail.end))


def _extract_candidate_passages(
    segments: DataFrame, strategy: RepeatSearch, window: int, anchor_size: int
) -> DataFrame:
    """Extract passages that may contain a repeat, with their partition key ``home`` (null for hot anchors)."""
    occurrences = materialize(
        _find_shared_anchors(segments, strategy, window, anchor_size)
    )
    block_key = F.xxhash64("doc_id", F.expr(f"(offset + first) div {BUCKET_SYMBOLS}"))
    anchors = materialize(
        occurrences.groupBy("key").agg(
            F.count("*").alias("count"), F.min(block_key).alias("home")
        )
    )
    run = F.expr(
        f"struct(first as start, first + windows as end, if(count > {HOT_ANCHOR_THRESHOLD}, null, home) as home)"
    )
    runs = skew_join(occurrences, anchors, ["key"], "count").groupBy("doc_id", "offset")
    merged_runs = runs.agg(
        let(F.sort_array(F.collect_list(run)), _merge_adjacent_runs).alias("runs")
    )

    # Generators without lambdas support codegen, which avoids copying the text for each of its passages.
    length = F.col("end") - F.col("start") + window - 1
    return (
        segments.join(merged_runs, ["doc_id", "offset"])
        .select(
            "doc_id",
            "offset",
            "runs",
            evaluate_once(strategy.split(F.col("text"))).alias("symbols"),
        )
        .select("doc_id", "offset", "symbols", F.inline_outer("runs"))
        .select(
            "doc_id",
            (F.col("offset") + F.col("start")).alias("offset"),
            strategy.cut(F.col("symbols"), F.col("start") + 1, length).alias("text"),
            length.alias("length"),
            "home",
        )
    )


def _deduplicate_passages(
    hot_passages: DataFrame, strategy: RepeatSearch, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct passage, and repeat marks for its duplicates."""
    position = F.struct("doc_id", "offset")
    distinct = materialize(
        hot_passages.groupBy("text").agg(
            F.min(position).alias("earliest"), F.count("*").alias("count")
        )
    )
    duplicates = skew_join(
        hot_passages, distinct.filter("count > 1"), ["text"], "count"
    ).filter(position != F.col("earliest"))
    needs_source = (F.col("doc_id") == F.col("earliest.doc_id")) & F.lit(
        not strategy.within_document
    )
    return distinct.select("earliest.*", "text"), duplicates.select(
        "doc_id",
        F.col("offset").alias("start"),
        (F.col("offset") + F.col("length") - window + 1).alias("end"),
        F.when(needs_source, F.col("earliest.offset")).alias("source"),
    )


def _iter_shards(batches: Batches, shard_size: int) -> Batches:
    """Regroup passages sorted by ``home`` into shards, each in corpus order, without splitting a key across shards."""
    sort_keys = [("doc_id", "ascending"), ("offset", "ascending")]
    pending, pending_size, prev_key = [], 0, None
    for batch in batches:
        start_row = 0
        for row, (key, length) in enumerate(
            zip(batch["home"].to_pylist(), batch["length"].to_pylist(), strict=True)
        ):
            if pending_size >= shard_size and key != prev_key:
                yield pa.concat_batches(
                    [*pending, batch.slice(start_row, row - start_row)]
                ).sort_by(sort_keys)
                pending, pending_size, start_row = [], 0, row
            pending_size = pending_size + length
            prev_key = key
        pending.append(batch.slice(start_row))
    if pending_size:
        yield pa.concat_batches(pending).sort_by(sort_keys)


def _search_passages(
    passages: DataFrame, strategy: RepeatSearch, window: int
) -> DataFrame:
    def find_marks(batches: Batches) -> Batches:
        for shard in _iter_shards(batches, strategy.shard_symbols):
            starts, ends = find_true_runs(strategy.search(shard, window))
            offsets = np.cumsum(np.append(0, shard["length"]))
            passage_idx = find_text_indices(offsets, starts)
            shift = shard["offset"].to_numpy()[passage_idx] - offsets[passage_idx]
            spans = {
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
            yield pa.record_batch(
                {"doc_id": shard["doc_id"].take(passage_idx), **spans}
            )

    partitioned = passages.repartition("home").sortWithinPartitions("home")
    return map_batches(partitioned, find_marks, "doc_id long, start int, end int")


def with_repeat_marks(
    docs: DataFrame, strategy: RepeatSearch, window: int
) -> DataFrame:
    """Add a ``marks`` column for ``iter_covered_runs``, null if a document has none. Ids must be unique.

    A mark flags the windows from ``start`` to ``end`` (exclusive) as repeats. If it has a ``source``,
    each window is a repeat only if the corresponding window from that offset in the same document is.
    """
    if window < 2:
        raise ValueError("a window needs at least two symbols")
    segments = docs.select("doc_id", F.lit(0).alias("offset"), "text")
    assigned, marks = [], []
    for anchor_size in (window // 3 + 1, window):
        passages = materialize(
            _extract_candidate_passages(segments, strategy, window, anchor_size)
        )
        assigned.append(passages.filter("home is not null"))
        hot_passages = passages.filter("home is null")
        if hot_passages.isEmpty():
            break
        segments, duplicate_marks = _deduplicate_passages(
            hot_passages, strategy, window
        )
        marks.append(duplicate_marks)
    shard_marks = _search_passages(
        reduce(DataFrame.union, assigned), strategy, window
    ).withColumn("source", F.lit(None).cast("int"))
    sorted_marks = F.sort_array(
        F.collect_list(F.struct("start", "end", "source"))
    ).alias("marks")
    return docs.join(
        materialize(
            reduce(DataFrame.union, marks, shard_marks)
            .groupBy("doc_id")
            .agg(sorted_marks)
        ),
        "doc_id",
        "left",
    )


def _resolve_source_marks(
    starts: np.ndarray, ends: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve one document's marks that reference a source, and return its runs of repeated windows."""
    is_repeated = np.zeros(ends[-1], bool)
    for start, end, source in zip(
        starts.tolist(), ends.tolist(), sources.tolist(), strict=True
    ):
        is_repeated[start:end] = (
            source < 0 or is_repeated[source : source + end - start]
        )
    return find_true_runs(is_repeated)


def iter_covered_runs(
    marks: pa.ListArray, window: int
) -> Iterator[list[tuple[int, int]]]:
    """Yield, for each document's marks, the maximal runs of symbols covered by its repeated windows."""
    fields = np.stack(
        [field.fill_null(-1).to_numpy() for field in marks.values.flatten()]
    )
    for first, last in pairwise(marks.offsets.to_pylist()):
        starts, ends, sources = fields[:, first:last]
        if first < last and sources.max() >= 0:
            starts, ends = _resolve_source_marks(starts, ends, sources)
        if len(starts) > 1:
            is_boundary = np.concatenate(
                [[True], starts[1:] >= ends[:-1] + window, [True]]
            )
            starts, ends = starts[is_boundary[:-1]], ends[is_boundary[1:]]
        yield [
            (start, end + window - 1)
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]


def complement_slices(runs: list[tuple[int, int]]) -> list[slice]:
    """Return the slices of a sequence before, between and after the runs."""
    bounds = [None, *(bound for run in runs for bound in run), None]
    return [
        slice(start, end) for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
