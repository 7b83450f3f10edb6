"""Duplicate key detection for records too numerous to represent as individual Spark rows.

Records are stored in NumPy structured arrays with the fields ``key`` and ``shared``, and shuffled
as one packed binary value per batch and bucket. Each batch sends one record per key to the key's
bucket and spreads the duplicates across all buckets, so hot keys don't cause skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.arrays import run_start_mask, text_chunks
from offerloom.llm.frames import Batches, map_batches

RecordChunks = Iterator[np.ndarray]

PACKED_SCHEMA = "bucket long, records binary"
SHUFFLE_CHUNK_RECORDS = 1 << 18
RECORDS_PER_BUCKET = 1 << 20


def estimate_bucket_count(texts: DataFrame, bytes_per_record: float) -> int:
    """Estimate the bucket count needed to use all cores and fit each bucket of records built from ``text`` in memory."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        int(total_bytes / bytes_per_record / RECORDS_PER_BUCKET) + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def pack_records(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Pack each run of consecutive records with the same bucket id into one row."""
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
    )
    return pa.record_batch(
        {"bucket": bucket_ids[starts].astype(np.int64), "records": values}
    )


def _concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    # NumPy copies structured arrays field by field, which is several times slower than copying their raw bytes.
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def _iter_chunks(arrays: Iterable[np.ndarray], size: int) -> RecordChunks:
    pending, count = [], 0
    for array in arrays:
        pending.append(array)
        if (count := count + len(array)) >= size:
            yield _concat_records(pending)
            pending, count = [], 0
    if count:
        yield _concat_records(pending)


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    function: Callable[[RecordChunks], Batches],
    schema: str,
) -> DataFrame:
    """Group ``PACKED_SCHEMA`` rows by bucket and stream each bucket's records through a function in bounded chunks."""

    def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.frombuffer(value, dtype)
            for batch in batches
            for value in batch["records"].to_pylist()
        )
        return function(_iter_chunks(arrays, RECORDS_PER_BUCKET))

    return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def _split_duplicates(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per key, sorted by key, and the remaining duplicates. Sets ``shared`` on repeated keys."""
    records = records.take(np.argsort(records["key"]))
    is_first = run_start_mask(records["key"])
    records["shared"] |= ~(is_first & np.roll(is_first, -1))
    return records.compress(is_first), records.compress(~is_first)


def flag_duplicate_keys(
    texts: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    shuffle_dtype: np.dtype,
    n_buckets: int,
    finalize: Callable[[RecordChunks], Batches],
    schema: str,
) -> DataFrame:
    """Pass every record extracted from ``texts`` to ``finalize``, with ``shared`` set if its key is duplicated.

    Keys are 64-bit hashes whose upper 32 bits select the bucket. ``shuffle_dtype`` may truncate them
    to the lower 32 bits, which can cause a few false positives but no false negatives.
    """

    def partition_records(batches: Batches) -> Batches:
        for chunk in _iter_chunks(
            map(extract_records, text_chunks(batches)), SHUFFLE_CHUNK_RECORDS
        ):
            distinct, duplicates = _split_duplicates(chunk)
            yield pack_records(
                (distinct["key"] >> 32) * n_buckets >> 32,
                distinct.astype(shuffle_dtype),
            )
            salts = (
                np.arange(len(duplicates)) * n_buckets // max(len(duplicates), 1)
                + int(distinct["key"].sum()) % n_buckets
            )
            yield pack_records(salts % n_buckets, duplicates.astype(shuffle_dtype))

    def flag_bucket(chunks: RecordChunks) -> RecordChunks:
        distinct = np.empty(0, shuffle_dtype)
        for chunk in chunks:
            distinct, duplicates = _split_duplicates(_concat_records([distinct, chunk]))
            yield duplicates
        yield distinct

    return map_buckets(
        map_batches(texts, partition_records, PACKED_SCHEMA),
        shuffle_dtype,
        lambda chunks: finalize(flag_bucket(chunks)),
        schema,
    )
