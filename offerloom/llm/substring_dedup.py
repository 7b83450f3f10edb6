"""Word-level substring deduplication across documents, using one FM-index per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.arrays import flat_bytes, run_start_mask, hash_words
from offerloom.llm.expressions import words_of
from offerloom.llm.fm_index import FMIndex
from offerloom.llm.frames import Batches, deduplicate_by_id, map_batches
from offerloom.llm.passages import (
    SPANS_TYPE,
    RepeatSearch,
    iter_covered_runs,
    complement_slices,
    with_repeat_marks,
)

RESULT_SCHEMA = "doc_id long, text string, n_words long, removed array<struct<start: long, end: long>>"


def _flag_matched_windows(shard: pa.RecordBatch, window: int) -> np.ndarray:
    """Index a shard's passages, query the index with them, and flag matches of at least ``window`` words."""
    words = pc.split_pattern(shard["text"], " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = words.offsets.to_numpy()
    doc_ranks = (
        np.cumsum(run_start_mask(shard["doc_id"].to_numpy()), dtype=np.int32) - 1
    )
    index = FMIndex(
        np.insert(symbols, offsets[1:], 0),
        np.repeat(doc_ranks, np.diff(offsets) + 1),
        window,
    )
    return index.matching_statistics(symbols, offsets, doc_ranks) >= window


WORD_SEARCH = RepeatSearch(
    symbols=lambda texts: hash_words(*flat_bytes(texts)),
    split=words_of,
    cut=lambda words, start, length: F.array_join(F.slice(words, start, length), " "),
    search=_flag_matched_windows,
    shard_symbols=1 << 18,
    within_document=False,
)


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, and repeats within a document are kept. Returns the remaining ``text`` joined by single
    spaces, the original word count ``n_words``, and the ``removed`` spans as zero-based word offsets.

    Null or empty text produces an empty string with no words. Long texts are not truncated. Among
    identical texts, the one with the smallest id is kept. See ``deduplicate_by_id`` for id handling.
    Other columns are dropped. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))

    def remove_marked_spans(batches: Batches) -> Batches:
        for batch in batches:
            removed = list(iter_covered_runs(batch["marks"], window))
            texts, word_counts = [], []
            for text, spans in zip(
                batch["text"].cast(pa.binary()).to_pylist(), removed, strict=True
            ):
                words = (text or b"").split()
                texts.append(
                    b" ".join(
                        filter(
                            None,
                            (
                                b" ".join(words[part])
                                for part in complement_slices(spans)
                            ),
                        )
                    )
                )
                word_counts.append(len(words))
            columns = [
                batch["doc_id"],
                pa.array(texts, pa.string()),
                pa.array(word_counts),
                pa.array(removed, SPANS_TYPE),
            ]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "removed"])

    return map_batches(
        with_repeat_marks(docs, WORD_SEARCH, window), remove_marked_spans, RESULT_SCHEMA
    )
