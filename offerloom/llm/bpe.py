"""Byte-level BPE encoding, editing and decoding of documents, without shuffles.

Rows are processed independently, so null and duplicate ids pass through. Null text is treated as empty
and produces no tokens. Long texts are encoded in full, in linear time. Columns that a function doesn't
mention are dropped. Empty input produces empty output.
"""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.frames import Batches, map_batches
from offerloom.llm.prefix_encoder import PrefixEncoder, build_merge_pairs
from offerloom.llm.vocabulary import read_token_ranks, stand_ins

EDITABLE_SCHEMA = "doc_id long, text string, ids array<int>, last_tokens array<int>"

type Step = Callable[[PrefixEncoder, pa.RecordBatch], pa.RecordBatch]


def _map_with_encoder(
    df: DataFrame, ranks_path: str | None, batch_fn: Step, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to every batch, using one encoder per task."""
    ranks = read_token_ranks(ranks_path)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (ranks, build_merge_pairs(ranks), stand_ins())
    )

    def process_partition(batches: Batches) -> Batches:
        with closing(PrefixEncoder(*broadcast_vocab.value)) as encoder:
            yield from (batch_fn(encoder, batch) for batch in batches)

    return map_batches(df, process_partition, schema)


def _select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def _unpack_token_ids(packed: Sequence[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), np.int32)
    )


def _build_editable_batch(
    doc_ids: pa.Array, encoder: PrefixEncoder, states: Sequence[tuple[str, list[int]]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": pa.array([text for text, _ in states], pa.string()),
            "ids": _unpack_token_ids([encoder.ids_from(table) for _, table in states]),
            "last_tokens": pa.array(
                [table for _, table in states], pa.list_(pa.int32())
            ),
        }
    )


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode each document as token ``ids``. Special token strings are treated as ordinary text."""

    def encode_batch(encoder: PrefixEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _unpack_token_ids(
            [encoder.encode(text) for text in batch["text"].to_pylist()]
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return _map_with_encoder(
        _select_texts(docs), ranks_path, encode_batch, "doc_id long, ids array<int>"
    )


def encode_for_editing(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Like ``encode``, but also return the ``text`` and its prefix table ``last_tokens`` for ``apply_edits``."""

    def encode_batch(encoder: PrefixEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        return _build_editable_batch(
            batch["doc_id"],
            encoder,
            [(text, encoder.table(text)) for text in batch["text"].to_pylist()],
        )

    return _map_with_encoder(
        _select_texts(docs), ranks_path, encode_batch, EDITABLE_SCHEMA
    )


def apply_edits(edits: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply edits to rows from ``encode_for_editing``. The result equals encoding the new texts from scratch.

    Each row's ``insert`` replaces the code points in ``[start, end)``, with both bounds clamped to
    the text. A null ``start`` appends, a null ``end`` removes nothing, and a null ``insert``
    adds nothing.
    """
    start = F.greatest(F.least("start", F.length("text")), F.lit(0))
    normalized_edits = _select_texts(
        edits, "last_tokens", "start", "end", "insert"
    ).withColumns(
        {
            "start": start,
            "end": F.least(F.greatest("end", start), F.length("text")),
            "insert": F.coalesce("insert", F.lit("")),
        }
    )

    def edit_batch(encoder: PrefixEncoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        edit_rows = zip(
            *(column.to_pylist() for column in batch.columns[1:]), strict=True
        )
        states = [
            encoder.edit(text, table or encoder.table(text), *edit_args)
            for text, table, *edit_args in edit_rows
        ]
        return _build_editable_batch(batch["doc_id"], encoder, states)

    return _map_with_encoder(normalized_edits, ranks_path, edit_batch, EDITABLE_SCHEMA)


def _make_decoder(
    spark: SparkSession, ranks_path: str | None
) -> Callable[[pa.ListArray], pa.Array]:
    """Return a function that decodes lists of token ids to bytes on the executors."""
    tokens_by_id = {rank: token for token, rank in read_token_ranks(ranks_path).items()}
    unknown_id = max(tokens_by_id) + 1
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(
            [tokens_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
        )
    )

    def decode_ids(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.fill_null(unknown_id).to_numpy()
        tokens = broadcast_vocab.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens, mask=id_lists.is_null()),
            b"",
        )

    return decode_ids


def decode(encoded_docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes, which are null if any token id is null or unknown."""
    decode_ids = _make_decoder(encoded_docs.sparkSession, ranks_path)

    def decode_batches(batches: Batches) -> Batches:
        return (
            batch.append_column("decoded", decode_ids(batch["ids"]))
            for batch in batches
        )

    input_df = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(
        input_df, decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


def _sha256_digests(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def round_trip(
    docs: DataFrame, with_ids: bool = True, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning ``n_tokens`` and SHA-256 digests of the ids and decoded bytes.

    Ids are hashed as little-endian 32-bit integers. Everything runs in one Python stage: with chained stages,
    one stage's output blocks on the next while its input backs up, and a socket full in both directions can stall.
    """
    decode_ids = _make_decoder(docs.sparkSession, ranks_path)

    def round_trip_batch(
        encoder: PrefixEncoder, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        packed = [encoder.encode(text) for text in batch["text"].to_pylist()]
        ids = _unpack_token_ids(packed)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256_digests(
                np.frombuffer(id_bytes, np.int32).astype("<u4").tobytes()
                for id_bytes in packed
            ),
            "decoded_sha256": _sha256_digests(decode_ids(ids).to_pylist()),
        }
        return pa.record_batch(columns | {"ids": ids} if with_ids else columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _map_with_encoder(
        _select_texts(docs),
        ranks_path,
        round_trip_batch,
        f"{schema}, ids array<int>" if with_ids else schema,
    )
