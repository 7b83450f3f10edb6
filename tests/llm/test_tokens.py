"""Tests for byte-level BPE and token counts, using tiktoken as the reference."""

import math
import random
import sys
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.llm import bpe
from offerloom.llm.prefix_encoder import PrefixEncoder, build_merge_pairs
from offerloom.llm.token_counts import (
    build_length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from offerloom.llm.vocabulary import (
    SPLIT_PATTERN,
    SURROGATES,
    read_token_ranks,
    stand_ins,
)
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    add_conflicting_columns,
)

RANKS = read_token_ranks()
REFERENCE_ENCODER = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ENCODER = PrefixEncoder(RANKS, build_merge_pairs(RANKS), stand_ins())
FRAGMENT_STRATEGY = st.sampled_from(
    [
        *"aaeht'sl  \n\t=-0é😀\u00a0\x1c\x85",
        "'ll",
        "the",
        "ing",
        "====",
        "aaaa",
        "<|endoftext|>",
    ]
)
TEXT_STRATEGY = st.text() | st.lists(FRAGMENT_STRATEGY, max_size=60).map("".join)


@settings(max_examples=500)
@given(TEXT_STRATEGY)
def test_encode_and_prefix_table_match_tiktoken(text):
    assert array(
        "i", ENCODER.encode(text)
    ).tolist() == REFERENCE_ENCODER.encode_ordinary(text)
    assert ENCODER.ids_from(ENCODER.table(text)) == ENCODER.encode(text)


def test_pretokenization_matches_tiktoken_for_every_character():
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    )
    assert array("i", ENCODER.encode(text)) == array(
        "i", REFERENCE_ENCODER.encode_ordinary(text)
    )


def test_prefix_table_encodes_every_prefix_of_a_word():
    word = "".join(random.Random(1).choices("aaeehinrst", k=400))
    table = ENCODER.table(word)
    assert all(
        array("i", ENCODER.ids_from(table[:end])).tolist()
        == REFERENCE_ENCODER.encode(word[:end])
        for end in range(400)
    )


@settings(max_examples=500)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_incremental_edit_matches_full_reencoding(prefix, old, new, suffix):
    text = prefix + old + suffix
    edited = ENCODER.edit(
        text, ENCODER.table(text), len(prefix), len(prefix + old), new
    )
    assert edited == (prefix + new + suffix, ENCODER.table(prefix + new + suffix))


def test_rejects_vocabulary_with_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="earlier tokens"):
        build_merge_pairs({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    decoded_df = bpe.decode(
        add_conflicting_columns(
            bpe.encode(docs_df).withColumnRenamed("ids", "own")
        ).withColumn("ids", F.col("own"))
    )
    texts = [(row.doc_id, row.text or "") for row in docs_df.collect()]
    assert list(map(tuple, decoded_df.collect())) == [
        (doc_id, REFERENCE_ENCODER.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert list(map(tuple, compute_token_lengths(docs_df).collect())) == [
        (doc_id, len(REFERENCE_ENCODER.encode(text))) for doc_id, text in texts
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, {}))).isEmpty()
        and bpe.round_trip(documents(spark, {})).isEmpty()
    )


def test_unknown_ids_decode_to_null(spark):
    ids_df = create_local_frame(
        spark,
        enumerate([[64], [64, 99_999], [-1], [None], None, []]),
        "doc_id long, ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(ids_df).collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_apply_edits_appends_and_replaces_text(spark):
    encoded_df = bpe.encode_for_editing(
        documents(spark, {1: "an unbeliev", 2: "the 😀 cat sat", 3: None, 4: "as is"})
    )
    edit_rows = [
        (1, None, None, "able tale"),
        (2, 4, 9, "dog's"),
        (3, 5, 99, "new"),
        (4, -3, None, None),
    ]
    edits_df = encoded_df.join(
        create_local_frame(
            spark, edit_rows, "doc_id long, start int, end int, insert string"
        ),
        "doc_id",
    )
    actual = collect_by_id(bpe.apply_edits(edits_df))
    assert [actual[doc_id]["text"] for doc_id in (1, 2, 3, 4)] == [
        "an unbelievable tale",
        "the dog's sat",
        "new",
        "as is",
    ]
    assert all(
        row["ids"] == REFERENCE_ENCODER.encode(row["text"]) for row in actual.values()
    )


def test_histogram_yields_exact_truncation_totals_and_quantiles(shuffling):
    lengths = sorted(
        [
            0,
            0,
            7,
            7,
            7,
            4095,
            4096,
            50_000,
            *random.Random(2).choices(range(20_000), k=92),
        ]
    )
    lengths_df = create_local_frame(
        shuffling, [(length,) for length in [*lengths, None]], "n_tokens long"
    )
    histogram_df = build_length_histogram(lengths_df)
    limits = [0, 1, 7, 8, 4095, 4096, 4097, 30_000, 50_000, 10**6]
    assert sorted(
        map(tuple, compute_truncation_totals(histogram_df, limits).collect())
    ) == [
        (
            limit,
            tokens_kept := sum(min(n, limit) for n in lengths),
            sum(lengths) - tokens_kept,
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    percentiles = (0, 2, 3, 7, 50, 99.5, 100)
    quantiles_df = compute_length_quantiles(
        histogram_df, [percentile / 100 for percentile in percentiles]
    )
    assert dict(quantiles_df.collect()) == {
        p / 100: lengths[max(math.ceil(p), 1) - 1] for p in percentiles
    }


def test_empty_input_yields_empty_histogram(spark):
    assert build_length_histogram(compute_token_lengths(documents(spark, {}))).isEmpty()
