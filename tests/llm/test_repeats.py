"""Tests for word- and byte-level substring deduplication against brute-force references."""

import dataclasses
import os
import random

import numpy as np
import pytest

from offerloom.llm import passages
from offerloom.llm.arrays import sort_rotations
from offerloom.llm.fm_index import FMIndex
from offerloom.llm.substring_dedup import remove_repeated_words
from offerloom.llm.suffix_dedup import (
    BYTE_SEARCH,
    merge_transforms,
    remove_repeated_bytes,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_words,
)


def reference_repeat_masks(
    sequences: dict[int, tuple | bytes], window: int, within_document: bool
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        doc_windows, masks[doc_id] = seen if within_document else set(), [False] * len(
            sequence
        )
        for pos in range(len(sequence) - window + 1):
            if sequence[pos : pos + window] in seen:
                masks[doc_id][pos : pos + window] = [True] * window
            doc_windows.add(sequence[pos : pos + window])
        seen |= doc_windows
    return masks


def runs(mask: list[bool]) -> list[dict]:
    boundaries = [
        pos
        for pos, (previous, current) in enumerate(zip([False, *mask], [*mask, False]))
        if previous != current
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def expected_words(texts: dict, window: int = 50) -> dict:
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    return {
        doc_id: {
            "text": b" ".join(
                word
                for word, is_duplicate in zip(words[doc_id], mask)
                if not is_duplicate
            ).decode(),
            "n_words": len(mask),
            "removed": runs(mask),
        }
        for doc_id, mask in reference_repeat_masks(
            words, window, within_document=False
        ).items()
    }


def expected_bytes(texts: dict, window: int = 100) -> dict:
    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: {
            "kept": bytes(
                byte
                for byte, is_duplicate in zip(encoded_texts[doc_id], mask)
                if not is_duplicate
            ),
            "n_bytes": len(mask),
            "removed": runs(mask),
        }
        for doc_id, mask in reference_repeat_masks(
            encoded_texts, window, within_document=True
        ).items()
    }


def make_overlapping_texts() -> dict[int, str]:
    """Build a corpus with many exact and near duplicates, a shared passage, periodic texts and excerpts."""
    rng = random.Random(7)
    base_words = generate_words(3, 150)
    shared_passage = generate_words(4, 70)
    texts = [base_words] * 90
    for i in range(90):
        pos = rng.randrange(150)
        texts.append(
            [
                *base_words[:pos],
                *generate_words(100 + i % 60, 1),
                *base_words[pos + 1 :],
            ]
        )
        texts.append(
            [
                *generate_words(200 + i % 40, 30),
                *shared_passage,
                *generate_words(300 + i % 70, 30),
            ]
        )
    texts += [
        ["la", "di"] * 300,
        ["la", "di"] * 40 + generate_words(5, 20),
        generate_words(6, 60) * 80,
        generate_words(6, 60)[:55],
    ]
    texts += [
        generate_words(8, 900)[start : start + length]
        for start, length in [(0, 900), (5, 49), (100, 50), (400, 300)]
    ]
    rng.shuffle(texts)
    return {
        doc_id: rng.choice(["\n", " ", " ", " "]).join(words)
        for doc_id, words in enumerate(texts)
    }


PARAMETRIZE_OPERATORS = pytest.mark.parametrize(
    ("operator", "expected"),
    [(remove_repeated_words, expected_words), (remove_repeated_bytes, expected_bytes)],
)


@PARAMETRIZE_OPERATORS
def test_heavily_duplicated_corpus_matches_brute_force(shuffling, operator, expected):
    texts = make_overlapping_texts()
    assert collect_by_id(operator(documents(shuffling, texts))) == expected(texts)


@PARAMETRIZE_OPERATORS
def test_short_windows_with_small_vocabulary_match_brute_force(
    spark, operator, expected
):
    texts = {
        doc_id: " ".join(generate_words(doc_id, doc_id % 90, vocabulary=3))
        for doc_id in range(150)
    }
    assert collect_by_id(operator(documents(spark, texts), window=9)) == expected(
        texts, 9
    )


@PARAMETRIZE_OPERATORS
def test_handles_edge_cases_and_empty_input(spark, operator, expected):
    assert collect_by_id(operator(make_edge_case_documents(spark))) == expected(
        make_edge_case_texts()
    )
    assert collect_by_id(operator(documents(spark, {}))) == {}


def test_shard_size_stays_bounded_with_many_duplicates(spark):
    def search_with_size_check(shard, window):
        assert sum(shard["length"].to_pylist()) < 20_000
        return BYTE_SEARCH.search(shard, window)

    shared_passage = " ".join(generate_words(1, 30))
    texts = {
        doc_id: f"{' '.join(generate_words(doc_id + 2, 8))} {shared_passage}"
        for doc_id in range(3000)
    }
    method = dataclasses.replace(
        BYTE_SEARCH, search=search_with_size_check, shard_symbols=1
    )
    assert (
        passages.with_repeat_marks(documents(spark, texts), method, 100)
        .filter("marks is null")
        .count()
        == 1
    )


@pytest.mark.parametrize("seed", range(12))
def test_matching_statistics_match_brute_force(seed):
    rng, depth = np.random.default_rng(seed), 2 + seed
    texts = [
        bytes(rng.integers(1, 3 + seed % 3, rng.integers(1, 400)).tolist())
        for _ in range(7)
    ]
    doc_ranks = np.array([0, 0, 1, 2, 2, 3, 4])
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(int)
    offsets = np.cumsum([0, *map(len, texts)])
    index = FMIndex(
        np.insert(symbols, offsets[1:], 0),
        np.repeat(doc_ranks, np.diff(offsets) + 1),
        depth,
    )
    expected = []
    for text, rank in zip(texts, doc_ranks):
        earlier_texts = b"\0".join(
            other_text
            for other_text, other_rank in zip(texts, doc_ranks)
            if other_rank < rank
        )
        for pos in range(len(text)):
            expected.append(
                max(
                    n
                    for n in range(min(depth, len(text) - pos) + 1)
                    if text[pos : pos + n] in earlier_texts
                )
            )
    assert index.matching_statistics(symbols, offsets, doc_ranks).tolist() == expected


@pytest.mark.parametrize("seed", range(8))
def test_bwt_merge_returns_suffix_order_and_lcp_array(seed):
    rng = np.random.default_rng(seed)
    depth = 3 + 2 * seed
    shards = [
        rng.integers(0, 2 + seed % 2, rng.integers(1, 200), np.uint8)
        for _ in range(1 + seed % 4)
    ]
    orders = [sort_rotations(shard, depth)[0] for shard in shards]
    cyclic_texts = [shard.tobytes() * (depth + 1) for shard in shards]
    prefixes = [
        text[pos : pos + depth]
        for text, order in zip(cyclic_texts, orders)
        for pos in order
    ]
    interleave, lcp = merge_transforms(
        [shard[order - 1] for shard, order in zip(shards, orders)], depth
    )
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]
