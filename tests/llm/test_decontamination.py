"""Test benchmark decontamination against a brute-force comparison of every alignment."""

import random
from itertools import combinations

from offerloom.llm import decontamination
from offerloom.llm.decontamination import (
    SEED_MASKS,
    MIN_SPACED_TOKENS,
    WINDOW,
    find_benchmark_overlaps,
    detect_contamination,
)
from offerloom.llm.frames import SCHEMAS
from offerloom.sources.inputs import create_local_frame
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_words,
    add_conflicting_columns,
)


def overlaps(doc: list[str], item: list[str]) -> bool:
    window = min(len(item), WINDOW)
    max_mismatches = window // 5 if window >= MIN_SPACED_TOKENS else 0
    for shift in {
        i - j
        for i, doc_word in enumerate(doc)
        for j, item_word in enumerate(item)
        if doc_word == item_word
    }:
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == word
            for i, word in enumerate(item)
        ]
        if any(
            sum(matches[i : i + window]) >= window - max_mismatches
            for i in range(len(item))
        ):
            return True
    return False


def test_seed_masks_tolerate_all_allowed_substitutions():
    for length in range(MIN_SPACED_TOKENS, WINDOW + 1):
        placements = [
            {start + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in SEED_MASKS
            for start in range(length - len(mask) + 1)
        ]
        for substituted in combinations(range(length), length // 5):
            assert any(positions.isdisjoint(substituted) for positions in placements)


def test_overlaps_match_brute_force(shuffling):
    rng = random.Random(4)
    items = {
        item_id: generate_words(item_id, 6 + item_id, 300) for item_id in range(25)
    }
    docs = {}
    for doc_id in range(300):
        quote = items[doc_id % 25][rng.randrange(3) :]
        quote = [word if rng.random() < 0.82 else "changed" for word in quote]
        docs[doc_id] = [
            *generate_words(100 + doc_id, rng.randrange(5), 300),
            *quote,
            *generate_words(500 + doc_id, rng.randrange(5), 300),
        ]
    benchmark = create_local_frame(
        shuffling,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        SCHEMAS["benchmark"],
    )
    actual = find_benchmark_overlaps(
        documents(
            shuffling, {doc_id: " ".join(words) for doc_id, words in docs.items()}
        ),
        benchmark,
    )
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if overlaps(docs[doc_id], items[item_id])
    }
    assert {(row.doc_id, row.item_id) for row in actual.collect()} == expected
    assert 80 < len(expected) < 250


def test_common_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    hit_counts = []
    original_hits = decontamination._hits
    prefix = generate_words(0, 9)
    rng = random.Random(1)
    monkeypatch.setattr(
        decontamination,
        "_hits",
        lambda *args: hit_counts.append(original_hits(*args).count())
        or original_hits(*args),
    )
    for count in (150, 300):
        items = {
            item_id: prefix + generate_words(1000 + item_id, 3 + item_id % 12)
            for item_id in range(count)
        }
        docs = {
            doc_id: generate_words(2000 + doc_id, 5)
            + prefix
            + generate_words(3000 + doc_id, 20)
            for doc_id in range(count)
        }
        for doc_id in range(0, count, 5):
            docs[doc_id] = [
                word if rng.random() < 0.85 else "changed" for word in items[doc_id]
            ]
        benchmark = create_local_frame(
            spark,
            [(item_id, " ".join(words)) for item_id, words in items.items()],
            SCHEMAS["benchmark"],
        )
        actual = find_benchmark_overlaps(
            documents(
                spark, {doc_id: " ".join(words) for doc_id, words in docs.items()}
            ),
            benchmark,
        )
        expected = {
            (doc_id, item_id)
            for doc_id in docs
            for item_id in items
            if overlaps(docs[doc_id], items[item_id])
        }
        assert {
            (row.doc_id, row.item_id) for row in actual.collect()
        } == expected and len(expected) > count / 10
    assert hit_counts[1] < 2.5 * hit_counts[0] and hit_counts[1] < 20 * 300


def test_short_items_require_exact_match_and_tiny_items_are_reported_separately(spark):
    items = [
        (1, "Who wrote the long letter?"),
        (2, "Yes, indeed"),
        (3, "谁写了那封很长的信给市长"),
    ]
    texts = {
        1: "Ask who wrote the long letter",
        2: "who wrote the short letter",
        3: "oh yes indeed",
    }
    texts[4] = "请问谁写了那封很短的信给市长呢"
    actual = detect_contamination(
        documents(spark, texts), create_local_frame(spark, items, SCHEMAS["benchmark"])
    ).drop("n_overlaps")
    assert sorted(actual.collect()) == [
        (1, True, [1], []),
        (2, False, [], []),
        (3, False, [], [2]),
        (4, True, [3], []),
    ]


def test_matching_ignores_case_and_punctuation(spark):
    item = generate_words(1, 20)
    docs = documents(spark, {1: "Two words: “" + ",\u00a0".join(item).upper() + "”!"})
    actual = find_benchmark_overlaps(
        docs, create_local_frame(spark, [(7, " ".join(item))], SCHEMAS["benchmark"])
    )
    assert collect_by_id(actual) == {
        1: {"item_id": 7, "start": 2, "end": 22, "item_start": 0, "n_agreeing": 16}
    }


def test_handles_edge_cases(spark):
    tail = " ".join(make_edge_case_texts()[3].split()[-20:])
    items = [
        (1, tail),
        (1, tail),
        (2, tail),
        (None, make_edge_case_texts()[4]),
        (3, None),
        (4, ""),
    ]
    benchmark = add_conflicting_columns(
        create_local_frame(spark, items, SCHEMAS["benchmark"])
    )
    actual = collect_by_id(
        detect_contamination(make_edge_case_documents(spark), benchmark)
    )
    assert actual.keys() == make_edge_case_texts().keys()
    assert {
        doc_id: row["item_ids"] for doc_id, row in actual.items() if row["contaminated"]
    } == {3: [1, 2], -5: [], 4: []}
    assert (
        not detect_contamination(documents(spark, {1: tail}), benchmark.limit(0))
        .first()
        .contaminated
    )
    assert detect_contamination(documents(spark, {}), benchmark).isEmpty()
