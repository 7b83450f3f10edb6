"""Test periodic run detection against a brute-force search over every period and word position."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from offerloom.llm import periodic_runs
from offerloom.llm.periodic_runs import RESULT_TYPES, collapse_runs
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_collapse_runs(
    words: list[str], min_length: int = 24, min_repeats: int = 3
) -> dict:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        spans = boundaries.reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_length, min_repeats * period)
        ].tolist():
            if not any(
                words[start : end - shift] == words[start + shift : end]
                for shift in range(1, period)
            ):
                runs.append({"start": start, "length": end - start, "period": period})
    runs.sort(key=lambda run: (run["start"], run["period"]))
    dropped_positions = {
        run["start"] + i for run in runs for i in range(run["period"], run["length"])
    }
    return {
        "text": " ".join(
            word for i, word in enumerate(words) if i not in dropped_positions
        ),
        "n_words": len(words),
        "n_dropped": len(dropped_positions),
        "runs": runs,
        "strongest": max(
            runs, key=lambda run: Fraction(run["length"], run["period"]), default=None
        ),
    }


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = make_nested_repeats(rng, depth - 1) + rng.choices("ab", k=rng.randrange(3))
    return (unit * 7)[: rng.randint(len(unit), 6 * len(unit))]


def make_fibonacci_words(steps: int) -> list[str]:
    previous, current = ["b"], ["a"]
    for _ in range(steps):
        previous, current = current, current + previous
    return current


def collect_collapsed_runs(spark, texts: list[list[str]], *settings: int) -> list[dict]:
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    ).select("doc_id", "text")
    return [
        row for _, row in sorted(collect_by_id(collapse_runs(docs, *settings)).items())
    ]


@pytest.mark.parametrize("settings", [(24, 3), (1, 3), (10, 4), (50, 3)])
def test_nested_and_overlapping_runs_match_brute_force(spark, settings):
    rng = random.Random(3)
    texts = [
        make_nested_repeats(rng, doc_id % 5) + make_nested_repeats(rng, doc_id % 3)
        for doc_id in range(150)
    ]
    expected = [reference_collapse_runs(words, *settings) for words in texts]
    assert collect_collapsed_runs(spark, texts, *settings) == expected
    assert max(run["period"] for row in expected for run in row["runs"]) > 100


def test_minimum_run_length_is_inclusive(spark):
    cases = [
        (period, max(24, 3 * period) - shortfall)
        for period in range(1, 75)
        for shortfall in (0, 1)
    ]
    texts = [
        ["before", *(f"w{i % period}" for i in range(length)), "after"]
        for period, length in cases
    ]
    expected = [
        [{"start": 1, "length": length, "period": period}] for period, length in cases
    ]
    actual = [row["runs"] for row in collect_collapsed_runs(spark, texts)]
    assert actual[::2] == expected[::2] and not any(actual[1::2])


def test_detects_period_without_unique_short_ngrams(spark):
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    texts = [make_fibonacci_words(12) * 3, thue_morse * 3, make_fibonacci_words(16)]
    actual = collect_collapsed_runs(spark, texts)
    assert actual == [reference_collapse_runs(words) for words in texts]
    assert actual[1]["runs"] == [{"start": 0, "length": 6144, "period": 2048}]


def test_runs_do_not_cross_document_boundaries(spark):
    docs = documents(spark, dict.fromkeys(range(50), "same " * 23)).coalesce(1)
    assert collapse_runs(docs).filter("size(runs) > 0").isEmpty()


def test_long_run_is_extended_only_once(monkeypatch):
    original_extended = periodic_runs._extended
    calls = []
    monkeypatch.setattr(
        periodic_runs,
        "_extended",
        lambda *args: calls.append(1) or original_extended(*args),
    )
    assert periodic_runs._find_runs(np.arange(300_000) % 3, 24, 3).tolist() == [
        [0, 3, 300_000]
    ]
    assert len(calls) == 1


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    rows = collapse_runs(docs.withColumn("before", docs.text)).toArrow().to_pylist()
    assert len(rows) == docs.count()
    for row in rows:
        assert {name: row[name] for name in RESULT_TYPES} == reference_collapse_runs(
            split_words(row["before"])
        )
        assert row["other"] == row["start"] == "extra"
    assert collapse_runs(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError):
        collapse_runs(docs, min_repeats=2)
