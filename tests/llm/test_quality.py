"""Test the quality rules against hand-computed results and a pure-Python reference implementation."""

import random
import re
from collections import Counter

from offerloom.llm.quality import (
    METRIC_COLUMNS,
    VERDICT_COLUMNS,
    QualityLimits,
    apply_quality_rules,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_texts,
    generate_words,
)


def body(seed: int, n_words: int = 30) -> str:
    return " ".join(generate_words(seed, n_words))


def reference_quality_results(
    rows: list[tuple[int, str | None, str | None]],
) -> dict[int, dict]:
    """Apply the quality rules with their default limits to each document sequentially."""

    def split_words(text: str) -> list[str]:
        return re.findall(r"[^ \t-\r]+", text)

    def normalize_line(line: str) -> tuple[str, ...]:
        return tuple(split_words(re.sub("[0-9]+", "0", line.lower())))

    rows, results = [(doc_id, text or "", host) for doc_id, text, host in rows], {}
    line_doc_counts = Counter(
        (host, line)
        for _, text, host in rows
        for line in set(map(normalize_line, text.split("\n")))
        if line
    )
    host_doc_counts = Counter(host for _, text, host in rows if split_words(text))
    for doc_id, text, host in rows:
        words, lines = split_words(text), list(filter(normalize_line, text.split("\n")))
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        removed_lines = [
            line
            for line in map(normalize_line, lines)
            if line_doc_counts[host, line] > max(10, host_doc_counts[host] / 1000)
        ]
        base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
        n_removed_words = sum(map(len, removed_lines))
        results[doc_id] = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": base_failed,
            "kept": not base_failed
            and len(words) - n_removed_words >= max(10, len(words) / 4),
            "n_removed_lines": len(removed_lines),
            "n_removed_words": n_removed_words,
        }
    return results


def test_boilerplate_and_duplicate_error_pages_match_reference(spark):
    rng = random.Random(1)
    templates = [f"{body(900 + n, 2 + n)} | {{}}" for n in range(25)]

    def make_page(doc_id: int) -> str:
        boilerplate = [
            rng.choice([str, str.upper])(template.format(doc_id))
            for template in rng.choices(templates, k=rng.randrange(6))
        ]
        return "\n".join([*boilerplate, " ", body(doc_id, rng.randrange(40))])

    rows = [
        (doc_id, make_page(doc_id), rng.choice(["shop", "blog", None]))
        for doc_id in range(330)
    ]
    rows += [
        (doc_id, f"Page not found {body(999, 12)}", "shop")
        for doc_id in range(1000, 1500)
    ]
    actual = collect_by_id(
        apply_quality_rules(documents(spark, rows)).select(
            "doc_id", *METRIC_COLUMNS, *VERDICT_COLUMNS
        )
    )
    assert actual == reference_quality_results(rows)
    assert (
        100 < sum(row["kept"] for row in actual.values()) < 300
        and not actual[1000]["kept"]
    )


def test_computes_quality_metrics(spark):
    texts = {
        1: "a b c d e x a b c d e",
        2: "#1 <b>\n\nsame\n \nsame\nsame \n \n😀\u00a0é",
        3: "z z z z z z",
        4: f"a b c d e {body(1, 40)} a b c d e",
        5: f"a b c d e {body(1, 39)} a b c d e",
    }
    actual = collect_by_id(apply_quality_rules(documents(spark, texts)))
    assert [
        [actual[doc_id][name] for name in METRIC_COLUMNS] for doc_id in (1, 2, 3)
    ] == [
        [11, 11, 0, 0, 10],
        [6, 20, 3, 1, 0],
        [6, 6, 0, 0, 6],
    ]
    assert [actual[doc_id]["kept"] for doc_id in texts] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(shuffling):
    menu = body(99, 12)
    rows = [
        (doc_id, f"{menu}\n{body(doc_id)}\n\nPage  {doc_id} OF 12 ", "shop")
        for doc_id in range(11)
    ]
    rows += [
        (20, f"{menu.upper()}\nfew words", "shop"),
        (21, f"{menu}\n{body(21)}", "blog"),
    ]
    rows += [(doc_id, body(30), "shop") for doc_id in range(30, 60)]
    rows += [
        (doc_id, f"ten times only\n{body(doc_id)}", None) for doc_id in range(60, 70)
    ]
    actual = collect_by_id(
        apply_quality_rules(
            documents(shuffling, rows), limits=QualityLimits(copies_count_once=True)
        )
    )
    assert (
        actual[3]["text"],
        actual[3]["n_removed_lines"],
        actual[3]["n_removed_words"],
    ) == (f"{body(3)}\n", 2, 16)
    assert [doc_id for doc_id, row in actual.items() if not row["kept"]] == [20]
    assert not actual[20]["base_failed"]
    assert all(
        actual[doc_id]["text"] == text for doc_id, text, _ in rows if doc_id > 20
    )


def test_boilerplate_line_must_also_exceed_host_share_threshold(spark):
    docs = documents(
        spark,
        {
            doc_id: f"{'rare' if doc_id < 4 else 'usual'}\n{body(doc_id)}"
            for doc_id in range(20)
        },
    )
    actual = collect_by_id(
        apply_quality_rules(
            docs, limits=QualityLimits(line_documents=2, line_share=0.2)
        )
    )
    assert [actual[doc_id]["n_removed_lines"] for doc_id in range(20)] == [0] * 4 + [
        1
    ] * 16


def test_handles_edge_cases(spark):
    actual = collect_by_id(apply_quality_rules(make_edge_case_documents(spark)))
    texts = make_edge_case_texts()
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts
    assert {
        doc_id: row["n_words"] for doc_id, row in actual.items() if row["kept"]
    } == {-5: 80, 3: 60_000, 4: 80, 6: 58_900}
    assert [actual[0][name] for name in METRIC_COLUMNS] == [0] * 5
    assert (actual[0]["host"], actual[0]["other"], actual[0]["source"]) == (
        "extra",
        "extra",
        "web",
    )
    assert collect_by_id(apply_quality_rules(documents(spark, {}))) == {}
