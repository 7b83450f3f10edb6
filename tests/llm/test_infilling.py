"""Test fill-in-the-middle against a per-document reference implementation and with round trips."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerloom.llm.infilling import (
    RESULT_TYPES,
    Sentinels,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.corpus import collect_by_id, documents, make_edge_case_documents


def reference_infill(
    key: int | None,
    text: str | None,
    seed=7,
    percent=100,
    spm_percent=50,
    unit_end="\n",
) -> dict:
    text = text or ""
    units = re.findall(f".*?{unit_end}|.+", text, re.DOTALL)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first_draw, second_draw, rate_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        key is None
        or not text
        or re.search("<[PSM]>", text)
        or rate_draw % 100 >= percent
    ):
        return dict(
            zip(RESULT_TYPES, (text, len(units), "plain", None, None), strict=True)
        )
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_draw % 100 < spm_percent else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return dict(
        zip(
            RESULT_TYPES,
            (f"{context}<M>{middle}", len(units), form, len(prefix), len(middle)),
            strict=True,
        )
    )


def make_edge_case_texts() -> dict[int, str]:
    rng = random.Random(1)
    parts = [
        "\n",
        "\n",
        "\n\n",
        "\r\n",
        " ",
        "é",
        "😀",
        "word",
        "<",
        "P>",
        "<S",
        ">",
        "\u2028",
    ]
    return {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(14)))
        for doc_id in range(-300, 700)
    }


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"seed": 1, "percent": 40, "spm_percent": 80, "unit_end": " "},
        {"unit_end": "\n\n"},
    ],
)
def test_fill_in_middle_matches_reference(spark, settings):
    texts = make_edge_case_texts()
    actual = collect_by_id(
        fill_in_middle(documents(spark, texts).select("doc_id", "text"), **settings)
    )
    assert actual == {
        doc_id: reference_infill(doc_id, text, **settings)
        for doc_id, text in texts.items()
    }
    assert (
        min(
            Counter(row["form"] for row in actual.values())[form]
            for form in ("plain", "psm", "spm")
        )
        > 40
    )


@pytest.mark.parametrize(
    "sentinels", [Sentinels(), Sentinels("<|pre|>", "<|suf|>", "\ue000")]
)
def test_round_trip_restores_original_text(spark, sentinels):
    texts = make_edge_case_texts()
    transformed = fill_in_middle(documents(spark, texts), sentinels=sentinels)
    assert (
        dict(
            transformed.select(
                "doc_id", restore_original_text(F.col("text"), F.col("form"), sentinels)
            ).collect()
        )
        == texts
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("|P|", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark).withColumn("odd.`name", F.col("text"))
    rows = fill_in_middle(docs).toArrow().to_pylist()
    assert len(rows) == docs.count()
    for row in rows:
        assert {name: row[name] for name in RESULT_TYPES} == reference_infill(
            row["doc_id"], row["odd.`name"]
        )
        assert row["other"] == row["first_cut"] == "extra"
    assert fill_in_middle(documents(spark, {})).isEmpty()
    assert collect_by_id(
        fill_in_middle(documents(spark, {1: None}).select("doc_id", "text"))
    ) == {1: reference_infill(1, None)}
