"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.frames import SCHEMAS
from offerloom.sources.inputs import create_local_frame

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = """n_words kept secrets ids host other key count size offset marks id block lost numbers rule payload
    n_tokens n_shared component_id contaminated start end _turn _salt form runs first_cut draw group epoch
    _slice""".split()


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words, some with non-ASCII characters."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return [
        "".join("abcdéfghñk"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping or ``(id, text[, source])`` tuples."""
    rows = [
        (*row, "web")[:3]
        for row in (texts.items() if isinstance(texts, Mapping) else texts)
    ]
    return create_local_frame(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        SCHEMAS["documents"],
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those used by the operators."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, very long and duplicate texts, keyed by positive and negative ids."""
    long_doc_words = generate_words(1, 60_000)
    return {
        -5: " ".join(generate_words(2, 80)),
        0: None,
        1: "",
        2: " \t\n\x0b\x0c\r",
        3: " ".join(long_doc_words),
        4: " ".join(generate_words(2, 80)),
        5: "\u00a0\u2003 😀 \x00 \x1c",
        6: "\n".join(long_doc_words[100:59_000]),
        2**62: "x" * 3000,
    }


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents from the edge-case texts, adding conflicting columns, a duplicate row and duplicate and null ids."""
    texts = make_edge_case_texts()
    rows = [
        (doc_id, text, None if doc_id % 2 else "web") for doc_id, text in texts.items()
    ]
    return add_conflicting_columns(
        documents(spark, [*rows, rows[0], (4, "😀 sorts later"), (None, texts[4])])
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row.pop(key): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
