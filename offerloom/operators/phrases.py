"""Match dictionary phrases against text columns without a cross join."""

from collections.abc import Callable, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.functions.columns import explode_once
from offerloom.operators.joins import collect_if_within_limit, salted_join
from offerloom.operators.ranking import first_per_key
from offerloom.session import measured

MAX_BROADCAST_PHRASES = 200_000
MAX_BROADCAST_CHARACTERS = 4_000_000
SIGNATURE_LENGTH = 6


def with_phrases(
    texts: DataFrame,
    key: str,
    text_cols: Mapping[str, Column],
    phrases: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_PHRASES,
) -> DataFrame:
    """Add an array column per entry in ``text_cols``, listing the distinct phrases found as exact substrings.

    ``phrases`` has a single text column and ``key`` identifies the rows of ``texts``. Null text
    has no matches. A dictionary within the size limits is broadcast as an Aho-Corasick
    automaton, which scans each text once and needs no shuffle; a larger one falls back to a join.
    """
    phrases = phrases.toDF("_phrase").filter("_phrase is not null")
    rows = collect_if_within_limit(phrases, broadcast_limit)
    if rows is None or sum(len(row[0]) for row in rows) > MAX_BROADCAST_CHARACTERS:
        return _match_by_signature_join(texts, key, text_cols, phrases.distinct())
    scan = _build_phrase_scanner(texts.sparkSession, {row[0] for row in rows})
    return texts.withColumns({name: scan(text) for name, text in text_cols.items()})


def _build_phrase_scanner(
    spark: SparkSession, phrases: set[str]
) -> Callable[[Column], Column]:
    automaton = ahocorasick.Automaton()
    for phrase in phrases - {""}:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    broadcast_automaton = spark.sparkContext.broadcast(automaton)
    always_matched = phrases & {""}

    def find_phrases(text: str | None) -> list[str]:
        if text is None:
            return []
        matches = (
            broadcast_automaton.value.iter(text)
            if len(broadcast_automaton.value)
            else ()
        )
        return sorted({phrase for _, phrase in matches} | always_matched)

    @F.arrow_udf("array<string>")
    def contained_phrases(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode(null_encoding="encode")
        matches = pa.array(
            [find_phrases(text) for text in encoded.dictionary.to_pylist()],
            pa.list_(pa.string()),
        )
        return matches.take(encoded.indices)

    return contained_phrases


def _grams(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    pattern = F.lit(f"(?s)(?=(.{{{length}}})).?")
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), pattern, 1)
    )


def _match_by_signature_join(
    texts: DataFrame, key: str, text_cols: Mapping[str, Column], phrases: DataFrame
) -> DataFrame:
    """Join texts to phrases on each phrase's rarest n-gram (its signature), then verify the candidates."""
    phrase = F.col("_phrase")
    grams_col = F.when(F.length(phrase) < SIGNATURE_LENGTH, F.array(phrase)).otherwise(
        _grams(phrase, SIGNATURE_LENGTH)
    )
    phrase_grams = measured(phrases.select(phrase, F.explode(grams_col).alias("_gram")))
    gram_counts = salted_join(
        phrase_grams,
        phrase_grams.groupBy("_gram").count(),
        ["_gram"],
        "inner",
        "_phrase",
    )
    signatures = measured(
        first_per_key(gram_counts, ["_phrase"], ["count", "_gram"]).drop("count")
    )

    lengths = (
        phrases.select(F.least(F.length(phrase), F.lit(SIGNATURE_LENGTH)))
        .distinct()
        .collect()
    )
    text_grams = [
        _grams(text, length)
        for text in text_cols.values()
        for (length,) in lengths or [(0,)]
    ]
    probes = texts.select(
        key, explode_once(F.array_distinct(F.concat(*text_grams))).alias("_gram")
    )
    candidates = salted_join(probes, signatures, ["_gram"], "inner", key)
    candidates_by_key = candidates.groupBy(key).agg(
        F.expr("sort_array(collect_list(_phrase)) as _shortlist")
    )

    def verify_candidates(name: str) -> Column:
        return F.filter(
            F.coalesce("_shortlist", F.array()),
            lambda candidate: F.col(name).contains(candidate),
        )

    joined = texts.withColumns(dict(text_cols)).join(candidates_by_key, key, "left")
    return joined.withColumns(
        {name: verify_candidates(name) for name in text_cols}
    ).drop("_shortlist")
