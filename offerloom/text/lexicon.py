"""Stop word and lemma lexicons for ``rewrite_words``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.sources.inputs import entries


def build_stop_word_lexicon(ref_lists: DataFrame) -> DataFrame:
    """Build a lexicon that removes stop words."""
    return (
        entries(ref_lists, "stopword")
        .selectExpr("label as word", "string(null) as replacement")
        .dropna(subset="word")
        .distinct()
    )


def build_lemma_lexicon(ref_lists: DataFrame) -> DataFrame:
    """Build a lexicon that removes stop words and maps every other listed word form to its first lemma."""
    stop_words = entries(ref_lists, "stopword").selectExpr(
        "label as word", "string(null) as replacement", "entry_id"
    )
    lemmas = (
        entries(ref_lists, "lemma")
        .filter("label is not null")
        .select("code", "label", "entry_id")
    )
    mappings = stop_words.union(lemmas).dropna(subset="word")
    return mappings.groupBy("word").agg(
        F.expr(
            "min_by(replacement, struct(replacement is not null, entry_id)) as replacement"
        )
    )
