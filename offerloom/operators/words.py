"""Operators on word arrays: stop word removal, lemmatization and per-document word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.functions.columns import sql_string_literal
from offerloom.operators.joins import collect_if_within_limit, salted_join

MAX_INLINE_WORDS = 5_000


def rewrite_words(
    documents: DataFrame,
    key: str,
    columns: Sequence[str],
    lexicon: DataFrame,
    inline_limit: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Replace the words in array ``columns`` using a lexicon, non-recursively and preserving order.

    ``lexicon`` has one row per ``word``; a null ``replacement`` drops the word. A small lexicon
    is inlined into the expression to avoid a shuffle. A larger one is joined to the exploded words,
    which are then regrouped by ``key``, the document's unique id. Null arrays become empty.
    """
    rows = collect_if_within_limit(lexicon.select("word", "replacement"), inline_limit)
    if rows is None:
        for column in columns:
            documents = _rewrite_by_join(documents, key, column, lexicon)
        return documents

    stop_words = ", ".join(
        sql_string_literal(word) for word, replacement in rows if replacement is None
    )
    replacements = {
        sql_string_literal(word): sql_string_literal(replacement)
        for word, replacement in rows
        if replacement is not None
    }
    rewrite_sql = "coalesce({column}, array())"
    if stop_words:
        rewrite_sql = f"filter({rewrite_sql}, word -> word not in ({stop_words}))"
    if replacements:
        map_entries = ", ".join(
            f"{word}, {replacement}" for word, replacement in replacements.items()
        )
        rewrite_sql = f"transform({rewrite_sql}, word -> if(word in ({', '.join(replacements)}), map({map_entries})[word], word))"
    return documents.withColumns(
        {column: F.expr(rewrite_sql.format(column=column)) for column in columns}
    )


def _rewrite_by_join(
    documents: DataFrame, key: str, column: str, lexicon: DataFrame
) -> DataFrame:
    words = documents.select(key, F.posexplode_outer(column).alias("position", "word"))
    with_lexicon = salted_join(
        words, lexicon.withColumn("listed", F.lit(True)), ["word"], "left", key
    )
    rewritten = with_lexicon.selectExpr(
        key, "position", "if(listed, replacement, word) as word"
    ).filter("word is not null")
    word_arrays = rewritten.groupBy(key).agg(
        F.expr("sort_array(collect_list(struct(position, word))).word as _words")
    )
    joined = documents.join(word_arrays, key, "left")
    return joined.withColumn(column, F.expr("coalesce(_words, array())")).select(
        *documents.columns
    )


def word_counts(documents: DataFrame, key: str, column: str = "words") -> DataFrame:
    """Return one row per document and distinct ``word``, with its number of ``occurrences``.

    Each document's word array is sorted and run-length encoded, which avoids a shuffle.
    """
    sorted_words = documents.selectExpr(
        key, f"explode(array(sort_array({column}))) as words"
    )
    run_ends = "filter(sequence(1, size(words)), i -> i = size(words) or words[i - 1] != words[i])"
    run_length = "bigint(end - if(i = 0, 0, ends[i - 1]))"
    runs = f"transform(ends, (end, i) -> struct(words[end - 1] as word, {run_length} as occurrences))"
    with_run_ends = sorted_words.filter("size(words) > 0").selectExpr(
        key, "words", f"{run_ends} as ends"
    )
    return with_run_ends.selectExpr(key, f"inline({runs})")
