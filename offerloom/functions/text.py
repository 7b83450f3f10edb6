"""Text cleaning and tokenization."""

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerloom.functions.columns import as_column, sql_string_literal

# Every character that Unicode decomposes into one of a-z plus combining marks; none lies above U+1EFF.
BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0x80, 0x1F00))
    if "a" <= (base := unicodedata.normalize("NFD", letter)[0]) <= "z"
}
SPREADSHEET_CELL_LENGTH = 32_767


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def contains_any_sql(column: str, values: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether a column contains any of the literal substrings."""
    return (
        "("
        + (
            " or ".join(
                f"contains({column}, {sql_string_literal(value)})" for value in values
            )
            or "false"
        )
        + ")"
    )


def squeezed(text: Column | str) -> Column:
    """Collapse each run of whitespace or control characters to one space and trim the result."""
    blank_chars = r"\p{IsWhite_Space}\p{Cntrl}"
    return F.trim(F.regexp_replace(text, f"(?! [^{blank_chars}])[{blank_chars}]+", " "))


def to_single_line(text: Column | str) -> Column:
    """Replace each line break with a space and remove other control characters."""
    return F.regexp_replace(
        F.regexp_replace(text, r"\r\n|\r|\n", " "), r"\p{Cntrl}", ""
    )


def single_cell(text: Column | str) -> Column:
    """Replace each carriage return, line feed and tab with a space, and null with an empty string."""
    return F.regexp_replace(empty_if_null(text), r"[\r\n\t]", " ")


def spreadsheet_cell(text: Column | str) -> Column:
    """Apply ``single_cell`` and truncate to the spreadsheet cell length limit."""
    return F.substring(single_cell(text), 1, SPREADSHEET_CELL_LENGTH)


def _fold_text_sql(text: str) -> str:
    strip_marks_sql = rf"regexp_replace(lower({text}), r'\p{{M}}', '')"
    return f"translate({strip_marks_sql}, '{''.join(BASE_LETTERS)}', '{''.join(BASE_LETTERS.values())}')"


def folded(text: str) -> Column:
    """Lowercase the text and strip accents from a-z, in both composed and decomposed forms."""
    return F.expr(_fold_text_sql(text))


def keep_characters(text: Column, char_class: str) -> Column:
    """Replace each run of characters outside a regex character class with one space, then trim."""
    return F.trim(F.regexp_replace(text, f"(?! [{char_class}])[^{char_class}]+", " "))


def tokenize_words_sql(text: str) -> str:
    """Return ``tokenize_words`` as a SQL expression, which can be saved as an ML pipeline stage."""
    return f"regexp_extract_all({_fold_text_sql(text)}, '[a-z]{{2,}}', 0)"


def tokenize_words(text: str) -> Column:
    """Extract lowercase, unaccented words of at least two letters, preserving their order."""
    return F.expr(tokenize_words_sql(text))


def tokenize_for_warehouse(text: Column | str) -> Column:
    """Extract lowercase tokens of 3+ characters, delimited by spaces, hyphens, commas, periods and quotes."""
    return F.regexp_extract_all(F.lower(text), F.lit("[^ \\-,.'\"]{3,}"), 0)
