"""Small general-purpose column expressions."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
JSON_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sql_string_literal(value: str) -> str:
    """Encode a string as a SQL expression unaffected by the session's escaping and variable substitution settings."""
    return f"cast(X'{value.encode().hex()}' as string)"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters reuse its value instead of recomputing it."""
    return F.explode(F.array(expr))


def explode_once(array_expr: Column | str) -> Column:
    """Explode an expensive array expression, evaluating it only once.

    Exploding a bare column makes Spark add an emptiness filter first, which evaluates the array twice.
    """
    return F.explode(F.slice(array_expr, 1, 2**30))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def decoded(
    code: Column | str, labels: Mapping[str, str], otherwise: Column | None = None
) -> Column:
    """Map a code to its label. Unknown codes fall back to ``otherwise`` if given, or pass through unchanged."""
    code = as_column(code)
    label_map = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.coalesce(
        F.try_element_at(label_map, code), code if otherwise is None else otherwise
    )


def try_parse_number(text: Column | str) -> Column:
    """Parse a string as a double with ``.`` as the decimal separator; return null if invalid or not finite."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a string into a struct or map; return null unless it is exactly one well-formed JSON object.

    Spark's parser ignores anything after the first value and returns partial results for malformed
    input. To detect both, the string is wrapped in an array and followed by a sentinel object with a
    random key that the input cannot forge. The parsed array must contain exactly those two elements.
    """
    is_struct = schema.startswith("struct<")
    element_schema = (
        schema.replace("struct<", f"struct<{JSON_SENTINEL_KEY}: boolean, ", 1)
        if is_struct
        else schema
    )
    envelope = F.concat(
        F.lit(f'{{"{JSON_SENTINEL_KEY}":['),
        as_column(text),
        F.lit(f',{{"{JSON_SENTINEL_KEY}":true}}]}}'),
    )
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }
    parsed = F.from_json(
        envelope,
        f"{JSON_SENTINEL_KEY} array<{element_schema}>, broken string",
        strict_options,
    )

    def unwrap_envelope(result: Column) -> Column:
        elements = result[JSON_SENTINEL_KEY]
        is_valid = (
            result["broken"].isNull()
            & (F.size(elements) == 2)
            & F.get(elements, 1)[JSON_SENTINEL_KEY].isNotNull()
        )
        return F.when(
            is_valid,
            elements[0].dropFields(JSON_SENTINEL_KEY) if is_struct else elements[0],
        )

    return F.transform(F.array(parsed), unwrap_envelope)[0]
