"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), as a pipeline of Arrow kernels.

Each text is split at two unit boundaries and its middle is moved to the end, so that a left-to-right
model learns to infill. All texts in a batch are split into one list array and flattened. A unit's
position within its text assigns it to the prefix, middle or suffix, and each segment's units are then
regrouped and concatenated. There are no per-text loops and no shuffles.
"""

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import (
    Batches,
    map_batches,
    pack_passthrough_columns,
    build_passthrough_schema,
)

RESULT_TYPES = {
    "text": "string",
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
}
DRAW_COLUMNS = ("first_cut", "second_cut", "rate_draw", "order_draw")
DRAW_DIGITS = 8


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. They must not overlap, or the text can't be restored."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        has_overlap = any(
            second.startswith(first[start:])
            for first, second in product(tokens, tokens)
            for start in range(1, len(first))
        )
        if is_nested or has_overlap:
            raise ValueError(
                "no sentinel may hold another, or end with the beginning of one"
            )


def _seeded_draws(seed: int) -> list[Column]:
    """Derive pseudorandom unsigned 32-bit values from only the seed and id, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    hex_chunks = (
        F.substring(digest, 1 + DRAW_DIGITS * i, DRAW_DIGITS)
        for i in range(len(DRAW_COLUMNS))
    )
    return [
        F.conv(chunk, 16, 10).cast("long").alias(name)
        for name, chunk in zip(DRAW_COLUMNS, hex_chunks, strict=True)
    ]


def _remainder(values: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, divisor), divisor))


def _concat_strings(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _counts_to_offsets(counts: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], counts.type), pc.cumulative_sum(counts)])


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the flattened elements, their parent list indices and their positions within those lists."""
    parent_idx = pc.list_parent_indices(lists)
    starts = _counts_to_offsets(pc.list_value_length(lists)).take(parent_idx)
    return (
        pc.list_flatten(lists),
        parent_idx,
        pc.subtract(np.arange(len(parent_idx)), starts),
    )


def _split_units(texts: pa.Array, unit_end: str) -> pa.ListArray:
    """Split each text into units, keeping the ``unit_end`` delimiter. The last unit may lack it but is never empty."""
    split = pc.split_pattern(texts, unit_end)
    parts, parent_idx, positions = _flatten_lists(split)
    n_terminated = pc.subtract(pc.list_value_length(split), 1)
    is_terminated = pc.less(positions, n_terminated.take(parent_idx))
    is_unit = pc.or_(is_terminated, pc.not_equal(parts, ""))
    counts = pc.add(
        n_terminated, is_unit.filter(pc.invert(is_terminated)).cast(pa.int64())
    )
    units = _concat_strings(parts, pc.if_else(is_terminated, unit_end, ""))
    return pa.ListArray.from_arrays(_counts_to_offsets(counts), units.filter(is_unit))


def _pieces(
    units: pa.ListArray, first_cut: pa.Array, second_cut: pa.Array
) -> list[pa.Array]:
    """Split each text into its prefix, middle and suffix at the two given unit offsets."""
    low = pc.min_element_wise(first_cut, second_cut)
    high = pc.max_element_wise(first_cut, second_cut)
    flat_units, parent_idx, positions = _flatten_lists(units)
    segment_ids = pc.add(
        *(
            pc.greater_equal(positions, cut.take(parent_idx)).cast(pa.int8())
            for cut in (low, high)
        )
    )
    segment_sizes = (
        low,
        pc.subtract(high, low),
        pc.subtract(pc.list_value_length(units), high),
    )
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(
                _counts_to_offsets(counts),
                flat_units.filter(pc.equal(segment_ids, segment_id)),
            ),
            "",
        )
        for segment_id, counts in enumerate(segment_sizes)
    ]


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    spm_percent: int = 50,
    unit_end: str = "\n",
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to about ``percent`` percent of the texts, splitting only after a ``unit_end`` delimiter.

    ``form`` gives the segment order of the output ``text``: ``psm`` is prefix, suffix, middle, and
    ``spm``, used for about ``spm_percent`` percent of transformed texts, is suffix, prefix, middle.
    A ``plain`` text is unchanged and has null ``prefix_chars`` and ``middle_chars``, which otherwise
    count code points. ``n_units`` is the number of units. Equal split points produce an empty middle.

    Null text is treated as empty. Texts that are empty, contain a sentinel or have a null id stay plain.
    Long texts are transformed in full. Each input row yields one output row, and duplicate rows yield
    identical results. Other columns pass through as in ``pack_passthrough_columns``. Empty input
    produces empty output.
    """
    if not unit_end or not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("a unit needs an end, and percentages go from 0 to 100")
    input_df = docs.select(
        pack_passthrough_columns(docs, RESULT_TYPES),
        F.coalesce("text", F.lit("")).alias("text"),
        *_seeded_draws(seed),
    )
    sentinel_tokens = astuple(sentinels)
    prefix_token, suffix_token, middle_token = sentinel_tokens

    def transform_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            units = _split_units(texts, unit_end)
            n_units = pc.list_value_length(units).cast(pa.int64())
            cuts = (
                _remainder(batch[column].fill_null(0), pc.add(n_units, 1))
                for column in ("first_cut", "second_cut")
            )
            prefix, middle, suffix = _pieces(units, *cuts)

            is_skipped = pc.greater_equal(
                _remainder(batch["rate_draw"], 100), percent
            ).fill_null(True)
            is_plain = pc.or_(is_skipped, pc.equal(n_units, 0))
            for sentinel in sentinel_tokens:
                is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
            is_spm = pc.less(_remainder(batch["order_draw"], 100), spm_percent)
            conditions = pc.make_struct(is_plain, is_spm)
            spm = _concat_strings(
                suffix_token, suffix, prefix_token, prefix, middle_token, middle
            )
            psm = _concat_strings(
                prefix_token, prefix, suffix_token, suffix, middle_token, middle
            )
            yield pa.record_batch(
                {
                    "other": batch["other"],
                    "text": pc.case_when(conditions, texts, spm, psm).cast(
                        batch["text"].type
                    ),
                    "n_units": n_units,
                    "form": pc.case_when(conditions, "plain", "spm", "psm").cast(
                        batch["text"].type
                    ),
                    "prefix_chars": pc.if_else(
                        is_plain, None, pc.utf8_length(prefix).cast(pa.int64())
                    ),
                    "middle_chars": pc.if_else(
                        is_plain, None, pc.utf8_length(middle).cast(pa.int64())
                    ),
                }
            )

    return map_batches(
        input_df, transform_batches, build_passthrough_schema(input_df, RESULT_TYPES)
    ).select("other.*", *RESULT_TYPES)


def restore_original_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``fill_in_middle``, recovering the original text from the transformed ``text`` and its ``form``."""

    def text_after(column: Column, sentinel: str) -> Column:
        return F.substring_index(column, sentinel, -1)

    def text_before(column: Column, sentinel: str) -> Column:
        return F.substring_index(column, sentinel, 1)

    context = text_before(text, sentinels.middle)
    middle = text_after(text, sentinels.middle)
    psm = F.concat(
        text_after(text_before(context, sentinels.suffix), sentinels.prefix),
        middle,
        text_after(context, sentinels.suffix),
    )
    spm = F.concat(
        text_after(context, sentinels.prefix),
        middle,
        text_after(text_before(context, sentinels.prefix), sentinels.suffix),
    )
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
