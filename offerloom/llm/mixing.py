"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source gets a size budget, which is first allocated to full epochs that include every document
once. For the remainder, each document gets an exponential random key divided by its quality, and
documents are selected in key order while their cumulative size fits the budget. Documents are never
split, so the remaining gap is filled with the next documents that are no larger than the gap.

Only ids, sizes and keys are shuffled. Each source is sorted in evenly sized range partitions and only
their totals are combined, so neither a source nor the list of sources has to fit on one node.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.llm.frames import (
    deduplicate_by_id,
    pack_passthrough_columns,
    materialize,
)
from offerloom.operators.ranking import range_partition_rows, with_new_ids

DRAW_BITS = 52


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def prose_ratio(text: Column) -> Column:
    """Return the fraction of characters that are letters or whitespace, as a simple quality weight."""
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, r"[\p{L}\p{M}\s]+", "")), F.length(text)
    )


def assign_round_robin_weights(
    sources: DataFrame, pattern: Sequence[float]
) -> DataFrame:
    """Assign each distinct ``source`` a ``weight`` by cycling through ``pattern``, in code point order, nulls last."""
    numbered, _ = with_new_ids(
        sources.select("source").distinct(), "turn", -1, [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("turn") % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _positive_or_zero(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise 0."""
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0)


def measure_documents(
    docs: DataFrame, size: Column | None = None, quality: Column | None = None
) -> DataFrame:
    """Materialize each document's ``source``, ``size`` and ``quality`` for reuse across mixing plans.

    Size defaults to the ``word_count`` of the full text and quality to its ``prose_ratio``.
    Null, negative and non-finite values become 0, e.g. for a null or empty text. Ids are
    handled as in ``deduplicate_by_id``, and other columns are dropped.
    """
    size = word_count(F.col("text")) if size is None else size
    quality = prose_ratio(F.col("text")) if quality is None else quality
    metrics = materialize(
        deduplicate_by_id(docs).select(
            "doc_id", "source", size.alias("size"), quality.alias("quality")
        )
    )
    return metrics.withColumns(
        {
            "size": _positive_or_zero(F.col("size")).cast("long"),
            "quality": _positive_or_zero(F.col("quality")).cast("double"),
        }
    )


def compute_source_targets(
    metrics: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``source_size`` and ``target``, its share of ``volume`` times the corpus size.

    Shares are proportional to ``weight`` in ``weights``. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed until no target exceeds its cap. If all sources
    are capped, the mix is smaller than requested. A null source is treated like any other. Sources
    without a positive weight get a target of 0, and duplicate weight rows for a source are summed.
    """
    if not (0 <= volume < float("inf") and 0 < max_epochs < float("inf")):
        raise ValueError(
            "the volume can't be negative, some epochs must be allowed, and both must be finite"
        )
    size_rows = metrics.select("source", "size", F.lit(0.0).alias("weight"))
    weight_rows = weights.select(
        "source", F.lit(None), _positive_or_zero(F.col("weight").cast("double"))
    )
    sums = F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    sources = materialize(
        size_rows.union(weight_rows)
        .groupBy("source")
        .agg(*sums)
        .filter("source_size is not null")
    )

    # Water-filling: raise the size allocated per unit of weight until no additional source hits its cap.
    size_per_weight = 0.0
    prev_n_capped = None
    cap = F.col("source_size") * float(max_epochs)
    while True:
        is_capped = cap <= F.col("weight") * size_per_weight
        totals = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(volume)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, remaining_budget, uncapped_weight = totals.first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * size_per_weight).alias("target"),
            )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _with_sampling_keys(metrics: DataFrame, seed: int) -> DataFrame:
    """Add an exponential ``draw`` determined only by the seed and id, and the sampling ``key`` derived from it."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - DRAW_BITS)
    with_draws = metrics.withColumn("draw", -F.log((bits + 0.5) / 2.0**DRAW_BITS))
    return with_draws.withColumn(
        "key", F.coalesce(F.try_divide("draw", "quality"), F.lit(float("inf")))
    )


def _with_cumulative_sizes(
    partitioned: DataFrame, size_col: str, group_attrs: DataFrame
) -> DataFrame:
    """Add the exclusive running sum (``before``) and ``total`` of ``size_col`` per ``group``, and join ``group_attrs``."""
    totals = partitioned.groupBy("group", "_slice").agg(F.sum(size_col).alias("own"))
    offsets = totals.selectExpr(
        "group",
        "_slice",
        "sum(own) over (partition by group order by _slice) - own as start",
        "sum(own) over (partition by group) as total",
    )
    local_sum = F.sum(size_col).over(
        Window.partitionBy("group", "_slice").orderBy("_position")
    ) - F.col(size_col)
    joined = partitioned.withColumn("before", local_sum).join(
        materialize(offsets.join(group_attrs, "group")), ["group", "_slice"]
    )
    return joined.withColumn("before", F.col("start") + F.col("before")).drop("start")


def build_mixing_plan(
    metrics: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include, given the output of ``measure_documents``.

    Returns every document with its ``source_size`` and ``target`` from ``compute_source_targets``,
    and ``taken``, its size times its copies. A source misses its target by at most half the size of a
    gap-filling document, so a very long document cannot distort the mix. If too few short documents
    remain to fill the gap, the one that crosses the target is included when that reduces the error.
    Copy counts within a source differ by at most one.

    Documents of size 0 are never selected. Documents of quality 0 are sampled last, in random
    order, and ties are broken by id. The plan is independent of partitioning and row order, and
    empty input yields empty output.
    """
    # Wrap the source in a struct to make the join key null-safe.
    group = F.struct("source").alias("group")
    targets = compute_source_targets(metrics, weights, volume, max_epochs).select(
        group, "source_size", "target"
    )
    targets = targets.withColumn(
        "epochs", F.floor(F.try_divide("target", "source_size"))
    )
    targets = targets.withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    keyed = _with_sampling_keys(metrics, seed).drop("quality")
    partitioned = (
        range_partition_rows(keyed, ["source", "key", "draw", "doc_id"])
        .select("*", group)
        .drop("key", "draw")
    )

    ranked = _with_cumulative_sizes(partitioned, "size", targets).withColumn(
        "unspent", F.col("budget") - F.col("before")
    )
    ranked = materialize(ranked.drop("before", "total", "budget"))
    gaps = ranked.filter("0 <= unspent and unspent < size").selectExpr(
        "group", "unspent as gap"
    )
    gaps = materialize(ranked.select("group", "_slice").distinct().join(gaps, "group"))
    with_gaps = ranked.join(gaps, ["group", "_slice"], "left")
    with_gaps = with_gaps.withColumn(
        "filling", F.expr("if(unspent < size and size <= gap, size, 0)")
    )
    with_fill_totals = _with_cumulative_sizes(
        with_gaps, "filling", targets.select("group")
    )

    is_sampled = "size <= unspent or if(total >= gap, filling > 0 and before + size / 2 < gap, size / 2 < unspent)"
    return with_fill_totals.withColumn(
        "copies", F.expr(f"if(size > 0, epochs + int({is_sampled}), 0)")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size as taken",
        "copies",
        "source",
    )


def apply_mixing_plan(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Return one row per planned copy of each document, with its zero-based ``epoch``.

    Sorting by ``progress`` (0 to 1) gives a training order in which source proportions stay
    constant and each source finishes an epoch before starting the next. Texts are unchanged. Ids are
    handled as in ``deduplicate_by_id``, and other columns as in ``pack_passthrough_columns``.
    """
    rows = deduplicate_by_id(docs).select(
        "doc_id", pack_passthrough_columns(docs, ["epoch", "progress"])
    )
    selected = rows.join(plan.filter("copies > 0"), "doc_id")
    repeated = selected.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(seed)), 64 - DRAW_BITS)
        / 2.0**DRAW_BITS
    )
    target_epochs = F.col("target") / F.col("source_size")
    progress = (
        F.col("epoch") + uniform * F.least(target_epochs - F.col("epoch"), F.lit(1))
    ) / target_epochs
    return repeated.select("other.*", "epoch", progress.alias("progress"))
