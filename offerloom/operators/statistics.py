"""Exact summary statistics and ranked value counts over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.operators.ranking import numbered, range_partition_rows

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in any other DataFrame."""
    return df.agg(F.count("*")).scalar()


def _quantile(q: float) -> Column:
    """Interpolate between the two sorted values around position ``q * (n - 1)``."""

    def value_at(position: str) -> str:
        return f"max(if({position} >= _through - _count and {position} < _through, _value, null))"

    lower = value_at(f"floor({q}D * (n - 1))")
    upper = value_at(f"ceil({q}D * (n - 1))")
    return F.expr(f"{lower} + ({upper} - {lower}) * ({q}D * (max(n) - 1) % 1)")


def summarize(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float] = MEDIAN,
    extras: Mapping[str, tuple[Callable[[Column | str], Column], Column]] | None = None,
) -> DataFrame:
    """Compute exact summary statistics of ``value`` for each ``by`` group, in one pass over ``df``.

    Returns ``rows``, ``n`` (non-null values), ``distinct_values``, ``mean``, ``std`` (sample),
    ``minimum``, ``maximum`` and the ``quantiles``. ``extras`` maps additional column names to an aggregate
    function and its input. The function must be able to merge its own partial results (sum, min, max).

    Spark's built-in percentile holds all values of a group in one task. Here equal values are counted
    first, the counts are range-partitioned, and only the partition totals are combined per group.
    """
    extras = extras or {}
    counts = df.groupBy(
        F.struct(*by).alias("_group"), value.cast("double").alias("_value")
    ).agg(
        F.expr("count(*) as _rows"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in extras.items()),
    )
    partitioned = range_partition_rows(
        counts.selectExpr("*", "if(_value is null, 0, _rows) as _count"),
        ["_group", "_value"],
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.expr("sum(_count) as size"), F.expr("sum(_count * _value) as total"))
        .selectExpr(
            "_group",
            "_slice",
            "sum(size) over (partition by _group order by _slice) - size as _before",
            "sum(size) over (partition by _group) as n",
            "sum(total) over (partition by _group) as _total",
        )
    )
    cumulative_counts = partitioned.join(offsets, ["_group", "_slice"]).selectExpr(
        "*",
        "_before + sum(_count) over (partition by _group, _slice order by _value) as _through",
        "try_divide(_total, n) as _mean",
    )
    summary = cumulative_counts.groupBy("_group").agg(
        F.expr("sum(_rows) as rows"),
        F.expr("max(n) as n"),
        F.expr("count(_value) as distinct_values"),
        F.expr("max(_mean) as mean"),
        F.expr(
            "sqrt(try_divide(sum(_count * pow(_value - _mean, 2)), max(n) - 1)) as std"
        ),
        F.expr("min(_value) as minimum"),
        F.expr("max(_value) as maximum"),
        *(_quantile(q).alias(name) for name, q in quantiles.items()),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in extras.items()),
    )
    return summary.select("_group.*", *summary.columns[1:])


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Unpivot expressions of the same type into rows of ``name_col`` and ``value_col``."""
    map_args = (
        arg for label, column in columns.items() for arg in (F.lit(label), column)
    )
    return F.explode(F.create_map(*map_args)).alias(name_col, value_col)


def count_and_rank_labels(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the non-null ``label`` values of each ``section`` (and ``by`` group) and rank them.

    Returns ``n``, the section's ``total``, and a ``rank`` by descending count and then by label.
    """
    counts = (
        labels.filter("label is not null")
        .groupBy(*by, "section", "label")
        .agg(F.expr("count(*) as n"))
    )
    return numbered(
        counts, [F.desc("n"), "label"], [*by, "section"], totals={"total": F.col("n")}
    )


def is_within_rank_limit(limits: Mapping[str, int | None]) -> Column:
    """Check whether a row's ``rank`` is within the limit for its ``section``; ``None`` means no limit."""
    condition = F.lit(True)
    for section, limit in limits.items():
        if limit is not None:
            condition = F.when(
                F.col("section") == section, F.expr(f"rank <= {limit:d}")
            ).otherwise(condition)
    return condition


def compute_regression_metrics(
    predictions: DataFrame, actual: str, predicted: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae``, ``mape`` and ``r2`` per group; ``r2`` is null if the actuals are constant."""
    error = f"({actual} - {predicted})"
    return predictions.groupBy(*by).agg(
        F.expr("count(*) as n"),
        F.expr(f"sqrt(avg(pow({error}, 2))) as rmse"),
        F.expr(f"avg(abs({error})) as mae"),
        F.expr(f"100 * avg(abs(try_divide({error}, {actual}))) as mape"),
        F.expr(
            f"if(min({actual}) < max({actual}), 1 - try_divide(avg(pow({error}, 2)), var_pop({actual})), null) as r2"
        ),
    )
