"""Deduplication, top-k and row numbering without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerloom.session import checkpoint_frame

type Order = Sequence[Column | str]


def top_per_key(rows: DataFrame, key: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows per key with their ``rank``. Intended for small ``k``.

    Spark also applies the limit before the shuffle, so a hot key shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {k:d}")


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. A hot key shuffles only one row per task."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    temp_col = "_turn".ljust(max(map(len, rows.columns)) + 1, "_")
    return (
        rows.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def top_rows(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows overall with their ``rank``. Each task emits at most ``k`` rows."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def _with_partition_position(rows: DataFrame) -> DataFrame:
    """Add each row's partition id as ``_slice`` and its position in the partition as ``_position``.

    The result is checkpointed so that these values stay stable if an executor is lost.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return checkpoint_frame(rows.withColumns(position_cols))


def range_partition_rows(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into sorted, evenly sized partitions, splitting large groups across them.

    Adds ``_slice``, the partition id in sort order, and ``_position``, which increments within a partition.
    """
    return _with_partition_position(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
    )


def get_max_id(rows: DataFrame, name: str = "id") -> int:
    """Return the highest existing id, or 0 if there are no rows."""
    return rows.agg(F.max(name)).first()[0] or 0


def with_new_ids(
    rows: DataFrame, name: str, after: int = 0, order: Order = ()
) -> tuple[DataFrame, int]:
    """Assign consecutive ids above ``after``, in ``order`` if given, and return the rows and their count.

    Each id is the row's position in its partition plus the sizes of the preceding partitions. The rows
    are not shuffled unless an order is given.
    """
    partitioned = (
        range_partition_rows(rows, order) if order else _with_partition_position(rows)
    )
    offsets, count = {}, 0
    for index, size, start in sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_position")).collect()
    ):
        offsets[index] = after + count + 1 - start
        count += size
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return (
        partitioned.select(
            *rows.columns,
            F.expr(f"_position + array({offsets_sql})[_slice]").alias(name),
        ),
        count,
    )


def numbered(
    rows: DataFrame,
    order: Order,
    by: Sequence[str],
    name: str = "rank",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign consecutive row numbers from 1 within each ``by`` group, regardless of group size.

    Rows are numbered within each partition, and only the partition counts are combined per group. ``totals``
    maps output column names to expressions that are summed per group and attached to each row.
    """
    totals = totals or {}
    # Wrap the grouping keys in a struct to make the join null-safe.
    partitioned = range_partition_rows(rows, [*by, *order]).withColumn(
        "_group", F.struct(*by)
    )
    partition_stats = partitioned.groupBy("_group", "_slice").agg(
        F.expr("count(*) as _rows"),
        F.expr("max(_position) as _last"),
        *(F.sum(value).alias(total) for total, value in totals.items()),
    )
    offsets = partition_stats.selectExpr(
        "_group",
        "_slice",
        "sum(_rows) over (partition by _group order by _slice) - _last as _shift",
        *(f"sum({total}) over (partition by _group) as {total}" for total in totals),
    )
    joined = partitioned.join(offsets, ["_group", "_slice"])
    return joined.select(
        *rows.columns, F.expr("_position + _shift").alias(name), *totals
    )
