"""Point-in-time operators over a numbered event sequence that avoid processing a key's full history in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.operators.ranking import range_partition_rows


def forward_fill(events: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Forward-fill ``columns`` per key and add ``until``, the sequence number (``turn``) of the key's next event.

    Events with the same key and ``turn`` are ordered arbitrarily. Events are range-partitioned into sorted,
    evenly sized partitions, and a key that spans several carries over only one row from each.
    """
    partitioned = range_partition_rows(events, [key, "turn"])
    # Only a partition's first and last key can span other partitions. These bounds are one row per partition.
    bounds = partitioned.groupBy("_slice").agg(
        F.expr(f"min({key}) as _low"), F.expr(f"max({key}) as _high")
    )
    boundary_rows = partitioned.join(F.broadcast(bounds), "_slice").filter(
        f"{key} in (_low, _high)"
    )
    boundary_state = boundary_rows.groupBy(key, "_slice").agg(
        F.expr("min(turn) as _first"),
        *(
            F.expr(f"max_by({name}, if({name} is null, null, turn)) as {name}")
            for name in columns
        ),
    )
    key_window = f"partition by {key} order by _slice"
    preceding_window = f"{key_window} rows between unbounded preceding and 1 preceding"
    carryover = boundary_state.selectExpr(
        key,
        "_slice",
        f"lead(_first) over ({key_window}) as _next",
        *(
            f"last({name}, true) over ({preceding_window}) as _{name}_before"
            for name in columns
        ),
        f"count(*) over (partition by {key}) as _slices",
    ).filter("_slices > 1")
    local_window = f"partition by {key}, _slice order by turn"
    return partitioned.join(carryover, [key, "_slice"], "left").selectExpr(
        *(name for name in events.columns if name not in columns),
        f"coalesce(lead(turn) over ({local_window}), _next) as until",
        *(
            f"coalesce(last({name}, true) over ({local_window}), _{name}_before) as {name}"
            for name in columns
        ),
    )


class SegmentTree:
    """A segment tree over sequence positions 0 to ``last`` that turns a point-in-interval join into an equi-join.

    An interval decomposes into a few nodes, and contains a position if and only if one of them is on that
    position's path to the root. Per-node aggregates can therefore be looked up for any position from a few rows.
    """

    def __init__(self, last: int):
        self.height = last.bit_length()
        self.leaves = 1 << self.height

    def path(self, position: str) -> Column:
        """Generate one row per ``node`` on the path from a position's leaf to the root."""
        nodes = f"transform(sequence(0, {self.height}), level -> shiftright({self.leaves}L + {position}, level))"
        return F.explode(F.expr(nodes)).alias("node")

    def tiles(self, start: str, end: str) -> Column:
        """Generate one row per ``node`` in the decomposition of ``[start, end)``. A null ``end`` is open-ended."""
        low = f"(shiftright({self.leaves}L + {start} - 1, level) + 1)"
        high = f"shiftright({self.leaves}L + coalesce({end}, {self.leaves}), level)"
        boundary_nodes = f"array(if({low} % 2 = 1, {low}, null), if({high} % 2 = 1, {high} - 1, null))"
        levels = f"filter(sequence(0, {self.height}), level -> {low} < {high})"
        return F.explode(
            F.expr(
                f"array_compact(flatten(transform({levels}, level -> {boundary_nodes})))"
            )
        ).alias("node")
