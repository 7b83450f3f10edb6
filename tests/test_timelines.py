"""Tests for point-in-time state operators."""

from offerloom.operators.timelines import SegmentTree, forward_fill
from offerloom.sources.inputs import create_local_frame


def test_forward_fill_propagates_values_across_partitions(shuffling):
    events_df = shuffling.range(1000).selectExpr(
        "if(id < 990, 'hot', 'other') as name",
        "id as turn",
        "if(id in (3, 700, 995), id, null) as value",
    )
    expected = [
        (
            "hot" if seq < 990 else "other",
            seq,
            None if seq in (989, 999) else seq + 1,
            value,
        )
        for seq, value in enumerate(
            [None] * 3 + [3] * 697 + [700] * 290 + [None] * 5 + [995] * 5
        )
    ]
    assert sorted(forward_fill(events_df, "name", ["value"]).collect()) == expected


def test_segment_tree_joins_point_to_each_containing_interval_once(spark):
    tree = SegmentTree(11)
    intervals = [
        (start, end) for start in range(12) for end in [*range(start + 1, 12), None]
    ]
    nodes_df = create_local_frame(spark, intervals, "start long, end long").select(
        "*", tree.tiles("start", "end")
    )
    joined_df = (
        spark.range(12)
        .select("id", tree.path("id"))
        .join(nodes_df, "node")
        .drop("node")
    )
    expected = [
        (seq, start, end) for start, end in intervals for seq in range(start, end or 12)
    ]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
