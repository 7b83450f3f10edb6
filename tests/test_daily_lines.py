"""Tests for finding the rows of a daily batch that are not yet loaded into bronze."""

from offerloom.plans.daily import find_unloaded_lines
from tests.support import traffic


def test_finds_new_rows_without_shuffling_history(shuffling):
    def make_df(start: int, end: int):
        timestamp_expr = "timestamp_seconds(nullif(id, 19999)) as date_extraction"
        return shuffling.range(start, end).selectExpr(
            "id", "sha2(string(id), 512) as description", timestamp_expr
        )

    history_df = make_df(0, 20_000)
    incoming_df = make_df(19_997, 20_002)
    with traffic(shuffling) as metrics:
        new_rows = find_unloaded_lines(
            incoming_df.union(incoming_df), history_df
        ).collect()
    assert sorted(row.id for row in new_rows) == [20_000, 20_001]
    assert metrics["shuffled"] < 100_000
    assert find_unloaded_lines(make_df(19_999, 20_000), history_df).isEmpty()
