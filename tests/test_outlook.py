"""Test multi-day demand forecasts against held-out days."""

from datetime import date

import pytest

from offerloom.models.outlook import History, demand_backtest, demand_outlook
from tests.support import make_input_df, parse_utc, write_tables


def make_offer_rows(*days_and_codes: tuple[int, str | None]) -> list[dict]:
    return [
        {
            "id_local": str(index),
            "date_extraction": parse_utc(f"2025-01-{day:02}T23:30"),
            "code_rome": code,
        }
        for index, (day, code) in enumerate(days_and_codes)
    ]


def test_demand_is_zero_for_absent_code_and_null_for_day_without_extraction(spark):
    offers = make_offer_rows((1, "A"), (1, "a"), (1, None), (2, "B"), (4, "A")) * 2
    rows = History.of(make_input_df(spark, "raw_offre", offers), 2).points.collect()
    assert sorted(
        (row.code_rome, row.origin.day, row.day.day, row.latest, row.mean_7, row.label)
        for row in rows
    ) == [
        ("A", 1, 2, 2, 2, 0),
        ("A", 1, 3, 2, 2, None),
        ("A", 2, 3, 0, 1, None),
        ("A", 2, 4, 0, 1, 1),
        ("A", 4, 5, 1, 1, None),
        ("A", 4, 6, 1, 1, None),
        ("B", 2, 3, 1, 1, None),
        ("B", 2, 4, 1, 1, 0),
        ("B", 4, 5, 0, 0.5, None),
        ("B", 4, 6, 0, 0.5, None),
    ]


def test_random_forest_beats_non_seasonal_baselines_in_every_backtest_window(
    spark, trades_folder
):
    rows = demand_backtest(
        spark, trades_folder, horizon=2, windows=2, trees=20
    ).collect()
    metrics = {(row.cutoff, row.horizon, row.model): row for row in rows}
    assert len(metrics) == 2 * 2 * 4
    for cutoff, test_days in [(date(2025, 2, 23), 10), (date(2025, 3, 5), 11)]:
        for horizon in (1, 2):
            forest, latest, mean = (
                metrics[cutoff, horizon, model]
                for model in ("forest", "latest", "mean_7")
            )
            assert forest.n == latest.n == 4 * (test_days - horizon + 1)
            assert forest.rmse < min(latest.rmse, mean.rmse) / 2


def test_forecast_requires_two_runs_and_omits_interval_with_only_two(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_offre=make_offer_rows((1, "A"), (2, "A")))
    assert [
        (row.low, row.high)
        for row in demand_outlook(spark, input_dir, horizon=2).collect()
    ] == [(None, None)] * 2
    assert demand_backtest(spark, input_dir).isEmpty()
    with pytest.raises(ValueError, match="two runs"):
        History.of(make_input_df(spark, "raw_offre", []), 7)
