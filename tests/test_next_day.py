"""Next-day forecasts on made-up series."""

import datetime as dt
import os

import pytest

from barloom.operators import next_day
from barloom.plans import forecast

D = dt.datetime


def test_a_learnable_move_is_forecast(spark):
    """After a day whose signal is 1 the price rises by a tenth, else it falls by a twentieth."""
    rows, ends = [], []
    for s in range(4):
        y = 10.0 ** s
        for i in range(60):
            signal = float((i * 7 + s) % 3 == 0)
            y *= 1.1 if signal else 0.95
            rows.append((f"s{s}", D(2024, 1, 1) + dt.timedelta(i), y, signal))
        ends.append((f"s{s}", D(2024, 3, 4), y, y, float(s % 2)))
    training = spark.createDataFrame(rows, "unique_id string, ds timestamp_ntz, y double, signal double")
    model = next_day.fit_next_day(training, ["signal"])
    last = spark.createDataFrame(ends, "unique_id string, ds timestamp_ntz, lag1 double, lag7 double, signal double")
    got = next_day.forecast_next_day(last.drop("signal"), last.select("unique_id", "ds", "signal"), ["signal"], model)
    for row in got.collect():
        assert row.yhat / row.last_y == pytest.approx(1.1 if int(row.unique_id[1]) % 2 else 0.95, abs=0.01)


def test_without_history_the_last_close_is_the_forecast(spark):
    closes = spark.createDataFrame([("A", D(2024, 1, 5), 3.0), ("A", D(2024, 1, 4), 2.0), ("B", D(2024, 1, 3), 1.0)],
                                   "unique_id string, ds timestamp_ntz, y double")
    assert next_day.fit_next_day(closes.limit(0), []) is None
    got = next_day.forecast_next_day(next_day.series_ends(closes), None, [], None)
    assert {tuple(r) for r in got.collect()} == {("A", D(2024, 1, 8), 3.0, 3.0), ("B", D(2024, 1, 4), 1.0, 1.0)}


def test_every_series_has_a_forecast_from_the_stored_model(spark, sf001, tmp_path):
    rows = forecast.next_day_forecast(spark, sf001, root=str(tmp_path)).toPandas()
    assert os.path.isdir(tmp_path / "model") and rows["yhat"].notna().all() and rows["unique_id"].is_unique
    assert (rows["yhat"] / rows["last_y"] - 1).abs().median() <= 0.1
    again = forecast.next_day_forecast(spark, sf001).toPandas()
    assert rows.merge(again, on=["unique_id", "ds", "last_y"])[["yhat_x", "yhat_y"]].diff(axis=1)["yhat_y"].abs().max() < 1e-9
