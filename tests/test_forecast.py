"""Bike forecasts on made-up levels and on the three city feeds."""

import math
import random

from dockline.plans import forecast as f
from dockline.session import new_output_dir

LEVELS = "feed STRING, station_id STRING, window_start BIGINT, level DOUBLE"
RECORDS = "feed STRING, station_id STRING, last_updated BIGINT, bikes_available INT"


def test_levels_are_means_of_distinct_usable_rows(spark):
    rows = [("f", "s", 600, 4), ("f", "s", 600, 4), ("f", "s", 1199, 7), ("f", "s", 1200, 1), ("f", "s", 700, -1), ("f", "s", None, 5), ("f", None, 600, 9)]
    found = f.window_levels(spark.createDataFrame(rows, RECORDS)).collect()
    assert sorted(map(tuple, found)) == [("f", "s", 600, 5.5), ("f", "s", 1200, 1.0)]


def test_model_is_saved_loaded_and_beats_the_newest_level_on_noise(spark):
    rng = random.Random(7)  # stations that keep their level, seen through noise
    rows = [("f", f"s{s}", 600 * w, max(0.0, 5 + s % 20 + rng.gauss(0, 2))) for s in range(60) for w in range(12)]
    levels = spark.createDataFrame(rows, LEVELS)
    assert f.first_held_out(levels) == 600 * 9
    history = f.with_history(levels)
    path = f"{new_output_dir(spark, 'forecast-test')}/model"
    assert f.train_forecast(history.where("window_start < 5400"), path)
    held_out = history.where("window_start >= 5400")
    errors = f.forecast_errors(f.forecast(held_out, path).withColumnRenamed("level", "actual")).first()
    assert errors.forecasts == 180 and errors.error < 0.9 * errors.naive_error
    later = levels.where("window_start <= 5400")  # nothing after a window changes its forecast
    rows_of = lambda df: sorted((r.station_id, r.predicted) for r in f.forecast(f.with_history(df), path).where("window_start = 5400").collect())
    assert all(a[0] == b[0] and math.isclose(a[1], b[1]) for a, b in zip(rows_of(later), rows_of(levels), strict=True))


def test_without_history_the_newest_level_stands(spark):
    history = f.with_history(spark.createDataFrame([("f", "s", 0, 3.0), ("f", "s", 600, 5.0)], LEVELS))
    assert not f.train_forecast(history, "unused") and [r.predicted for r in f.forecast(history, None).collect()] == [3.0]
    assert f.first_held_out(history.limit(0)) is None


def test_forecasts_of_the_city_feeds(spark, data_dir):
    for size in ("sf0.001", "sf0.01"):
        found = f.station_bikes_forecast(spark, f"{data_dir}/{size}").toPandas()
        assert len(found) and not found.duplicated(["feed", "station_id", "window_start"]).any() and (found.predicted >= 0).all()
        assert (found.actual - found.predicted).abs().mean() <= 1.05 * (found.actual - found.naive).abs().mean()
