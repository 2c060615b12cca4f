"""Forecasts of a station's bikes for the next ten-minute window.

The newest level of a station is a strong forecast that noise makes a little wrong. A linear model
learns how far to move from it towards the station's usual level and along its last change. It is
trained with Spark ML on all windows but the latest, saved, and loaded again to forecast.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockline.functions.timeparse import window_start
from dockline.operators.latest import TEN_MINUTES
from dockline.plans.feeds import tagged_feeds
from dockline.session import new_output_dir
from dockline.sources.tables import stored

KEYS = ["feed", "station_id"]
FEATURES = ["to_usual", "last_change"]
HELD_OUT = 0.25

log = logging.getLogger(__name__)


def window_levels(records: DataFrame, width_seconds: int = TEN_MINUTES) -> DataFrame:
    """``level``, the mean bike count of each feed, station and window of ``records``.

    Copies of a record count once. Rows without a station, a time or a count of 0 or more are left out.
    """
    usable = F.col("station_id").isNotNull() & F.col("last_updated").isNotNull() & (F.col("bikes_available") >= 0)
    start = window_start(F.col("last_updated"), width_seconds).alias("window_start")
    return records.where(usable).distinct().groupBy(*KEYS, start).agg(F.avg("bikes_available").alias("level"))


def with_history(levels: DataFrame) -> DataFrame:
    """``levels`` that have an earlier one, with what was known before the window.

    ``naive`` is the station's latest earlier level. One task holds the levels of one station, a
    row for each window in which it reported.
    """
    order = Window.partitionBy(*KEYS).orderBy("window_start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    known = levels.select(
        "*",
        F.lag("level").over(order).alias("naive"),
        F.lag("level", 2).over(order).alias("before"),
        F.avg("level").over(earlier).alias("usual"),
    )
    return known.where(F.col("naive").isNotNull()).select(
        *KEYS,
        "window_start",
        "level",
        "naive",
        (F.col("usual") - F.col("naive")).alias("to_usual"),
        F.coalesce(F.col("naive") - F.col("before"), F.lit(0.0)).alias("last_change"),
    )


def first_held_out(levels: DataFrame, share: float = HELD_OUT) -> int | None:
    """Start of the earliest of the latest ``share`` of windows, rounded up; None without levels."""
    windows = levels.select("window_start").distinct()
    latest = windows.orderBy(F.desc("window_start")).limit(math.ceil(windows.count() * share))
    return latest.agg(F.min("window_start")).first()[0]


def _features(history: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(history)


def train_forecast(history: DataFrame, path: str) -> bool:
    """Fit the change from ``naive`` to ``level`` and save the model as ``path``; False if there is nothing to learn from.

    Without an intercept the model can only move towards what the station did before.
    """
    rows = _features(history).withColumn("change", F.col("level") - F.col("naive"))
    varies = history.agg(*[F.coalesce(F.stddev_pop(c) > 0, F.lit(False)) for c in FEATURES]).first()
    if not all(varies):
        return False
    LinearRegression(labelCol="change", fitIntercept=False, regParam=0.01, standardization=False).fit(rows).write().save(path)
    return True


def forecast(history: DataFrame, path: str | None) -> DataFrame:
    """``history`` with ``predicted`` by the model saved as ``path``, never below 0; without a model ``naive``."""
    if path is None:
        return history.withColumn("predicted", F.col("naive"))
    moved = LinearRegressionModel.load(path).setPredictionCol("moved").transform(_features(history))
    return moved.withColumn("predicted", F.greatest(F.col("naive") + F.col("moved"), F.lit(0.0))).drop("features", "moved")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of ``predicted`` and ``naive`` against ``actual``, in one row."""
    error = lambda c: F.avg(F.abs(F.col("actual") - F.col(c)))
    return forecasts.agg(F.count("*").alias("forecasts"), error("predicted").alias("error"), error("naive").alias("naive_error"))


def station_bikes_forecast(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Forecasts for the latest quarter of all windows, by a model that learned from the earlier ones.

    The model is saved as ``<root>/model`` and the errors as ``<root>/errors``; they are logged, too.
    """
    root = root or new_output_dir(spark, "bikes-forecast")
    levels = stored(window_levels(tagged_feeds(spark, folder)), "window-levels")
    first = first_held_out(levels)
    history = with_history(levels)
    trained = train_forecast(history.where(F.col("window_start") < F.lit(first)), f"{root}/model")
    found = forecast(history.where(F.col("window_start") >= F.lit(first)), f"{root}/model" if trained else None)
    found = found.select(*KEYS, "window_start", F.col("level").alias("actual"), "naive", "predicted")
    forecast_errors(found).write.parquet(f"{root}/errors")
    errors = spark.read.parquet(f"{root}/errors").first()
    log.info("%s forecasts, mean error %s, of the newest level %s", *errors)
    return found
