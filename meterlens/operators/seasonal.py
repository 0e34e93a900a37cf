"""A trained forecast of hourly output that follows each plant's day.

For a plant and hour of day the model sees what was usual at that hour, over all days and over the last
week, and the plant's level of late. A regression that outliers hardly move weighs these. It is fitted on
the last week of the history, described by the days before, as later weeks will be by the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["usual", "average", "recent", "level"]
WEEK = dt.timedelta(days=7)
#: Relative accuracy of medians is the inverse of this.
ACCURACY = 1000


def describe(history: DataFrame, end: dt.date) -> DataFrame:
    """What is known of each ``plant`` and ``hour_of_day`` from rows before ``end``: the features and the average.

    Where the last week is missing, all days stand in for it.
    """
    before = history.where(F.to_date("ts") < F.lit(end))
    late = F.when(F.to_date("ts") >= F.lit(end - WEEK), F.col("output"))
    by_hour = before.groupBy("plant", F.hour("ts").alias("hour_of_day")).agg(
        F.percentile_approx("output", 0.5, ACCURACY).alias("usual"),
        F.avg("output").alias("average"),
        F.percentile_approx(late, 0.5, ACCURACY).alias("recent"),
    )
    level = before.groupBy("plant").agg(F.coalesce(F.percentile_approx(late, 0.5, ACCURACY), F.percentile_approx("output", 0.5, ACCURACY)).alias("level"))
    return by_hour.withColumn("recent", F.coalesce("recent", "usual")).join(level, "plant")


def _with_features(rows: DataFrame, known: DataFrame) -> DataFrame:
    joined = rows.withColumn("hour_of_day", F.hour("ts")).join(known, ["plant", "hour_of_day"])
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def train(history: DataFrame, end: dt.date) -> LinearRegressionModel | None:
    """Fit on rows (``plant, ts, output``) before ``end``; None if there are none.

    A history of a single week describes itself.
    """
    last_week = history.where((F.to_date("ts") < F.lit(end)) & (F.to_date("ts") >= F.lit(end - WEEK)))
    everything = history.where(F.to_date("ts") < F.lit(end))
    for rows, described in ((last_week, end - WEEK), (everything, end)):
        # Kept for the fit, which passes over the rows several times.
        rows = _with_features(rows, describe(history, described)).select("features", "output").persist()
        try:
            if not rows.isEmpty():
                return LinearRegression(featuresCol="features", labelCol="output", loss="huber", maxIter=50).fit(rows)
        finally:
            rows.unpersist()
    return None


def forecast(rows: DataFrame, history: DataFrame, end: dt.date, model: LinearRegressionModel) -> DataFrame:
    """``plant, ts, output, baseline, forecast`` for rows whose plant has a history at that hour of day.

    ``baseline`` is the plant's average output at the hour. Only history before ``end`` is used.
    """
    found = model.setPredictionCol("forecast").transform(_with_features(rows, describe(history, end)))
    return found.select("plant", "ts", "output", F.col("average").alias("baseline"), "forecast")


def mean_errors(forecasts: DataFrame) -> tuple[float | None, float | None]:
    """Mean absolute errors of the forecast and of the baseline."""
    error = [F.avg(F.abs(F.col("output") - F.col(name))) for name in ("forecast", "baseline")]
    return tuple(forecasts.agg(*error).first())
