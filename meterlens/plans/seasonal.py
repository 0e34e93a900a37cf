"""The trained forecast as a job: train, save, load, and score on the last full week."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.operators import seasonal
from meterlens.plans.common import staged
from meterlens.session import scratch_dir

log = logging.getLogger(__name__)


def seasonal_forecast(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Forecasts for the seven days before the last date, next to actual output and hour-of-day averages.

    The model is trained on earlier days only and saved at ``model_path``, which must not exist yet. Both
    mean errors are logged.
    """
    rows = staged(spark, root).select("plant", "ts", "output")
    written = scratch_dir(spark, "hourly-output")
    # The last date counts rows without output too.
    rows.write.parquet(written)
    rows = spark.read.schema(rows.schema).parquet(written)
    last = rows.agg(F.max(F.to_date("ts"))).first()[0]
    rows = rows.where("output IS NOT NULL")
    model = seasonal.train(rows, last - seasonal.WEEK) if last else None
    if model is None:
        return rows.selectExpr("plant", "ts", "output", "output AS baseline", "output AS forecast").limit(0)
    path = model_path or scratch_dir(spark, "seasonal-model")
    model.save(path)
    week = rows.where((F.to_date("ts") >= F.lit(last - seasonal.WEEK)) & (F.to_date("ts") < F.lit(last)))
    found = seasonal.forecast(week, rows, last - seasonal.WEEK, LinearRegressionModel.load(path))
    # Written once, so that the errors and the caller do not describe the history again.
    forecasts = scratch_dir(spark, "seasonal-forecast")
    found.write.parquet(forecasts)
    found = spark.read.schema(found.schema).parquet(forecasts)
    log.info("mean error %s, of hour-of-day averages %s", *seasonal.mean_errors(found))
    return found
