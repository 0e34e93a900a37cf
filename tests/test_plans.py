"""Plan shapes: built-in expressions on the hot paths, partitioned windows, pruned scans."""

import os
import re

import pytest

from meterlens.operators.metrics import daily_metrics
from meterlens.plans import marts, market, readings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def window_partitions(text: str) -> list[str]:
    """The partition-by lists of every Window operator in a physical plan."""
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)


@pytest.mark.parametrize(
    "job",
    [marts.stage_readings, marts.daily_metrics, marts.plant_kpis, marts.today_power_data, readings.drop_and_rediff,
     readings.reading_gaps, marts.rolling_24h_output],
)
def test_meter_paths_stay_in_the_jvm_and_windows_are_partitioned(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    parts = window_partitions(text)
    assert all(p.strip() for p in parts), parts


def test_scans_read_only_used_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    late = plan_text(readings.late_arrivals(spark, root))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", late).group(1)
    assert "plant" not in schema and "reading" not in schema
    prices = plan_text(market.price_by_day(spark, root))
    assert "load_mw" not in prices and "generation_mw" not in prices


def test_daily_metrics_convert_each_output_once(spark):
    staged = spark.range(3).selectExpr(
        "'P1' AS plant", "timestamp_ntz'2024-01-01 01:00:00' AS ts", "false AS is_decreasing", "id > 1 AS is_peak", "double(id) AS output"
    )
    plan = daily_metrics(staged)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as decimal(24,6)") == 1
