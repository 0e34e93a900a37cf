"""Invariants of the staged table, the forecasts and the histograms on the landed test tables."""

import os

import pytest
from pyspark.sql import functions as F

from meterlens.operators import distributions as ds
from meterlens.operators import forecast as fc
from meterlens.operators.readings import drop_and_rediff
from meterlens.plans.common import current, staged_with_last
from meterlens.plans.readings import ANALYSIS_BEFORE


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_invariants(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    st, last = staged_with_last(spark, root)
    assert st.where(F.col("output") < 0).count() == 0
    slots = fc.power_forecasts(st, last)
    assert slots.join(st, ["plant", "ts"], "inner").count() == 0
    clean = drop_and_rediff(current(spark, root), ANALYSIS_BEFORE)
    for lo, hi in ((0.0, 50.0), (50.0, 851.0)):
        total = ds.output_histogram(clean, lo, hi).agg(F.sum("n")).first()[0]
        in_range = clean.where((F.col("output") >= lo) & (F.col("output") <= hi)).count()
        assert total == in_range
