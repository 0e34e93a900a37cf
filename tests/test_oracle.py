"""Every job with a DuckDB statement of its result, compared on the landed test tables."""

import os

import pytest

from meterlens.plans import market, marts, readings
from support import assert_same, duck

MODULES = [marts, readings, market]


def _cases():
    cases = []
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    cases.append(pytest.param(mod, job, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{job}"))
    return cases


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job", _cases())
def test_job_matches_sql(spark, data_dir, dataset, mod, job):
    root = os.path.join(data_dir, dataset)
    got = getattr(mod, job)(spark, root)
    expected = duck(getattr(mod, f"{job.upper()}_SQL"), root)
    assert_same(got, expected)
