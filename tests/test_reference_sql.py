"""Every query that has reference SQL beside it must return the same rows as DuckDB over the same tables."""

import importlib

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches

MODULES = [
    "pulseboard.plans.audience",
    "pulseboard.plans.cohorts",
    "pulseboard.plans.commerce",
    "pulseboard.plans.rfm",
    "pulseboard.plans.experiments",
    "pulseboard.plans.kpis",
    "pulseboard.plans.monitoring",
    "pulseboard.plans.jobs",
    "pulseboard.sources.loaders",
    "pulseboard.streaming.runs",
]


def _cases():
    for m in MODULES:
        mod = importlib.import_module(m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = getattr(mod, name[:-4].lower() + "_query", None)
                if query is not None:
                    yield pytest.param(query, getattr(mod, name), id=f"{m.rsplit('.', 1)[1]}.{name[:-4].lower()}")


CASES = list(_cases())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_matches_reference_sql(spark, query, sql, scale):
    d = data_dir(scale)
    assert_matches(query(spark, d), d, sql, tol=1e-7)


def test_every_module_has_cases():
    assert len(CASES) >= 60
