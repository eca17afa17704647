"""Each report with reference SQL beside it agrees with DuckDB.

Two samples are checked: sf0.01, and the small odd copy whose tables carry
nulls, repeated rows and repeated keys.

The SQL lives next to the report as a constant named ``<REPORT>_SQL``.
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_matches

MODULES = [
    "cohortlab.plans.cleaning",
    "cohortlab.plans.context",
    "cohortlab.plans.summaries",
    "cohortlab.plans.quality",
    "cohortlab.plans.calendar",
    "cohortlab.plans.study",
    "cohortlab.plans.visits",
    "cohortlab.plans.figures",
    "cohortlab.sources.ingest",
]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.isupper() and attr.endswith("_SQL"):
                fn = getattr(mod, attr[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("report, sql", list(_cases()))
def test_report_matches_sql(spark, sf001, report, sql):
    assert_matches(report(spark, sf001), sf001, sql)


@pytest.mark.parametrize("report, sql", list(_cases()))
def test_report_matches_sql_on_odd_rows(spark, data_root, report, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd sample")
    assert_matches(report(spark, odd), odd, sql)
