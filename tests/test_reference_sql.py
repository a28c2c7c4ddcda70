"""Every job with a reference statement returns exactly what the statement returns.

The statements restate each rule in single-node SQL over the raw feeds; the
jobs compute the same results with distributed Spark plans.
"""

from __future__ import annotations

import os

import pytest

from crease import jobs
from crease.plans import analytics_sql, diagnostics_sql, quality_sql, star_sql
from tests.helpers import assert_same, duck

# Jobs that write or load a database are checked in test_sinks.py.
SLOW = {"jdbc_append"}

CASES = sorted(
    (name[:-4].lower(), getattr(module, name))
    for module in (star_sql, analytics_sql, diagnostics_sql, quality_sql)
    for name in dir(module) if name.endswith("_SQL")
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, con, name, sql):
    if name in SLOW:
        pytest.skip("covered by the sink tests")
    assert_same(getattr(jobs, name)(spark, folder), con, sql)
