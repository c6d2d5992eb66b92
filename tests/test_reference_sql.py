"""Each job with reference SQL equals that SQL run by DuckDB over the sf0.01 tables."""

from __future__ import annotations

import pytest

from casewise.plans.sql import reference_sql
from tests.conftest import data_root
from tests.oracle import compare, duckdb_frame

ORDERED = {"order_events"}


def job_functions():
    from casewise.plans import registry

    return registry.JOBS


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = str(data_root() / folder)
    jobs = job_functions()
    assert name in jobs, f"no job named {name}"
    expected = duckdb_frame(data_dir, reference_sql()[name])
    compare(jobs[name](spark, data_dir), expected, ordered=name in ORDERED)
