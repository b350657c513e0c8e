"""Every job with reference SQL returns the same rows as the SQL run in DuckDB.

Run on the smallest folder and on the 'odd' folder, whose tables carry nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

from conftest import folder_or_skip

import pytest

from compare import diff_rows, duckdb_rows
from lexpulse.plans import jobs
from lexpulse.plans.reference_sql import available, reference_sql

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = folder_or_skip(data_root, folder)
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    df = getattr(jobs, name)(spark, data_dir)
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert diff_rows(expected, actual) == []


def test_every_reference_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
