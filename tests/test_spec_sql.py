"""Every job that has specification SQL returns exactly what the SQL states.

Runs on the sf0.01 sample and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from gridspark.plans import catalog
from gridspark.plans.spec_sql import available, sql_for
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_specification_sql(spark, job, folder):
    base = data_dir(folder)
    df = catalog.JOBS[job](spark, base)
    actual = [tuple(r) for r in df.collect()]
    con = duck(base)
    result = con.execute(sql_for(job))
    names = [d[0] for d in result.description]
    expected = [tuple(r) for r in result.fetchall()]
    assert df.columns == names
    assert_same_rows(actual, expected)
