"""Every job that has reference SQL returns exactly the rows of that SQL."""

import os

import pytest

from presswatch import jobs
from presswatch.testing import differences

NAMES = sorted(jobs.ORACLE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    n_got, n_want, extra, missing = differences(df, folder, jobs.ORACLE_SQL[name])
    assert not extra and not missing, (n_got, n_want, extra, missing)
