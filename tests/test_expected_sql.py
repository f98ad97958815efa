"""Each job against its plain-SQL statement of the expected result, on the
smallest tables and on the small tables with NULLs, repeats and odd keys."""

import pytest

from contrail.plans import jobs
from contrail.plans.expected_sql import BY_JOB
from tests.compare import mismatch
from tests.conftest import data_dir

SLOW = {"snapshots_to_dataset", "profile_flight_data"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_statement(spark, name, scale):
    tables = data_dir(scale)
    problem = mismatch(getattr(jobs, name)(spark, tables), BY_JOB[name], tables, digits=7)
    assert problem is None, f"{name} on {scale}: {problem}"
