"""Every job with reference SQL, on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import data_root
from timeledger.plans import jobs
from timeledger.sql import reference_sql, reference_sql_names

NAMES = [n for n in reference_sql_names() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_job_on_odd_tables(spark, name):
    folder = os.path.join(data_root(), "odd")
    assert_matches_sql(getattr(jobs, name)(spark, folder), reference_sql(name), folder)
