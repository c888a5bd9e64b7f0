"""Each job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches
from tillroll.plans import registry
from tillroll.plans.reference_sql import available, reference_sql


@pytest.mark.parametrize("job", available())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference(spark, data_root, job, folder):
    source = os.path.join(data_root, folder)
    df = registry.JOBS[job](spark, source)
    assert_matches(df, reference_sql(job), source)
