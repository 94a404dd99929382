"""Every job with a reference SQL query must match its columns, types and rows exactly."""

from __future__ import annotations

import pytest

from stockval.cli import JOBS
from stockval.plans.sql import list_defined_jobs
from tests.compare import assert_matches_reference

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.parametrize("job", list_defined_jobs()),
]


def test_matches_reference_on_sample_data(spark, sample_dir, job):
    rows_compared = assert_matches_reference(
        JOBS[job](spark, sample_dir), job, sample_dir
    )
    assert rows_compared > 0


def test_matches_reference_on_edge_cases_with_slicing(slicing_spark, awkward_dir, job):
    rows_compared = assert_matches_reference(
        JOBS[job](slicing_spark, awkward_dir), job, awkward_dir
    )
    assert rows_compared > 0
