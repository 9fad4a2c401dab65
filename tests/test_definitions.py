"""Tests that jobs with exact results match their SQL definitions."""

import pyarrow as pa
import pytest
from roomloom.jobs import JOB_GROUPS, JOBS
from tests.comparing import assert_same_rows

APPROXIMATE_JOBS = {job.__name__ for job in JOB_GROUPS["statistics"]} | {
    "embed_files_with_model"
}
EXACT_JOBS = [name for name in JOBS if name not in APPROXIMATE_JOBS]


@pytest.mark.parametrize(
    "other", [["a", "b"], ["a", "b", "b"], ["a", "a", None], [1, 1, 2]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": ["a", "a", "b"]}), pa.table({"x": other}))
