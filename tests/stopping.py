"""Simulate a job crash after its output is written but before it is committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from roomloom.sources import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_commit_to(table: str) -> Iterator[list[str]]:
    """Inject and expect a crash on commit to ``table``; yield the table names of attempted commits."""
    original_rename = filesystem.rename
    attempted_tables = []

    def rename_or_crash(spark, path, target):
        table_name = target.partition("/commits/")[0].rpartition("/")[2]
        if not table_name.startswith("_"):
            attempted_tables.append(table_name)
        if table_name == table:
            raise SimulatedCrash(target)
        original_rename(spark, path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "rename", rename_or_crash)
        yield attempted_tables
