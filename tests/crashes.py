"""Fault injection helpers that simulate a job crashing at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from hooplake.sources.warehouse import Table, Version


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(*tables: Table) -> Iterator[None]:
    """Raise ``SimulatedCrash`` after a change to any of the tables is written but before it is committed."""
    original_publish = Table.publish
    crash_paths = {str(table.data) for table in tables}

    def publish_or_crash(table: Table, version: Version) -> None:
        if str(table.data) in crash_paths:
            raise SimulatedCrash(f"stopped at {table}")
        original_publish(table, version)

    with patch.object(Table, "publish", publish_or_crash):
        yield
