"""Helpers for simulating a job crash at a specific point."""

from contextlib import contextmanager

import pytest

from orderloom.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def _simulate_crash_in(method_name, should_crash):
    original = getattr(Warehouse, method_name)

    def patched_method(warehouse, table, arg, *args):
        if should_crash(table, arg):
            raise SimulatedCrash("stopped on purpose")
        return original(warehouse, table, arg, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Warehouse, method_name, patched_method)
        yield


def stopped_before_writing(target_table):
    """Crash the enclosed job just before it writes rows to the target table."""
    return _simulate_crash_in("_writer", lambda table, _: table is target_table)


def stopped_after_writing(target_table):
    """Crash the enclosed job after it writes the target table but before it records the write."""
    return _simulate_crash_in(
        "stamp", lambda table, batch_id: table is target_table and batch_id
    )
