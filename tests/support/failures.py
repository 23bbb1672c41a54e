"""Fault injection for simulating a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from dealhouse.sources.locations import Location


@contextmanager
def stop_at_write(table: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure into the next write to ``table`` once its files are on disk, and assert that the job raises."""
    original_rename = Location.rename

    def rename_or_fail(source: Location, target: Location) -> None:
        should_fail = f"/{table}/" in target.qualified()
        if after_publishing or not should_fail:
            original_rename(source, target)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Location, "rename", rename_or_fail)
        yield
