"""Fault injection for simulating a job failure when a snapshot is published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillroll.sources.snapshots import Snapshot


@contextmanager
def stopped(after_publishing: bool = False) -> Iterator[None]:
    """Fail the enclosed job once all its data is written, just before or just after it publishes the snapshot."""
    original_publish = Snapshot.publish

    def failing_publish(snapshot: Snapshot) -> None:
        if after_publishing:
            original_publish(snapshot)
        raise RuntimeError("stopped by the test")

    with patch.object(Snapshot, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
