"""Fault injection for testing job recovery."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from clubstats.sources.folders import HadoopDirectory


@contextmanager
def stopped_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between the data write and manifest commit of ``table``, and assert that the job raises.

    The first ``after`` commits to that table succeed.
    """
    original_publish = HadoopDirectory.publish
    committed = []

    def failing_publish(directory: HadoopDirectory, name: str, content: bytes) -> None:
        if directory.uri.endswith(f"/{table}/_manifest"):
            if len(committed) == after:
                raise OSError("stopped by the test")
            committed.append(name)
        original_publish(directory, name, content)

    with mock.patch.object(HadoopDirectory, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
