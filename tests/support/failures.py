"""Fault injection for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stockloom.sources.folders import Folder


@contextmanager
def crash_before_commit(table: str, number: int) -> Iterator[None]:
    """Inject and expect a crash between writing and committing batch or run `number` of `table`."""
    original_rename = Folder.rename

    def failing_rename(folder: Folder, draft: str, name: str) -> None:
        if folder.path.endswith(f"/{table}") and name.endswith(f"={number}"):
            raise OSError("simulated crash")
        original_rename(folder, draft, name)

    with patch.object(Folder, "rename", failing_rename), pytest.raises(
        Exception, match="simulated"
    ):
        yield
