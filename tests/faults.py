"""Fault injection for testing recovery from interrupted writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from showshelf.sources.folders import Folder


@contextmanager
def stopped_while_writing(name: str) -> Iterator[None]:
    """Inject a failure between writing and committing ``name``, and expect the block to raise."""
    original_write_text = Folder.write_text

    def failing_write_text(folder: Folder, file: str, text: str) -> None:
        if folder.path.endswith(f"/{name}"):
            raise OSError("stopped on purpose")
        original_write_text(folder, file, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", failing_write_text)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
