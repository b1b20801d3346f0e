"""Fault injection for testing that an interrupted job resumes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ridelens.sources.files import Folder


@contextmanager
def stopping_before_commit_of(table: str) -> Iterator[None]:
    """Inject and expect a failure after rows are written to ``table`` but before the commit."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if str(folder._path).removesuffix("/manifests").endswith(f"/{table}"):
            raise OSError("stopped by the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
