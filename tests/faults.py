"""Fault injection for simulating a job failure during a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from starwright.sources.files import Folder


@contextmanager
def stopped_at_commit(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure in the n-th commit, once all files are written, just before or after publishing."""
    original_create_text = Folder.create_text
    commit_attempts = []

    def create_text_or_fail(folder: Folder, name: str, text: str) -> bool:
        commit_attempts.append(name)
        if len(commit_attempts) != number:
            return original_create_text(folder, name, text)
        if published:
            original_create_text(folder, name, text)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
