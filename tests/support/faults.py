"""Fault injection helpers that simulate crashes around commits and corrupt files."""

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from ratebook.sources.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def crash_before_commit(number: int = 1) -> AbstractContextManager:
    """Crash on the n-th commit in the `with` block, after its tables are written but before they are visible."""
    return _crash_at_commit(number, publish=False)


def crash_after_commit(number: int = 1) -> AbstractContextManager:
    """Crash immediately after the n-th commit in the `with` block becomes visible."""
    return _crash_at_commit(number, publish=True)


@contextmanager
def _crash_at_commit(number: int, publish: bool) -> Iterator[None]:
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = name.startswith("_commits/") and next(commit_counter) == number
        if publish or not should_crash:
            original_create_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash

    with patch.object(Folder, "create_text", create_text_or_crash):
        yield


def corrupt_files(files: Iterable[Path]) -> int:
    """Overwrite files with invalid Parquet data so that any job reading them fails. Return the file count."""
    return len([file.write_bytes(b"not Parquet") for file in files])
