"""A write-ahead log of each job run's planned work and completion status."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any, NamedTuple

from retailflow.sources.files import FileSystemClient


class JournalEntry(NamedTuple):
    """One job run and the metadata recorded at its start and end. Numbering starts at 1."""

    number: int
    details: dict[str, Any]
    finished: bool


INITIAL_ENTRY = JournalEntry(0, {}, True)


class Journal:
    """A run log with two JSON marker files per entry, written before and after the work."""

    def __init__(self, fs_client: FileSystemClient, folder: str) -> None:
        self._files = fs_client
        self._folder = folder

    def begin(self, **details: Any) -> JournalEntry:
        """Write the start marker for a new run and return its entry."""
        entry = JournalEntry(self._count() + 1, details, False)
        self._files.write_text(self._marker(entry.number, "begun"), json.dumps(details))
        return entry

    def finish(self, entry: JournalEntry, **details: Any) -> None:
        """Write the completion marker for `entry`."""
        self._files.write_text(self._marker(entry.number, "done"), json.dumps(details))

    def latest(self) -> JournalEntry:
        """Return the latest entry, whether or not it has finished."""
        return self._step(self._count())

    def last_finished(self) -> JournalEntry:
        """Return the latest finished entry."""
        entry = self.latest()
        while not entry.finished:
            entry = self._step(entry.number - 1)
        return entry

    def after(self, number: int) -> list[JournalEntry]:
        """Return all entries after the given entry number."""
        return [self._step(n) for n in range(number + 1, self._count() + 1)]

    def _step(self, number: int) -> JournalEntry:
        if number == 0:
            return INITIAL_ENTRY
        details = json.loads(self._files.read_text(self._marker(number, "begun")))
        finished = self._files.exists(self._marker(number, "done"))
        if finished:
            details |= json.loads(self._files.read_text(self._marker(number, "done")))
        return JournalEntry(number, details, finished)

    def _count(self) -> int:
        """Count entries by binary search, as streaming writes too many markers to list per batch."""

        def is_unused(number: int) -> bool:
            return not self._files.exists(self._marker(number, "begun"))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def _marker(self, number: int, status: str) -> str:
        return f"{self._folder}/{number:09d}-{status}.json"
