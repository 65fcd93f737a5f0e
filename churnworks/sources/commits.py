"""Atomic writes on a plain file system.

Each write goes to a new numbered folder and is committed by creating an empty marker file. An
interrupted job therefore has no visible effect, and a job can read the data it is about to replace.
Nothing is overwritten or deleted, so active readers are unaffected; `obsolete_folders` lists what a
retention job can delete. Each log supports one writer at a time.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from churnworks.sources.folders import Folder

type BatchName = int | str

_MARKERS_DIR = "_commits"
_RETAINED = "_kept"
_FOLDER_PREFIX = "commit_no="


class Commit(NamedTuple):
    number: int
    replaces: bool
    batch: str


class CommitLog:
    """A log of the committed writes in one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._markers = folder / _MARKERS_DIR

    @contextmanager
    def commit(
        self, batch: BatchName = "", replaces: bool = False, but: Sequence[int] = ()
    ) -> Iterator[Folder]:
        """Yield a new folder to write to, and commit it if the block exits without an error.

        If `replaces` is set, the commit supersedes all earlier commits except those in `but`;
        otherwise it appends to them.
        """
        used_numbers = [
            *self._attempts(),
            *(commit.number for commit in self._commits()),
        ]
        number = max(used_numbers, default=0) + 1
        yield self.folder_of(number)
        for retained_number in but:
            (self.folder_of(number) / _RETAINED).create_marker(str(retained_number))
        mode = "replace" if replaces else "add"
        self._markers.create_marker(
            f"{number:010d}-{mode}-{quote(str(batch), safe='')}"
        )

    def live(self) -> list[int]:
        """Return the numbers of the commits that have not been superseded, oldest first."""
        commits = self._commits()
        start = max((commit.number for commit in commits if commit.replaces), default=0)
        retained = (
            map(int, (self.folder_of(start) / _RETAINED).names()) if start > 1 else []
        )
        return sorted(
            [
                *retained,
                *(commit.number for commit in commits if commit.number >= start),
            ]
        )

    def number_of(self, batch: BatchName) -> int | None:
        """Return the commit number of a batch, or None if it has not been committed."""
        return next(
            (commit.number for commit in self._commits() if commit.batch == str(batch)),
            None,
        )

    def folder_of(self, number: int) -> Folder:
        return self.folder / f"{_FOLDER_PREFIX}{number}"

    def obsolete(self) -> list[Folder]:
        """Return folders of superseded commits and of incomplete writes before the last commit."""
        live = self.live()
        earlier_attempts = [
            number for number in self._attempts() if live and number < live[-1]
        ]
        return [
            self.folder_of(number)
            for number in sorted(set(earlier_attempts) - set(live))
        ]

    def _commits(self) -> list[Commit]:
        markers = (name.split("-", 2) for name in self._markers.names())
        return [
            Commit(int(number), mode == "replace", unquote(batch))
            for number, mode, batch in markers
        ]

    def _attempts(self) -> list[int]:
        names = [
            name for name in self.folder.names() if name.startswith(_FOLDER_PREFIX)
        ]
        return [int(name.removeprefix(_FOLDER_PREFIX)) for name in names]


def obsolete_folders(root: Folder) -> Iterator[Folder]:
    """Recursively yield the folders under `root` that new readers will no longer access."""
    obsolete = CommitLog(root).obsolete() if (root / _MARKERS_DIR).exists() else []
    yield from obsolete
    for child in root.subfolders():
        if child not in obsolete:
            yield from obsolete_folders(child)
