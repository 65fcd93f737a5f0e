"""Replace entire folders of plain files while keeping their paths stable."""

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrameWriter

from churnworks.session import run_concurrently
from churnworks.sources.commits import CommitLog
from churnworks.sources.folders import Folder

_swap_lock = threading.Lock()


class FolderSwapper:
    """Replaces the folders directly under `root` using a staged swap.

    New files are fully staged next to the live folders and then swapped in, so a job can replace a
    folder that it reads. An interrupted swap, even one that failed mid-move, is completed as soon
    as a reader requests a folder. Replaced files are retained under `<root>/_swaps`.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._swaps = CommitLog(root / "_swaps")

    @property
    def swap_no(self) -> int | None:
        """A version that increases on each replacement; None before the first."""
        return max(self._swaps.live(), default=None)

    def current(self, name: str) -> Folder:
        """Complete any pending swap and return the named folder at its latest committed version."""
        self._finish_swap()
        return self.root / name

    def replace(
        self, writers: Mapping[str, DataFrameWriter], subfolder: str = ""
    ) -> None:
        """Replace each named folder with one containing its writer's output in `subfolder`."""

        def write_staged(name: str) -> None:
            writer = writers[name].option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.save((swap_folder / "incoming" / name / subfolder).path)

        self._finish_swap()
        with self._swaps.commit(replaces=True) as swap_folder:
            run_concurrently(self.root.spark, write_staged, writers)
        self._finish_swap()

    def _finish_swap(self) -> None:
        with _swap_lock:
            if (number := self.swap_no) is None:
                return
            swap_folder = self._swaps.folder_of(number)
            staged_folders = (swap_folder / "incoming").subfolders()
            # Move all old folders out before moving any new one in, so versions are never mixed.
            if staged_folders and not (swap_folder / "cleared").exists():
                for staged in staged_folders:
                    _move_to_replaced(self.root / staged.name, swap_folder)
                swap_folder.create_marker("cleared")
            for staged in staged_folders:
                _move_missing_files(staged, self.root / staged.name)
                _move_to_replaced(staged, swap_folder)


def _move_to_replaced(folder: Folder, swap_folder: Folder) -> None:
    if folder.exists():
        folder.move_to(swap_folder / "replaced" / folder.name / uuid.uuid4().hex)


def _move_missing_files(source: Folder, target: Folder) -> None:
    """Move files missing from `target`. Object stores move by copying, so a move can be partial."""
    if not target.exists():
        source.move_to(target)
    elif source.is_folder():
        for name in source.names():
            _move_missing_files(source / name, target / name)
