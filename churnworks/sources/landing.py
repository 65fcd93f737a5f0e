"""The landing zone: one folder of JSON or CSV files for each feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter

from churnworks.schemas import Feed
from churnworks.sources.folders import Folder
from churnworks.sources.swaps import FolderSwapper

# Read and write options that round-trip every value, including embedded line breaks.
FILE_OPTIONS = {
    "json": {"ignoreNullFields": "true"},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Subfolder for files the landing zone writes with these options. External files must not go here.
INTERNAL_FILES_DIR = "churnworks-landed"


def is_internal_file(path: Column) -> Column:
    return path.contains(f"{INTERNAL_FILES_DIR}/")


def has_only_internal_files(folder: Folder) -> bool:
    return folder.names() == [INTERNAL_FILES_DIR]


class LandingZone:
    """The folders `<root>/users`, `<root>/orders` and `<root>/events`."""

    def __init__(self, root: Folder):
        self.root = root
        self._folders = FolderSwapper(root)

    def folder(self, feed: Feed) -> Folder:
        return self._folders.current(feed.name)

    @property
    def landing_no(self) -> int | None:
        """A version that increases on each replacement; None if only external files have landed."""
        return self._folders.swap_no

    def read(self, feed: Feed) -> DataFrame:
        """Read a feed's records, assuming well-formed files; otherwise use `arrivals`."""
        reader = self.root.spark.read.format(feed.file_format).schema(feed.schema)
        reader = reader.options(
            **FILE_OPTIONS[feed.file_format], recursiveFileLookup="true"
        )
        return reader.load(self.folder(feed).path)

    def holds_records(self, feed: Feed) -> bool:
        return self.folder(feed).exists() and not self.read(feed).isEmpty()

    def land(
        self,
        feed_dfs: Mapping[Feed, DataFrame],
        reset: bool = False,
        files: int | None = None,
    ) -> bool:
        """Replace all feed folders if `reset` is set or any has no records; return True if so."""
        if not reset and all(self.holds_records(feed) for feed in feed_dfs):
            return False
        self.replace(feed_dfs, files)
        return True

    def replace(
        self, feed_dfs: Mapping[Feed, DataFrame], files: int | None = None
    ) -> None:
        """Replace the given feeds' folders, writing `files` files each or one per partition.

        The DataFrames may read from those same folders. A failure leaves the old or the new data.
        """
        writers = {feed.name: _writer(feed, feed_dfs[feed], files) for feed in feed_dfs}
        self._folders.replace(writers, INTERNAL_FILES_DIR)


def _writer(feed: Feed, df: DataFrame, files: int | None) -> DataFrameWriter:
    output_df = df.select(feed.columns)
    writer = (output_df.repartition(files) if files else output_df).write
    return writer.format(feed.file_format).options(**FILE_OPTIONS[feed.file_format])
