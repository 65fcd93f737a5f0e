"""Parquet tables with atomic, idempotent writes.

A write can be tagged with a batch name. Batches that are already committed are skipped, so an
interrupted job can safely be rerun.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnworks.functions.sql_text import sql_name
from churnworks.operators.joins import lookup_join, bloom_semi_join, skew_lookup_join
from churnworks.sources.commits import BatchName, CommitLog
from churnworks.sources.folders import Folder

TARGET_FILE_BYTES = 128 * 2**20
# Number of batches between compactions of a job's internal tables.
COMPACT_EVERY = 16


class Table:
    """A Parquet table in a folder, supporting appends and full overwrites."""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.commits = CommitLog(folder)
        self._partition_by = list(partition_by)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self.commits.live())

    def has(self, batch: BatchName) -> bool:
        return self.commits.number_of(batch) is not None

    def append(self, df: DataFrame, batch: BatchName) -> None:
        self._write(df, batch, replaces=False)

    def replace(self, df: DataFrame, batch: BatchName = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, batch, replaces=True)

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, least_commits: int = 1
    ) -> None:
        """Compact commits whose files average under half of `file_bytes` into files of that size.

        This is a no-op until there are `least_commits` such commits. Rows, batch names and the
        files of other commits are unchanged.
        """
        if self._partition_by:
            raise ValueError("only a table without partitions can be compacted")
        if len(live := self.live_commits()) < least_commits:
            return
        sizes_by_commit = {
            number: self.commits.folder_of(number).data_file_sizes() for number in live
        }
        candidates = [
            n
            for n, sizes in sizes_by_commit.items()
            if 2 * sum(sizes) < file_bytes * len(sizes)
        ]
        file_sizes = [size for number in candidates for size in sizes_by_commit[number]]
        if len(candidates) >= least_commits and len(file_sizes) > 1:
            compacted_df = self.read_commits(candidates).coalesce(
                max(sum(file_sizes) // file_bytes, 1)
            )
            self.replace_commits(candidates, compacted_df.drop("commit_no"))

    def replace_commits(self, numbers: Sequence[int], df: DataFrame) -> None:
        """Atomically replace the given commits with `df`."""
        retained = sorted(set(self.live_commits()) - set(numbers))
        with self.commits.commit(replaces=True, but=retained) as target:
            df.write.partitionBy(*self._partition_by).parquet(target.path)

    def read(self) -> DataFrame:
        return self.read_commits(self.live_commits()).drop("commit_no")

    def read_batch(self, batch: BatchName) -> DataFrame:
        return self.read_commits([self.commits.number_of(batch)]).drop("commit_no")

    def read_with_related(
        self, batch: BatchName, filter_related: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a batch, plus the rows that `filter_related` selects from all other batches."""
        number = self.commits.number_of(batch)
        other_commits = [other for other in self.live_commits() if other != number]
        df = self.read_commits([number])
        if other_commits:
            df = df.unionByName(filter_related(self.read_commits(other_commits)))
        return df.drop("commit_no")

    def read_commits(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given commits, including the `commit_no` column."""
        reader = self.folder.spark.read.option("basePath", self.folder.path)
        if self._schema is not None:
            reader = reader.schema(
                StructType(list(self._schema)).add("commit_no", "integer")
            )
        return reader.parquet(
            *(self.commits.folder_of(number).path for number in numbers)
        )

    def live_commits(self) -> list[int]:
        numbers = self.commits.live()
        if not numbers:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return numbers

    def sql_source(self) -> str:
        """Return a SQL FROM clause expression that reads the currently committed rows."""
        numbers = self.live_commits()
        if len(numbers) == 1:
            return f"parquet.{sql_name(self.commits.folder_of(*numbers).path)}"
        return (
            f"(SELECT * EXCEPT (commit_no) FROM parquet.{sql_name(self.folder.path)} "
            f"WHERE commit_no IN ({', '.join(map(str, numbers))}))"
        )

    def _write(self, df: DataFrame, batch: BatchName, replaces: bool) -> None:
        if batch == "" or not self.has(batch):
            with self.commits.commit(batch, replaces) as target:
                df.write.partitionBy(*self._partition_by).parquet(target.path)
        self._schema = df.schema


class KeyedTable:
    """A merge-on-read table in which each batch replaces all earlier rows with the same keys.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Current rows are resolved at read time. After `compact_every` upserts, the delta commits are
    compacted into one. They are merged into the base commit only once they reach half its size,
    which keeps rewrite cost proportional to the changes. Null is treated as a regular key value.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], compact_every: int = COMPACT_EVERY
    ):
        self.keys = list(keys)
        self._compact_every = compact_every
        self._stored = Table(folder)

    def exists(self) -> bool:
        return self._stored.exists()

    def has(self, batch: BatchName) -> bool:
        return self._stored.has(batch)

    def upsert(self, df: DataFrame, batch: BatchName) -> None:
        self._stored.append(df, batch)
        base, *deltas = self._stored.live_commits()
        if len(deltas) >= self._compact_every:
            needs_full_compaction = 2 * sum(
                map(self._bytes_of, deltas)
            ) >= self._bytes_of(base)
            to_compact = [base, *deltas] if needs_full_compaction else deltas
            self._stored.replace_commits(to_compact, self._current(to_compact))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the keys present in `only`.

        Rows with other keys are filtered out at scan time to avoid shuffling them.
        """
        numbers = self._stored.live_commits()
        if only is None:
            return self._current(numbers)
        candidates_df = bloom_semi_join(
            self._stored.read_commits(numbers), only, self.keys
        )
        latest_commits_df = lookup_join(
            self._last_changes(candidates_df),
            only.select(self.keys).distinct(),
            self.keys,
        )
        return skew_lookup_join(
            candidates_df, latest_commits_df, [*self.keys, "commit_no"], "semi"
        ).drop("commit_no")

    def read_batch(self, batch: BatchName) -> DataFrame:
        """Read the rows written by a batch, including any that have since been superseded."""
        return self._stored.read_batch(batch)

    def _current(self, numbers: Sequence[int]) -> DataFrame:
        df = self._stored.read_commits(numbers)
        if deltas := numbers[1:]:
            changes_df = self._last_changes(self._stored.read_commits(deltas))
            changes_df = changes_df.withColumnRenamed("commit_no", "changed_in")
            df = skew_lookup_join(df, changes_df, self.keys, "left")
            df = df.filter("changed_in IS NULL OR changed_in = commit_no")
        return df.drop("commit_no", "changed_in")

    def _last_changes(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(F.max("commit_no").alias("commit_no"))

    def _bytes_of(self, number: int) -> int:
        return sum(self._stored.commits.folder_of(number).data_file_sizes())
