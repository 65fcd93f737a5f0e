"""Bronze: an append-only copy of every record that arrived in a feed's landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name
from churnworks.schemas import Feed
from churnworks.sources.arrivals import parse_arrivals
from churnworks.sources.commits import BatchName, CommitLog
from churnworks.sources.folders import Folder
from churnworks.sources.tables import TARGET_FILE_BYTES, Table
from churnworks.sources.warehouse import Warehouse
from churnworks.streaming.runner import run_available_now


class BronzeTable:
    """The `bronze_<feed>` table, with rejected lines exposed as `bronze_<feed>_rejected`.

    Both are stored together, so each batch is parsed once and written in a single commit. The data
    and the checkpoint of ingested files form one generation. A full refresh loads a new generation
    and switches to it on completion, so the data and checkpoint always stay consistent.

    In addition to the feed's columns, `new_fields` maps the name of each undeclared field to its
    raw JSON text.
    """

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.warehouse = warehouse
        self.feed = feed
        self.name = f"bronze_{feed.name}"
        self.rejected_name = f"{self.name}_rejected"
        self._generations = CommitLog(warehouse.root / self.name / "generations")

    def ingest(
        self,
        arrivals: DataFrame,
        full_refresh: bool = False,
        source: Folder | None = None,
    ) -> None:
        """Ingest all unprocessed files from a `read_arrivals` stream, then stop.

        A full refresh discards the existing rows and checkpoint and reloads the landing folder.
        Passing that folder as `source` can save a scan of its files; see `parse_arrivals`.
        """
        if full_refresh:
            with self._generations.commit(replaces=True) as generation:
                self._load(arrivals, generation, source)
        else:
            self._load(arrivals, self._live_generation(), source)
        self.publish()

    def backfill(self, records: DataFrame, name: str) -> None:
        """Append raw records, e.g. historical data, with their `landed_at`. Idempotent per `name`."""
        arrivals = records.select(
            *self.feed.columns,
            F.lit(None).cast("map<string, string>").alias("new_fields"),
            "landed_at",
            F.lit(name).alias("file_name"),
            F.lit(None).cast("string").alias("rejected_line"),
        )
        self.store_batch(self.lines(), arrivals, f"backfill {name}")
        self.publish()

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files left by frequent runs without changing the rows or checkpoint."""
        self.lines().compact(file_bytes)
        self.publish()

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each live data file."""
        commits = self.lines().commits
        return [
            size
            for n in commits.live()
            for size in commits.folder_of(n).data_file_sizes()
        ]

    def store_batch(self, table: Table, arrivals: DataFrame, batch: BatchName) -> None:
        """Append one batch of arrivals idempotently."""
        table.append(arrivals, batch)

    def publish(self) -> None:
        """Update both catalog views to point at the data stored so far."""
        source = self.lines().sql_source()
        columns = ", ".join(map(sql_name, [*self.feed.columns, "new_fields"]))
        self.warehouse.define_view(
            self.name, f"SELECT {columns} FROM {source} WHERE rejected_line IS NULL"
        )
        self.warehouse.define_view(
            self.rejected_name,
            f"SELECT file_name, rejected_line FROM {source} WHERE rejected_line IS NOT NULL",
        )

    def read(self) -> DataFrame:
        return self.raw().drop("landed_at")

    def raw(self) -> DataFrame:
        """Return the records with `landed_at`, as input for snapshots and incremental tables."""
        return (
            self._stored()
            .filter("rejected_line IS NULL")
            .select(*self.feed.columns, "landed_at")
        )

    def rejected_lines(self) -> DataFrame:
        return (
            self._stored()
            .select("file_name", "rejected_line")
            .dropna(subset="rejected_line")
        )

    def lines(self) -> Table:
        """Return the underlying table of records and rejected lines."""
        return _get_lines_table(self._live_generation())

    def _stored(self) -> DataFrame:
        return self.lines().read()

    def _load(
        self, arrivals: DataFrame, generation: Folder, source: Folder | None
    ) -> None:
        def write_batch(batch_df: DataFrame, batch: BatchName) -> None:
            self.store_batch(
                _get_lines_table(generation),
                parse_arrivals(batch_df, self.feed, source),
                batch,
            )

        run_available_now(arrivals, generation, write_batch)

    def _live_generation(self) -> Folder:
        if not self._generations.live():
            with self._generations.commit(replaces=True) as generation:
                generation.create()
        return self._generations.folder_of(self._generations.live()[-1])


def _get_lines_table(generation: Folder) -> Table:
    return Table(generation / "lines")
