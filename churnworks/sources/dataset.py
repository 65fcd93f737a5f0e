"""An archive of the shop's source data, stored as a folder of Parquet tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS, Feed

# Session config key for the reporting as-of date. The default matches the sample data.
AS_OF_SETTING = "spark.churnworks.asOf"
DEFAULT_AS_OF = "2025-07-01"

LINES_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp_ntz"
CONTACTS_SCHEMA = (
    "campaign string, user_id string, contacted boolean, sent_at timestamp_ntz"
)


def raw_table(feed: Feed) -> str:
    return f"raw_{feed.name}"


def lines_table(feed: Feed) -> str:
    return f"{feed.name.removesuffix('s')}_file_lines"


@dataclass(frozen=True)
class Dataset:
    """The archive under `path`.

    It contains each feed's records with their landing time (`raw_users`, ...), the unparsed
    lines of source files (`user_file_lines`, ...) and the model registry (`model_versions`,
    `model_terms`, `model_aliases`), each stored as `<name>.parquet`. It may also contain the
    retention campaign log (`campaign_contacts`).
    """

    spark: SparkSession
    path: str

    @property
    def as_of(self) -> date:
        """The day after the archived activity ends."""
        return date.fromisoformat(self.spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))

    def table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def add_table(self, name: str, df: DataFrame) -> None:
        """Write a new table to the archive. The table must not already exist."""
        df.write.parquet(f"{self.path}/{name}.parquet")

    def raw(self, feed: Feed) -> DataFrame:
        schema = StructType(list(feed.schema)).add("landed_at", "timestamp_ntz")
        return self.table(raw_table(feed), schema)

    def lines(self, feed: Feed) -> DataFrame:
        return self.table(lines_table(feed), LINES_SCHEMA)

    @property
    def feeds(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    @property
    def users(self) -> DataFrame:
        return self.raw(USERS)

    @property
    def orders(self) -> DataFrame:
        return self.raw(ORDERS)

    @property
    def events(self) -> DataFrame:
        return self.raw(EVENTS)

    @property
    def campaign_contacts(self) -> DataFrame:
        return self.table("campaign_contacts", CONTACTS_SCHEMA)
