"""Schemas for the shop's three source feeds, and the feature columns available to churn models."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class Feed:
    """A file-based source feed, with its format, schema and key columns."""

    name: str
    file_format: str
    schema: StructType
    id_column: str
    user_column: str
    time_columns: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def number_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == _NUMBER]


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_TEXT = StringType()
_NUMBER = DoubleType()
_FLAG = BooleanType()

USERS = Feed(
    name="users",
    file_format="json",
    schema=_schema(
        id=_TEXT,
        firstname=_TEXT,
        lastname=_TEXT,
        email=_TEXT,
        address=_TEXT,
        canal=_TEXT,
        country=_TEXT,
        creation_date=_TEXT,
        last_activity_date=_TEXT,
        gender=_NUMBER,
        age_group=_NUMBER,
        churn=_FLAG,
    ),
    id_column="id",
    user_column="id",
    time_columns=("creation_date", "last_activity_date"),
)

ORDERS = Feed(
    name="orders",
    file_format="json",
    schema=_schema(
        user_id=_TEXT,
        id=_TEXT,
        transaction_date=_TEXT,
        item_count=_NUMBER,
        amount=_NUMBER,
    ),
    id_column="id",
    user_column="user_id",
    time_columns=("transaction_date",),
)

EVENTS = Feed(
    name="events",
    file_format="csv",
    schema=_schema(
        user_id=_TEXT,
        event_id=_TEXT,
        platform=_TEXT,
        date=_TEXT,
        action=_TEXT,
        session_id=_TEXT,
        url=_TEXT,
    ),
    id_column="event_id",
    user_column="user_id",
    time_columns=("date",),
)

FEEDS = (USERS, ORDERS, EVENTS)

# Model features and their SQL types, shared by training and scoring.
FEATURE_TYPES = {
    "age_group": "int",
    "canal": "string",
    "country": "string",
    "gender": "int",
    "order_count": "bigint",
    "total_amount": "bigint",
    "total_item": "bigint",
    "platform": "string",
    "event_count": "bigint",
    "session_count": "bigint",
    "days_since_creation": "int",
    "days_since_last_activity": "int",
    "days_last_event": "int",
}
FEATURES = tuple(FEATURE_TYPES)
TEXT_FEATURES = tuple(name for name in FEATURES if FEATURE_TYPES[name] == "string")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in TEXT_FEATURES)
LABEL = "churn"
