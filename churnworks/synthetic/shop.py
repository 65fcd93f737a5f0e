"""Synthetic user, order and event feeds for an online shop, at any scale.

Every value is derived from a hash of the seed and the row's `key`. The output for a given seed is
therefore deterministic across clusters and task retries, and a customer's orders and events are
generated directly from the customer row, without a join or a list of ids.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnworks.functions import draws
from churnworks.functions.times import DAY, format_time, start_of_month, parse_time
from churnworks.layers.labels import label_users
from churnworks.operators.fanout import fan_out
from churnworks.operators.frames import create_local_df
from churnworks.schemas import EVENTS, ORDERS, USERS, Feed

# Values of the categorical columns, with their sampling weights.
CHANNELS = {"WEBAPP": 0.5, "MOBILE": 0.1, "PHONE": 0.3, None: 0.01}
PLATFORMS = {"ios": 0.5, "android": 0.1, "other": 0.3, None: 0.01}
ACTIONS = {"view": 0.5, "log": 0.1, "click": 0.3, None: 0.01}
COUNTRIES = {"FR": 1, "USA": 1, "SPAIN": 1}

MISSING_ID_FRACTION = 0.02
EVENTS_PER_ORDER = 4
SITE = "https://store.example/"

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnrstv" for vowel in "aeiou"]


def growing_cohorts(spark: SparkSession, as_of: date, scale: float = 1.0) -> DataFrame:
    """Return (first_day, days, size) for a small early cohort and 23 growing 30-day sign-up cohorts.

    At scale 1 the cohorts total 101,333 customers.
    """
    early = (date(2012, 1, 1), (date(2016, 1, 1) - date(2012, 1, 1)).days, 133)
    recent = [
        (as_of - timedelta(days=30 * (24 - n)), 30, 2_000 + 200 * n)
        for n in range(1, 24)
    ]
    rows = [
        (first_day, days, round(size * scale))
        for first_day, days, size in [early, *recent]
    ]
    return create_local_df(spark, rows, "first_day date, days int, size bigint")


def observed_cohorts(users: DataFrame) -> DataFrame:
    """Return (first_day, days, size) per sign-up month, counting each id once in its earliest month."""
    first_day = F.min(start_of_month(parse_time("creation_date"))).alias("first_day")
    signup_months = users.groupBy("id").agg(first_day).dropna()
    cohort_sizes = signup_months.groupBy("first_day").agg(F.count("*").alias("size"))
    return cohort_sizes.select(
        "first_day", F.day(F.last_day("first_day")).alias("days"), "size"
    )


def existing_customers(users: DataFrame) -> DataFrame:
    """Return (id, key) for each distinct id in the raw users, as input for generating activity."""
    return users.select("id").dropna().distinct().withColumn("key", F.xxhash64("id"))


@dataclass(frozen=True)
class ShopDataGenerator:
    """Generator of synthetic raw records. All activity falls in the month leading up to `as_of`."""

    as_of: date
    seed: int = 0

    def feeds(self, cohorts: DataFrame) -> dict[Feed, DataFrame]:
        """Generate all three feeds. The users feed has only customers with orders, labelled for churn."""
        customers = self.customers(cohorts)
        orders = self.orders(customers)
        events = self.events(customers)
        users = label_users(customers, orders, events, self.as_of, self.seed)
        return {USERS: users, ORDERS: orders, EVENTS: events}

    def customers(self, cohorts: DataFrame) -> DataFrame:
        """Generate an unlabelled user record, including its `key`, for each cohort member."""
        members = fan_out(cohorts, "size", "no").withColumn(
            "key", F.xxhash64("first_day", "no")
        )
        first_name, last_name, street, town = map(
            self._word, ("first", "last", "street", "town")
        )
        house_no = self._whole("house", 1, 200).cast("int")
        address = F.format_string(
            "%d %s Street\n%s", house_no, F.initcap(street), F.initcap(town)
        )
        return members.select(
            self._id("user").alias("id"),
            F.initcap(first_name).alias("firstname"),
            F.initcap(last_name).alias("lastname"),
            F.format_string(
                "%s.%s@%s.example", first_name, last_name, self._word("firm")
            ).alias("email"),
            address.alias("address"),
            draws.weighted_choice(CHANNELS, self._draw("canal")).alias("canal"),
            draws.weighted_choice(COUNTRIES, self._draw("country")).alias("country"),
            self._time("sign-up", F.col("first_day"), F.col("days")).alias(
                "creation_date"
            ),
            self._recent_time("contact").alias("last_activity_date"),
            (self._draw("gender") < 0.7).cast("double").alias("gender"),
            self._whole("age", 0, 10).alias("age_group"),
            "key",
        )

    def orders(self, customers: DataFrame) -> DataFrame:
        """Generate orders for each (id, key), with 1 to 3 items at a unit price of 10 to 40."""
        item_count = self._whole("items", 1, 3)
        return self._per_order(customers, rows_each=1).select(
            F.col("id").alias("user_id"),
            self._id("order").alias("id"),
            self._recent_time("order").alias("transaction_date"),
            item_count.alias("item_count"),
            (item_count * self._whole("price", 10, 40)).alias("amount"),
        )

    def events(self, customers: DataFrame) -> DataFrame:
        """Generate site events for each (id, key), four per order."""
        return self._per_order(customers, rows_each=EVENTS_PER_ORDER).select(
            F.col("id").alias("user_id"),
            self._id("event").alias("event_id"),
            draws.weighted_choice(PLATFORMS, self._draw("platform")).alias("platform"),
            self._recent_time("event").alias("date"),
            draws.weighted_choice(ACTIONS, self._draw("action")).alias("action"),
            self._id("session").alias("session_id"),
            F.concat(F.lit(SITE), self._word("page", syllables=2)).alias("url"),
        )

    def _per_order(self, customers: DataFrame, rows_each: int) -> DataFrame:
        """Fan out each customer to `rows_each` rows per order, each with its own `key`.

        Customers have 1.8 orders on average, and 31% have none.
        """
        order_count = F.floor(draws.normal(3, 2, f"{self.seed}/orders", "key")) - 1
        expanded = fan_out(
            customers.select("id", "key", (order_count * rows_each).alias("n")),
            "n",
            "no",
        )
        return expanded.withColumn("key", F.xxhash64("key", "no"))

    def _draw(self, salt: str) -> Column:
        return draws.uniform(f"{self.seed}/{salt}", "key")

    def _whole(self, salt: str, low: int, high: int) -> Column:
        """Return a rounded uniform sample; `low` and `high` are half as likely as the values between."""
        return F.round(low + self._draw(salt) * (high - low))

    def _id(self, salt: str) -> Column:
        has_id = self._draw(f"{salt} id") >= MISSING_ID_FRACTION
        return F.when(has_id, draws.uuid(f"{self.seed}/{salt}", "key"))

    def _word(self, salt: str, syllables: int = 3) -> Column:
        samples = (self._draw(f"{salt} {position}") for position in range(syllables))
        return F.concat(*(draws.choice(_SYLLABLES, sample) for sample in samples))

    def _time(self, salt: str, first_day: Column, days: Column) -> Column:
        offset_seconds = F.floor(self._draw(f"{salt} time") * days * DAY)
        return format_time(
            first_day.cast("timestamp_ntz") + offset_seconds.cast("interval second")
        )

    def _recent_time(self, salt: str) -> Column:
        last_day = self.as_of - timedelta(days=1)
        return self._time(salt, F.lit(last_day.replace(day=1)), F.lit(last_day.day))
