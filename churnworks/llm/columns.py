"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def content_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, treating null as an empty string."""
    # Keep this non-nullable, or a join on it would add a null filter that hashes every text again.
    return F.coalesce(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), F.lit(b""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    Using a generator expression prevents downstream filters from re-evaluating the struct.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(sql_name(c) for c in df.columns if c.lower() not in field_names), fields
    )
