"""Sort keys for selecting a row with `min` or `max`, avoiding a window sort."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last(**fields: Column) -> Column:
    """Build a struct that sorts by `fields` in order, with nulls after all other values."""
    sort_keys = []
    for name, value in fields.items():
        sort_keys += [value.isNull().alias(f"{name}_missing"), value.alias(name)]
    return F.struct(*sort_keys)
