"""Numeric conversions for feed data and math helpers shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnworks.functions.sql_text import sql_name


def truncate_sql(column: str) -> str:
    """Return the SQL expression for `truncate`, for use in views."""
    return f"try_cast({sql_name(column)} AS INT)"


def truncate(column: str) -> Column:
    """Truncate a number toward zero to an int; return null for NaN or 32-bit overflow."""
    return F.expr(truncate_sql(column))


def logistic(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)
