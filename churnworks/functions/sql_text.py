"""Quoting helpers for building SQL strings."""


def sql_name(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """Quote `value` as a SQL string literal, escaping `$` because Spark substitutes `${...}`."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
