"""Strict parsing of one CSV record per line.

Spark's `from_csv` pads short lines, truncates long ones, alters some quoted fields and fails the
whole job on a line with many thousands of fields. Splitting on commas avoids these problems.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL_PATTERN = '(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a line into fields, keeping quotes. Only well-formed lines yield `num_fields` items."""
    is_well_formed = line.rlike(
        rf"^{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{num_fields - 1}}}\z"
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    simple_split = F.split(line, ",", num_fields + 1)
    return F.when(~line.contains('"'), simple_split).when(
        is_well_formed, quote_aware_split
    )


def parse_csv_record(
    fields_col: str, field_names: Sequence[str], *extra_fields: Column
) -> Column:
    """Parse `split_csv_line` output into a struct, or null if the field count doesn't match.

    Empty fields become null. Pass additional fields as `extra_fields`; adding them with
    `withField` would make Spark rebuild the whole struct for each of its fields.
    """
    values = [
        F.expr(_unquote_sql(f"{fields_col}[{i}]")).alias(name)
        for i, name in enumerate(field_names)
    ]
    return F.when(
        F.size(fields_col) == len(field_names), F.struct(*values, *extra_fields)
    )


def _unquote_sql(field_expr: str) -> str:
    unquoted = (
        f"""replace(substr({field_expr}, 2, length({field_expr}) - 2), '""', '"')"""
    )
    return f"""if({field_expr} IN ('', '""'), NULL, if(startswith({field_expr}, '"'), {unquoted}, {field_expr}))"""
