"""Strict parsing of one JSON object per line."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_STRING_BODY_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_object(
    line: Column, data_type: DataType, allow_non_finite: bool = False
) -> Column:
    """Parse a JSON object into a struct or map; return null for other input or a type mismatch.

    Spark stops after the first value on a line and ignores trailing content. Wrapping the line in
    an outer document, followed by a null sentinel, forces the whole line to be validated. With
    `allow_non_finite`, `"NaN"` and `"Infinity"` are accepted as numbers, as Spark writes them.
    """
    wrapped = F.concat(F.lit('{"items":['), line, F.lit(',null],"closed":true}'))
    schema = StructType().add("items", ArrayType(data_type)).add("closed", "boolean")
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
        "columnNameOfCorruptRecord": "fault",
    }

    def unwrap_if_valid(doc: Column) -> Column:
        is_valid = doc["fault"].isNull() & doc["closed"] & (F.size(doc["items"]) == 2)
        return F.when(is_valid, F.get(doc["items"], 0))

    # Bind the document to a lambda argument so it is parsed once rather than once per reference.
    parsed = F.from_json(wrapped, schema.add("fault", "string"), options)
    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def parse_json_record(
    line: Column, schema: StructType, allow_non_finite: Column
) -> Column:
    """Parse a line like `parse_json_object`, but losslessly and with `allow_non_finite` per row.

    A string field holding a non-string value keeps that value's raw JSON text. The extra field
    `new_fields` maps each undeclared, non-null field to its raw text, or is null if there are none.
    """
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def build_record(parsed: Column) -> Column:
        record = parsed["record"]
        entries = parsed["members"]

        def get_value(name: str) -> Column:
            if name not in string_fields:
                return record[name]
            raw_value = F.map_from_entries(entries)[name]
            return F.when(~raw_value.startswith('"'), raw_value).otherwise(record[name])

        extras = F.filter(entries, lambda entry: ~entry["key"].isin(schema.names))
        new_fields = F.when(F.size(extras) > 0, F.map_from_entries(extras)).alias(
            "new_fields"
        )
        return F.struct(
            *(get_value(name).alias(name) for name in schema.names), new_fields
        )

    def merge_raw_entries(record: Column) -> Column:
        entries = F.when(
            ~line.rlike(_build_conforming_line_pattern(schema, string_fields)),
            _extract_raw_entries(line),
        )
        parsed = F.struct(record.alias("record"), entries.alias("members"))
        return F.when(record.isNotNull(), F.transform(F.array(parsed), build_record)[0])

    lenient, strict = (
        parse_json_object(line, schema, allowed) for allowed in (True, False)
    )
    return F.transform(
        F.array(F.when(allow_non_finite, lenient).otherwise(strict)), merge_raw_entries
    )[0]


def explode_json_fields(df: DataFrame, line_column: str) -> DataFrame:
    """Explode the JSON object in `line_column` into a `name`, `kind`, `text` row per top-level field.

    `kind` is string, number, boolean, object or array, and null for a JSON null. `text` is the
    decoded value for strings and JSON text otherwise. Duplicate keys keep their last value.
    Lines that are not a single JSON object produce no rows.
    """
    # "1" and 1 are indistinguishable when parsed as strings. Prefix every JSON string with `s` so
    # the first character of a value identifies its type.
    prefixed = F.regexp_replace(line_column, f'"{_STRING_BODY_PATTERN}("?)', '"s$1$2')
    entries = F.map_entries(
        parse_json_object(prefixed, MapType(StringType(), StringType()))
    )
    entries_df = df.withColumn("entries", entries)
    fields_df = entries_df.select(
        *df.columns, F.inline(_deduplicate_keys_keep_last(F.col("entries")))
    )

    value = F.col("value")
    first_char = value.substr(1, 1)
    kind = (
        F.when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isNotNull(), "number")
    )
    text = (
        F.when(first_char == "s", F.substr(value, F.lit(2)))
        .when(
            first_char.isin("{", "["),
            F.regexp_replace(value, f'"s{_STRING_BODY_PATTERN}"', '"$1"'),
        )
        .otherwise(value)
    )
    name = F.substr("key", F.lit(2))
    return fields_df.select(
        *df.columns, name.alias("name"), kind.alias("kind"), text.alias("text")
    )


def _build_conforming_line_pattern(schema: StructType, string_fields: list[str]) -> str:
    """Build a regex for valid lines with only declared fields and correctly typed string fields."""
    string_keys, all_keys = (
        "|".join(map(re.escape, names)) for names in (string_fields, schema.names)
    )
    non_string_entry = rf'(?!"(?:{string_keys})")"(?:{all_keys})"\s*+:[^,}}]*+'
    return rf'^\s*+\{{(?:\s*+(?:"(?:{string_keys})"\s*+:\s*+(?:{_STRING_PATTERN}|null)|{non_string_entry})\s*+[,}}])*+\s*$'


def _extract_raw_entries(line: Column) -> Column:
    """Extract the non-null (key, value) entries of a valid object, with values as raw JSON text.

    The object is split on every comma outside a string. Fragments of nested values are rejoined,
    and top-level entries are delimited by a newline, which cannot occur within a line.
    """

    def append_fragment(acc: Column, fragment: Column) -> Column:
        brackets = F.regexp_replace(fragment, rf'{_STRING_PATTERN}|[^\[\]{{}}"]++', "")
        depth_delta = 2 * F.length(F.translate(brackets, "]}", "")) - F.length(brackets)
        separator = F.when(acc["depth"] == 0, "\n").otherwise(",")
        text = F.concat(acc["text"], separator, fragment)
        return F.struct(text.alias("text"), (acc["depth"] + depth_delta).alias("depth"))

    def parse_entry(entry: Column) -> Column:
        quoted = F.regexp_extract(entry, _STRING_PATTERN, 0)
        decoded = F.from_json(
            F.concat(F.lit("["), quoted, F.lit("]")), "array<string>"
        )[0]
        key = F.when(quoted.contains("\\"), decoded).otherwise(
            F.btrim(quoted, F.lit('"'))
        )
        after_key = F.substr(entry, F.instr(entry, '"') + F.length(quoted))
        return F.struct(
            key.alias("key"), F.btrim(after_key, F.lit(": \t\r")).alias("value")
        )

    body = F.regexp_extract(F.translate(line, "\n", " "), r"(?s)\{\s*(.*)\}", 1)
    fragments = F.regexp_extract_all(body, F.lit(f'(?:{_STRING_PATTERN}|[^,"]++)++'), 0)
    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"))
    joined = F.aggregate(fragments, initial, append_fragment)["text"]
    raw_entries = F.array_remove(F.split(joined, "\n"), "")
    deduplicated = F.transform(
        F.array(F.transform(raw_entries, parse_entry)), _deduplicate_keys_keep_last
    )[0]
    return F.filter(deduplicated, lambda entry: entry["value"] != "null")


def _deduplicate_keys_keep_last(entries: Column) -> Column:
    keys, count = entries["key"], F.size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) == count - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        deduplicated
    )
