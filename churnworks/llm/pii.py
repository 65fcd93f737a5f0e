"""Detect personally identifiable information (PII) in text by parsing around anchors.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, digits and keywords. For each
one, a parser scans only the surrounding text, determines the span boundaries and validates the
match. A parser never rescans a match, valid or not, so runtime is linear in the length of any text.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.llm.columns import with_struct_fields
from churnworks.llm.spans import replace_spans
from churnworks.llm.workers import map_texts

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_pii(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `pii` column of (kind, start, end) spans, sorted by start and then in `KINDS` order.

    Offsets are in code points. Spans of the same kind never overlap; spans of different kinds may.
    Null texts are treated as empty, and texts are never truncated. Rows are processed
    independently, so duplicates and nulls in other columns are preserved, and empty input returns
    no rows. An existing `pii` column is overwritten.
    """
    result_type = "pii array<struct<kind: string, start: int, end: int>>"
    return with_struct_fields(
        docs_df,
        map_texts(docs_df.sparkSession, text_col, _find_spans_in_batch, result_type),
    )


def redact_pii(
    pii_df: DataFrame, text_col: str = "text", marker: str = "[PII]"
) -> DataFrame:
    """Replace each span detected by `find_pii` with `marker`. Texts without PII are unchanged."""
    return pii_df.withColumn(
        text_col, replace_spans(F.col(text_col), F.col("pii"), marker)
    )


class _Parser(NamedTuple):
    """Parser that scans left from an anchor over `leading` characters, then matches `shape`.

    The span is the regex's `value` group, and is reported only if `is_valid` accepts it.
    """

    kind: str
    anchors: Sequence[str]
    shape: re.Pattern
    leading: str = ""
    is_valid: Callable[[str], bool] = bool

    def read(self, text: str, anchor_pos: int, min_start: int) -> re.Match | None:
        start = anchor_pos
        while start > min_start and text[start - 1] in self.leading:
            start -= 1
        return self.shape.match(text, start)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value).packed[0] > 0
    except ValueError:
        return False


def _passes_luhn_check(value: str) -> bool:
    if len(value) < 14 or not 14 <= len(digits := _extract_digits(value)) <= 19:
        return False
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + doubled_sum) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _compile_value_pattern(value: str, before: str = "", after: str = "") -> re.Pattern:
    return re.compile(f"{before}(?P<value>{value}){after}")


def _build_keyword_parser(
    kind: str, keywords: Sequence[str], value: str, is_valid: Callable = bool
) -> _Parser:
    """Build a parser for a value that follows a keyword, as in `account no. 12345678`."""
    prefix = rf"\b(?i:(?:{'|'.join(keywords)})(?: (?:number|no|is))?)[ .:#=]{{1,4}}"
    return _Parser(
        kind, keywords, _compile_value_pattern(value, prefix, r"\b"), is_valid=is_valid
    )


_PARSERS = (
    _Parser(
        "email",
        anchors=["@"],
        leading=string.ascii_letters + string.digits + "._%+-",
        shape=_compile_value_pattern(
            r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
    ),
    _Parser(
        "ip",
        anchors=[f".{digit}" for digit in string.digits],
        leading=string.digits,
        shape=_compile_value_pattern(r"[0-9]++(?:\.[0-9]++){3}"),
        is_valid=_is_ipv4,
    ),
    _Parser(
        "card",
        string.digits,
        _compile_value_pattern(r"[0-9](?:[ -]?[0-9])++"),
        is_valid=_passes_luhn_check,
    ),
    _Parser(
        "phone",
        ["+"],
        _compile_value_pattern(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_valid=_make_digit_count_validator(10, 15),
    ),
    _Parser(
        "url_login",
        ["://"],
        _compile_value_pattern(r"[^\s/?#@]++", before="://", after="@"),
    ),
    _Parser(
        "ipv6",
        anchors=[":"],
        leading=string.hexdigits,
        shape=_compile_value_pattern(
            r"[0-9A-Fa-f]{4}:[0-9A-Fa-f:]{2,34}", r"(?<![\w:])", r"(?![\w:])"
        ),
        is_valid=_is_ipv6,
    ),
    _build_keyword_parser(
        "iban",
        ["iban"],
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        _is_iban,
    ),
    _build_keyword_parser("account", ["account", "acct"], r"[0-9](?:[ -]?[0-9]){5,19}"),
    _build_keyword_parser(
        "ssn",
        ["ssn", "social security"],
        r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-[0-9]{4}",
    ),
    _build_keyword_parser(
        "local_phone",
        ["tel", "phone"],
        r"\(?[0-9][ ().0-9-]{5,20}[0-9]",
        _make_digit_count_validator(7, 15),
    ),
    _build_keyword_parser(
        "street",
        ["address", "lives at"],
        r"[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,4}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)",
    ),
)
KINDS = tuple(parser.kind for parser in _PARSERS)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser_idx, parser in enumerate(_PARSERS):
        for anchor in parser.anchors:
            automaton.add_word(anchor, (parser_idx, len(anchor)))
    automaton.make_automaton()
    return automaton


def _find_spans_in_batch(texts: pa.Array) -> pa.StructArray:
    spans = map(_find_spans, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    return pa.StructArray.from_arrays([pa.array(list(spans), _SPANS_TYPE)], ["pii"])


def _find_spans(text: str, lower_case: str) -> list[tuple[str, int, int]]:
    scan_offsets = [0] * len(_PARSERS)
    spans = []
    for last_pos, (parser_idx, length) in _build_anchor_automaton().iter(lower_case):
        parser = _PARSERS[parser_idx]
        anchor_pos = last_pos - length + 1
        min_start = scan_offsets[parser_idx]
        if anchor_pos >= min_start and (
            match := parser.read(text, anchor_pos, min_start)
        ):
            scan_offsets[parser_idx] = match.end()
            if parser.is_valid(match["value"]):
                spans.append((match.start("value"), parser_idx, match.end("value")))
    return [(KINDS[parser_idx], start, end) for start, parser_idx, end in sorted(spans)]
