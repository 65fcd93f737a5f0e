"""Arrays of spans in built-in functions. A span has `start` and an exclusive `end`, from 0."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnworks.llm.columns import evaluate_once, sanitize_text

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Doubling the reach takes n log n steps, not n²."""

    def widen(totals: Column, reach: Column) -> Column:
        def extended(total: Column, place: Column) -> Column:
            return F.when(place < reach, total).otherwise(
                combine(totals[place - reach], total)
            )

        return F.transform(totals, extended)

    def scan(items: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        reaches = F.transform(steps, lambda step: F.pow(2, step).cast("int"))
        return F.aggregate(reaches, items, widen)

    return evaluate_once(values, scan)


def find_span_gaps(spans: Column, length: Column) -> Column:
    """The stretches of `length` places before, between and after `spans`, which may overlap.

    The first and the last stretch are there even if they are empty.
    """

    def between(ordered: Column) -> Column:
        starts = F.array_prepend(prefix_scan(ordered["end"], F.greatest), 0)
        gaps = F.zip_with(starts, F.array_append(ordered["start"], length), _make_span)
        last = F.size(ordered)
        return F.filter(
            gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == last)
        )

    return evaluate_once(
        F.sort_array(F.zip_with(spans["start"], spans["end"], _make_span)), between
    )


def replace_spans(text: Column, spans: Column, marker: str = "") -> Column:
    """The text with one `marker` in place of each run of code points that the spans cover."""

    def rewritten(wide: Column) -> Column:
        def stretch(gap: Column) -> Column:
            part = F.substring(
                wide, gap["start"] * 4 + 1, (gap["end"] - gap["start"]) * 4
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return F.array_join(
            F.transform(find_span_gaps(spans, F.length(text)), stretch), marker
        )

    # At four bytes for each code point, a stretch is found without walking the text up to it.
    fixed_width = F.encode(sanitize_text(text), "UTF-32")
    return F.when(F.size(spans) > 0, evaluate_once(fixed_width, rewritten)).otherwise(
        text
    )


def extract_span_texts(text: Column, spans: Column) -> Column:
    """What each span covers of the text."""

    def covered(wide: Column, span: Column) -> Column:
        part = F.substring(
            wide, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

    fixed_width = F.encode(sanitize_text(text), "UTF-32")
    return evaluate_once(
        fixed_width, lambda wide: F.transform(spans, lambda span: covered(wide, span))
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
