"""Corpus-wide deduplication of lines, paragraphs and passages.

Each unit (see `text_units`) is normalised and hashed, the digests are grouped across the corpus,
and all but the earliest occurrence become cuts (spans to remove). Windows near a cut's boundaries
are then extended word by word. Only digests, offsets and those windows' margins are grouped. A
text is shuffled only if a Bloom filter indicates that it may contain such a margin or a cut.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnworks.llm.bloom import BlockedBloomFilter
from churnworks.llm.columns import sanitize_text
from churnworks.llm.margin_trie import longest_reaches
from churnworks.llm.spans import replace_spans, extract_span_texts
from churnworks.llm.text_units import STEPS_TYPE, UNITS_TYPE, UnitHasher, margin_steps
from churnworks.llm.workers import map_texts, distribute_library
from churnworks.operators.joins import lookup_join, bloom_semi_join, bloom_anti_join
from churnworks.operators.salting import salted_lookup_join, with_group_totals
from churnworks.sources.scratch import brief_copy, materialize

# Maximum number of occurrences for which a window's margins are compared in a single task.
COMMON_WINDOW = 4_096

_DOCUMENT_KEY = ["id", "version"]
_DIGEST_KEY = ["high", "low"]
_SIDE_KEY = [*_DIGEST_KEY, "is_before"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start", "is_before"]
_SORT_COLUMNS = ["rank", "version", "start", "end", "id"]
_CUT_COLUMNS = [*_DOCUMENT_KEY, "number", "start", "end", "kept_id", "kept_start"]
_OUTSIDE_KEPT_CONDITION = (
    "NOT (id <=> kept.id AND version = kept.version AND start < kept.end)"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_words: int = 1,
    rank_by: Sequence[Column | str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove duplicate units and return (id, text, n_units, removed) for each document.

    Matching ignores case, whitespace and Unicode compatibility differences; blank units are
    skipped. The first occurrence by `rank_by`, id and offset (nulls first) is kept, and all others
    are removed regardless of length. Raising `min_words` preserves runs of consecutive duplicates
    with fewer words in total, such as a closing brace. `n_units` is the line or paragraph count.

    Duplicate passages of at least `passage_words` words are always removed in full, regardless of
    start position or line wrapping. They are detected with word windows: the default of 50 uses
    31-word windows, so duplicates of 31 to 49 words may also be removed. A window that overlaps its
    own first occurrence is not a duplicate. Pass None to remove only whole lines or paragraphs.

    `removed` lists the spans as (start, end, kept_id, kept_start): code point offsets in the
    original text, including the trailing line or paragraph break, and the start of the earliest
    occurrence. Overlapping spans are merged and reference their first unit's earliest occurrence.

    Null and empty texts have no units and are returned unchanged. Texts are never truncated.
    Rows with the same id and text count as one document, and each row gets its result; null is a
    valid id. Empty input returns no rows, and other columns are dropped.
    """
    doc_key_cols = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")]
    hasher = UnitHasher(unit, passage_words)
    units_expr = map_texts(docs.sparkSession, text_col, hasher, UNITS_TYPE)
    rank = F.struct(
        *(
            _to_aliased_column(key, f"key_{n}")
            for n, key in enumerate([*rank_by, id_col])
        )
    )
    units = docs.select(*doc_key_cols, rank.alias("rank"), units_expr.alias("units"))
    texts = docs.select(*doc_key_cols, F.col(text_col).alias("text"))

    with ExitStack() as stack:
        with brief_copy(units) as hashed_docs, brief_copy(
            _find_repeated_digests(hashed_docs)
        ) as repeated_digests:
            cuts = _select_cuts(
                _find_duplicate_occurrences(hashed_docs, repeated_digests), min_words
            )
            if passage_words is None:
                return _apply_cuts(texts, cuts, hasher, id_col, text_col)
            cuts = stack.enter_context(brief_copy(_select_cuts_and_open_windows(cuts)))
            positions = stack.enter_context(
                brief_copy(_find_margin_positions(cuts, hashed_docs, repeated_digests))
            )
        return _apply_cuts(
            texts, _extend_cuts(cuts, positions, texts), hasher, id_col, text_col
        )


def _apply_cuts(
    texts: DataFrame, cuts: DataFrame, hasher: UnitHasher, id_col: str, text_col: str
) -> DataFrame:
    """Remove `cuts` from `texts`. `cuts` is read eagerly, so it can be released afterwards."""
    removals = materialize(_merge_overlapping_cuts(cuts))
    candidates = lookup_join(
        bloom_semi_join(texts, removals, _DOCUMENT_KEY), removals, _DOCUMENT_KEY, "left"
    )
    unchanged = bloom_anti_join(texts, removals, _DOCUMENT_KEY)
    all_texts = candidates.unionByName(unchanged, allowMissingColumns=True)
    removed_spans = F.coalesce("removed", F.array())
    return all_texts.select(
        F.col("id").alias(id_col),
        replace_spans(F.col("text"), removed_spans).alias(text_col),
        hasher.count(sanitize_text("text")).alias("n_units"),
        removed_spans.alias("removed"),
    )


def _to_aliased_column(key: Column | str, name: str) -> Column:
    return (F.col(key) if isinstance(key, str) else key).alias(name)


def _explode_units(hashed_docs: DataFrame) -> DataFrame:
    units = hashed_docs.select(
        *_DOCUMENT_KEY, "rank", F.posexplode("units").alias("number", "unit")
    )
    return units.select(*_DOCUMENT_KEY, "rank", "number", "unit.*")


def _find_repeated_digests(hashed_docs: DataFrame) -> DataFrame:
    """Find repeated half digests to avoid shuffling the offsets of unique units (the majority)."""
    counts = (
        hashed_docs.select(F.explode("units.high").alias("high"))
        .groupBy("high")
        .count()
    )
    return counts.filter("count > 1")


def _find_duplicate_occurrences(
    hashed_docs: DataFrame, repeated_digests: DataFrame
) -> DataFrame:
    """Return each occurrence of a unit that doesn't overlap the earliest one, given in `kept`."""
    may_repeat = BlockedBloomFilter(repeated_digests.select("high")).might_contain(
        F.col("high")
    )
    units = _explode_units(hashed_docs).filter(may_repeat)
    aggregates = {"kept": F.min(F.struct(*_SORT_COLUMNS)), "occurrences": F.count("*")}
    duplicates = with_group_totals(
        units, _DIGEST_KEY, aggregates, ["id", "start"], "occurrences > 1"
    )
    return duplicates.filter(_OUTSIDE_KEPT_CONDITION)


def _select_cuts(repeats: DataFrame, min_words: int) -> DataFrame:
    """Select lines in runs of at least `min_words`, and windows (`in_lines` if in such a run)."""
    kept_cols = F.col("kept.id").alias("kept_id"), F.col("kept.start").alias(
        "kept_start"
    )
    position_cols = "number", "start", "end", "before", "after"
    units = repeats.select(
        *_DOCUMENT_KEY, "high", "is_window", "words", *position_cols, *kept_cols
    )
    by_document = Window.partitionBy(_DOCUMENT_KEY)
    run_id = F.col("number") - F.row_number().over(by_document.orderBy("number"))
    by_run = Window.partitionBy(*_DOCUMENT_KEY, "is_window", "run")
    run_stats = {
        "run_words": F.sum("words").over(by_run),
        "run_end": F.max("end").over(by_run),
    }
    runs = units.distinct().withColumn("run", run_id).withColumns(run_stats)
    cuts = runs.filter(F.col("is_window") | (F.col("run_words") >= min_words))
    lines_end = F.expr("max(if(is_window, 0, run_end))").over(
        by_document.orderBy("start")
    )
    return cuts.withColumn("in_lines", F.col("is_window") & (F.col("end") <= lines_end))


def _select_cuts_and_open_windows(cuts: DataFrame) -> DataFrame:
    """Select cuts that aren't `in_lines`, plus windows with an open (not fully cut) margin."""
    is_open = F.expr("before > cut_before OR after > cut_after")
    col_names = "high", "before", "after", "cut_before", "cut_after"
    open_margin_cols = (F.when(is_open, F.col(name)).alias(name) for name in col_names)
    selected = _with_adjacent_cut_lengths(cuts).filter(is_open | ~F.col("in_lines"))
    return selected.select(*_CUT_COLUMNS, "in_lines", *open_margin_cols)


def _extend_cuts(cuts: DataFrame, positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return cuts that aren't `in_lines`, plus windows extended to their match boundaries."""
    matches = materialize(
        _match_rare_margins(_extract_margins(positions.filter("NOT is_common"), texts))
    )
    if not (common_positions := positions.filter("is_common")).isEmpty():
        with brief_copy(_extract_margins(common_positions, texts)) as margins:
            matches = matches.unionByName(_match_common_margins(margins))
    matched_sides = lookup_join(matches, _find_open_sides(cuts), _POSITION_KEY)
    updated_cols = {
        "start": F.expr("if(is_before, start - length, start)"),
        "end": F.expr("if(is_before, end, end + length)"),
        "kept_id": F.expr("if(is_before, kept.id, kept_id)"),
        "kept_start": F.expr("if(is_before, kept.start - kept.length, kept_start)"),
    }
    extended = matched_sides.filter("length > cut_length").withColumns(updated_cols)
    return (
        cuts.filter("NOT in_lines")
        .select(_CUT_COLUMNS)
        .unionByName(extended.select(_CUT_COLUMNS))
    )


def _with_adjacent_cut_lengths(cuts: DataFrame) -> DataFrame:
    """Add `cut_before` and `cut_after`: the number of adjacent code points that are also cut."""
    end = F.expr("if(is_window, end, run_end)")
    by_start = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max(end).over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    flagged = cuts.withColumn("is_apart", F.col("start") > F.zeroifnull(prev_max_end))
    with_group_start = flagged.withColumn(
        "stretch_start", F.expr("max(if(is_apart, start, 0))").over(by_start)
    )
    group_end = F.max(end).over(Window.partitionBy(*_DOCUMENT_KEY, "stretch_start"))
    return with_group_start.withColumns(
        {
            "cut_before": F.expr("start - stretch_start"),
            "cut_after": group_end - F.col("end"),
        }
    )


def _explode_window_sides(units: DataFrame) -> DataFrame:
    """Explode each window into one row per non-empty margin."""
    sides = units.withColumn("is_before", F.explode(F.lit([True, False])))
    with_length = sides.withColumn(
        "margin_length", F.expr("if(is_before, before, after)")
    )
    return with_length.filter("margin_length > 0")


def _find_open_sides(cuts: DataFrame) -> DataFrame:
    """Return margins that aren't fully cut; `cut_length` counts the code points cut so far."""
    sides = _explode_window_sides(cuts).withColumn(
        "cut_length", F.expr("if(is_before, cut_before, cut_after)")
    )
    return sides.filter("margin_length > cut_length")


def _find_margin_positions(
    cuts: DataFrame, hashed_docs: DataFrame, repeated_digests: DataFrame
) -> DataFrame:
    """Collect the open `sides` at every occurrence of their windows, grouped by document.

    The result may include false positives. Sides of common windows go in a separate row.
    `cut_length` is set only at occurrences where the side is open.
    """
    open_sides = _find_open_sides(cuts)
    common_digests = materialize(
        repeated_digests.filter(F.col("count") > COMMON_WINDOW)
    )
    candidates = bloom_semi_join(
        _explode_window_sides(_explode_units(hashed_docs)),
        open_sides,
        ["high", "is_before"],
    )
    with_counts = lookup_join(candidates, common_digests, ["high"], "left")
    combined = with_counts.unionByName(
        open_sides.select(*_POSITION_KEY, "cut_length"), allowMissingColumns=True
    )
    cut_length = F.max("cut_length").over(Window.partitionBy(_POSITION_KEY))
    sides = (
        combined.repartition(*_DOCUMENT_KEY)
        .withColumn("cut_length", cut_length)
        .dropna(subset="high")
    )
    side = F.struct(*_SIDE_KEY, "rank", "start", "end", "margin_length", "cut_length")
    is_common = F.col("count").isNotNull().alias("is_common")
    return sides.groupBy(*_DOCUMENT_KEY, is_common).agg(
        F.collect_set(side).alias("sides")
    )


def _extract_margins(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per side, with its `margin` text."""

    def get_margin_span(side: Column) -> Column:
        length = side["margin_length"]
        start = F.when(side["is_before"], side["start"] - length).otherwise(side["end"])
        return F.struct(start.alias("start"), (start + length).alias("end"))

    texts_with_sides = lookup_join(
        bloom_semi_join(texts, positions, _DOCUMENT_KEY), positions, _DOCUMENT_KEY
    )
    margins = extract_span_texts(F.col("text"), F.transform("sides", get_margin_span))
    side_margins = F.arrays_zip(F.col("sides").alias("side"), margins.alias("margin"))
    return texts_with_sides.select(*_DOCUMENT_KEY, F.inline(side_margins)).select(
        *_DOCUMENT_KEY, "side.*", "margin"
    )


def _match_rare_margins(margins: DataFrame) -> DataFrame:
    """Return the longest `length` over which each open margin matches an earlier one (`kept`)."""
    distribute_library(margins.sparkSession)
    partitioned = margins.drop("margin_length").repartition(*_SIDE_KEY)
    sorted_margins = partitioned.sortWithinPartitions(
        *_SIDE_KEY, "rank", "version", "start"
    ).drop("rank")
    int_cols = (
        F.col("start").alias(name) for name in ("length", "kept_start", "kept_length")
    )
    schema = margins.select(
        *_POSITION_KEY, F.col("id").alias("kept_id"), *int_cols
    ).schema
    kept_struct = F.struct(
        *(F.col(f"kept_{name}").alias(name) for name in ("id", "start", "length"))
    )
    matches = sorted_margins.mapInArrow(longest_reaches, schema)
    return matches.select(*_POSITION_KEY, "length", kept_struct.alias("kept"))


def _match_common_margins(margins: DataFrame) -> DataFrame:
    """Return every `length` over which an open margin matches an earlier one (`kept`).

    Identical margins are deduplicated to their earliest occurrence, then grouped by word prefix.
    This costs more than `_match_rare_margins` but avoids sending all of a window's margins to a
    single task.
    """
    prefixes = F.inline(
        map_texts(margins.sparkSession, "margin", margin_steps, STEPS_TYPE)
    )
    distinct_margins = margins.groupBy(*_SIDE_KEY, "margin").agg(
        F.min(F.struct(*_SORT_COLUMNS)).alias("first")
    )
    join_keys = [*_SIDE_KEY, "digest"]
    kept_agg = F.min(F.struct(*_SORT_COLUMNS, "length")).alias("kept")
    earliest = (
        distinct_margins.select(*_SIDE_KEY, "first.*", prefixes)
        .groupBy(join_keys)
        .agg(kept_agg)
    )
    open_prefixes = margins.dropna(subset="cut_length").select(
        *_POSITION_KEY, *_DIGEST_KEY, "cut_length", prefixes
    )
    with brief_copy(
        open_prefixes.filter("length > cut_length").drop("cut_length")
    ) as candidates:
        matches = salted_lookup_join(
            candidates, earliest, join_keys, ["id", "start"]
        ).filter(_OUTSIDE_KEPT_CONDITION)
        kept_struct = F.struct("kept.id", "kept.start", "kept.length").alias("kept")
        return materialize(matches.select(*_POSITION_KEY, "length", kept_struct))


def _merge_overlapping_cuts(cuts: DataFrame) -> DataFrame:
    """Merge overlapping cuts and collect them into a sorted array per document."""
    by_start = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "number")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = cuts.withColumn("is_apart", F.col("start") >= F.zeroifnull(prev_max_end))
    with_group_id = flagged.withColumn("stretch", F.count_if("is_apart").over(by_start))
    merged = with_group_id.groupBy(*_DOCUMENT_KEY, "stretch").agg(
        F.min(F.struct("start", "number", "kept_id", "kept_start")).alias("first"),
        F.max("end").alias("end"),
    )
    cut = F.struct("first.start", "end", "first.kept_id", "first.kept_start")
    return merged.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(cut)).alias("removed")
    )
