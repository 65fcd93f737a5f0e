"""Test line and passage deduplication against a sequential reference implementation."""

import re
import unicodedata
from itertools import groupby, islice, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnworks.llm import queries, repeated_units
from churnworks.llm.repeated_units import remove_repeated_units
from churnworks.llm.text_units import UnitHasher
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.llm.corpus import (
    make_documents_df,
    random_concatenations,
    numbered,
    random_text,
    with_conflicting_columns,
    random_words,
)


def brute_force(rows, min_words):
    first_seen = {}
    for doc_id, text in sorted(rows):
        lines, start = [], 0
        for line in text.split("\n"):
            end = min(start + len(line) + 1, len(text))
            if key := tuple(unicodedata.normalize("NFKC", line).casefold().split()):
                lines.append(
                    (
                        key in first_seen,
                        len(key),
                        (start, end, *first_seen.get(key, ())),
                    )
                )
                first_seen.setdefault(key, (doc_id, start))
            start = end
        runs = [
            list(run)
            for is_duplicate, run in groupby(lines, lambda line: line[0])
            if is_duplicate
        ]
        spans = [
            span
            for run in runs
            if sum(n for _, n, _ in run) >= min_words
            for *_, span in run
        ]
        for start, end, *_ in reversed(spans):
            text = text[:start] + text[end:]
        yield doc_id, text, len(lines), spans


def brute_force_with_passages(rows, min_words, passage_words):
    """Run `brute_force`, then match and extend selected windows by word against all earlier ones."""
    first_seen = {}
    texts = dict(rows)
    hasher = UnitHasher("line", passage_words)
    for doc_id, _, n_units, line_spans in brute_force(texts.items(), min_words):
        text, spans, candidates, merged = texts[doc_id], list(line_spans), [], []
        masked_text = blank_spans(text, line_spans)
        covered = {
            offset for start, end, *_ in line_spans for offset in range(start, end)
        }
        for (_, end, *_), (start, *_) in pairwise(line_spans):
            covered.update(range(end, start) if text[end:start].isspace() else ())
        for unit in filter(
            lambda u: u["is_window"], hasher(pa.array([text]))[0].as_py()
        ):
            start, end = unit["start"], unit["end"]
            first_window = first_seen.setdefault(
                normalize_words(text[start:end]), (doc_id, start, end)
            )
            if (first_window[0] != doc_id or first_window[2] <= start) and masked_text[
                start:end
            ].strip():
                candidates.append((True, (start, end, *first_window[:2])))
                covered.update(range(start, end))
            margin = passage_words - unit["words"]
            for direction, context in ((-1, text[:start]), (1, text[end:])):
                key = first_window, direction
                for word in islice(re.finditer(r"\S+", context[::direction]), margin):
                    key += normalize_words(word[0][::direction])
                    first_extension = first_seen.setdefault(
                        key, (doc_id, start - word.end(), end)
                    )
                    if first_extension[0] != doc_id or first_extension[2] <= start:
                        backward = start - word.end(), end, *first_extension[:2]
                        forward = start, end + word.end(), *first_window[:2]
                        candidates.append(
                            (False, backward if direction < 0 else forward)
                        )
        spans += [
            span
            for is_window, span in candidates
            if is_window or not covered.issuperset(range(*span[:2]))
        ]
        for span in sorted(spans, key=lambda span: span[0]):
            if merged and span[0] < merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], span[1])
            else:
                merged.append(list(span))
        for start, end, *_ in reversed(merged):
            text = text[:start] + text[end:]
        yield doc_id, text, n_units, list(map(tuple, merged))


def normalize_words(text):
    return tuple(
        unicodedata.normalize("NFKC", word).casefold() for word in text.split()
    )


def blank_spans(text, spans):
    for start, end, *_ in spans:
        text = text[:start] + " " * (end - start) + text[end:]
    return text


def collect_as_tuples(df):
    return [(*row[:3], list(map(tuple, row.removed))) for row in df.collect()]


@pytest.mark.parametrize("min_words", [1, 4])
def test_keeps_first_occurrence(spark, min_words):
    texts = random_concatenations([*"\n\n\n \ta", "A ", "ﬁ ", "fi ", "😀", "\r\n"], 400)
    result_df = remove_repeated_units(
        make_documents_df(spark, texts), min_words=min_words
    )
    assert_same_rows(
        collect_as_tuples(result_df), brute_force(enumerate(texts), min_words)
    )


def test_query_deduplicates_short_shared_footer(spark, tmp_path):
    bodies = [random_text(8, n) + "\n" for n in range(30)]
    footer = random_text(3, "footer")
    docs = make_documents_df(spark, [body + footer for body in bodies])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first_row, *later_rows = sorted(
        collect_as_tuples(queries.without_repeated_lines(spark, str(tmp_path)))
    )
    assert first_row == (0, bodies[0] + footer, 2, [])
    assert later_rows == [
        (n, body, 2, [(len(body), len(body + footer), 0, len(bodies[0]))])
        for n, body in enumerate(bodies[1:], 1)
    ]


def test_deduplicates_paragraphs_with_custom_ranking(spark):
    docs = make_documents_df(
        spark, ["one\ntwo\n\nthree\n \n\nfour", "ONE two\n\nthree\nfour"]
    )
    result_df = remove_repeated_units(
        docs, "paragraph", min_words=1, rank_by=[-F.col("doc_id")]
    )
    assert_same_rows(
        collect_as_tuples(result_df),
        [
            (0, "three\n \n\nfour", 3, [(0, 9, 1, 0)]),
            (1, "ONE two\n\nthree\nfour", 2, []),
        ],
    )


def test_handles_edge_case_rows(spark):
    line = random_text(20, "line") + "\n"
    rows = [(1, None), (2, ""), (None, line), (3, line), (3, line), (3, "other")]
    rows += [
        (4, "own\n" * 100_000 + "end"),
        (5, random_text(30, 5)),
        (5, random_text(30, 5)),
    ]
    result_df = remove_repeated_units(with_conflicting_columns(numbered(spark, rows)))
    assert_same_rows(
        result_df.select("doc_id", "text", F.size("removed")),
        [
            (1, None, 0),
            (2, "", 0),
            (None, line, 0),
            (3, "", 1),
            (3, "", 1),
            (3, "other", 0),
        ]
        + [
            (4, "own\nend", 99_999),
            (5, random_text(30, 5), 0),
            (5, random_text(30, 5), 0),
        ],
    )
    assert remove_repeated_units(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("passage_words", [1, 6])
def test_handles_overlapping_windows_and_lines(spark, passage_words):
    texts = random_concatenations(
        [*"\n\n\u3000\x1c¨\0", "a ", "A ", "b ", "ﬁ ", "fi ", "😀 "], 400, 60
    )
    result_df = remove_repeated_units(
        make_documents_df(spark, texts), min_words=3, passage_words=passage_words
    )
    assert_same_rows(
        collect_as_tuples(result_df),
        brute_force_with_passages(enumerate(texts), 3, passage_words),
    )


def test_removes_duplicate_passage_regardless_of_offset_or_wrapping(spark):
    passages = [random_words(50 + n % 3 * 20, f"passage {n}") for n in range(60)]
    sources = [
        f"{random_text(9, n)} {' '.join(words)} end" for n, words in enumerate(passages)
    ]
    wrapped = [
        f"{'  '.join(words[:25])}\n{' '.join(words[25:])}".upper() for words in passages
    ]
    duplicates = [
        f"{random_text(n + 1, -n - 1)} {text} own{n}" for n, text in enumerate(wrapped)
    ]
    quotes = [
        f"{random_text(40, f'quote {n}')} {' '.join(words[:30])}"
        for n, words in enumerate(passages)
    ]
    texts = sources + duplicates + quotes
    for doc_id, text, _, removed in collect_as_tuples(
        remove_repeated_units(make_documents_df(spark, texts))
    ):
        if texts[doc_id] not in duplicates:
            assert (text, removed) == (texts[doc_id], [])
            continue
        ((start, end, source_id, source_start),) = removed
        removed_words = list(normalize_words(texts[doc_id][start:end]))
        passage = passages[doc_id - 60]
        assert removed_words == passage
        assert texts[source_id][source_start:].startswith(" ".join(removed_words))


def test_removes_entire_passage_despite_earlier_partial_quote(spark):
    passages = [random_words(50, f"passage {n}") for n in range(20)]
    quotes = [" ".join(words[3:-3]) for words in passages]
    sources = [f"first{n} {' '.join(words)} end" for n, words in enumerate(passages)]
    duplicates = [f"own {' '.join(words)} words" for words in passages]
    actual = sorted(
        collect_as_tuples(
            remove_repeated_units(
                make_documents_df(spark, quotes + sources + duplicates)
            )
        )
    )
    assert [text for _, text, *_ in actual[:20]] == quotes
    assert actual[40:] == [
        (40 + n, "own  words", 1, [(4, len(duplicate) - 6, 20 + n, len(f"first{n} "))])
        for n, duplicate in enumerate(duplicates)
    ]


@pytest.mark.parametrize("common_window", [1, 4], ids=["all common", "some common"])
def test_common_windows_are_extended_like_rare_ones(spark, monkeypatch, common_window):
    monkeypatch.setattr(repeated_units, "COMMON_WINDOW", common_window)
    texts = random_concatenations(
        [*"\n\n\u3000\x1c¨\0", "a ", "A ", "b ", "ﬁ ", "fi ", "😀 "], 400, 60
    )
    result_df = remove_repeated_units(
        make_documents_df(spark, texts), min_words=3, passage_words=6
    )
    assert_same_rows(
        collect_as_tuples(result_df), brute_force_with_passages(enumerate(texts), 3, 6)
    )


def test_context_around_duplicates_is_not_shuffled_per_word(spark):
    passages = [random_words(50, f"passage {n}") for n in range(10)]
    quotes = [f"q{n} {' '.join(words[1:-1])} q{n}" for n, words in enumerate(passages)]
    duplicates = [
        f"{random_text(19, n)} {' '.join(p)} {random_text(19, ~n)}"
        for n, p in enumerate(passages)
    ]
    texts = quotes + duplicates * 50
    with recorded_tasks(spark) as tasks:
        actual = collect_as_tuples(
            remove_repeated_units(make_documents_df(spark, texts))
        )
    assert_same_rows(actual, brute_force_with_passages(enumerate(texts), 1, 50))
    n_units = len(UnitHasher("line", 50)(pa.array(texts)).flatten())
    assert sum(task.rows_shuffled for task in tasks) < 7 * n_units


def test_rejects_invalid_arguments(spark):
    for kwargs in ({"unit": "page"}, {"passage_words": 0}):
        with pytest.raises(ValueError, match="must"):
            remove_repeated_units(make_documents_df(spark, []), **kwargs)


@pytest.mark.parametrize("min_words", [1, 20])
def test_line_only_deduplication_matches_reference(spark, medium_dir, min_words):
    docs = queries.read_table(spark, medium_dir, "documents").select("doc_id", "text")
    result_df = remove_repeated_units(docs, min_words=min_words, passage_words=None)
    assert_same_rows(
        collect_as_tuples(result_df), brute_force(docs.collect(), min_words)
    )


def test_query_matches_reference_and_removes_all_duplicate_passages(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_as_tuples(queries.without_repeated_lines(spark, medium_dir))
    assert_same_rows(
        actual, brute_force_with_passages(rows, min_words=1, passage_words=50)
    )

    first_seen, duplicate_count = {}, 0
    for (doc_id, text), (*_, removed) in zip(sorted(rows), sorted(actual)):
        masked_text, normalized_words = blank_spans(text, removed), normalize_words(
            text
        )
        is_retained = [
            masked_text[word.start()] != " " for word in re.finditer(r"\S+", text)
        ]
        for offset in range(len(normalized_words) - 49):
            if (
                first_seen.setdefault(normalized_words[offset : offset + 50], doc_id)
                != doc_id
            ):
                duplicate_count += 1
                assert not any(is_retained[offset : offset + 50])
    assert duplicate_count > 1000


@pytest.mark.parametrize("unit", ["line", "paragraph"])
def test_unit_count_matches_number_of_hashed_units(spark, unit):
    characters = [chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000]
    texts = [
        "",
        "\n\n".join(characters),
        "a" + "\n \t" * 200_000 + "b",
        "a\r\n\r\nb\nc\n",
    ]
    hasher = UnitHasher(unit, None)
    counts_df = make_documents_df(spark, texts).select(
        "doc_id", hasher.count(F.col("text"))
    )
    assert_same_rows(counts_df, list(enumerate(map(len, hasher(pa.array(texts))))))
