"""Fuzz tests that check ingestion of synthetic, corrupted text against Python's own parsers."""

import csv
import io
import json
import random

import pytest

from churnworks.layers.bronze import BronzeTable
from churnworks.schemas import EVENTS, ORDERS
from churnworks.sources.arrivals import read_arrivals
from churnworks.sources.landing import LandingZone
from tests.comparison import assert_same_rows
from tests.records import write_text_file, raw

INLINE_TOKENS = [
    *"a ,\"\\'#{}[]:é😀\t\0\x1a\x1f\x85\xa0\u2028\ufeff\uffff",
    "null",
    '""',
    "\\N",
]
LINE_ENDINGS = ["\n", "\r", "\r\n"]


def generate_random_text(rng, tokens):
    return "".join(rng.choices(tokens, k=rng.choice([0, 1, 1, 2, 5])))


def ingest_feed(folder, warehouse, feed):
    bronze = BronzeTable(warehouse, feed)
    bronze.ingest(read_arrivals(folder / feed.name, feed))
    return bronze


@pytest.mark.parametrize("feed", [ORDERS, EVENTS], ids=["json", "csv"])
def test_arbitrary_text_round_trips_through_landing_and_ingestion(
    spark, folder, warehouse, feed
):
    rng = random.Random(1)
    columns = [name for name in feed.columns if name not in feed.number_columns]
    tokens = INLINE_TOKENS + LINE_ENDINGS
    records = [
        {name: generate_random_text(rng, tokens) for name in columns}
        for _ in range(3_000)
    ]
    records += [{}, dict(zip(columns, columns)), {"user_id": 'long,"\n' * 300_000}]
    landing_zone = LandingZone(folder)
    landing_zone.land({feed: raw(spark, feed, *records)})

    expected = [tuple(map(record.get, feed.columns)) for record in records]
    if feed.file_format == "csv":
        expected = [tuple(value or None for value in row) for row in expected]
    assert_same_rows(landing_zone.read(feed), expected)
    assert_same_rows(ingest_feed(folder, warehouse, feed).read(), expected)


def test_csv_ingestion_rejects_only_lines_with_wrong_field_count(folder, warehouse):
    rng, buffer = random.Random(2), io.StringIO()
    field_counts = rng.choices([6, 7, 7, 8], k=3_000)
    rows = [
        [generate_random_text(rng, INLINE_TOKENS) for _ in range(count)]
        for count in field_counts
    ]
    rows += [['long,"' * 300_000] * 7]
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
    write_text_file(
        folder / "events", "file", ",".join(EVENTS.columns), buffer.getvalue()
    )

    bronze = ingest_feed(folder, warehouse, EVENTS)
    assert_same_rows(
        bronze.read(), [[c or None for c in row] for row in rows if len(row) == 7]
    )
    assert bronze.rejected_lines().count() == sum(len(row) != 7 for row in rows)


def test_json_ingestion_matches_python_parser_on_corrupted_lines(folder, warehouse):
    rng, lines = random.Random(3), ['{"deep":' + "[" * 100_000]
    for _ in range(5_000):
        record = {
            "id": generate_random_text(rng, INLINE_TOKENS),
            "amount": rng.choice([1, -2.5, 1e22, None]),
        }
        line = json.dumps(
            record | {"more": [{"id": 1}]}, ensure_ascii=rng.random() < 0.5
        )
        offset = rng.randrange(len(line) + 1)
        lines.append(
            line[:offset]
            + generate_random_text(rng, INLINE_TOKENS)
            + line[offset + rng.randrange(2) :]
        )
    lines += ['{"id":"a"}],"other":[1', '{"id":"a"}],"closed":true}']
    write_text_file(folder / "orders", "file", *lines)

    expected = [record for record in map(order_on, lines) if record]
    bronze = ingest_feed(folder, warehouse, ORDERS)
    assert_same_rows(bronze.read().select("id", "amount"), expected)
    assert bronze.rejected_lines().count() == len(lines) - len(expected)


def test_json_ingestion_preserves_raw_value_text(folder, warehouse):
    rng = random.Random(4)

    def random_string():
        return json.dumps(
            generate_random_text(rng, INLINE_TOKENS), ensure_ascii=rng.random() < 0.5
        )

    def random_value(depth=0):
        if depth == 3 or rng.random() < 0.6:
            return rng.choice(
                [
                    "1.50",
                    "1e3",
                    "-0",
                    "1E999",
                    "7" * 30 + ".10",
                    "true",
                    random_string(),
                ]
            )
        if rng.random() < 0.5:
            return f"[{', '.join(random_value(depth + 1) for _ in range(rng.randrange(3)))}]"
        return f'{{"id" : {random_value(depth + 1)},{random_string()}:null}}'

    lines = ["{}", '{ "\\u0069d":1.0, "x":1, "x":null }']
    expected = [(None, None), ("1.0", None)]
    for _ in range(2_000):
        order_id, new_key, new_value = (
            random_value(),
            f'"x{random_string()[1:]}',
            rng.choice([random_value(), "null"]),
        )
        lines.append(
            f'{{{new_key}:0,"id":\t{order_id} , "amount":1,{new_key}: {new_value}}}'
        )
        expected_id = json.loads(order_id) if order_id.startswith('"') else order_id
        expected.append(
            (
                expected_id,
                None if new_value == "null" else {json.loads(new_key): new_value},
            )
        )
    lines += [f'{{"id":{order_id},"amount":2}}' for order_id in ("1.50", "[ 1e3 ]")]
    write_text_file(folder / "orders", "file", *lines)
    stored_df = warehouse.table(ingest_feed(folder, warehouse, ORDERS).name).select(
        "id", "new_fields"
    )
    assert_same_rows(stored_df, [*expected, ("1.50", None), ("[ 1e3 ]", None)])


def order_on(line):
    try:
        record = json.loads(line, parse_int=float)
    except (ValueError, RecursionError):
        return None
    if not isinstance(record, dict) or not isinstance(
        record.get("amount"), float | None
    ):
        return None
    # UTF-8 cannot encode an unpaired surrogate, so it is replaced with a question mark.
    order_id = record.get("id") and record["id"].encode(errors="replace").decode()
    return order_id, record.get("amount")
