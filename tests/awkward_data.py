"""A small synthetic dataset that is dense with edge cases.

Timestamps fall on and around every boundary the jobs use, one hot key holds a third of the rows,
rows and keys are duplicated, and every nullable column contains some nulls.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS, Feed

_TIME = pa.timestamp("us")
_LINES = {
    "file_name": pa.string(),
    "line_no": pa.int32(),
    "line": pa.string(),
    "landed_at": _TIME,
}
SCHEMAS = {
    **{
        f"raw_{feed.name}": to_arrow_schema(feed.schema).append(
            pa.field("landed_at", _TIME)
        )
        for feed in FEEDS
    },
    **{
        f"{entity}_file_lines": pa.schema(_LINES)
        for entity in ("user", "order", "event")
    },
    "campaign_contacts": pa.schema(
        {
            "campaign": pa.string(),
            "user_id": pa.string(),
            "contacted": pa.bool_(),
            "sent_at": _TIME,
        }
    ),
    "model_versions": pa.schema(
        {"model_version": pa.int64(), "registered_at": _TIME, "base_points": pa.int32()}
    ),
    "model_terms": pa.schema(
        {
            "term_id": pa.int64(),
            "model_version": pa.int64(),
            "feature": pa.string(),
            "category": pa.string(),
            "lower_bound": pa.float64(),
            "upper_bound": pa.float64(),
            "points": pa.int32(),
        }
    ),
    "model_aliases": pa.schema(
        {
            "change_id": pa.int64(),
            "alias_name": pa.string(),
            "model_version": pa.int64(),
            "set_at": _TIME,
        }
    ),
}

_USER_IDS = [f"u{n:02d}" for n in range(45)] + [
    "",
    " ",
    "U01",
    "u01 ",
    "é",
    "～",
    "😀",
    None,
]
_BAD_TIMES = [
    None,
    "",
    "n/a",
    "2025-03-01 10:00:00",
    "02-30-2025 10:00:00",
    "03-01-2025 24:00:00",
    "03-01-2025 10:00:60",
    "3-1-2025 10:00:00",
    " 03-01-2025 10:00:00",
    "03-01-2025 10:00:00\n",
    "03-01-0000 10:00:00",
]
_EDGE_CASE_TIMES = ["01-01-1970 00:00:00", "12-31-1969 23:59:59", "02-29-2024 12:00:00"]
_EDGE_CASE_TIMES += [
    "01-01-0001 00:00:00",
    "10-10-1582 12:00:00",
    "12-31-9999 23:59:59",
]
# Midnight job cutoffs, and times that daylight saving skips or repeats in some time zone.
_BASE_TIMES = [datetime(2025, month, 1) for month in range(1, 8)] + [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 4, 2),
    datetime(2025, 6, 30),
]
_OFFSET_SECONDS = [0, 0, 0, 600, 1_800, 3_600, 86_400, 604_800, 2_592_000]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -0.0,
    -0.4,
    2.5,
    2.0**31,
    -(2.0**31) - 1,
]
_URLS = [
    None,
    "",
    "/",
    "/cart",
    "cart?x=1",
    "https://a.example",
    "https://a.example?q=/x",
    "https://a.example/cart#top",
    "HTTP://A.example/cart",
    "http://b.example:8080/item/é?next=https://c.example/x",
    'https://a.example/find?q="a, b" ',
    "https://a.example\n/broken\r\nline",
    "https://a.example/back\\slash",
]
_MALFORMED_JSON = ["", "  ", "try again", "null", "[]", '[{"id":"a"}]', '{"id":"a"} x']
_MALFORMED_JSON += [
    "{}{}",
    "{},{}",
    "{'id':'a'}",
    '{"id":"a',
    '"text"',
    '{"id":"a"}}',
    "{}",
]
_NEW_FIELD_VALUES = {
    "level": [1, -7, 2**63 - 1, None],
    "huge": [1, 2**63],
    "ratio": [1, 2.5, 3.0],
    "flag": [True, False],
    "mixed": [1, "1", "true", "{", 'say "s"\\', ""],
    "nested": [{"s": 'a "b"', "list": [1, {"é": None}]}, {}],
    "tags": [[], ["s", 1]],
    "ID": ["case matters"],
    "": ["no name"],
    "never": [None],
}


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write one Parquet file per table. Tables that aren't provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    draw = random.Random(seed)
    row_factories = {USERS: _random_user, ORDERS: _random_order, EVENTS: _random_event}
    tables = _random_registry(draw)
    for (feed, make_row), size in zip(row_factories.items(), [160, 700, 2_500]):
        rows = [make_row(draw) for _ in range(size)]
        rows += [
            _sparse_row_for_user(draw, f"rare{i}", make_row(draw)) for i in range(40)
        ]
        tables[f"raw_{feed.name}"] = rows + draw.choices(rows, k=size // 10)
        records = [make_row(draw)[:-1] for _ in range(size // 3)]
        tables[f"{feed.name[:-1]}_file_lines"] = _file_lines(draw, feed, records)
    domains = (
        ["mail", " Mail", "phone"],
        _USER_IDS + ["nobody"],
        [True, False, None],
        _BASE_TIMES,
    )
    tables["campaign_contacts"] = [tuple(map(draw.choice, domains)) for _ in range(300)]
    return tables


def _sparse_row_for_user(draw: random.Random, user_id: str, row: tuple) -> tuple:
    """Assign the row to a single-row user and null random values, so some aggregates are null."""
    _, *values, landed_at = row
    return (
        user_id,
        *(None if draw.random() < 0.25 else value for value in values),
        landed_at,
    )


def _random_user_id(draw: random.Random, absent: str) -> str | None:
    user_id = "busy" if draw.random() < 1 / 3 else draw.choice(_USER_IDS)
    return "busy" if user_id and user_id.endswith(absent) else user_id


def _random_times(draw: random.Random) -> tuple[str | None, datetime]:
    """Return a raw timestamp string and a corresponding landing time."""

    def random_offset() -> timedelta:
        return timedelta(
            seconds=draw.choice(_OFFSET_SECONDS) + draw.choice([-1, 0, 0, 1])
        )

    ts = draw.choice(_BASE_TIMES) + draw.choice([-1, 1]) * random_offset()
    landed_at = (
        ts + random_offset() + timedelta(microseconds=draw.choice([0, 0, 0, 500_001]))
    )
    if draw.random() < 0.1:
        return draw.choice(_BAD_TIMES + _EDGE_CASE_TIMES), landed_at
    return ts.strftime("%m-%d-%Y %H:%M:%S"), landed_at


def _random_number(draw: random.Random, typical_values: list[float]) -> float | None:
    return draw.choice(_EDGE_CASE_NUMBERS if draw.random() < 0.15 else typical_values)


def _random_user(draw: random.Random) -> tuple:
    names = [None, "", "ada", " ÉLO  dupont", "jean-luc o'neil", "a\tb", "ВЕЛА", "ミル"]
    emails = [
        None,
        "",
        " ",
        "none@shop.invalid",
        "X@A.INVALID ",
        "É@a.example",
        " é@A.example",
    ]
    addresses = [None, "", '1 "Quay",\nTown', ' 1 "QUAY",\nTown ', "é@a.example"]
    return (
        _random_user_id(draw, absent="7"),
        draw.choice(names),
        draw.choice(names),
        (
            draw.choice(emails)
            if draw.random() < 0.3
            else f"m{draw.randrange(400)}@a.example"
        ),
        (
            draw.choice(addresses)
            if draw.random() < 0.2
            else f"{draw.randrange(400)} Lane"
        ),
        draw.choice([None, "WEBAPP", "WEBAPP", "PHONE", "Phone", "", "it's ${odd}\\"]),
        draw.choice([None, "FR", "FR", "USA", "SPAIN", "FR ", "España"]),
        _random_times(draw)[0],
        _random_times(draw)[0],
        _random_number(draw, [0.0, 1.0]),
        _random_number(draw, [0.0, 2.0, 3.0, 7.0, 10.0, 47.0]),
        draw.choice([None, True, True, False, False, False]),
        draw.choice(_BASE_TIMES),
    )


def _random_order(draw: random.Random) -> tuple:
    raw_timestamp, landed_at = _random_times(draw)
    return (
        _random_user_id(draw, absent="8"),
        draw.choice([None, ""]) if draw.random() < 0.1 else f"o{draw.randrange(400)}",
        raw_timestamp,
        _random_number(draw, [0.0, 1.0, 2.0, 4.0, -1.0]),
        _random_number(
            draw, [25.0, -25.0, 43.7, 0.0, -90.9, 2.0**31 - 0.5, -(2.0**31) - 0.5]
        ),
        landed_at,
    )


def _random_event(draw: random.Random) -> tuple:
    raw_timestamp, landed_at = _random_times(draw)
    return (
        _random_user_id(draw, absent="9"),
        (
            draw.choice([None, "", "～", "😀"])
            if draw.random() < 0.2
            else f"e{draw.randrange(999)}"
        ),
        draw.choice([None, "ios", "android", "other", " ios", ""]),
        raw_timestamp,
        draw.choice([None, "view", "view", "click", "click", "log", "click ", "VIEW"]),
        draw.choice([None, "", "stuck", "stuck", *(f"s{n}" for n in range(8))]),
        draw.choice(_URLS),
        landed_at,
    )


def _json_line(draw: random.Random, feed: Feed, record: tuple) -> str:
    if draw.random() < 0.2:
        return draw.choice(_MALFORMED_JSON)
    fields = [
        (name, value)
        for name, value in zip(feed.columns, record)
        if not isinstance(value, float) or math.isfinite(value)
    ]
    if draw.random() < 0.3:
        name, _ = fields.pop(draw.randrange(len(fields)))
        fields.append((name, draw.choice(["12", "NaN", "", True, 3, {"a": [1]}])))
    new_fields = draw.choices(list(_NEW_FIELD_VALUES), k=draw.randrange(4))
    fields += [(name, draw.choice(_NEW_FIELD_VALUES[name])) for name in new_fields]
    draw.shuffle(fields)
    options = {"ensure_ascii": draw.random() < 0.5, "separators": (",", ":")}
    pairs = (
        f"{json.dumps(name)}: {json.dumps(value, **options)}" for name, value in fields
    )
    return " {" + ", ".join(pairs) + "} "


def _csv_line(draw: random.Random, record: tuple) -> str:
    if draw.random() < 0.1:
        return draw.choice(
            ["", "  ", "try again", ",,,,,,", ",".join(EVENTS.columns), "#,,,,,,"]
        )
    cells = [
        cell and cell.replace("\n", "").replace("\r", "") for cell in (*record, "extra")
    ]
    buffer = io.StringIO()
    quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator="")
    writer.writerow(cells[: draw.choice([6, 7, 7, 8])])
    return buffer.getvalue()


def _file_lines(draw: random.Random, feed: Feed, records: list[tuple]) -> list[tuple]:
    if feed.file_format == "csv":
        lines = [_csv_line(draw, record) for record in records]
        headers = [
            [",".join(feed.columns)],
            ["", " ", ",".join(feed.columns)],
            [],
            ["an,other"],
        ]
    else:
        lines, headers = [_json_line(draw, feed, record) for record in records], [
            []
        ] * 4
    files = {f"week-{n}": header + lines[n::4] for n, header in enumerate(headers)}
    files |= {
        "sent again: 100%": files["week-0"],
        "é" * 200: files["week-1"][:9],
        "ü" * 200: files["week-1"][:9],
        "_reversed": files["week-0"][::-1],
        "blank": [""],
        "blank too": [""],
    }
    return [
        (
            name,
            1 + line_index * (1 + file_index % 2),
            line,
            _BASE_TIMES[file_index // 2],
        )
        for file_index, (name, content) in enumerate(files.items())
        for line_index, line in enumerate(content)
    ]


def _random_registry(draw: random.Random) -> dict[str, list[tuple]]:
    bounds = [None, None, 0.0, 2.0, 2.5, 10.0, 30.0, -math.inf, math.nan]
    features = [
        "canal",
        "country",
        "platform",
        "gender",
        "age_group",
        "order_count",
        "unknown",
    ]
    features += ["total_amount", "session_count", "days_last_event", "churn"]
    categories = [None] * 6 + ["FR", "ios", "WEBAPP", "", "1", "it's ${odd}\\"]
    terms = [
        (
            term_id,
            draw.choice([1, 2, 2, 5, 9]),
            draw.choice(features),
            draw.choice(categories),
            draw.choice(bounds),
            draw.choice(bounds),
            draw.choice([-500, -200, 0, 200, 500]),
        )
        for term_id in draw.sample(range(1_000), 250)
    ]
    return {
        "model_versions": [(version, _BASE_TIMES[0], 0) for version in (1, 2, 3, 5)],
        "model_terms": terms,
        "model_aliases": [
            (7, "Champion", 2, datetime(2025, 5, 1)),
            (1, "Champion", 1, datetime(2025, 2, 1, 0, 0, 1)),
            (2, "Champion", 9, datetime(2025, 3, 20)),
            (3, "Champion", 5, datetime(2025, 5, 20)),
            (4, "Challenger", 3, datetime(2025, 5, 2)),
            (9, "champion", 5, datetime(2025, 5, 3)),
        ],
    }
