"""Tests for incremental bronze ingestion. The malformed lines are synthetic test data."""

import uuid
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from churnworks.layers.bronze import BronzeTable
from churnworks.operators.frames import create_local_df
from churnworks.plans.build import build_tables
from churnworks.quality.files import audit_files
from churnworks.schemas import EVENTS, ORDERS
from churnworks.sources.arrivals import read_arrivals, with_parsed_record
from churnworks.sources.commits import obsolete_folders
from churnworks.sources.folders import Folder
from churnworks.sources.landing import LandingZone
from churnworks.sources.line_archive import archive_lines
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.records import (
    SimulatedInterrupt,
    write_text_file,
    get_file_mtimes,
    raw,
    settings,
)


class CrashAfterWriteTable(BronzeTable):
    def store_batch(self, lines, arrivals, batch):
        super().store_batch(lines, arrivals, batch)
        raise SimulatedInterrupt


def get_order_ids(warehouse):
    return sorted(row.id for row in warehouse.table("bronze_orders").collect())


def test_ingests_each_file_exactly_once_across_reruns_and_crash(folder, warehouse):
    input_dir = folder / "orders"
    write_text_file(input_dir, "first", '{"id": "a"}', '{"id": "a"}')
    arrivals = read_arrivals(input_dir, ORDERS)
    BronzeTable(warehouse, ORDERS).ingest(arrivals)
    initial_mtimes = get_file_mtimes(warehouse.root)

    write_text_file(input_dir, "second", '{"id": "b"}')
    with pytest.raises(StreamingQueryException):
        CrashAfterWriteTable(warehouse, ORDERS).ingest(arrivals)
    write_text_file(input_dir, "third", '{"id": "c"}')
    for _ in range(2):
        BronzeTable(warehouse, ORDERS).ingest(arrivals)
        assert get_order_ids(warehouse) == ["a", "a", "b", "c"]
    assert initial_mtimes.items() <= get_file_mtimes(warehouse.root).items()


def test_full_refresh_replaces_table_only_on_success(folder, warehouse):
    input_dir = folder / "orders"
    bronze = BronzeTable(warehouse, ORDERS)
    write_text_file(input_dir, "old", '{"id": "a"}')
    bronze.ingest(read_arrivals(input_dir, ORDERS))
    input_dir.move_to(folder / "before_reset")
    write_text_file(input_dir, "new", '{"id": "a"}', '{"id": "b"}')

    with pytest.raises(StreamingQueryException):
        CrashAfterWriteTable(warehouse, ORDERS).ingest(
            read_arrivals(input_dir, ORDERS), full_refresh=True
        )
    assert get_order_ids(warehouse) == ["a"]
    bronze.ingest(read_arrivals(input_dir, ORDERS), full_refresh=True)
    write_text_file(input_dir, "later", '{"id": "c"}')
    bronze.ingest(read_arrivals(input_dir, ORDERS))
    assert get_order_ids(warehouse) == ["a", "b", "c"]


def test_rejected_lines_are_stored_with_source_file_name(folder, warehouse):
    input_dir = folder / "events"
    bronze = BronzeTable(warehouse, EVENTS)
    header = ",".join(EVENTS.columns)
    write_text_file(
        input_dir, "week-1", "", header, 'u, e,"",,view,s,"/a,""b"""', "  ", "too,few"
    )
    write_text_file(input_dir, "week-2", header, "1,2,3,4,5,6,7,8")
    bronze.ingest(read_arrivals(input_dir, EVENTS, bytes_per_batch=1))

    assert_same_rows(bronze.read(), [("u", " e", None, None, "view", "s", '/a,"b"')])
    for rejected_df in (bronze.rejected_lines(), warehouse.table(bronze.rejected_name)):
        lines = [(Path(name).name, line) for name, line in rejected_df.collect()]
        assert_same_rows(lines, [("week-1", "too,few"), ("week-2", "1,2,3,4,5,6,7,8")])


def test_bronze_line_counts_match_archive_audit_per_file(spark, folder, warehouse):
    input_dir = folder / "my events"
    bronze = BronzeTable(warehouse, EVENTS)
    header = ",".join(EVENTS.columns)
    record = "1,2,3,4,5,6,7"
    write_text_file(input_dir, "tabs", header, "\t", record, "\t\t")
    write_text_file(input_dir, "tab first", "\t", record, record)
    write_text_file(
        input_dir / "late" / "a+b", "tabs", *["   "] * 200, header, *[record] * 100
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        bronze.ingest(read_arrivals(input_dir, EVENTS))

    expected = [("tabs", 1, 2), ("tab first", 2, 0), ("late/a+b/tabs", 100, 0)]
    audit_df = audit_files({EVENTS: archive_lines(input_dir)})
    assert_same_rows(
        audit_df.select("file_name", "good_lines", "rejected_lines"), expected
    )
    count_exprs = "count_if(rejected_line IS NULL)", "count(rejected_line)"
    actual = (
        bronze.lines()
        .read()
        .groupBy("file_name")
        .agg(*map(F.expr, count_exprs))
        .collect()
    )
    assert_same_rows(
        [(unquote(uri).split("/my events/")[1], *counts) for uri, *counts in actual],
        expected,
    )


def test_compaction_merges_small_files_and_recovers_from_interrupt(
    folder, warehouse, monkeypatch
):
    def raise_interrupt(*_):
        raise SimulatedInterrupt

    input_dir = folder / "orders"
    bronze = BronzeTable(warehouse, ORDERS)
    large_file_ids = sorted(uuid.uuid4().hex for _ in range(2_000))
    for name, ids in {
        "large": large_file_ids,
        "first": ["x", "x"],
        "second": ["y"],
    }.items():
        write_text_file(
            input_dir, name, *(f'{{"id": "{order_id}"}}' for order_id in ids), "broken"
        )
    bronze.ingest(read_arrivals(input_dir, ORDERS, bytes_per_batch=1))
    sizes = bronze.file_sizes()

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Folder, "create_marker", raise_interrupt)
        bronze.compact(file_bytes=50_000)
    assert bronze.file_sizes() == sizes and get_order_ids(warehouse) == [
        *large_file_ids,
        "x",
        "x",
        "y",
    ]
    for _ in range(2):
        bronze.compact(file_bytes=50_000)
        assert len(bronze.file_sizes()) == 2 and max(sizes) in bronze.file_sizes()
        assert len(list(obsolete_folders(warehouse.root))) == 3

    write_text_file(input_dir, "third", '{"id": "z"}')
    bronze.ingest(read_arrivals(input_dir, ORDERS))
    assert get_order_ids(warehouse) == [*large_file_ids, "x", "x", "y", "z"]
    assert bronze.rejected_lines().count() == 3


def test_build_reads_landed_events_once(spark, folder, warehouse):
    zone = LandingZone(folder / "landing")
    ids = [str(n) for n in range(500)]
    zone.replace(
        {EVENTS: raw(spark, EVENTS, *({"event_id": event_id} for event_id in ids))}
    )
    with recorded_tasks(spark) as tasks:
        build_tables(zone.root, warehouse, silver_as="view")
    assert sum(task.rows_read for task in tasks) == len(ids)
    assert_same_rows(warehouse.table("bronze_events").select("event_id"), zip(ids))


def test_skips_header_of_csv_added_to_landing_folder(spark, folder, warehouse):
    zone = LandingZone(folder / "landing")
    bronze = BronzeTable(warehouse, EVENTS)
    zone.replace({EVENTS: raw(spark, EVENTS, {"event_id": "landed"})})
    source = zone.folder(EVENTS)
    arrivals = read_arrivals(source, EVENTS)
    write_text_file(source, "late.csv", ",".join(EVENTS.columns), ",delivered,,,,,")
    bronze.ingest(arrivals, source=source)
    assert_same_rows(bronze.read().select("event_id"), [("landed",), ("delivered",)])


@pytest.mark.parametrize("names_source", [False, True])
def test_preserves_edge_case_landed_events(spark, folder, warehouse, names_source):
    header_like_event = {name: name for name in EVENTS.columns}
    edge_cases = [
        header_like_event,
        header_like_event,
        {},
        {"user_id": "  "},
        {"url": 'a,\n\n"b"'},
    ]
    zone = LandingZone(folder / "landing")
    bronze = BronzeTable(warehouse, EVENTS)
    zone.replace({EVENTS: raw(spark, EVENTS, *edge_cases, {"event_id": ""})})
    source = zone.folder(EVENTS)
    bronze.ingest(
        read_arrivals(source, EVENTS), source=source if names_source else None
    )
    assert_same_rows(
        bronze.read(), raw(spark, EVENTS, *edge_cases, {}).drop("landed_at").collect()
    )
    assert bronze.rejected_lines().isEmpty()


def test_csv_line_parses_to_complete_record_or_null(spark):
    cases = {
        '"u""",e,"",,,s,"a,b"': ('u"', "e", None, None, None, "s", "a,b", None),
        ",,,,,,": (None,) * 8,
        '"open,2,3,4,5,6,7': None,
        "too,few": None,
        "": None,
        None: None,
    }
    parsed_df = with_parsed_record(
        create_local_df(spark, zip(cases), "line string"), EVENTS
    )
    assert parsed_df.select("record.*").columns == [*EVENTS.columns, "new_fields"]
    assert dict(parsed_df.collect()) == cases


def test_each_csv_field_is_unquoted_once(spark, folder, capsys):
    write_text_file(folder, "file", "1,2,3,4,5,6,7")
    with_parsed_record(spark.read.text(folder.path).toDF("line"), EVENTS).explain()
    assert capsys.readouterr().out.count("replace(") == len(EVENTS.columns)
