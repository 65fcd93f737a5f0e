"""Tests for idempotency and failure recovery in tables, the warehouse and the landing zone."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnworks.operators.frames import create_local_df
from churnworks.schemas import EVENTS, FEEDS, ORDERS, USERS
from churnworks.sources import scratch
from churnworks.sources.commits import CommitLog, obsolete_folders
from churnworks.sources.dataset import LINES_SCHEMA, Dataset
from churnworks.sources.folders import Folder
from churnworks.sources.landing import INTERNAL_FILES_DIR, LandingZone
from churnworks.sources.line_archive import archive_lines, restore_files
from churnworks.sources.tables import KeyedTable, Table
from churnworks.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.records import (
    LANDED_AT,
    SimulatedInterrupt,
    write_text_file,
    get_file_mtimes,
    raw,
    settings,
)


def test_commit_log_ignores_incomplete_commits(folder):
    log = CommitLog(folder / "log")
    with log.commit("first") as first_commit:
        first_commit.create()
    with pytest.raises(SimulatedInterrupt), log.commit("second") as incomplete_commit:
        incomplete_commit.create()
        raise SimulatedInterrupt
    assert (log.live(), log.number_of("second"), log.obsolete()) == ([1], None, [])

    with log.commit("a/b: c-d", replaces=True) as third_commit:
        third_commit.create()
    assert (log.live(), log.number_of("a/b: c-d")) == ([3], 3)
    assert list(obsolete_folders(folder)) == [first_commit, incomplete_commit]


def test_append_is_idempotent_and_table_supports_self_overwrite(spark, folder):
    for batch_id in (0, 0, 1):
        Table(folder).append(spark.range(batch_id, batch_id + 1), batch_id)
    original_df = Table(folder).read()
    Table(folder).replace(original_df.select((F.col("id") + 10).alias("moved")))
    assert_same_rows(Table(folder).read(), [(10,), (11,)])
    assert_same_rows(original_df, [(0,), (1,)])


def test_sql_reads_only_completed_commits(spark, folder):
    table = Table(folder)
    table.append(spark.range(0, 1), "first")
    with pytest.raises(SimulatedInterrupt), table.commits.commit(
        "second"
    ) as incomplete_commit:
        spark.range(1, 2).write.parquet(incomplete_commit.path)
        raise SimulatedInterrupt
    table.append(spark.range(2, 3), "third")
    assert_same_rows(spark.sql(f"SELECT * FROM {table.sql_source()}"), [(0,), (2,)])


def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(spark, folder):
    def make_df(*rows):
        return create_local_df(spark, rows, "key string, value int")

    table = KeyedTable(folder, ["key"], compact_every=2)
    table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)), 1)
    table.upsert(make_df(("a", 5), (None, 6)), 2)
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 6)])
    table.upsert(make_df(("c", 7)), 3)
    table.upsert(make_df(("a", 1)), 1)
    assert len(Table(folder).live_commits()) == 1
    assert_same_rows(table.read(only=make_df(("a", 0), ("c", 0))), [("a", 5), ("c", 7)])


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, folder):
    table = KeyedTable(folder, ["id"], compact_every=2)
    for batch_id, size in enumerate([50_000, 3, 2]):
        table.upsert(spark.range(size).withColumn("batch", F.lit(batch_id)), batch_id)
    assert Table(folder).live_commits() == [1, 4]
    assert_same_rows(
        table.read().groupBy("batch").count(), [(0, 49_997), (1, 1), (2, 2)]
    )


def test_failed_build_preserves_published_table(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(2))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table("numbers", failing_df)
    assert spark.table(warehouse.qualified("numbers")).count() == 2
    warehouse.replace_table("numbers", spark.range(3).toDF("renamed"))
    assert warehouse.table("numbers").select("renamed").count() == 3


def test_stored_table_is_found_without_catalog_entry(spark, warehouse, namespace):
    warehouse.replace_table("numbers", spark.range(2))
    other_warehouse = Warehouse(warehouse.root, f"{namespace}_other")
    assert other_warehouse.table("numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        other_warehouse.table("missing")


def test_view_reflects_source_changes_and_is_not_materialized(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(2))
    query = f"SELECT id * 2 AS doubled FROM {warehouse.qualified('numbers')}"
    warehouse.publish("as_table", query)
    warehouse.publish("as_view", query, materialized="view")
    warehouse.replace_table("numbers", spark.range(5))
    assert (
        warehouse.table("as_table").count(),
        warehouse.table("as_view").count(),
    ) == (2, 5)
    assert not (warehouse.root / "as_view").exists()


def test_landed_values_read_back_unchanged(spark, folder, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    zone = LandingZone(folder)
    zone.land(dataset.feeds, files=3)
    for feed in FEEDS:
        raw_df = dataset.raw(feed).drop("landed_at")
        expected_df = raw_df.replace("", None) if feed == EVENTS else raw_df
        assert_same_rows(zone.read(feed), expected_df.collect())
        assert [
            name[:4] for name in (zone.folder(feed) / INTERNAL_FILES_DIR).names()
        ] == ["part"] * 3
        assert zone.folder(feed).names() == [INTERNAL_FILES_DIR]


def test_landing_is_skipped_unless_a_folder_is_empty_or_reset_is_requested(
    spark, folder
):
    def make_feeds(record_id):
        return {feed: raw(spark, feed, {feed.id_column: record_id}) for feed in FEEDS}

    def get_landed_ids():
        return {
            row[feed.id_column] for feed in FEEDS for row in zone.read(feed).collect()
        }

    zone = LandingZone(folder)
    assert zone.land(make_feeds("first") | {EVENTS: raw(spark, EVENTS)})
    assert zone.land(make_feeds("second"))
    mtimes_before = get_file_mtimes(folder)
    assert not zone.land(make_feeds("third"))
    assert get_file_mtimes(folder) == mtimes_before and get_landed_ids() == {"second"}
    assert zone.land(make_feeds("fourth"), reset=True)
    assert get_landed_ids() == {"fourth"}


@pytest.mark.parametrize("moves_before_stop", [0, 1, 3])
def test_interrupted_swap_is_completed_on_read(
    spark, folder, monkeypatch, moves_before_stop
):
    feeds = (USERS, ORDERS)
    original_move = Folder.move_to
    allowed_moves = iter(range(moves_before_stop))

    def move_or_interrupt(source, target):
        if next(allowed_moves, None) is None:
            raise SimulatedInterrupt
        original_move(source, target)

    LandingZone(folder).replace(
        {feed: raw(spark, feed, {"id": "old"}) for feed in feeds}
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        LandingZone(folder).replace(
            {feed: raw(spark, feed, {"id": "new"}) for feed in feeds}
        )
    for feed in feeds:
        assert_same_rows(LandingZone(folder).read(feed).select("id"), [("new",)])


@pytest.mark.parametrize("moves_before_stop", [0, 1])
def test_partially_copied_move_is_completed_on_read(
    spark, folder, monkeypatch, moves_before_stop
):
    zone = LandingZone(folder)
    original_move = Folder.move_to
    allowed_moves = iter(range(moves_before_stop))

    def move_or_interrupt_mid_copy(source, target):
        if next(allowed_moves, None) is not None:
            return original_move(source, target)
        shutil.copytree(
            source.path, target.path, ignore=shutil.ignore_patterns("*part-0000[12]*")
        )
        raise SimulatedInterrupt

    def make_users_feed(id_prefix):
        return {
            USERS: raw(spark, USERS, *({"id": f"{id_prefix}{n}"} for n in range(30)))
        }

    zone.replace(make_users_feed("old"), files=3)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Folder, "move_to", move_or_interrupt_mid_copy)
        zone.replace(make_users_feed("new"), files=3)
    assert_same_rows(zone.read(USERS).select("id"), [(f"new{n}",) for n in range(30)])


def test_line_order_is_preserved_across_input_splits(spark, folder):
    lines = [f"line {number}" * (number % 3) for number in range(400)]
    write_text_file(folder, "long", *lines)
    write_text_file(folder, "short", "only")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        archived_df = archive_lines(folder).drop("landed_at")
    expected = [("long", number, line) for number, line in enumerate(lines, 1)]
    assert_same_rows(archived_df, [*expected, ("short", 1, "only")])


def test_restored_csv_part_files_repeat_the_header(spark, folder):
    header = ",".join(EVENTS.columns)
    lines = [
        ("f", number, line, LANDED_AT)
        for number, line in enumerate(["", "", header, *"abcd"])
    ]
    restore_files(
        create_local_df(spark, lines, LINES_SCHEMA), EVENTS, folder, lines_per_piece=2
    )
    part_contents = [
        path.read_text().split() for path in sorted(Path(folder.path).rglob("part-*"))
    ]
    assert part_contents == [[], [header, "a"], [header, "b", "c"], [header, "d"]]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch.scratch_folder(spark, "test").path).parent == checkpoint_dir


def test_cleanup_removes_only_newly_created_folders(spark, folder):
    with scratch.temporary_folder(spark, "test") as temp_folder:
        write_text_file(temp_folder, "file", "line")
    assert not temp_folder.exists()
    with pytest.raises(FileExistsError), folder.created_for_block():
        pass
    folder.release_temporary()
    assert folder.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    patched_conf = spark.conf.getAll | {"spark.checkpoint.dir": None}
    monkeypatch.setattr(
        type(spark.conf), "get", lambda _, *args: patched_conf.get(*args)
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "test")
