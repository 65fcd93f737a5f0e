"""Tests for declarative data quality checks and the records they quarantine."""

import json

from churnworks.operators.frames import create_local_df
from churnworks.quality.casts import quarantine_cast_failures
from churnworks.quality.checks import TOTAL_NOT_NEGATIVE
from churnworks.quality.monitors import find_heavy_hitters
from churnworks.quality.rules import AcceptedValues, ExistsIn, NotNull, Unique
from churnworks.quality.suite import Check, run_checks
from churnworks.schemas import ORDERS
from churnworks.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.records import raw


def test_all_checks_run_and_only_not_null_flags_nulls(spark, warehouse):
    warehouse.replace_table(
        "child", create_local_df(spark, zip([1, 2, 2, 2, None, None]), "key int")
    )
    warehouse.replace_table(
        "parent", create_local_df(spark, zip([1, 1, None]), "id int")
    )
    checks = [
        Check("no_column", "child", "missing", NotNull()),
        Check("no_table", "missing", "key", NotNull()),
        Check("unique", "child", "key", Unique()),
        Check("not_null", "child", "key", NotNull()),
        Check("accepted", "child", "key", AcceptedValues((1, 2))),
        Check("exists", "child", "key", ExistsIn("parent", "id")),
    ]
    result = run_checks(checks, warehouse)
    assert list(result.failures.values()) == [None, None, 1, 2, 0, 3]
    assert not result.passed


def test_checks_can_share_table_not_yet_registered_in_catalog(
    spark, warehouse, namespace
):
    warehouse.replace_table("numbers", spark.range(3))
    checks = [Check(f"check_{i}", "numbers", "id", NotNull()) for i in range(8)]
    assert run_checks(checks, Warehouse(warehouse.root, f"{namespace}_new")).passed


def test_passing_run_clears_quarantine(spark, warehouse):
    def run_total_check(*orders):
        orders_df = create_local_df(spark, orders, "user_id string, amount int")
        passed = run_checks([TOTAL_NOT_NEGATIVE], warehouse, lambda _: orders_df).passed
        return passed, warehouse.table("quarantine_orders_total_not_negative").collect()

    valid_orders = [("refunded", 5), ("refunded", -5), ("unknown", None)]
    assert run_total_check(*valid_orders, (None, -1)) == (False, [(None, -1)])
    assert run_total_check(*valid_orders) == (True, [])


def test_cast_failures_are_quarantined_with_raw_record(spark, warehouse):
    record = {"id": "o", "transaction_date": "", "amount": 1e12, "item_count": -2.5}
    failures_df = quarantine_cast_failures(
        warehouse, {ORDERS: raw(spark, ORDERS, record, {"id": "p"})}
    )
    assert_same_rows(
        failures_df.select(
            "record_id", "column_name", "reason", "raw_text", "raw_number"
        ),
        [
            ("o", "transaction_date", "bad_time", "", None),
            ("o", "amount", "bad_number", None, 1e12),
        ],
    )
    assert json.loads(failures_df.first().raw_record).items() >= record.items()


def test_finds_heavy_hitters_in_high_cardinality_column(spark):
    key_sql = "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id >= 59550 THEN 'late' ELSE string(id) END"
    result_df = find_heavy_hitters(
        spark.range(60_000).selectExpr(f"{key_sql} AS key"), ["key"]
    )
    assert_same_rows(result_df, [("key", "busy", 20_000), ("key", "late", 300)])


def test_nulls_count_toward_total_but_are_not_heavy_hitters(spark):
    key_sql = "CASE WHEN id < 5 THEN 'heavy' WHEN id < 7 THEN 'light' END"
    result_df = find_heavy_hitters(
        spark.range(1_000).selectExpr(f"{key_sql} AS key"), ["key"]
    )
    assert_same_rows(result_df, [("key", "heavy", 5)])
