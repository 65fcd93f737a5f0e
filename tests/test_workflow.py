"""Tests for scheduled workflows run through the Python API and the CLI."""

import math

import pytest

from churnworks.cli import main
from churnworks.layers.derived import Layers
from churnworks.layers.gold import FEATURE_TABLE
from churnworks.modeling.registry import CHALLENGER, CHAMPION, Registry
from churnworks.plain_sql import load_sql
from churnworks.plans import queries
from churnworks.plans import workflow as workflow_module
from churnworks.plans.build import BuildError, build_tables
from churnworks.plans.workflow import Workflow
from churnworks.schemas import EVENTS, FEEDS, ORDERS
from churnworks.sources.dataset import AS_OF_SETTING, DEFAULT_AS_OF, Dataset
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.records import SimulatedInterrupt, write_text_file, raw, settings


def test_interrupted_workflow_lands_and_trains_only_once(
    spark, folder, namespace, medium_dir, monkeypatch
):
    def interrupt(*_):
        raise SimulatedInterrupt

    dataset = Dataset(spark, medium_dir)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(workflow_module, "publish_predictions", interrupt)
        Workflow(folder, namespace).run(dataset.feeds, dataset.as_of)
    result = Workflow(folder, namespace).run(dataset.feeds, dataset.as_of)

    assert not result.landed and not result.trained and not result.checks.passed
    features_df = result.predictions.drop("churn_prediction")
    assert_matches_sql(features_df, load_sql("features_of_landed_files"), medium_dir)
    predictions_pdf = result.predictions.select("churn_prediction", "churn").toPandas()
    assert set(predictions_pdf.churn_prediction) == {0.0, 1.0}
    labelled_pdf = predictions_pdf.dropna()
    majority_class_accuracy = max(
        labelled_pdf.churn.mean(), 1 - labelled_pdf.churn.mean()
    )
    assert (
        labelled_pdf.churn_prediction == labelled_pdf.churn
    ).mean() > majority_class_accuracy


def test_reset_does_not_double_count_records(spark, folder, namespace):
    workflow = Workflow(folder, namespace)
    for copies in (1, 2):
        feed_dfs = {
            feed: raw(spark, feed, *[{feed.user_column: "u"}] * copies)
            for feed in FEEDS
        }
        workflow.landing.land(feed_dfs, reset=True)
        workflow.build()
    features_df = workflow.warehouse.table(FEATURE_TABLE)
    assert_same_rows(features_df.select("order_count", "event_count"), [(2, 2)] * 2)


def test_files_delivered_after_landing_use_strict_parser(spark, folder, namespace):
    workflow = Workflow(folder, namespace)
    edge_cases = {EVENTS: {"url": "two\nlines"}, ORDERS: {"amount": math.nan}}
    workflow.landing.land(
        {feed: raw(spark, feed, edge_cases.get(feed, {"id": "u"})) for feed in FEEDS}
    )
    lines = [",".join(EVENTS.columns), ',,,,,,"unclosed', *[",,,,,,good"] * 100]
    write_text_file(workflow.landing.folder(EVENTS), "delivered", *lines)
    write_text_file(workflow.landing.folder(EVENTS), "wide", lines[0], "," * 30_000)
    write_text_file(
        workflow.landing.folder(ORDERS),
        "delivered",
        '{"amount": "NaN"}',
        '{"gift": [1.50]}',
    )
    workflow.build()

    read_table = workflow.warehouse.table
    assert_same_rows(
        read_table("bronze_events").select("url"), [("two\nlines",), *[("good",)] * 100]
    )
    assert read_table("bronze_events_rejected").count() == 2
    orders_df = read_table("bronze_orders").select("amount", "new_fields")
    assert_same_rows(orders_df, [(math.nan, None), (None, {"gift": "[1.50]"})])
    assert read_table("bronze_orders_rejected").count() == 1


def test_end_to_end_workflow_scores_edge_case_rows(spark, awkward_dir):
    predictions_df = queries.churn_workflow_end_to_end(spark, awkward_dir)
    scored_df = predictions_df.where("churn_prediction IN (0, 1)").drop(
        "churn_prediction"
    )
    assert_matches_sql(scored_df, load_sql("features_of_landed_files"), awkward_dir)


def test_failed_feed_blocks_only_downstream_tables(folder, warehouse):
    write_text_file(folder / "users", "file", '{"id": "u"}')
    write_text_file(folder / "orders", "file", '{"user_id": "u"}')
    report = build_tables(folder, warehouse, silver_as="view")
    assert set(report.built) == {
        "bronze_orders",
        "bronze_users",
        "silver_orders",
        "silver_users",
    }
    assert list(report.failed) == ["bronze_events"]
    assert report.skipped == ["silver_events", FEATURE_TABLE]
    with pytest.raises(BuildError, match="bronze_events"):
        report.raise_if_failed()


def test_cli_runs_tasks_on_synthetic_data(spark, folder, namespace, capsys):
    def run_cli(*args):
        assert main([*args, "--root", folder.path, "--namespace", namespace]) == 0
        return capsys.readouterr().out

    as_of_args = "--as-of", "2026-03-15"
    assert (
        run_cli("land", "--scale", "0.005", "--files", "2", *as_of_args)
        == "landed: True\n"
    )
    run_cli("build", *as_of_args)
    run_cli("compact")
    assert run_cli("test").count(": 0 failures") == 6
    assert run_cli("score").startswith("trained: True")
    retrain_output = run_cli("retrain")
    assert run_cli("retrain") == retrain_output

    archive = Layers(spark, (folder / "archive").path)
    run_cli("archive", archive.path)
    with settings(spark, {AS_OF_SETTING: "2026-03-15"}):
        assert_same_rows(
            archive.features, spark.table(f"{namespace}.{FEATURE_TABLE}").collect()
        )
    assert archive.lines(ORDERS).count() == archive.orders.count()
    assert Registry.of(archive).load(CHALLENGER).version == 2
    # The synthetic labels carry no signal, so either model may end up as champion.
    promoted = Registry.of(archive).load(CHAMPION).version == 2
    assert retrain_output == f"version: 2; promoted: {promoted}\n"


def test_cli_runs_queries(spark, folder, small_dir, capsys):
    main(["queries"])
    assert "\nurl_rehost: Every event's URL" in capsys.readouterr().out
    output_path = (folder / "orders").path
    with settings(spark, {AS_OF_SETTING: DEFAULT_AS_OF}):
        main(
            [
                "query",
                "synthetic_orders",
                small_dir,
                "--as-of",
                "2031-01-01",
                "--output",
                output_path,
            ]
        )
    month_matches_df = spark.read.parquet(output_path).selectExpr(
        "regexp_like(transaction_date, '^12-..-2030')"
    )
    assert_same_rows(month_matches_df.distinct(), [(True,)])
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "missing", small_dir])
