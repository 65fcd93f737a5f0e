"""Run the churn workflow, one of its tasks, or a built-in query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnworks.catalog import get_builtin_queries
from churnworks.plans.workflow import Workflow
from churnworks.quality.checks import ALL_CHECKS, CORE_CHECKS
from churnworks.quality.suite import run_checks
from churnworks.schemas import Feed
from churnworks.session import build_session
from churnworks.sources.commits import obsolete_folders
from churnworks.sources.dataset import AS_OF_SETTING, Dataset
from churnworks.sources.folders import Folder
from churnworks.synthetic.shop import ShopDataGenerator, growing_cohorts

_OPTIONS = {
    "--root": {
        "required": True,
        "help": "storage root of the landing folders, tables and models",
    },
    "--namespace": {
        "default": "churn",
        "help": "SQL namespace of the tables (default: churn)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "(default: today)",
    },
    "--data": {
        "help": "dataset folder whose records are landed (default: a made-up shop)"
    },
    "--scale": {
        "type": float,
        "default": 1.0,
        "help": "made-up shop: 1 is 101,333 customers",
    },
    "--seed": {
        "type": int,
        "default": 0,
        "help": "made-up shop: the same seed, the same rows",
    },
    "--reset": {
        "action": "store_true",
        "help": "replace the landed files even if they are there",
    },
    "--files": {
        "type": int,
        "help": "files in each folder (default: one for each partition)",
    },
    "--full-refresh": {"action": "store_true", "help": "ingest all files anew"},
    "--silver-as": {
        "choices": ["table", "view"],
        "default": "table",
        "help": "(default: table)",
    },
    "--all": {
        "action": "store_true",
        "help": "also test events, coded columns and features",
    },
    "--run-name": {
        "default": str(date.today()),
        "help": "one version for each (default: today)",
    },
    "--file-mb": {
        "type": int,
        "default": 128,
        "help": "size of the merged files (default: 128)",
    },
    "name": {"help": "the query; see the command `queries`"},
    "dataset": {"help": "the dataset folder"},
    "--output": {
        "help": "new folder to write the result to as Parquet (default: show some rows)"
    },
}


def run(args: Namespace) -> None:
    """Land data, build and test tables, load or train the Champion, and publish predictions."""
    result = _build_workflow(args).run(_load_feed_records(args), args.as_of, args.reset)
    print(f"landed: {result.landed}; tests passed: {result.checks.passed}")
    print(f"trained: {result.trained}; predictions: {result.predictions.count()}")


def land(args: Namespace) -> None:
    """Write the three feeds to the landing zone as JSON and CSV, unless they already exist."""
    print(
        f"landed: {_build_workflow(args).landing.land(_load_feed_records(args), args.reset, args.files)}"
    )


def build(args: Namespace) -> None:
    """Ingest new files into bronze, then replace the silver tables and the feature table."""
    _build_workflow(args).build(args.as_of, args.full_refresh, args.silver_as)


def test(args: Namespace) -> int:
    """Run the data quality checks and exit with status 1 if any fail."""
    result = run_checks(
        ALL_CHECKS if args.all else CORE_CHECKS, _build_workflow(args).warehouse
    )
    for name, failures in result.failures.items():
        print(
            f"{name}: {'could not run' if failures is None else f'{failures} failures'}"
        )
    return 0 if result.passed else 1


def score(args: Namespace) -> None:
    """Overwrite the predictions using the Champion model, training one if none exists."""
    predictions, trained = _build_workflow(args).score()
    print(f"trained: {trained}; predictions: {predictions.count()}")


def retrain(args: Namespace) -> None:
    """Train a Challenger on the feature table and promote it if it outperforms the Champion."""
    version, promoted = _build_workflow(args).retrain(args.run_name)
    print(f"version: {version}; promoted: {promoted}")


def compact(args: Namespace) -> None:
    """Compact small files in the bronze tables. Use `obsolete` to list the replaced directories."""
    _build_workflow(args).compact(args.file_mb * 2**20)


def archive(args: Namespace) -> None:
    """Export the source data and models to a dataset directory for the built-in queries."""
    _build_workflow(args).archive(Dataset(_get_or_create_session(), args.dataset))


def obsolete(args: Namespace) -> None:
    """List directories from superseded or incomplete writes for a retention job to remove."""
    for folder in obsolete_folders(Folder(_get_or_create_session(), args.root)):
        print(folder.path)


def queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in get_builtin_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(args: Namespace) -> None:
    """Run a built-in query on a dataset directory."""
    query_fn = get_builtin_queries().get(args.name)
    if query_fn is None:
        raise SystemExit(
            f"there is no query {args.name!r}; the command `queries` lists them"
        )
    _get_or_create_session().conf.set(AS_OF_SETTING, args.as_of.isoformat())
    result = query_fn(_get_or_create_session(), args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_WORKFLOW = ["--root", "--namespace"]
_LANDING = [*_WORKFLOW, "--as-of", "--data", "--scale", "--seed", "--reset"]
_COMMANDS = {
    run: _LANDING,
    land: [*_LANDING, "--files"],
    build: [*_WORKFLOW, "--as-of", "--full-refresh", "--silver-as"],
    test: [*_WORKFLOW, "--all"],
    score: _WORKFLOW,
    retrain: [*_WORKFLOW, "--run-name"],
    compact: [*_WORKFLOW, "--file-mb"],
    archive: [*_WORKFLOW, "dataset"],
    obsolete: ["--root"],
    queries: [],
    query: ["name", "dataset", "--as-of", "--output"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = ArgumentParser(prog="churnworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.command(args) or 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_workflow(args: Namespace) -> Workflow:
    return Workflow(
        Folder(_get_or_create_session(), args.root).absolute(), args.namespace
    )


def _load_feed_records(args: Namespace) -> dict[Feed, DataFrame]:
    if args.data:
        return Dataset(_get_or_create_session(), args.data).feeds
    return ShopDataGenerator(args.as_of, args.seed).feeds(
        growing_cohorts(_get_or_create_session(), args.as_of, args.scale)
    )
