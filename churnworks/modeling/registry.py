"""Model registry with versioned models and an alias change log."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.modeling.formula import Formula, Model
from churnworks.modeling.scorecard import Scorecard, Term
from churnworks.operators.frames import create_local_df, union_all
from churnworks.session import run_concurrently
from churnworks.sources.dataset import Dataset
from churnworks.sources.folders import Folder
from churnworks.sources.tables import Table

CHAMPION = "Champion"
CHALLENGER = "Challenger"

_COLUMNS = {
    "versions": {
        "model_version": "bigint",
        "registered_at": "timestamp_ntz",
        "base_points": "int",
        "formula": "string",
        "run_name": "string",
        "labels_seen": "int",
        "stand_in": "string",
    },
    "terms": {
        "term_id": "bigint",
        "model_version": "bigint",
        "feature": "string",
        "category": "string",
        "lower_bound": "double",
        "upper_bound": "double",
        "points": "int",
    },
    "aliases": {
        "change_id": "bigint",
        "alias_name": "string",
        "model_version": "bigint",
        "set_at": "timestamp_ntz",
    },
}
_SCHEMAS = {
    table: ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    for table, columns in _COLUMNS.items()
}


class TrainingMetadata(NamedTuple):
    """Optional metadata about the training run that produced a model version.

    `labels_seen` is the number of distinct labels in the training data. `stand_in` is the formula
    of a proxy model trained without the holdout customers used for Champion/Challenger evaluation.
    """

    run_name: str | None = None
    labels_seen: int | None = None
    stand_in: str | None = None


@dataclass(frozen=True)
class Registry:
    """The three registry tables. For each alias, the row with the highest change_id is current.

    A version with a formula loads as a `Formula`; any other loads as a `Scorecard` with its terms.
    """

    versions: DataFrame
    terms: DataFrame
    aliases: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> Registry:
        return cls(
            *(
                dataset.table(f"model_{table}", schema)
                for table, schema in _SCHEMAS.items()
            )
        )

    def add_to(self, dataset: Dataset) -> None:
        for table, df in vars(self).items():
            dataset.add_table(f"model_{table}", df)

    def version_of(
        self, alias: str, as_of: date | datetime | None = None
    ) -> int | None:
        """Return the alias's version, if any, optionally as of a time (midnight for a date)."""
        changes = self.aliases.filter(F.col("alias_name") == alias)
        if as_of is not None:
            changes = changes.filter(
                F.col("set_at") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
            )
        latest_change = changes.orderBy(F.desc("change_id")).first()
        return latest_change and latest_change.model_version

    def version_of_run(self, run_name: str) -> int | None:
        """Return the version registered by a training run, if any."""
        row = (
            self.versions.filter(F.col("run_name") == run_name)
            .select("model_version")
            .first()
        )
        return row and row.model_version

    def load(
        self, alias: str = CHAMPION, as_of: date | datetime | None = None
    ) -> Model | None:
        """Load the model that `version_of` resolves to, or return None if there is none."""
        version = self.version_of(alias, as_of)
        return None if version is None else self.load_version(version)

    def load_version(self, version: int) -> Model | None:
        model_df = union_all([self.versions, self.terms]).filter(
            F.col("model_version") == version
        )
        rows = model_df.collect()
        header = next((row for row in rows if row.term_id is None), None)
        if header is None or header.formula is not None:
            return header and Formula(header.formula, version)
        term_rows = sorted(
            (row for row in rows if row is not header), key=lambda row: row.term_id
        )
        terms = (
            Term(*(row[field.name] for field in fields(Term))) for row in term_rows
        )
        return Scorecard(header.base_points, tuple(terms), version)

    def load_all(self) -> list[Model]:
        versions = sorted(
            row[0] for row in self.versions.select("model_version").collect()
        )
        return run_concurrently(self.versions.sparkSession, self.load_version, versions)

    def training(self, model: Model) -> TrainingMetadata:
        version_df = self.versions.filter(F.col("model_version") == model.version)
        return TrainingMetadata(*version_df.select(*TrainingMetadata._fields).first())

    def alias_log(self) -> DataFrame:
        """Return all alias changes, with `in_force` flagging the latest one for each alias."""
        latest = self.aliases.groupBy("alias_name").agg(
            F.max("change_id").alias("latest")
        )
        is_current = (F.col("change_id") == F.col("latest")).alias("in_force")
        return self.aliases.join(latest, "alias_name").select(
            *_COLUMNS["aliases"], is_current
        )


class StoredRegistry:
    """An append-only registry stored in a folder. Every version remains available for rollback.

    A version, its terms and its alias change are committed atomically, so an alias never points to
    a partially written model and retrying an interrupted job does not register a duplicate.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._entries = Table(folder)

    def read(self) -> Registry:
        if not self._entries.exists():
            return self._of_rows()
        entries = self._entries.read()
        return Registry(
            *(
                entries.filter(F.col("table") == name).select(*_COLUMNS[name])
                for name in _COLUMNS
            )
        )

    def import_from(self, registry: Registry) -> None:
        """Initialise this registry from another one. No-op if this registry is not empty."""
        if not self._entries.exists():
            # Drop orphaned terms, which would attach to a later model with that version number.
            terms = registry.terms.join(registry.versions, "model_version", "semi")
            self._add(replace(registry, terms=terms), "import")

    def register(
        self,
        model: Model,
        alias: str,
        timestamp: datetime | None = None,
        training: TrainingMetadata = TrainingMetadata(),
    ) -> int:
        """Store a model as the next version, point `alias` at it, and return the version."""
        timestamp = timestamp or _now()
        version, first_term_id, change_id = self._next_numbers()
        terms = [
            (
                term_id,
                version,
                t.feature,
                t.category,
                t.lower_bound,
                t.upper_bound,
                t.points,
            )
            for term_id, t in enumerate(model.terms, first_term_id)
        ]
        header = (
            (0, model.expression)
            if isinstance(model, Formula)
            else (model.base_points, None)
        )
        new_entries = self._of_rows(
            versions=[(version, timestamp, *header, *training)],
            terms=terms,
            aliases=[(change_id, alias, version, timestamp)],
        )
        self._add(new_entries, f"change {change_id}")
        return version

    def set_alias(
        self, alias: str, version: int, timestamp: datetime | None = None
    ) -> None:
        """Point an alias at an existing version, for promotion or rollback."""
        if self.read().versions.filter(F.col("model_version") == version).isEmpty():
            raise LookupError(f"the registry has no version {version}")
        *_, change_id = self._next_numbers()
        change = (change_id, alias, version, timestamp or _now())
        self._add(self._of_rows(aliases=[change]), f"change {change_id}")

    def _next_numbers(self) -> list[int]:
        """Return the next available model_version, term_id and change_id."""
        ids = union_all(
            table.select(table.columns[0]) for table in vars(self.read()).values()
        )
        return list(
            ids.agg(*(F.zeroifnull(F.max(name)) + 1 for name in ids.columns)).first()
        )

    def _of_rows(self, **rows: list[tuple]) -> Registry:
        return Registry(
            *(
                create_local_df(self._spark, rows.get(name, []), _SCHEMAS[name])
                for name in _SCHEMAS
            )
        )

    def _add(self, new_entries: Registry, batch_id: str) -> None:
        tables = (
            df.withColumn("table", F.lit(name))
            for name, df in vars(new_entries).items()
        )
        self._entries.append(union_all(tables).coalesce(1), batch_id)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
