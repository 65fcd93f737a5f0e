"""Column validation rules. Each returns its failing rows; a check passes if there are none."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.joins import skew_lookup_join
from churnworks.sources.scratch import materialize

type TableByName = Callable[[str], DataFrame]


class Rule(ABC):
    @abstractmethod
    def failures(
        self, df: DataFrame, column: str, get_table: TableByName
    ) -> DataFrame: ...

    def failure_count(self, df: DataFrame, column: str, get_table: TableByName) -> int:
        return self.failures(df, column, get_table).count()


@dataclass(frozen=True)
class Unique(Rule):
    """Reports (value, row_count) for each duplicate non-null value."""

    def failures(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        non_null_df = df.filter(F.col(column).isNotNull())
        return _value_counts(non_null_df, column).filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class NotNull(Rule):
    """Reports each row in which the column is null."""

    def failures(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        return df.filter(F.col(column).isNull())


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Reports (value, row_count) for each non-null value that is not in `values`."""

    values: tuple

    def failures(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        is_invalid = F.col(column).isNotNull() & ~F.col(column).isin(*self.values)
        return _value_counts(df.filter(is_invalid), column)


@dataclass(frozen=True)
class ExistsIn(Rule):
    """Reports each row whose non-null foreign key has no match in the referenced table's column."""

    table: str
    column: str

    def failures(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        # Missing keys are usually few. Materializing gives Spark their size, so it can broadcast
        # them instead of shuffling `df`.
        missing_keys_df = materialize(
            self._missing(df, column, get_table).select("value").toDF(column)
        )
        return skew_lookup_join(
            df.filter(F.col(column).isNotNull()), missing_keys_df, [column], "semi"
        )

    def failure_count(self, df: DataFrame, column: str, get_table: TableByName) -> int:
        return (
            self._missing(df, column, get_table).agg(F.sum("row_count")).first()[0] or 0
        )

    def _missing(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        parent_keys_df = (
            get_table(self.table).select(F.col(self.column).alias("value")).distinct()
        )
        key_counts_df = _value_counts(df.filter(F.col(column).isNotNull()), column)
        return key_counts_df.join(parent_keys_df, "value", "anti")


@dataclass(frozen=True)
class TotalNotNegative(Rule):
    """Reports (`per`, total_<column>) for each group with a negative sum.

    Null keys form their own group. Groups that sum to zero or contain only nulls pass.
    """

    per: str

    def failures(self, df: DataFrame, column: str, get_table: TableByName) -> DataFrame:
        total_col = f"total_{column}"
        return (
            df.groupBy(self.per)
            .agg(F.sum(column).alias(total_col))
            .filter(F.col(total_col) < 0)
        )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
