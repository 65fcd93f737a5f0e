"""Measure feature drift between two snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.frames import create_local_df, union_all
from churnworks.operators.joins import lookup_join
from churnworks.operators.percentiles import exact_percentiles
from churnworks.schemas import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES
from churnworks.sources.scratch import materialize

# Lower bound on bin proportions, which keeps the PSI finite when a bin is empty in one snapshot.
MIN_SHARE = 0.0001


def population_stability_index(
    snapshots: DataFrame, base: date, current: date
) -> DataFrame:
    """Compute the population stability index (PSI) per feature; above about 0.25 is major drift.

    Numeric features are binned at the exact deciles of the base snapshot and text features by
    value. Nulls get a separate bin.
    """
    counts = materialize(_value_counts(snapshots, base, current))
    totals = counts.filter(F.col("feature") == FEATURES[0]).agg(
        F.sum("base"), F.sum("current")
    )
    base_count, current_count = totals.first()

    base_values = counts.filter("base > 0 AND value IS NOT NULL").withColumnRenamed(
        "base", "rows"
    )
    deciles = exact_percentiles(base_values, ["feature"], range(10, 100, 10))
    with_deciles = lookup_join(counts, deciles, ["feature"], "left")
    edges_below = F.filter(
        F.array_distinct("percentiles"), lambda edge: edge < F.col("value")
    )
    bin_index = F.when(
        F.col("value").isNotNull(), F.zeroifnull(F.array_size(edges_below))
    )
    bins = with_deciles.groupBy(
        "feature", "category", bin_index.alias("number_bin")
    ).agg(
        F.greatest(F.sum("base") / (base_count or 1), F.lit(MIN_SHARE)).alias("was"),
        F.greatest(F.sum("current") / (current_count or 1), F.lit(MIN_SHARE)).alias(
            "now"
        ),
    )
    psi = F.sum((F.col("now") - F.col("was")) * F.log(F.col("now") / F.col("was")))
    all_features = create_local_df(
        snapshots.sparkSession, zip(FEATURES), "feature string"
    )
    return (
        union_all([all_features, bins])
        .groupBy("feature")
        .agg(
            F.count("was").cast("int").alias("bin_count"),
            F.when(F.lit(bool(base_count and current_count)), psi).alias("psi"),
        )
    )


def _value_counts(snapshots: DataFrame, base: date, current: date) -> DataFrame:
    """Count rows by feature and `category` or numeric `value` in each of the two snapshots."""
    row_exprs = [f"'{name}', {name}, bigint(NULL)" for name in TEXT_FEATURES]
    row_exprs += [
        f"'{name}', string(NULL), bigint({name})" for name in NUMERIC_FEATURES
    ]
    stack_expr = (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (feature, category, value)"
    )
    day = F.col("snapshot_date")
    return (
        snapshots.filter(day.isin(base, current))
        .selectExpr("snapshot_date", stack_expr)
        .groupBy("feature", "category", "value")
        .agg(
            F.count_if(day == base).alias("base"),
            F.count_if(day == current).alias("current"),
        )
    )
