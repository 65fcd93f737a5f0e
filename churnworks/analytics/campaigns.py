"""Retention campaign targeting, holdout assignment and impact measurement."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnworks.functions.draws import uniform
from churnworks.functions.times import start_of_day
from churnworks.operators.joins import skew_lookup_join
from churnworks.operators.running import with_global_rank
from churnworks.sources.scratch import materialize

_Z_95 = 1.959963984540054
_CAMPAIGN_MEMBER_KEY = ["campaign", "user_id"]


def select_email_targets(scored: DataFrame, percent: int = 10) -> DataFrame:
    """Rank customers who have an email by churn score and return the top `percent` percent."""
    has_email = F.col("email") != F.sha1(F.lit(""))
    reachable = scored.filter(has_email).select("user_id", "email", "score")
    ranked = with_global_rank(reachable, [F.desc("score"), "user_id"])
    targets = ranked.filter((F.col("rank") - 1) * 100 < F.col("rank_count") * percent)
    return targets.select(
        F.col("rank").alias("target_rank"), "user_id", "email", "score"
    )


def build_phone_call_list(scored: DataFrame, calls_per_country: int = 100) -> DataFrame:
    """Return the top predicted churners in each country, ranked by total spend."""
    # Spark also applies the row_number limit before the shuffle, so large countries don't cause skew.
    country_window = Window.partitionBy("country").orderBy(
        F.desc_nulls_last("total_amount"), F.desc("score"), "user_id"
    )
    ranked = scored.filter(F.col("churn_prediction") == 1.0).select(
        "country",
        F.row_number().over(country_window).alias("call_rank"),
        "user_id",
        "firstname",
        "lastname",
        "total_amount",
        "score",
    )
    return ranked.filter(F.col("call_rank") <= calls_per_country)


def assign_holdout(
    targets: DataFrame, campaign: str, holdout_fraction: float, seed: int = 0
) -> DataFrame:
    """Randomly hold out targets as a control group and return (campaign, user_id, contacted)."""
    contacted = (
        uniform(f"holdout {campaign} {seed}", "user_id") >= holdout_fraction
    ).alias("contacted")
    return targets.select(F.lit(campaign).alias("campaign"), "user_id", contacted)


def measure_impact_from_log(
    contact_log: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    as_of: date,
    window_days: int = 30,
) -> DataFrame:
    """Run `measure_impact` from a log (campaign, user_id, contacted, sent_at) and silver tables.

    A customer has lapsed if they place no order within `window_days` after their first log entry.
    That entry also determines their group, since using retries or accidental contacts would break
    the randomization. Campaign names are trimmed and lowercased. Entries with no group or an
    unknown customer are excluded, as are customers whose observation window is open at `as_of`.
    """
    campaign = F.lower(F.trim("campaign")).alias("campaign")
    grouped_entries = contact_log.dropna(subset=["user_id", "contacted"]).groupBy(
        campaign, "user_id"
    )
    first_entries = grouped_entries.agg(
        F.min(F.struct("sent_at", "contacted")).alias("first")
    )
    matched_entries = first_entries.join(
        users.select("user_id").distinct(), "user_id", "semi"
    )
    window_end = F.col("sent_at") + F.make_dt_interval(F.lit(window_days))
    assignments = matched_entries.select("campaign", "user_id", "first.*").withColumn(
        "end", window_end
    )
    contacts = materialize(assignments.filter(F.col("end") <= start_of_day(as_of)))

    period = F.struct("campaign", "sent_at", "end")
    periods = contacts.groupBy("user_id").agg(F.collect_list(period).alias("periods"))
    member_orders = skew_lookup_join(
        orders.select("user_id", "creation_date").dropna(), periods, ["user_id"]
    )
    in_window = (F.col("creation_date") > F.col("sent_at")) & (
        F.col("creation_date") <= F.col("end")
    )
    buyers = member_orders.select(
        "user_id", "creation_date", F.inline("periods")
    ).filter(in_window)
    retained = buyers.select(
        *_CAMPAIGN_MEMBER_KEY, F.lit(False).alias("lapsed")
    ).distinct()
    outcomes = (
        contacts.select(_CAMPAIGN_MEMBER_KEY)
        .join(retained, _CAMPAIGN_MEMBER_KEY, "left")
        .fillna(True)
    )
    return measure_impact(contacts, outcomes)


def measure_impact(contacts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each campaign's lapse rate reduction for contacted customers versus the holdout.

    `contacts` has columns (campaign, user_id, contacted). `outcomes` has one (user_id, lapsed) row
    per customer, or per customer and campaign if it has a `campaign` column. The result includes
    Newcombe's 95% confidence interval, which is robust for small groups and rates near 0 or 1.
    The reduction and its interval are null if either group is empty.
    """
    groups = {"contacted": F.col("contacted"), "holdout": ~F.col("contacted")}
    lapsed = F.col("lapsed").cast("int")
    rates = (
        contacts.join(
            outcomes, [key for key in _CAMPAIGN_MEMBER_KEY if key in outcomes.columns]
        )
        .groupBy("campaign")
        .agg(
            *(
                F.count_if(in_group).alias(f"{name}_users")
                for name, in_group in groups.items()
            ),
            *(
                F.avg(F.when(in_group, lapsed)).alias(f"{name}_lapse_rate")
                for name, in_group in groups.items()
            ),
        )
    )
    reduction = F.col("holdout_lapse_rate") - F.col("contacted_lapse_rate")
    holdout_lower_margin, holdout_upper_margin = _compute_wilson_margins("holdout")
    contacted_lower_margin, contacted_upper_margin = _compute_wilson_margins(
        "contacted"
    )
    return rates.withColumns(
        {
            "lapse_reduction": reduction,
            "reduction_low": reduction
            - F.hypot(holdout_lower_margin, contacted_upper_margin),
            "reduction_high": reduction
            + F.hypot(holdout_upper_margin, contacted_lower_margin),
            "customers_kept": reduction * F.col("contacted_users"),
        }
    )


def _compute_wilson_margins(group: str) -> tuple[Column, Column]:
    """Return the distances from a group's lapse rate to its lower and upper Wilson bounds."""
    user_count = F.col(f"{group}_users")
    rate = F.col(f"{group}_lapse_rate")
    centre = (user_count * rate + _Z_95**2 / 2) / (user_count + _Z_95**2)
    half_width = (
        _Z_95
        * F.sqrt(user_count * rate * (1 - rate) + _Z_95**2 / 4)
        / (user_count + _Z_95**2)
    )
    return rate - centre + half_width, centre + half_width - rate
