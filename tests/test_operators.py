"""Tests that compare operators with brute-force Python reference implementations."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnworks.operators import absorption, joins
from churnworks.operators.absorption import expected_outcomes
from churnworks.operators.components import connected_components
from churnworks.operators.fanout import fan_out
from churnworks.operators.frames import create_local_df
from churnworks.operators.joins import filter_to_matching_periods, lookup_join
from churnworks.operators.percentiles import exact_percentiles
from churnworks.operators.running import with_running_totals, with_global_rank
from churnworks.operators.sampling import sample_rows
from tests.comparison import assert_same_rows
from tests.event_log import recorded_tasks
from tests.records import settings

TRANSITIONS_SCHEMA = "state string, next_state string, outcome int, move_count bigint"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_is_null_safe(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "key string")
    lookup_df = create_local_df(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], "left"), [("a", 1), ("b", None), (None, 2)]
    )
    assert_same_rows(lookup_join(df, lookup_df, ["key"], "anti"), [("b",)])


@pytest.mark.parametrize("filter_words", [1, 16, 2**20])
def test_bloom_joins_split_rows_without_false_negatives(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    keys = [(None,), *zip(range(1000)), (0,), (None,)]
    left_df = create_local_df(spark, keys, "key int")
    right_df = create_local_df(spark, keys[:200], "key int")
    candidates_df = joins.bloom_semi_join(left_df, right_df, ["key"])
    unmatched_df = joins.bloom_anti_join(left_df, right_df, ["key"])
    assert_same_rows(candidates_df.union(unmatched_df), keys)
    assert set(keys[:200]).isdisjoint(map(tuple, unmatched_df.collect()))


def test_filters_rows_to_matching_periods(spark):
    days = [(1,), (None,), (2,)]
    df = create_local_df(spark, days, "day int")
    periods_df = create_local_df(spark, days[:2], "day int")
    assert_same_rows(filter_to_matching_periods(df, periods_df, ["day"]), days[:2])


def test_fan_out_numbers_rows_across_chunks(spark):
    counts = [None, -1, 0, 1, 4, 5, 13]
    exploded_df = fan_out(
        create_local_df(spark, zip(counts), "n int"), "n", "no", chunk=4
    )
    assert_same_rows(exploded_df, [(n, i) for n in counts[1:] for i in range(1, n + 1)])


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), position, rng.choice([None, -3, 1, 8]))
        for position in range(0, 300, 3)
    ]
    totals_df = with_running_totals(
        create_local_df(spark, rows, "key string, at int, value int"),
        keys=["key"],
        block=F.floor(F.col("at") / 20),
        order=["at"],
        sums={"total": F.col("value")},
        maxima={"peak": F.col("value")},
    )
    expected = []
    for key, position, value in rows:
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        expected.append(
            (key, position, value, sum(preceding), max(preceding, default=None))
        )
    assert_same_rows(totals_df, expected)


def test_global_ranks_are_contiguous_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = with_global_rank(spark.range(500), [F.desc("id")])
    assert_same_rows(ranked_df, [(i, 500 - i, 500) for i in range(500)])


def test_exact_percentiles_from_counts(spark):
    rng = random.Random(2)
    counts = {
        value: rng.randint(1, 9) for value in rng.sample(range(-(10**7), 10**7), 60)
    }
    counts_df = create_local_df(
        spark, counts.items(), "value int, rows int"
    ).withColumn("k", F.lit("k"))
    sorted_values = sorted(Counter(counts).elements())
    percentiles = [1, 50, 95, 100]
    expected = [
        sorted_values[-(-len(sorted_values) * p // 100) - 1] for p in percentiles
    ]
    assert_same_rows(
        exact_percentiles(counts_df, ["k"], percentiles), [("k", expected)]
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    groups = [range(0, 70), range(100, 200), range(300, 303)]
    edges = [(n, n + 1) for n in groups[0][:-1]] + [(150, n) for n in groups[1]]
    edges += [(300, 301), (301, 302), (302, 300), (300, 302), (999, 999)]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_df(spark, edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]


def test_expected_outcomes_match_linear_system_solution(spark):
    rng, num_states = np.random.default_rng(3), 12
    transition_counts = rng.integers(0, 4, (num_states, num_states))
    outcome_counts = rng.integers(1, 9, (num_states, 2))
    transitions = [
        (str(src), str(dst), None, int(n))
        for (src, dst), n in np.ndenumerate(transition_counts)
        if n
    ]
    transitions += [
        (str(src), None, outcome, int(n))
        for (src, outcome), n in np.ndenumerate(outcome_counts)
    ]
    totals = transition_counts.sum(axis=1) + outcome_counts.sum(axis=1)
    solution = np.linalg.solve(
        np.diag(totals) - transition_counts, outcome_counts[:, 1]
    )
    expected = zip(map(str, range(num_states)), totals.tolist(), solution.tolist())
    assert_same_rows(
        expected_outcomes(create_local_df(spark, transitions, TRANSITIONS_SCHEMA)),
        expected,
    )


def test_expected_outcomes_converge_when_absorption_is_slow(spark):
    transitions = [
        ("a", "b", None, 10**5),
        ("b", "a", None, 10**5),
        ("a", None, 1, 1),
        ("b", None, 0, 1),
    ]
    probability = (10**5 + 1) / (2 * 10**5 + 1)
    expected = [("a", 10**5 + 1, probability), ("b", 10**5 + 1, 1 - probability)]
    assert_same_rows(
        expected_outcomes(create_local_df(spark, transitions, TRANSITIONS_SCHEMA)),
        expected,
    )


def test_solver_iterations_do_not_reshuffle_transition_matrix(spark, monkeypatch):
    monkeypatch.setattr(absorption, "TERMS_PER_SLICE", 20_000)
    num_states = 300
    outcomes_df = spark.range(num_states).selectExpr(
        "string(id)", "NULL", "int(id % 2)", f"{num_states}L"
    )
    pairs_df = spark.range(num_states**2).selectExpr(
        f"id div {num_states} AS a", f"id % {num_states} AS b"
    )
    transitions_df = outcomes_df.union(
        pairs_df.selectExpr("string(a)", "string(b)", "NULL", "1L")
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), recorded_tasks(spark) as tasks:
        result_df = expected_outcomes(
            transitions_df.toDF("state", "next_state", "outcome", "move_count")
        )
    assert_same_rows(
        result_df,
        [(str(n), 2 * num_states, 0.25 + n % 2 / 2) for n in range(num_states)],
    )
    assert sum(task.rows_shuffled for task in tasks) < 4 * num_states**2


def test_solver_handles_high_in_degree_state_across_slices(spark, monkeypatch):
    monkeypatch.setattr(absorption, "TERMS_PER_SLICE", 50)
    transitions = [(str(n), "home", None, n + 1) for n in range(200)]
    transitions += [*((str(n), None, 0, 1) for n in range(200)), ("home", None, 1, 1)]
    expected = [
        ("home", 1, 1.0),
        *((str(n), n + 2, (n + 1) / (n + 2)) for n in range(200)),
    ]
    assert_same_rows(
        expected_outcomes(create_local_df(spark, transitions, TRANSITIONS_SCHEMA)),
        expected,
    )


def test_sampling_is_unbiased_for_duplicates_and_independent_of_partitioning(spark):
    df = spark.range(6_000).select(F.expr("if(id < 2000, NULL, id) AS value"))
    sample = Counter(sample_rows(df, 900, seed=1).collect())
    assert sample.total() == 900
    assert sample[(None,)] == pytest.approx(300, abs=45)
    assert len(sample) == 900 - sample[(None,)] + 1
    assert Counter(sample_rows(df.repartition(3), 900, seed=1).collect()) == sample
    assert Counter(sample_rows(df, 900, seed=2).collect()) != sample


def test_scratch_space_does_not_grow_with_solver_cycles(spark):
    transitions = [
        (str(n), str(n + step), None, 1) for n in range(1, 60) for step in (-1, 1)
    ]
    transitions_df = create_local_df(
        spark, [*transitions, ("0", None, 0, 1), ("60", None, 1, 1)], TRANSITIONS_SCHEMA
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def count_leftover_checkpoints(max_cycles):
        initial_count = len(list(checkpoint_dir.glob("rows_*")))
        with pytest.raises(ArithmeticError):
            expected_outcomes(transitions_df, max_cycles=max_cycles)
        return len(list(checkpoint_dir.glob("rows_*"))) - initial_count

    assert count_leftover_checkpoints(1) == count_leftover_checkpoints(3)
