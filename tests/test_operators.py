"""Test the generic operators against window functions and brute-force implementations."""

import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.functions.numbers import percent
from quayside.operators import linear_system, ordered, ranking
from quayside.operators.components import connected_components
from quayside.operators.coverage import MAX_SHORTLIST, CoverSelection, greedy_cover
from tests.support import row_multiset, make_df, rows


def test_percentages_round_half_away_from_zero_exactly(spark):
    pairs = [
        (part, total)
        for total in (3, 8, 160, 800, 4000)
        for part in range(-total, total, 7)
    ]
    pairs += [(23, 160), (12_344_999_999_999, 10**14), (10**15, 10**15)]
    df = make_df(spark, "part bigint, whole bigint", [*pairs, (1, 0)])
    precision = Decimal("0.01")
    expected = [
        ((Decimal(100 * a) / b).quantize(precision, ROUND_HALF_UP),) for a, b in pairs
    ]
    assert rows(df.select(percent("part", "whole"))) == [*expected, (None,)]


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events in which one hot key has about half the rows and spans many slices."""
    rng = random.Random(5)
    records = [
        (rng.choice(["hot", f"g{rng.randrange(30)}"]), step, rng.randrange(9))
        + (rng.choice(["a", "a", "a", "b", None]) if step < 400 else "a",)
        for step in range(600)
    ]
    return make_df(spark, "key string, step int, amount int, state string", records)


@pytest.mark.parametrize("groups", [["key"], []])
def test_running_totals_match_window_function(events, groups):
    order_by = [F.desc("step")]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    result_df = ordered.with_running_totals(
        events, groups, order_by, {"total": "amount"}, slices=13
    )
    assert row_multiset(result_df) == row_multiset(
        events.withColumn("total", F.sum("amount").over(window))
    )


def test_run_numbers_match_window_function(events):
    window = Window.partitionBy("key").orderBy("step")
    is_new_run = ~F.equal_null("state", F.lag("state", 1, "none yet").over(window))
    expected_df = events.withColumn("run", is_new_run).withColumn(
        "run", F.count_if("run").over(window)
    )
    result_df = ordered.with_run_numbers(
        events, ["key"], ["step"], "state", "run", slices=29
    )
    assert row_multiset(result_df) == row_multiset(expected_df)


def test_group_exceeding_max_window_rows_is_sliced(spark):
    num_rows = ordered.MAX_WINDOW_ROWS + 1
    skewed_df = spark.range(num_rows).withColumns(
        {"key": F.lit("hot"), "one": F.lit(1)}
    )
    result_df = ordered.with_running_totals(
        skewed_df, ["key"], ["id"], {"position": "one"}
    )
    assert "slices" in result_df.inputFiles()[0]
    assert result_df.filter("position = id + 1").count() == num_rows


def test_ranks_match_window_function(events):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("amount")))
    ranked_df = ranking.with_rank(events, "key", "amount", "rank")
    assert row_multiset(ranked_df) == row_multiset(events.withColumn("rank", rank))


@pytest.mark.parametrize("share", [5, 20, 50, 100])
def test_top_percent_matches_cume_dist(events, share):
    ranked_df = events.withColumn(
        "share", F.cume_dist().over(Window.orderBy(F.desc("amount")))
    )
    expected_df = ranked_df.filter(F.col("share") <= share / 100).drop("share")
    assert row_multiset(ranking.top_percent(events, "amount", share)) == row_multiset(
        expected_df
    )


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = list(pairwise(f"chain{n:04}" for n in range(1_000)))
    edges += [("hub", f"spoke{n}") for n in range(500)]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)]
    edges += [("alone", "alone"), ("hub", "spoke1"), ("spoke1", "hub")]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(make_df(spark, "a string, b string", edges))
    actual = rows(components_df.groupBy("component").agg(F.collect_list("node")))
    assert {frozenset(nodes) for _, nodes in actual} == set(expected.values())
    assert sum(len(nodes) for _, nodes in actual) == len(expected)


@pytest.mark.parametrize("shortlist_size", [1, 3, MAX_SHORTLIST])
def test_greedy_cover_is_independent_of_shortlist_size(spark, shortlist_size):
    sets = {
        "b": range(10),
        "a": range(10),
        "c": range(9),
        "d": range(8, 12),
        "e": range(20, 22),
    }
    pairs = [
        (name, element) for name, elements in sets.items() for element in elements
    ] * 2
    selections = greedy_cover(
        make_df(spark, "name string, element int", pairs), 10, shortlist_size
    )
    assert selections == [
        CoverSelection("a", 10),
        CoverSelection("d", 2),
        CoverSelection("e", 2),
    ]


def test_linear_solver_matches_numpy(spark):
    factor = np.random.default_rng(1).integers(0, 4, (5, 5))
    matrix = factor @ factor.T + np.eye(5)
    target = np.arange(5.0)
    unknowns = [(str(i), matrix[i, i], target[i]) for i in range(5)]
    off_diagonal = [
        (str(i), str(j), matrix[i, j]) for i in range(5) for j in range(5) if i != j
    ]
    solution_df = linear_system.solve(
        make_df(spark, "id string, diagonal double, target double", unknowns),
        make_df(spark, "id string, other string, weight double", off_diagonal),
    )
    solution = [value for _, value in sorted(rows(solution_df))]
    assert solution == pytest.approx(np.linalg.solve(matrix, target), abs=1e-3)
