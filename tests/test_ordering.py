from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc

from siftmill.operators.dedupe import keep_first
from siftmill.operators.ordering import (
    add_row_number,
    number_within,
    add_running_totals,
    top_rows,
)
from siftmill.session import create_local_df
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "team int, step int, amount int"


@pytest.fixture
def skewed(spark, many_slices):
    """Return skewed rows and a shuffled DataFrame of them. One team has half of the rows and another is null."""
    rng = Random(1)
    rows = [
        (rng.choice([7, 7, None, rng.randrange(40)]), step, rng.randrange(9))
        for step in range(900)
    ]
    return rows, create_local_df(spark, rng.sample(rows, len(rows)), SCHEMA)


def test_row_numbers_are_consecutive_and_ordered_across_partitions(skewed):
    rows, df = skewed
    numbered_df = add_row_number(df, [desc("step")], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, n) for n, row in enumerate(reversed(rows), 1)
    ]


def test_running_totals_accumulate_across_partitions(skewed):
    rows, df = skewed
    team_totals, running_totals = Counter(), {}
    for team, step, amount in rows:
        team_totals[team] += amount
        running_totals[step] = team_totals[team]
    result = add_running_totals(df, ["team"], ["step"], ["amount"]).collect()
    assert {row.step: (row.amount_running, row.amount_total) for row in result} == {
        step: (running_totals[step], team_totals[team]) for team, step, _ in rows
    }


def test_empty_tables(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert add_row_number(empty_df, ["step"], "number").count() == 0
    assert number_within(empty_df, ["team"], ["step"], "number").count() == 0


def test_top_rows_limit_pushdown_matches_row_number_fallback(skewed, configure):
    _, df = skewed
    top_df = top_rows(df, ["step"], 3, by=["team"])
    assert "Partial" in physical_plan(top_df)
    expected = collect_sorted_rows(top_df)
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    assert collect_sorted_rows(top_rows(df, ["step"], 3, by=["team"])) == expected


def test_keep_first_distinguishes_null_from_empty_and_preserves_other_columns(spark):
    rows = [(3, None, "c"), (1, None, "a"), (2, "", "b"), (5, "x", None), (6, "x", "f")]
    df = create_local_df(spark, rows, "id int, text string, note string")
    assert collect_sorted_rows(keep_first(df, "id", ["text"])) == [
        (1, None, "a", 2),
        (2, "", "b", 1),
        (5, "x", None, 2),
    ]
