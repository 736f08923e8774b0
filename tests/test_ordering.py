"""Test distributed ranks and running totals against a sequential reference, including groups that span partitions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.operators import ordering, splits
from tests.helpers import assert_same_rows, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_running_totals_with_skewed_and_null_groups(spark):
    rng = random.Random(5)
    groups = ["hot"] * 8 + [None, None, "a", "b", "z"]
    rows = [
        (rng.choice(groups), position, rng.randint(-3, 9)) for position in range(600)
    ]
    expected = []
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        running_totals = list(
            itertools.accumulate(amount for _, _, amount in group_rows)
        )
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    df = create_small_dataframe(spark, rows, "owner string, position int, amount int")
    assert_same_rows(
        ordering.with_running_totals(
            df, [F.desc("position")], ["owner"], paid="amount"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("count", [1, 201, 1000])
def test_lower_quantile_selects_same_rows_as_interpolated_quantile(spark, count):
    values = np.random.default_rng(count).integers(0, 700, count).astype(float)
    threshold = ordering.lower_quantile(
        create_small_dataframe(
            spark, [(value,) for value in [*values, None]], "x double"
        ),
        "x",
        0.995,
    )
    assert list(values > threshold) == list(values > np.percentile(values, 99.5))


def test_head_and_tail_each_return_all_rows_of_small_table(spark):
    df = create_small_dataframe(spark, [(None,), ("b",), ("a",)], "x string")
    expected = [
        (side, position, value)
        for side in ("head", "tail")
        for position, value in enumerate(["a", "b", None], 1)
    ]
    assert_same_rows(ordering.head_and_tail(df, ["x"], 5).collect(), expected)


@pytest.mark.parametrize(
    ("counts", "places"),
    [
        ((92, 11), (19, 2)),
        ((2, 2), (1, 0)),
        ((1, 3), (0, 1)),
        ((7, 0), (2, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_allocates_test_counts_by_largest_remainder(counts, places):
    assert splits.allocate_test_counts(counts) == places


def create_labelled_providers_df(spark):
    return spark.range(103).selectExpr(
        "format_string('P%03d', id) AS Provider", "int(id < 11) AS label"
    )


def test_split_is_exactly_stratified_seeded_and_independent_of_partitioning(spark):
    providers_df = create_labelled_providers_df(spark)
    split_df = splits.assign_split(providers_df, seed=42)
    split_sizes = collect_sorted_tuples(split_df.groupBy("split", "label").count())
    assert split_sizes == [
        ("test", 0, 19),
        ("test", 1, 2),
        ("train", 0, 73),
        ("train", 1, 9),
    ]
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(
        splits.assign_split(
            providers_df.orderBy(F.desc("Provider")).coalesce(3), seed=42
        )
    )
    assert collect_sorted_tuples(split_df) != collect_sorted_tuples(
        splits.assign_split(providers_df, seed=43)
    )


def test_folds_are_stratified_by_label(spark):
    fold_sizes_df = (
        splits.assign_folds(create_labelled_providers_df(spark), 5, seed=42)
        .groupBy("label", "fold")
        .count()
    )
    assert sorted(row["count"] for row in fold_sizes_df.collect()) == [
        2,
        2,
        2,
        2,
        3,
        18,
        18,
        18,
        19,
        19,
    ]
