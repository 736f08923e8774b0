"""Stratified splits of exact size. Assignment is determined by the seed and keys, never by partitioning or row order."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from claimrisk.functions.sql import (
    aggregate,
    with_columns,
    literal,
    project,
    create_small_dataframe,
)
from claimrisk.operators.ordering import with_row_number

TEST_FRACTION = Fraction(1, 5)


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the row counts for ``label`` 0 and 1."""
    return tuple(
        aggregate(
            df, others="count_if(label = 0)", frauds="count_if(label = 1)"
        ).first()
    )


def allocate_test_counts(
    label_counts: tuple[int, int], test_fraction: Fraction = TEST_FRACTION
) -> tuple[int, int]:
    """Allocate ceil(n * test_fraction) test rows between the labels by largest remainder. Ties go to label 0."""
    total = sum(label_counts)
    test_size = math.ceil(total * test_fraction)
    # The two remainders sum to 0 or 1, so the largest remainder method reduces to rounding label 0's quota half up.
    test_negatives = math.floor(
        Fraction(label_counts[0] * test_size, total or 1) + Fraction(1, 2)
    )
    return test_negatives, test_size - test_negatives


def _random_sort_key(salt: str, seed: int) -> str:
    """Build a seeded pseudorandom sort key expression, with ``Provider`` as the tiebreaker."""
    return f"struct(xxhash64({literal(salt)}, {seed}, Provider) AS draw, Provider)"


def assign_split(
    df: DataFrame, seed: int, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add a ``split`` column of 'train' or 'test', stratified by label. ``df`` is read more than once.

    Only the sort keys are ranked, to find each label's test set cutoff. The full rows are not shuffled.
    """
    test_negatives, test_positives = allocate_test_counts(
        count_labels(df), test_fraction
    )
    sort_key = _random_sort_key("split", seed)
    ranked_df = with_row_number(
        project(df, "label", lot=sort_key), ["lot.draw", "lot.Provider"], ["label"]
    )
    test_conditions = [
        f"label = {cutoff.label} AND {sort_key} <= struct({cutoff.lot.draw}L AS draw, {literal(cutoff.lot.Provider)} AS Provider)"
        for cutoff in ranked_df.filter(
            f"place = if(label = 1, {test_positives}, {test_negatives})"
        ).collect()
    ]
    return with_columns(
        df, split=f"if({' OR '.join(test_conditions) or 'false'}, 'test', 'train')"
    )


def assign_folds(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` column, stratified so that each label's counts differ by at most one between folds."""
    ranked_df = with_row_number(
        with_columns(df, lot=_random_sort_key("fold", seed)),
        ["lot.draw", "lot.Provider"],
        ["label"],
    )
    return project(ranked_df, *df.columns, fold=f"int((place - 1) % {num_folds} + 1)")


def class_balance(
    df: DataFrame,
    class_weights: tuple[float, float],
    test_fraction: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Return each label's count and weight, overall and in the train and test sets that ``assign_split`` would produce."""
    label_counts = count_labels(df)
    balance_rows = [
        (split, label, size, class_weights[label], size * class_weights[label])
        for label, (count, test_count) in enumerate(
            zip(label_counts, allocate_test_counts(label_counts, test_fraction))
        )
        for split, size in (
            ("all", count),
            ("train", count - test_count),
            ("test", test_count),
        )
    ]
    schema = "split string, label int, provider_count bigint, class_weight double, total_weight double"
    return create_small_dataframe(df.sparkSession, balance_rows, schema)
