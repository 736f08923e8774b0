"""Exact ranks, running totals and quantiles without moving a whole table or large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, with_columns, project, quoted
from claimrisk.operators.joins import lookup_join
from claimrisk.sources.workspace import checkpoint

Order = Sequence[Column | str]

_ROWS_PER_SLICE = 4096


def with_running_totals(
    df: DataFrame, order: Order, group_cols: Sequence[str] = (), /, **value_exprs: str
) -> DataFrame:
    """Add each named expression's running sum in ``order`` as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must have no ties within a group; aggregate equal values first or append a unique key as a tiebreaker.

    Rows are range-partitioned, so a large group spans many tasks. Each partition is summed independently and then
    offset by the total of the preceding partitions. Only a partition's first and last group can cross its boundaries,
    so the offsets table has at most two rows per partition and is safe to broadcast.
    """
    group_expr = (
        f"struct({', '.join(map(quoted, group_cols))})" if group_cols else "true"
    )
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned_df = df.repartitionByRange(*group_cols, *order)
    checkpointed_df = checkpoint(
        partitioned_df.selectExpr(
            "*", "spark_partition_id() AS _range", f"{group_expr} AS _group"
        )
    )

    subtotals_df = aggregate(
        checkpointed_df,
        ["_range", "_group"],
        **{name: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    preceding_window = "(PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets_df = project(
        subtotals_df,
        "_range",
        "_group",
        _ranges="count(*) OVER (PARTITION BY _group)",
        **{
            f"_{name}_before": f"sum({name}) OVER {preceding_window}"
            for name in value_exprs
        },
        **{
            f"_{name}_total": f"sum({name}) OVER (PARTITION BY _group)"
            for name in value_exprs
        },
    ).filter("_ranges > 1")

    partition_window = Window.partitionBy("_range", "_group").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = {}
    for name, expr in value_exprs.items():
        sum_expr = F.expr(f"sum({expr})")
        sum_cols[name] = sum_expr.over(running_window) + F.expr(
            f"coalesce(_{name}_before, 0)"
        )
        sum_cols[f"{name}_total"] = F.coalesce(
            f"_{name}_total", sum_expr.over(total_window)
        )
    totals_df = checkpointed_df.join(
        F.broadcast(offsets_df), ["_range", "_group"], "left"
    ).withColumns(sum_cols)
    return project(totals_df, *df.columns, *sum_cols)


def with_row_number(
    df: DataFrame, order: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number in ``order`` within each group as ``place``, and the group size as ``place_total``."""
    return with_running_totals(df, order, group_cols, place="1")


def with_leave_one_out_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    per_group_df: DataFrame | None = None,
    /,
    **value_exprs: str,
) -> DataFrame:
    """Add each named expression's sum over the group's other rows, or 0 if there are none. Reads ``df`` three times.

    ``key`` must be unique within a group. No subtraction is used, so a very large value causes no rounding error in the
    sum of the other rows. Large groups are hashed into slices that span many tasks: each row's result is the sum of the
    other rows in its slice plus the subtotals of the other slices.

    If given, ``per_group_df`` is joined on ``group_cols`` without an extra shuffle of ``df``.
    """

    def leave_one_out_expr(
        value_expr: str, partition_cols: Sequence[str], order: Sequence[str]
    ) -> str:
        orderings = (
            ", ".join(f"{quoted(name)} {direction}" for name in order)
            for direction in ("ASC", "DESC")
        )
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        windows = (
            f"PARTITION BY {', '.join(map(quoted, partition_cols))} ORDER BY {ordering} {preceding_frame}"
            for ordering in orderings
        )
        return " + ".join(
            f"coalesce(sum({value_expr}) OVER ({window}), 0)" for window in windows
        )

    large_groups_df = aggregate(
        df, group_cols, _slices=f"ceil(count(*) / {_ROWS_PER_SLICE})"
    ).filter("_slices > 1")
    slice_index_expr = (
        f"pmod(hash({', '.join(map(quoted, key))}), coalesce(_slices, 1))"
    )
    # Identify each slice by a hash. As the leading sort key, it resolves most comparisons.
    slice_cols = ["_slice", *group_cols]
    slice_hash_expr = (
        f"xxhash64({', '.join(map(quoted, group_cols))}, {slice_index_expr})"
    )
    sliced_df = with_columns(
        lookup_join(df, large_groups_df, group_cols, "left"), _slice=slice_hash_expr
    )
    subtotals_df = aggregate(
        sliced_df,
        slice_cols,
        **{name: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    other_slices_df = project(
        subtotals_df,
        *slice_cols,
        **{
            f"_{name}": leave_one_out_expr(name, group_cols, ["_slice"])
            for name in value_exprs
        },
    )
    within_slice_df = with_columns(
        sliced_df,
        **{
            name: leave_one_out_expr(expr, slice_cols, key)
            for name, expr in value_exprs.items()
        },
    )
    output_cols = df.columns
    if per_group_df is not None:
        other_slices_df = other_slices_df.join(
            per_group_df.hint("merge"), list(group_cols)
        )
        output_cols = output_cols + per_group_df.drop(*group_cols).columns
    return project(
        within_slice_df.join(other_slices_df.hint("merge"), slice_cols),
        *output_cols,
        **{name: f"_{name} + {name}" for name in value_exprs},
    )


def lower_quantile(df: DataFrame, column: str, quantile: float) -> float | None:
    """Return the exact value at 0-based index floor(quantile * (n - 1)) of the n sorted non-null values; None if n is 0.

    A value in the column exceeds the linearly interpolated quantile if and only if it exceeds this result.
    """
    counts_df = aggregate(
        df.filter(f"{quoted(column)} IS NOT NULL"), [column], copies="count(*)"
    )
    # `quantile` is written as a decimal literal to avoid floating-point error in the index.
    at_or_above_df = with_running_totals(counts_df, [column], seen="copies").filter(
        f"seen > floor({quantile}BD * (seen_total - 1))"
    )
    return at_or_above_df.agg(F.min(quoted(column))).first()[0]


def head_and_tail(df: DataFrame, order: Sequence[str], size: int) -> DataFrame:
    """Return the first and last ``size`` rows in ascending ``order``, nulls last, with ``side`` and a 1-based ``place``."""
    ascending_order = [F.asc_nulls_last(name) for name in order]
    head_df = df.orderBy(*ascending_order).limit(size).withColumn("side", F.lit("head"))
    tail_df = (
        df.orderBy(*map(F.desc_nulls_first, order))
        .limit(size)
        .withColumn("side", F.lit("tail"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("side").orderBy(*ascending_order)
    )
    return head_df.union(tail_df).select("side", row_number.alias("place"), *df.columns)
