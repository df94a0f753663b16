"""Running totals and forward fills over ordered groups, with skew handling.

A window function processes each group in a single task. This is fastest for small groups, but
does not scale when one group holds a large share of the table. `add_running_aggregates` supports
both a plain window and a range-partitioned plan, and `measure_groups` chooses based on the data.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockloom import limits
from stockloom.functions.sql import PRECEDING_FRAME, comma_separated, over
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sources.scratch import materialize


class GroupSizes(NamedTuple):
    """The row count of the largest group, and whether it is skewed enough to need splitting."""

    largest: int
    needs_split: bool


def measure_groups(rows: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Measure group skew to choose a plan for `add_running_aggregates`. Triggers a Spark job."""
    spark = rows.sparkSession
    sizes_df = aggregate(rows, keys, size="count(*)")
    max_size, total_rows = sizes_df.selectExpr(
        "coalesce(max(size), 0)", "coalesce(sum(size), 0)"
    ).first()
    avg_task_rows = total_rows / limits.get_shuffle_partitions(spark)
    skew_threshold = max(
        limits.MAX_GROUP_ROWS.of(spark),
        avg_task_rows * limits.MAX_GROUP_PERCENT_OF_TASK.of(spark) / 100,
    )
    return GroupSizes(max_size, needs_split=max_size > skew_threshold)


def add_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    split: bool,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Args:
        keys: The grouping columns.
        order: Ascending sort columns, which must have no ties within a group.
        totals: Maps output columns to expressions summed over preceding rows, defaulting to 0.
        latest: Maps output columns to expressions whose last preceding non-null value is taken.
        split: Whether to split large groups across tasks. Does not affect the result.
    """
    totals, latest = totals or {}, latest or {}
    if not split:
        return _aggregate_preceding_rows(rows, keys, order, totals, latest)

    # Range partitions are evenly sized and contiguous in sort order. Their bounds are sampled,
    # so materialize them to ensure that both consumers below see the same slices.
    repartitioned_df = rows.repartitionByRange(*keys, *order)
    sliced_df = materialize(
        project(repartitioned_df, "*", _slice="spark_partition_id()")
    )
    slice_keys = [*keys, "_slice"]
    partial_df = _aggregate_preceding_rows(sliced_df, slice_keys, order, totals, latest)
    carryover_df = _compute_slice_carryover(sliced_df, keys, order, totals, latest)
    # At most one group continues into each slice, which bounds the broadcast size.
    joined_df = lookup(
        partial_df, carryover_df.hint("broadcast"), slice_keys, nulls_match=True
    )
    combined_df = derive(
        joined_df,
        **{name: f"{name} + coalesce(_carried_{name}, 0)" for name in totals},
        **{name: f"coalesce({name}, _carried_{name})" for name in latest},
    )
    return combined_df.drop(
        "_slice", *(f"_carried_{name}" for name in [*totals, *latest])
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    latest: Mapping[str, str],
) -> DataFrame:
    window = over(keys, order, PRECEDING_FRAME)
    return project(
        rows,
        "*",
        **{name: f"coalesce(sum({expr}) {window}, 0)" for name, expr in totals.items()},
        **{name: f"last({expr}, true) {window}" for name, expr in latest.items()},
    )


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    latest: Mapping[str, str],
) -> DataFrame:
    """Aggregate the preceding slices for each group and slice, omitting a group's first slice."""
    sort_key = f"struct({comma_separated(order)})"
    slice_aggregates_df = aggregate(
        sliced_df,
        [*keys, "_slice"],
        **{name: f"sum({expr})" for name, expr in totals.items()},
        **{
            name: f"max_by({expr}, {sort_key}) FILTER (WHERE {expr} IS NOT NULL)"
            for name, expr in latest.items()
        },
    )
    carryover_df = _aggregate_preceding_rows(
        slice_aggregates_df,
        keys,
        ["_slice"],
        totals={
            "_earlier_slices": "1",
            **{f"_carried_{name}": name for name in totals},
        },
        latest={f"_carried_{name}": name for name in latest},
    )
    return carryover_df.filter("_earlier_slices > 0").drop(
        "_earlier_slices", *totals, *latest
    )
