"""Surrogate keys and the unknown member of a dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    Scalar,
    comma_separated,
    literal,
    over,
    quoted,
)
from stockloom.operators.relational import (
    aggregate,
    derive,
    project,
    repartition_for_fanout,
    union_by_name,
)

UNKNOWN_KEY = -9

# Three hexadecimal digits give 4096 buckets.
_BUCKET_DIGITS = 3
# Single window partition for a bounded number of rows. Omitting PARTITION BY would produce the
# same plan but log a warning at every planning step.
_ALL_BUCKETS = ("length(_bucket)",)


def key_or_unknown(key: str) -> str:
    """Build an expression that falls back to `UNKNOWN_KEY` when a surrogate key lookup misses."""
    return f"coalesce({key}, {UNKNOWN_KEY})"


def with_unknown_member(
    dimension_df: DataFrame, values: Mapping[str, Scalar], elsewhere: Scalar
) -> DataFrame:
    """Append an unknown member row built from `values`, defaulting other columns to `elsewhere`."""
    member_exprs = {
        name: f"CAST({literal(value)} AS {data_type})"
        for name, data_type in dimension_df.dtypes
        if (value := values.get(name, elsewhere)) is not None
    }
    return union_by_name(
        [
            dimension_df,
            project(
                dimension_df.sparkSession.range(1, numPartitions=1), **member_exprs
            ),
        ]
    )


def salt_duplicates(
    df: DataFrame, salt_col: str, share_rows: int = 100_000
) -> DataFrame:
    """Add a salt column that splits exact duplicates into groups of at most `share_rows` rows.

    `salt_col` numbers the groups from 0. Including it in a key spreads a heavily duplicated row
    across tasks. The salt is derived from a count, so it is deterministic across task retries.
    """
    columns = list(map(quoted, df.columns))
    counts_df = aggregate(df, columns, _copies="count(*)")
    salted_df = derive(
        counts_df, **{salt_col: f"explode(sequence(0, (_copies - 1) div {share_rows}))"}
    )
    group_size_expr = f"least(_copies - {salt_col} * {share_rows}, {share_rows})"
    exploded_df = derive(
        repartition_for_fanout(salted_df, [*columns, salt_col]),
        _copy=f"explode(sequence(1, {group_size_expr}))",
    )
    return exploded_df.drop("_copies", "_copy")


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    natural_key: Sequence[str],
    *,
    cohort: str,
    after: int = 0,
) -> DataFrame:
    """Fill nulls in `key_col` with consecutive surrogate keys starting at `after` + 1.

    Rows are numbered by `cohort`, then by a hash bucket of `natural_key`, then by `natural_key`,
    so the keys depend only on the data and are deterministic across task retries.

    Each bucket is numbered independently and offset by the sizes of the preceding buckets, so only
    the running total of bucket sizes is computed in a single task.
    """
    digest_expr = f"md5(concat_ws('|', {comma_separated(natural_key)}))"
    bucket_cols = ["_cohort", "_bucket"]
    new_count_expr = f"count_if({key_col} IS NULL)"
    bucketed_df = project(
        df, "*", _cohort=cohort, _bucket=f"left({digest_expr}, {_BUCKET_DIGITS})"
    )
    sizes_df = aggregate(bucketed_df, bucket_cols, _size=new_count_expr)
    offset_expr = (
        f"coalesce(sum(_size) {over(_ALL_BUCKETS, bucket_cols, PRECEDING_FRAME)}, 0)"
    )
    ranked_df = project(
        bucketed_df,
        "*",
        _place=f"{new_count_expr} {over(bucket_cols, natural_key, CUMULATIVE_FRAME)}",
    )
    # Safe to broadcast: there are at most 4096 offsets per cohort.
    offsets_df = project(sizes_df, *bucket_cols, _offset=offset_expr).hint("broadcast")
    joined_df = ranked_df.join(offsets_df, bucket_cols, "left")
    keyed_df = derive(
        joined_df, **{key_col: f"coalesce({key_col}, {after} + _offset + _place)"}
    )
    return keyed_df.drop(*bucket_cols, "_offset", "_place")
