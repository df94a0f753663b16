"""Joins for large tables with potentially skewed keys."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import limits
from stockloom.functions.sql import all_of, any_of, comma_separated, literal
from stockloom.operators.bloom import build_bloom_filter, bloom_semi_join
from stockloom.operators.relational import aggregate, project
from stockloom.sources.scratch import materialize

_MAX_RANGES = 64


def _key_hash_expr(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> str:
    """Build the join key hash expression. Key types must match for both sides to hash equally."""
    for name in join_keys:
        left_type = left_df.schema[name].dataType
        right_type = right_df.schema[name].dataType
        if left_type != right_type:
            raise TypeError(
                f"join key {name} is {left_type.simpleString()} on one side "
                f"and {right_type.simpleString()} on the other"
            )
    return f"xxhash64({comma_separated(join_keys)})"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    where: str = "true",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on `join_keys` and the additional condition `where`.

    The result has the columns of `df`, followed by the non-key columns of `lookup_df`.

    The join also includes the key hash to force a shuffle. Adaptive query execution (AQE) splits
    a hot key only when both sides come directly from a shuffle, which a table just grouped by the
    same key would otherwise skip. Spark's own size check decides whether to broadcast `lookup_df`
    instead.
    """
    key_hash = _key_hash_expr(df, lookup_df, join_keys)
    key_aliases = {f"_match_{name}": name for name in join_keys}
    left_df = project(df, "*", _hash=key_hash)
    right_df = project(
        lookup_df,
        f"* EXCEPT ({comma_separated(join_keys)})",
        _match_hash=key_hash,
        **key_aliases,
    )
    equality_op = "<=>" if nulls_match else "="
    key_conditions = [
        f"{name} {equality_op} {alias}" for alias, name in key_aliases.items()
    ]
    condition = all_of(["_hash = _match_hash", *key_conditions, where])
    if how == "inner":
        # A true inner join would let Spark broadcast `df` when its files compress well.
        joined_df = left_df.join(right_df, F.expr(condition), "left").filter(
            "_hash <=> _match_hash"
        )
    else:
        joined_df = left_df.join(right_df, F.expr(condition), how)
    return joined_df.drop("_hash", "_match_hash", *key_aliases)


def left_join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join `left_df` to a skewed `right_df`, salting the hot keys.

    AQE cannot split the right side of a left join, so right rows with a hot key are sharded by a
    hash of `salt_cols`, and the matching left row is replicated to every shard.
    """
    rows_per_shard = limits.MAX_GROUP_ROWS.of(left_df.sparkSession)
    hot_keys_df = aggregate(
        right_df, join_keys, _shards=f"int(ceil(count(*) / {rows_per_shard}))"
    ).filter("_shards > 1")
    replicated_df = project(
        lookup(left_df, hot_keys_df, join_keys),
        "*",
        _shard="explode(sequence(0, coalesce(_shards, 1) - 1))",
    )
    salted_df = project(
        lookup(right_df, hot_keys_df, join_keys),
        "* EXCEPT (_shards)",
        _shard=f"pmod(hash({comma_separated(salt_cols)}), coalesce(_shards, 1))",
        _is_line="true",
    )
    joined_df = lookup(replicated_df, salted_df, [*join_keys, "_shard"]).filter(
        "_is_line OR _shards IS NULL"
    )
    return joined_df.drop("_shards", "_shard", "_is_line")


def join_one_to_one(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two large DataFrames that are both unique on `join_keys` and so have no hot keys.

    The inputs have usually just been grouped by these keys. A sort-merge join then needs no
    shuffle, whereas the broadcast join that Spark might choose would move every row.
    """
    return left_df.join(right_df.hint("merge"), list(join_keys), how)


def left_join_copartitioned(
    left_df: DataFrame,
    right_df: DataFrame,
    partition_keys: Sequence[str],
    extra_keys: Sequence[str],
) -> DataFrame:
    """Left-join on `partition_keys` and `extra_keys`, partitioning by `partition_keys` only.

    `left_df` should have few rows per partition key. It is not shuffled if it is already grouped
    or bucketed by `partition_keys`.
    """
    key_aliases = {name: f"_match_{name}" for name in [*partition_keys, *extra_keys]}
    # Spark would partition on every equality predicate, which would reshuffle `left_df`.
    condition = all_of(
        (
            f"{name} = {alias}"
            if name in partition_keys
            else f"{name} <= {alias} AND {name} >= {alias}"
        )
        for name, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases).hint("merge"),
        F.expr(condition),
        "left",
    )
    return joined_df.drop(*key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], max_keys: int
) -> DataFrame:
    """Cheaply filter out rows whose key is not in `keys_df` before an exact join.

    `max_keys` is an upper bound on the row count of `keys_df`. Within the broadcast limits, its
    key hashes filter `df` at scan time so that few rows reach a sort or shuffle. Above the limits,
    a Bloom filter is used instead. Rows with a matching key are always kept.
    """
    key_hash = _key_hash_expr(df, keys_df, join_keys)
    spark = df.sparkSession
    if max_keys > min(
        limits.MAX_SCAN_FILTER_KEYS.of(spark), limits.MAX_BROADCAST_KEYS.of(spark)
    ):
        return bloom_semi_join(df, keys_df, key_hash, max_keys)
    hashes_df = F.broadcast(project(keys_df, _wanted_hash=key_hash))
    return df.join(hashes_df, F.expr(f"{key_hash} = _wanted_hash"), "left_semi")


class BloomKeySplitter:
    """Splits rows at scan time into possible key matches and definite non-matches.

    The Bloom filter is built once and uses a few bytes per key, so many queries can broadcast it
    concurrently. `estimated_keys` only sets its size: an underestimate adds false positives.
    """

    def __init__(
        self, keys_df: DataFrame, join_keys: Sequence[str], estimated_keys: int
    ) -> None:
        self._wanted, self._on = keys_df, join_keys
        bloom = build_bloom_filter(
            keys_df, _key_hash_expr(keys_df, keys_df, join_keys), estimated_keys
        )
        self._bloom = bloom and replace(bloom, table=materialize(bloom.table))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives."""
        key_hash = _key_hash_expr(df, self._wanted, self._on)
        return self._bloom.probe(df, key_hash) if self._bloom else df

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that `candidates` excludes."""
        key_hash = _key_hash_expr(df, self._wanted, self._on)
        return (
            self._bloom.probe(df, key_hash, "left_anti") if self._bloom else df.limit(0)
        )


def prefilter_by_ranges(
    df: DataFrame, keys_df: DataFrame, column: str, max_keys: int
) -> DataFrame:
    """Filter `df` with range predicates on a numeric or string `column` to enable data skipping.

    The values in `keys_df`, at most `max_keys` of them, are split into up to 64 equal-count ranges.
    Parquet skips the files and pages outside those ranges, which is most of them if `df` was
    written in sorted order. Rows with a matching value are always kept. Triggers a Spark job.
    """
    num_ranges = min(max(max_keys, 1), _MAX_RANGES)
    values_df = (
        project(keys_df, value=column)
        .distinct()
        .repartitionByRange(num_ranges, "value")
    )
    bucketed_df = project(
        values_df, "value", slice="if(value IS NULL, NULL, spark_partition_id())"
    )
    ranges = aggregate(
        bucketed_df, ["slice"], low="min(value)", high="max(value)"
    ).collect()
    return df.filter(
        any_of(
            (
                f"{column} IS NULL"
                if low is None
                else f"{column} >= {literal(low)} AND {column} <= {literal(high)}"
            )
            for _, low, high in ranges
        )
    )


def exclude_not_in(df: DataFrame, exclusions_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` is NOT IN that column of `exclusions_df`, which must have no nulls.

    As in SQL, a null is kept only when `exclusions_df` is empty. Spark's native NOT IN always
    broadcasts the list; adding a null to a non-empty list gives the same rows from an anti join.
    """
    excluded_values_df = project(
        exclusions_df, **{column: f"explode(array({column}, NULL))"}
    ).distinct()
    return lookup(df, excluded_values_df, [column], "left_anti", nulls_match=True)
