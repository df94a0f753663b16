"""Projection, aggregation, union and ranking helpers. Keyword arguments name the output columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom import limits
from stockloom.functions.sql import comma_separated, over, quoted


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def project(rows: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select `columns`, followed by one computed column per keyword argument."""
    return rows.selectExpr(*columns, *_alias_expressions(expressions))


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append one column per keyword argument, dropping any existing column with the same name.

    An expression may reference a column defined earlier in the same call.
    """
    replaced = [quoted(name) for name in rows.columns if name in expressions]
    return project(
        rows,
        f"* EXCEPT ({comma_separated(replaced)})" if replaced else "*",
        **expressions,
    )


def select_in_order(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Select exactly `columns`, in order. By default, Spark lists partition columns last."""
    return rows if rows.columns == columns else project(rows, *map(quoted, columns))


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the declared columns, in order, and cast them to their declared types."""
    return project(
        rows,
        **{name: f"CAST({name} AS {data_type})" for name, data_type in columns.items()},
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute one aggregate per keyword argument. Null keys are retained."""
    return rows.groupBy(*keys).agg(*map(F.expr, _alias_expressions(measures)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Adaptive query execution sizes tasks by their input and would put a small input in one task.
    """
    return rows.repartition(limits.get_shuffle_partitions(rows.sparkSession), *keys)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_column`.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most
    `limit` rows per key, regardless of skew.
    """
    ranked_df = project(rows, "*", **{rank_column: f"row_number() {over(keys, order)}"})
    return ranked_df.filter(f"{rank_column} <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key. `order` should break all ties between distinct rows."""
    return top_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def full_outer_join_all(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the full outer join of DataFrames that each have at most one row per key.

    A union followed by one aggregation needs a single shuffle and no sort, regardless of the
    number of inputs. A column present in several inputs takes its maximum value.
    """
    union_df = union_by_name(dfs)
    value_columns = [name for name in union_df.columns if name not in keys]
    return aggregate(
        union_df, keys, **{name: f"max({quoted(name)})" for name in value_columns}
    )
