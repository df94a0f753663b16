"""Data dictionary listing each column's type and exact row, null and distinct counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stockloom.functions.decimals import AMOUNT, TOTAL
from stockloom.functions.sql import all_of, comma_separated, literal, quoted
from stockloom.operators.relational import aggregate, project, union_by_name

# Each unpivoted cell is stored in one of these typed columns. A null cell is null in all of them.
_CELL_SCHEMA = {
    "text": "string",
    "whole": "bigint",
    "amount": AMOUNT,
    "moment": "timestamp_ntz",
}


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per `table_name` and `column_name`, including for empty tables.

    Each row has the `data_type`, the table's `row_count`, the column's `null_rows`, and its number
    of non-null `distinct_values`, compared by exact string representation.

    All cells are unpivoted into one narrow aggregation, so each table is scanned once regardless
    of width, and frequent values are partially aggregated before the shuffle. Numbers and
    timestamps are grouped natively, which gives the same counts without a cast to string.
    """
    column_metadata, cell_dfs = [], []
    for table_name, df in tables.items():
        cell_dfs.append(_unpivot_cells(df, len(column_metadata)))
        column_metadata += [(table_name, *column) for column in df.dtypes]
    value_counts = aggregate(
        union_by_name(cell_dfs), ["column_no", *_CELL_SCHEMA], times="count(*)"
    )
    is_null = all_of(f"{name} IS NULL" for name in _CELL_SCHEMA)
    column_ids = value_counts.sparkSession.range(len(column_metadata), numPartitions=1)
    stats = aggregate(
        union_by_name(
            [value_counts, project(column_ids, column_no="int(id)", times="0L")]
        ),
        ["column_no"],
        row_count="sum(times)",
        null_rows=f"sum(if({is_null}, times, 0))",
        distinct_values=f"count_if(NOT ({is_null}))",
    )
    metadata_fields = ("table_name", "column_name", "data_type")
    metadata_exprs = {
        field: f"array({comma_separated(map(literal, values))})[column_no]"
        for field, values in zip(
            metadata_fields, zip(*column_metadata, strict=True), strict=True
        )
    }
    return project(
        project(stats, "*", **metadata_exprs), *metadata_fields, *stats.columns[1:]
    )


def _unpivot_cells(df: DataFrame, start_id: int) -> DataFrame:
    """Unpivot to one row per cell, numbering `column_no` from `start_id`."""
    typed_exprs = {}
    branches = {field: [] for field in _CELL_SCHEMA}
    for column_id, (name, data_type) in enumerate(df.dtypes, start_id):
        for field, expr in _typed_cell_exprs(quoted(name), data_type).items():
            typed_exprs[f"{field}_{column_id}"] = expr
            branches[field].append(f"WHEN {column_id} THEN {field}_{column_id}")
    column_ids = comma_separated(map(str, range(start_id, start_id + len(df.columns))))
    case_exprs = {
        field: (
            f"CASE column_no {' '.join(cases)} END"
            if cases
            else f"CAST(NULL AS {_CELL_SCHEMA[field]})"
        )
        for field, cases in branches.items()
    }
    cells = project(
        project(df, **typed_exprs), "*", column_no=f"explode(array({column_ids}))"
    )
    return project(cells, "column_no", **case_exprs)


def _typed_cell_exprs(column: str, data_type: str) -> dict[str, str]:
    """Return expressions mapping a column to `_CELL_SCHEMA`. Distinct values never collide."""
    if data_type in ("int", "bigint"):
        return {"whole": f"bigint({column})"}
    if data_type == "timestamp_ntz":
        return {"moment": column}
    if data_type == AMOUNT:
        return {"amount": column}
    if data_type == TOTAL:
        amount = f"try_cast({column} AS {AMOUNT})"
        return {
            "amount": amount,
            "text": f"if({amount} IS NULL, string({column}), NULL)",
        }
    return {"text": f"string({column})"}
