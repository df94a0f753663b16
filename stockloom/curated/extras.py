"""Helpers for extra (undeclared) source columns, passed through after the declared columns."""

from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated, quoted
from stockloom.operators.relational import project
from stockloom.sources.schemas import DELIVERY_COLUMNS

*_, _LAST_OWN_COLUMN = DELIVERY_COLUMNS


def get_extra_columns(curated_df: DataFrame) -> list[str]:
    """Return the columns that follow a curated table's delivery metadata columns."""
    columns = curated_df.columns
    return (
        columns[columns.index(_LAST_OWN_COLUMN) + 1 :]
        if _LAST_OWN_COLUMN in columns
        else []
    )


def pack_extras(curated_df: DataFrame, label: str) -> DataFrame:
    """Pack any extra columns into a struct to avoid name collisions in joins."""
    extras_sql = comma_separated(map(quoted, get_extra_columns(curated_df)))
    if not extras_sql:
        return curated_df
    return project(
        curated_df, f"* EXCEPT ({extras_sql})", **{f"_{label}": f"struct({extras_sql})"}
    )


def get_packed_columns(df: DataFrame, *labels: str) -> list[str]:
    """Return the struct columns `pack_extras` created for `labels`, for use in a projection."""
    return [f"_{label}" for label in labels if f"_{label}" in df.columns]


def unpack_extras(df: DataFrame, *labels: str) -> DataFrame:
    """Flatten packed structs into trailing columns, prefixing colliding names with their label."""
    for struct_column in get_packed_columns(df, *labels):
        existing_names = {name.lower() for name in df.columns}
        field_exprs = {
            (
                f"{struct_column[1:]}_{name}"
                if name.lower() in existing_names
                else name
            ): f"{struct_column}.{quoted(name)}"
            for name in df.schema[struct_column].dataType.names
        }
        df = project(df, f"* EXCEPT ({struct_column})", **field_exprs)
    return df
