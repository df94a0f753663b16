"""Loads wide extracts into the item dimension and both facts, and totals their extra columns."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from stockloom.curated.entities import ENTITIES
from stockloom.curated.extras import get_extra_columns
from stockloom.curated.tables import from_warehouse
from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.decimals import AMOUNT, cast_to_total, sum_or_zero
from stockloom.functions.sql import comma_separated, literal, quoted
from stockloom.operators.relational import aggregate, project, union_by_name
from stockloom.plans.gold import SOURCES, build_gold
from stockloom.plans.refresh import Staged, load_curated
from stockloom.settings import HISTORY_START

# The curated tables whose extra columns are appended to each gold table.
_PASSTHROUGH_SOURCES = {
    "dim_item": ("item",),
    "item_ledger_fact": ("item_ledger",),
    "credit_memo_fact": ("credit_line", "credit_header"),
}

# The number of columns aggregated per scan. Spark would skip codegen for a much wider aggregate.
_COLUMNS_PER_SCAN = 24

REQUIRED_ENTITIES = [
    entity
    for name, entity in ENTITIES.items()
    if any(name in SOURCES[table_name] for table_name in _PASSTHROUGH_SOURCES)
]


def carry_source_columns(
    spark: SparkSession, staged: Staged, warehouse_dir: str
) -> DataFrame:
    """Merge pending batches with all columns, build the three gold tables and return control totals.

    The result has one row per table, company and extra column, with the company's `row_count`,
    the non-null count (`filled_rows`) and the sum of the numeric values (`value_sum`).
    """
    load_curated(spark, staged, warehouse_dir, entities=REQUIRED_ENTITIES)
    curated_tables = from_warehouse(spark, warehouse_dir)
    gold_tables = build_gold(
        warehouse_dir,
        Dimensions(curated_tables),
        HISTORY_START,
        list(_PASSTHROUGH_SOURCES),
    )
    totals_dfs = []
    for table_name, sources in _PASSTHROUGH_SOURCES.items():
        df = gold_tables[table_name].read()
        base_column_count = len(df.columns) - sum(
            len(get_extra_columns(curated_tables[source])) for source in sources
        )
        totals_dfs.append(
            _control_totals(table_name, df, df.columns[base_column_count:])
        )
    return union_by_name(totals_dfs)


def _control_totals(job_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    empty_df = project(
        df.limit(0),
        "company",
        column_name="string(NULL)",
        row_count="0L",
        filled_rows="0L",
        value_sum=cast_to_total("0"),
    )
    totals_dfs = [
        _column_totals(df, column_chunk)
        for column_chunk in batched(columns, _COLUMNS_PER_SCAN)
    ]
    return project(
        union_by_name([empty_df, *totals_dfs]), f"{literal(job_name)} AS job_name", "*"
    )


def _column_totals(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return totals per company and column, reading only these columns and unpivoting last."""
    column_types = dict(df.dtypes)
    measures = {}
    unpivot_structs = []
    for i, name in enumerate(columns):
        column = quoted(name)
        numeric_expr = (
            column
            if column_types[name] == AMOUNT
            else f"try_cast(string({column}) AS {AMOUNT})"
        )
        measures |= {
            f"filled_{i}": f"count({column})",
            f"sum_{i}": sum_or_zero(numeric_expr),
        }
        unpivot_structs.append(f"""struct({literal(name)} AS column_name, row_count,
                filled_{i} AS filled_rows, sum_{i} AS value_sum)""")
    totals_df = aggregate(df, ["company"], row_count="count(*)", **measures)
    return project(
        totals_df, "company", f"inline(array({comma_separated(unpivot_structs)}))"
    )
