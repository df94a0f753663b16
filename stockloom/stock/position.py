"""Stock position: one row per stock key with all measures and the available quantity."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockloom.dimensions.conformed import Dimensions
from stockloom.functions.decimals import select_arithmetic, cast_to_total, or_zero
from stockloom.functions.sql import any_of, all_not_null
from stockloom.grains import STOCK_KEY
from stockloom.operators.relational import (
    derive,
    project,
    full_outer_join_all,
    union_by_name,
)
from stockloom.parallel import run_concurrently
from stockloom.sources.scratch import materialize
from stockloom.stock import ledger, orders
from stockloom.stock.measures import StockMeasures, SharedStockMeasures
from stockloom.stock.rules import CORRECTED, Corrections

# Sign of each measure in the established mart's available quantity formula.
# Unposted sales are already negative.
_AVAILABILITY_SIGNS = {
    "qty_on_hand": "+",
    "qty_unposted": "+",
    "qty_quality_hold": "-",
    "qty_on_transfer": "-",
    "qty_on_sales_order": "-",
    "qty_purchase_return": "+",
    "qty_reserved": "-",
}

# Builds the DataFrames for a group of measures that share source tables.
MeasureGroupBuilder = Callable[[], list[DataFrame]]


def active_position(
    measures: SharedStockMeasures,
    ledger_builder: MeasureGroupBuilder,
    *extra_builders: MeasureGroupBuilder,
) -> DataFrame:
    """Join all measures for each active stock key and add `qty_available` and `has_stock`.

    A key is flagged `is_listed` if it appears in any measure other than trailing or unposted sales.
    A listed key is active if it has an in-transit, purchase return, reserved or unposted row (even
    with zero quantity), or a non-zero balance or available quantity. Keys with a null column are
    excluded, and missing measures stay null.

    `ledger_builder` builds the measures that include the balances. `extra_builders` build
    additional measures that do not affect whether a key is listed or active.
    """
    joined_df = full_outer_join_all(
        _compute_measures(measures, ledger_builder, *extra_builders), STOCK_KEY
    )
    stock_columns = ("qty_on_hand", "qty_in_transit")
    total_stock_expr = select_arithmetic(joined_df, *stock_columns).added(
        *map(or_zero, stock_columns)
    )
    position = derive(
        joined_df.filter(all_not_null(STOCK_KEY)),
        qty_available=_available_quantity_expr(joined_df, measures.corrections),
        has_stock=f"if({total_stock_expr} != 0, 'YES', 'NO')",
    )
    if not measures.corrections.every_key:
        balance_columns = (
            "qty_available",
            "qty_on_hand",
            "qty_remaining",
            "cost_total",
        )
        is_active = any_of(["is_open", *(f"{name} != 0" for name in balance_columns)])
        position = position.filter(f"is_listed AND {is_active}")
    return position.drop("is_listed", "is_open")


def available_stock(dimensions: Dimensions) -> DataFrame:
    """Return availability and its components per active stock key, under the established rules."""
    measures = SharedStockMeasures(dimensions)
    quantity_columns = (
        "qty_on_hand",
        "qty_quality_hold",
        "qty_on_transfer",
        "qty_on_sales_order",
        "qty_unposted",
        "qty_purchase_return",
        "qty_reserved",
        "qty_in_transit",
        "qty_available",
    )
    return project(
        active_position(measures, lambda: [measures.on_hand()]),
        *STOCK_KEY,
        *(f"{cast_to_total(name)} AS {name}" for name in quantity_columns),
        "has_stock",
    )


def available_stock_corrected(dimensions: Dimensions) -> DataFrame:
    """Return availability with all corrections for each stock key with a non-zero component."""
    measures = StockMeasures(dimensions, CORRECTED)
    measure_dfs = [
        ledger.quantity_on_hand(dimensions.tables["item_ledger"]),
        measures.unposted(),
        measures.quality_hold(),
        measures.on_transfer(),
        measures.on_sales_order(),
        measures.purchase_returns(),
        measures.reserved(),
    ]
    any_nonzero = any_of(f"{name} != 0" for name in _AVAILABILITY_SIGNS)
    joined_df = full_outer_join_all(measure_dfs, STOCK_KEY)
    return project(
        joined_df.filter(f"{all_not_null(STOCK_KEY)} AND {any_nonzero}"),
        *STOCK_KEY,
        **{name: cast_to_total(or_zero(name)) for name in _AVAILABILITY_SIGNS},
        qty_available=cast_to_total(_available_quantity_expr(joined_df, CORRECTED)),
    )


def _compute_measures(
    measures: SharedStockMeasures,
    ledger_builder: MeasureGroupBuilder,
    *extra_builders: MeasureGroupBuilder,
) -> list[DataFrame]:
    """Compute all measures, adding the `is_listed` and `is_open` flags where they apply.

    Measures that share source tables are grouped, and the groups run concurrently. Each group is
    materialized, which is cheap at this grain, because Spark plans several small queries much
    faster than one with a hundred stages.
    """

    def flag_listed(df: DataFrame) -> DataFrame:
        return project(df, "*", is_listed="true")

    def flag_listed_and_open(df: DataFrame) -> DataFrame:
        return project(df, "*", is_listed="true", is_open="true")

    def build_pos_measures() -> list[DataFrame]:
        return [
            project(measures.unposted(), "*", is_open="true"),
            flag_listed(measures.weekly_sales()),
        ]

    def build_transfer_measures() -> list[DataFrame]:
        unshipped_keys = project(
            orders.unshipped_inbound_lines(measures.transfers), *STOCK_KEY
        )
        return [
            flag_listed(measures.on_transfer()),
            flag_listed_and_open(measures.in_transit()),
            flag_listed(unshipped_keys),
        ]

    def make_materialize_task(builder: MeasureGroupBuilder) -> Callable[[], DataFrame]:
        return lambda: materialize(union_by_name(builder()))

    builders = [
        build_pos_measures,
        lambda: list(map(flag_listed, ledger_builder())),
        *extra_builders,
        build_transfer_measures,
        lambda: [
            flag_listed(measures.on_sales_order()),
            flag_listed_and_open(measures.reserved()),
        ],
        lambda: [
            flag_listed(measures.on_order()),
            flag_listed_and_open(measures.purchase_returns()),
        ],
    ]
    quality_hold_df = flag_listed(measures.quality_hold())
    _, *measure_dfs = run_concurrently(
        quality_hold_df.sparkSession,
        lambda: measures.dimensions.places,
        *map(make_materialize_task, builders),
    )
    return [*measure_dfs, quality_hold_df]


def _available_quantity_expr(df: DataFrame, corrections: Corrections) -> str:
    signs = dict(_AVAILABILITY_SIGNS)
    if corrections.subtract_purchase_returns:
        signs["qty_purchase_return"] = "-"
    additions, deductions = (
        [or_zero(name) for name in signs if signs[name] == sign] for sign in "+-"
    )
    return select_arithmetic(df, *signs).added(*additions, less=deductions)
