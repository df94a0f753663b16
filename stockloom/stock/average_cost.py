"""Perpetual weighted-average cost per item.

Each movement updates the average cost and the cost of sales by an affine transform, or step:

    average       -> kept * average + added
    cost_of_sales -> cost_of_sales + sold * average + charged

Composing two steps yields another step, so an item's movements need not be processed sequentially
in one task. Instead, a tree reduction composes chunks of consecutive steps in parallel and repeats
until one step per item remains.
"""

from pyspark.sql import DataFrame

from stockloom import limits
from stockloom.functions.dates import is_date_between
from stockloom.functions.decimals import cast_to_total
from stockloom.functions.sql import all_not_null
from stockloom.grains import ENTRY, ITEM
from stockloom.operators.joins import join_one_to_one
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from stockloom.operators.relational import aggregate, derive, project
from stockloom.stock.ledger import IS_PURCHASE, IS_SALE, costs_by_entry

_IDENTITY_STEP = "named_struct('kept', 1D, 'added', 0D, 'sold', 0D, 'charged', 0D)"
_COMPOSE_STEPS_SQL = f"""aggregate(
    sort_array(collect_list(struct(position, step))).step,
    {_IDENTITY_STEP},
    (done, next) -> named_struct(
        'kept', next.kept * done.kept,
        'added', next.kept * done.added + next.added,
        'sold', done.sold + next.sold * done.kept,
        'charged', done.charged + next.sold * done.added + next.charged))"""


def moving_average_cost(item_ledger: DataFrame, value_entry: DataFrame) -> DataFrame:
    """Compute each item's closing stock, average unit cost and cost of sales.

    A purchase with a known cost updates the weighted average of the stock on hand, and a sale is
    costed at the average in effect at the time. Negative stock, and stock held before the first
    such purchase, have zero weight.
    """
    entries = item_ledger.filter(
        f"{all_not_null(['item_no', 'quantity'])} AND {is_date_between('posting_date')}"
    )
    chunk_size = max(limits.MAX_GROUP_ROWS.of(entries.sparkSession), 2)
    max_group_size, split_groups = measure_groups(entries, ITEM)
    steps = _compose_step_chunks(
        _build_cost_steps(entries, value_entry, split_groups), chunk_size
    )
    rows_per_step = chunk_size
    while rows_per_step < max_group_size:
        steps = _compose_step_chunks(steps, chunk_size)
        rows_per_step = rows_per_step * chunk_size
    return project(
        steps,
        *ITEM,
        stock=cast_to_total("quantity"),
        average_cost="if(sets_average, step.added, NULL)",
        cost_of_sales="step.charged",
    )


def _build_cost_steps(
    entries: DataFrame, value_entry: DataFrame, split_groups: bool
) -> DataFrame:
    """Compute each movement's `step` and its zero-based `position` within the item."""
    movements = project(
        join_one_to_one(entries, costs_by_entry(value_entry), ENTRY),
        *ITEM,
        "posting_date",
        "entry_no",
        "quantity",
        "cost_total",
        sets_average=f"coalesce({IS_PURCHASE} AND quantity > 0 AND cost_total IS NOT NULL, false)",
        sold=f"double(if({IS_SALE}, -quantity, 0))",
    )
    with_running_totals = add_running_aggregates(
        movements,
        ITEM,
        ["posting_date", "entry_no"],
        totals={
            "position": "1",
            "stock_before": "quantity",
            "averages_set": "int(sets_average)",
        },
        split=split_groups,
    )
    return derive(
        with_running_totals,
        held="if(averages_set > 0, greatest(stock_before, 0), 0)",
        step="""named_struct(
            'kept', if(sets_average, double(held) / double(held + quantity), 1D),
            'added', if(sets_average, double(cost_total) / double(held + quantity), 0D),
            'sold', sold,
            'charged', 0D)""",
    )


def _compose_step_chunks(steps: DataFrame, chunk_size: int) -> DataFrame:
    chunks = aggregate(
        derive(steps, run=f"position div {chunk_size}"),
        [*ITEM, "run"],
        step=_COMPOSE_STEPS_SQL,
        quantity="sum(quantity)",
        sets_average="any(sets_average)",
    )
    return chunks.withColumnRenamed("run", "position")
