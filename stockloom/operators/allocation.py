"""FIFO allocation of supply to demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from stockloom.operators.relational import project


def allocate_fifo(
    df: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    quantity: str,
    details: Sequence[str],
) -> DataFrame:
    """Allocate the earliest remaining supply to each demand in order, within each group.

    Rows with a positive `quantity` are supply and rows with a negative quantity are demand.
    Both are processed in ascending order of the `order` columns.

    Returns `group_keys`, `supply` and `demand` structs holding the `details` of the matched rows,
    and the allocated `quantity`. `supply` is null for unmet demand.

    Running totals map supply and demand rows to consecutive intervals, and each allocation is the
    overlap of a supply interval with a demand interval. A sweep line over the endpoints finds all
    overlaps without generating any non-overlapping pairs.
    """
    nonzero_df = df.filter(f"{quantity} != 0")
    needs_split = measure_groups(nonzero_df, group_keys).needs_split
    running_totals_df = add_running_aggregates(
        nonzero_df,
        group_keys,
        order,
        totals={
            "_supplied": f"greatest({quantity}, 0)",
            "_demanded": f"greatest(-{quantity}, 0)",
        },
        split=needs_split,
    )
    intervals_df = project(
        running_totals_df,
        *group_keys,
        is_supply=f"{quantity} > 0",
        party=f"struct({comma_separated(details)})",
        begins=f"if({quantity} > 0, _supplied, _demanded)",
        length=f"abs({quantity})",
    )
    # An interval's start event sets the active supply or demand row, and its end event clears it.
    events_df = project(
        intervals_df,
        *group_keys,
        "is_supply",
        """inline(array(
            named_struct('point', begins, 'arrives', true, 'party', party),
            named_struct('point', begins + length, 'arrives', false, 'party', NULL)))""",
    )
    sweep_df = add_running_aggregates(
        events_df,
        group_keys,
        ["point", "arrives", "is_supply"],
        latest={
            "previous_point": "point",
            "supply_side": "if(is_supply, struct(party), NULL)",
            "demand_side": "if(is_supply, NULL, struct(party))",
        },
        split=needs_split,
    )
    return project(
        sweep_df.filter("point > previous_point AND demand_side.party IS NOT NULL"),
        *group_keys,
        supply="supply_side.party",
        demand="demand_side.party",
        quantity="point - previous_point",
    )
