"""Status history of sales documents (SCD Type 2)."""

from pyspark.sql import DataFrame

from stockloom.grains import TYPED_DOCUMENT
from stockloom.operators.ordered import add_running_aggregates, measure_groups
from stockloom.operators.relational import aggregate, derive, project


def document_status_history(sales_header: DataFrame) -> DataFrame:
    """Collapse consecutive document versions with the same status into one row per period.

    A period is valid from its first version's `modified_at` until the next period starts. The
    last period is marked as current.
    """
    needs_split = measure_groups(sales_header, TYPED_DOCUMENT).needs_split

    def aggregate_preceding(
        df: DataFrame, order_by: str, **aggs: dict[str, str]
    ) -> DataFrame:
        return add_running_aggregates(
            df, TYPED_DOCUMENT, [order_by], split=needs_split, **aggs
        )

    # Wrap values in structs so that nulls are carried forward like any other value.
    versions = project(
        sales_header, *TYPED_DOCUMENT, "row_version", "status", "modified_at"
    )
    with_previous = aggregate_preceding(
        versions, "row_version", latest={"previous": "struct(status)"}
    )
    with_change_flag = derive(
        with_previous, opens="if(previous <=> struct(status), 0, 1)"
    )
    with_change_count = aggregate_preceding(
        with_change_flag, "row_version", totals={"opened": "opens"}
    )
    periods = aggregate(
        derive(with_change_count, period_no="CAST(opened + opens AS int)"),
        [*TYPED_DOCUMENT, "period_no", "status"],
        first_version="min(row_version)",
        versions="count(*)",
        valid_from="min_by(modified_at, row_version)",
    )
    with_next_period = aggregate_preceding(
        derive(periods, last_first="-period_no"),
        "last_first",
        latest={"following": "struct(valid_from)"},
    )
    return project(
        with_next_period,
        "company",
        "document_type",
        "document_no",
        "period_no",
        "status",
        "first_version",
        "versions",
        "valid_from",
        valid_to="following.valid_from",
        is_current="following IS NULL",
    )
