"""The live tables: order lines, stock on hand, hourly sales and the posting backlog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.dates import hour_start
from stockloom.functions.sql import comma_separated, literal
from stockloom.grains import ENTRY, ORDER_LINE, STOCK_KEY, STORE, POS_LINE
from stockloom.operators.merge import BATCH, VERSION
from stockloom.operators.relational import (
    aggregate,
    first_per_key,
    project,
    union_by_name,
)
from stockloom.sales.till import POSTED
from stockloom.sources.bucketed import BucketedTable, TableLayout
from stockloom.sources.schemas import (
    DOC_LINE,
    IS_ORDER,
    ITEM_LEDGER,
    POS_SALE,
    POS_STATUS,
)
from stockloom.sources.stored import StoredTable
from stockloom.streaming.live import (
    INCREMENT_COLUMN,
    LiveTable,
    StagingReader,
    write_increment,
)
from stockloom.streaming.totals import STOCK_BALANCE, RunningTotals, AggregationSpec

# Deduplication orderings, independent of arrival order. The row with the highest value is kept.
_DELIVERY_ORDERING = f"struct({BATCH}, {VERSION})"
_VERSION_ORDERING = f"struct({VERSION}, -bigint({BATCH}))"

_SALE_COLUMNS = ("item_no", "variant_code", "quantity")
_ORDER_LINE_COLUMNS = (
    "item_no",
    "variant_code",
    "location_code",
    "from_code",
    "to_code",
    "quantity",
    "outstanding_quantity",
    "quantity_shipped",
    "quantity_received",
    "amount",
    BATCH,
    VERSION,
)


def _latest_values_expr(columns: Sequence[str], ordering: str) -> str:
    return f"max_by(struct({comma_separated(columns)}), {ordering})"


def _get_latest_records(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], ordering: str
) -> DataFrame:
    return project(
        aggregate(df, key, winner=_latest_values_expr(columns, ordering)),
        *key,
        "winner.*",
    )


class OrderLines(LiveTable):
    """The latest version of each sales, purchase and transfer line; ties use the earliest batch."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        layout = TableLayout(ORDER_LINE, numbered_by=INCREMENT_COLUMN)
        self.table = BucketedTable(spark, f"{state_dir}/lines", layout)

    def winners(self, read_table: StagingReader) -> DataFrame:
        return _get_latest_records(
            read_table(DOC_LINE).filter(IS_ORDER),
            ORDER_LINE,
            _ORDER_LINE_COLUMNS,
            _VERSION_ORDERING,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        write_increment(self.table, batch_df, batch_id)

    def read(self) -> DataFrame:
        return project(self.table.current(), *DOC_LINE.key, *_ORDER_LINE_COLUMNS)


class _LiveTotals(LiveTable):
    """Totals over the most recently delivered record for each key.

    The aggregation emits a key's new row but not the previous one, which must be retracted from
    the totals, so the rows are persisted as well.
    """

    key: tuple[str, ...]
    summary: AggregationSpec

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        layout = TableLayout(self.key, numbered_by=INCREMENT_COLUMN)
        self._rows = BucketedTable(spark, f"{state_dir}/rows", layout)
        self._totals = RunningTotals(
            spark, f"{state_dir}/totals", self._rows, self.summary
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        write_increment(self._rows, batch_df, batch_id)
        self._totals.catch_up()

    def read(self) -> DataFrame:
        return self._totals.read()


class StockOnHand(_LiveTotals):
    """The number of ledger entries and their balance per stock key."""

    key, summary = ENTRY, STOCK_BALANCE

    def winners(self, read_table: StagingReader) -> DataFrame:
        columns = [name for name in STOCK_KEY if name not in ENTRY] + [
            *self.summary.sums.values()
        ]
        return _get_latest_records(
            read_table(ITEM_LEDGER), ENTRY, columns, _DELIVERY_ORDERING
        )


class HourlyStoreSales(_LiveTotals):
    """Line count, units and net sales per store and hour; the hour is null if unparseable."""

    key = POS_LINE
    summary = AggregationSpec(
        (*STORE, "hour_start"),
        "line_count",
        {"qty_sold": "-quantity", "net_sales": "-net_amount"},
    )

    def winners(self, read_table: StagingReader) -> DataFrame:
        lines = project(
            read_table(POS_SALE), "*", hour_start=hour_start("sale_date", "sale_time")
        )
        return _get_latest_records(
            lines,
            POS_LINE,
            ["hour_start", "quantity", "net_amount"],
            _DELIVERY_ORDERING,
        )


class UnpostedLines(LiveTable):
    """POS lines not marked as posted. A line and its status may arrive in either order.

    The state store holds both for every key. The persisted backlog contains only unposted lines,
    so it is small enough to overwrite on each micro-batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.backlog = StoredTable(spark, f"{state_dir}/backlog")

    def winners(self, read_table: StagingReader) -> DataFrame:
        lines = project(
            read_table(POS_SALE),
            *POS_LINE,
            *_SALE_COLUMNS,
            line_rank=_DELIVERY_ORDERING,
        )
        statuses = project(
            read_table(POS_STATUS), *POS_LINE, "status", status_rank=_DELIVERY_ORDERING
        )
        # max_by ignores rows with a null rank, so each aggregate only uses its own stream's rows.
        return aggregate(
            union_by_name([lines, statuses]),
            POS_LINE,
            line=_latest_values_expr(_SALE_COLUMNS, "line_rank"),
            posting=_latest_values_expr(["status"], "status_rank"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = project(
            batch_df,
            *POS_SALE.key,
            "line.*",
            has_status="posting IS NOT NULL",
            status="posting.status",
            waits=f"line IS NOT NULL AND NOT posting.status <=> {literal(POSTED)}",
        )
        if self.backlog.exists:
            # Existing lines have a null `waits` and are kept unless this micro-batch updates them.
            lines = first_per_key(
                union_by_name([lines, self.read()]), POS_LINE, ["waits NULLS LAST"]
            )
        self.backlog.replace(lines.filter("waits IS NOT FALSE").drop("waits"))

    def read(self) -> DataFrame:
        return self.backlog.read()
