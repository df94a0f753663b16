"""Counts and sums over a table's current rows, updated incrementally with each batch."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockloom.functions.decimals import cast_to_total, sum_or_zero
from stockloom.functions.sql import comma_separated
from stockloom.grains import STOCK_KEY
from stockloom.operators.merge import NullKeyPolicy
from stockloom.operators.relational import aggregate, project, union_by_name
from stockloom.sources.bucketed import BucketedTable, TableLayout
from stockloom.sources.scratch import materialize


@dataclass(frozen=True)
class AggregationSpec:
    """The columns to group by, the name of the row count, and each sum's name and expression."""

    groups: tuple[str, ...]
    count: str
    sums: Mapping[str, str]


STOCK_BALANCE = AggregationSpec(
    STOCK_KEY,
    "entries",
    {"qty_on_hand": "quantity", "qty_remaining": "remaining_quantity"},
)


class RunningTotals:
    """A materialized aggregate of a source table, defined by an `AggregationSpec`.

    Each source batch rewrites only the affected groups. A replaced row's amounts are retracted,
    even if its replacement is in another group. Each group's `before` column holds its sums prior
    to that batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: BucketedTable,
        spec: AggregationSpec,
    ) -> None:
        layout = TableLayout(
            spec.groups, NullKeyPolicy.EQUAL, numbered_by=source.layout.numbered_by
        )
        self.table = BucketedTable(spark, path, layout)
        self._source, self._summary = source, spec

    def catch_up(self) -> None:
        """Apply all unprocessed source batches, including any left by an interrupted run."""
        for batch_id in self._source.batches:
            if self.table.version is None or batch_id > self.table.version:
                self.table.add(batch_id, self._adjusted(self._source.through(batch_id)))
        if not self.table.exists:
            self.table.create(self._adjusted(self._source))

    def read(self) -> DataFrame:
        """Return the count and sums for each non-empty group."""
        spec = self._summary
        groups = self.table.current().filter(f"{spec.count} > 0")
        return project(groups, *spec.groups, spec.count, *spec.sums)

    def _adjusted(self, source: BucketedTable) -> DataFrame:
        spec = self._summary
        last_batch_id = self.table.version
        new_rows = source.written_since(last_batch_id)
        replaced_rows = source.replaced_since(last_batch_id)
        deltas = union_by_name(
            [self._signed(new_rows, "+"), self._signed(replaced_rows, "-")]
        )
        inputs = [deltas]
        if self.table.batches:
            # Materialize so that looking up existing groups does not rescan the source's history.
            deltas = materialize(deltas)
            existing_totals = self.table.matching(
                deltas, 2 * source.count_since(last_batch_id)
            )
            inputs = [
                deltas,
                project(existing_totals, *spec.groups, spec.count, *spec.sums),
            ]
        previous_sums = comma_separated(
            f"{sum_or_zero(f'if(is_change, NULL, {name})')} AS {name}"
            for name in spec.sums
        )
        totals = aggregate(
            union_by_name(inputs),
            spec.groups,
            **{spec.count: f"sum({spec.count})"},
            **{name: sum_or_zero(name) for name in spec.sums},
            before=f"struct({previous_sums})",
            touched="any(is_change)",
        )
        return totals.filter("touched").drop("touched")

    def _signed(self, df: DataFrame, sign: str) -> DataFrame:
        spec = self._summary
        amounts = {
            name: f"{sign}{cast_to_total(amount)}" for name, amount in spec.sums.items()
        }
        count = {spec.count: f"{sign}1L"}
        return project(df, *spec.groups, **count, **amounts, is_change="true")
