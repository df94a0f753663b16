"""Syncs order lines with full extracts from a source that deletes completed lines.

Incremental loads never delete, so such lines would stay open forever. This job archives them.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from stockloom.curated.batches import STAGED, pending_batches
from stockloom.curated.entities import PURCHASE_LINE, SALES_LINE, TRANSFER_LINE
from stockloom.curated.tables import CURATED_LAYER, Tables
from stockloom.grains import ORDER_LINE
from stockloom.operators.merge import (
    BATCH,
    VERSION,
    IfNewer,
    MergeRule,
    merge_full_extract,
)
from stockloom.operators.relational import derive, project, union_by_name
from stockloom.sources.schemas import DOC_LINE, IS_ORDER
from stockloom.sources.stored import BatchLog, StoredTable

ADDED_IN, REMOVED_IN = "added_in", "removed_in"

_MERGE_RULE = MergeRule(ORDER_LINE, IfNewer(), preserved=(ADDED_IN,))
_OUTPUT_COLUMNS = (
    "item_no",
    "variant_code",
    "quantity",
    "outstanding_quantity",
    VERSION,
)


class MirroredLines:
    """Mirrors the latest extract's sales, purchase and transfer lines, and archives deleted ones.

    Each `batch_no` in `extracts_df` is a full snapshot of the source. A stored line is updated only
    by a higher version. A line that reappears after deletion is treated as a new insert.
    Columns added by the source are null in existing lines until those lines are updated.
    """

    def __init__(self, extracts_df: DataFrame, warehouse_dir: str) -> None:
        spark = extracts_df.sparkSession
        curated_dir = f"{warehouse_dir}/{CURATED_LAYER}"
        self.table = StoredTable(spark, f"{curated_dir}/open_order_line")
        self.archive = BatchLog(spark, f"{curated_dir}/removed_order_line", REMOVED_IN)
        self._extracts = derive(extracts_df.filter(IS_ORDER), **{ADDED_IN: BATCH})

    def catch_up(self, expected_batches: Iterable[int] = ()) -> None:
        """Apply pending extracts in order.

        An empty extract deletes all lines. It cannot be detected from the staged rows, so its
        batch number must be listed in `expected_batches`.
        """
        batch_sizes = pending_batches(
            self._extracts, self.archive.partitions, ORDER_LINE
        )
        if not self.table.exists:
            self.table.replace(self._extracts.limit(0))
        # The archive is written first, so an interrupted run may have left it one extract ahead.
        for batch_no in sorted(
            {*self.archive.partitions.numbers[-1:], *batch_sizes, *expected_batches}
        ):
            if batch_no > self.table.progress.get(BATCH, batch_no - 1):
                extract_df = self._extracts.filter(f"{BATCH} = {batch_no}")
                target_df = union_by_name([self.table.read(), extract_df.limit(0)])
                open_lines_df, deleted_df = merge_full_extract(
                    target_df, extract_df, _MERGE_RULE
                )
                self.archive.add(
                    batch_no, deleted_df, {STAGED: batch_sizes.get(batch_no, 0)}
                )
                self.table.replace(open_lines_df, progress={BATCH: batch_no})

    def as_curated(self) -> Tables:
        """Return the open lines as replacements for the three curated line tables that marts read."""
        open_lines_df = self.table.read()
        entities = SALES_LINE, PURCHASE_LINE, TRANSFER_LINE
        return {entity.name: entity.incoming(open_lines_df) for entity in entities}

    def history(self) -> DataFrame:
        """Return each line's validity intervals (`added_in`, `removed_in`) with their last values."""
        open_lines_df = self.table.read()
        archived_df = self.archive.read(
            {**dict(open_lines_df.dtypes), REMOVED_IN: "int"}
        )
        return project(
            union_by_name([open_lines_df, archived_df]),
            *DOC_LINE.key,
            ADDED_IN,
            REMOVED_IN,
            *_OUTPUT_COLUMNS,
        )
