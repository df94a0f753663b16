"""Detection and validation of staged batches not yet applied to a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import is_in, all_not_null
from stockloom.operators.merge import BATCH
from stockloom.operators.relational import aggregate, project, union_by_name
from stockloom.sources.partitions import Partitions

# Batch metadata key for the staged row count at the time the batch was applied.
STAGED = "staged"


class BadBatchError(Exception):
    """Raised when applying a staged batch would lose data or violate batch ordering."""


def pending_batches(
    staged_df: DataFrame,
    applied_partitions: Partitions,
    required_columns: Sequence[str] = (),
) -> dict[int, int]:
    """Return the row count of each batch not in `applied_partitions`, ordered by batch number.

    Applied batches may have been removed from staging. Raises `BadBatchError` if a batch has
    gained rows since it was applied, arrived after a later batch was applied, or has a null in any
    of `required_columns`.
    """
    required_columns = [BATCH, *required_columns]
    applied_batches = applied_partitions.numbers
    is_applied = is_in(BATCH, applied_batches)
    # Scan twice so that column pruning reads only the batch number from applied batches.
    applied_df = project(staged_df.filter(is_applied), BATCH, complete="true")
    pending_df = project(
        staged_df.filter(f"{BATCH} IS NULL OR NOT {is_applied}"),
        BATCH,
        complete=all_not_null(required_columns),
    )
    batch_stats_df = aggregate(
        union_by_name([applied_df, pending_df]),
        [BATCH],
        size="count(*)",
        complete="every(complete)",
    )
    pending_counts = {}
    for batch_no, row_count, is_complete in batch_stats_df.collect():
        if not is_complete:
            raise BadBatchError(
                f"a row of batch {batch_no} lacks one of {', '.join(required_columns)}"
            )
        if batch_no in applied_batches:
            if row_count > applied_partitions.note_of(batch_no).get(STAGED, 0):
                raise BadBatchError(
                    f"batch {batch_no} has gained rows since it was applied"
                )
        elif applied_batches and batch_no < applied_batches[-1]:
            raise BadBatchError(
                f"batch {batch_no} arrived after batch {applied_batches[-1]} was applied"
            )
        else:
            pending_counts[batch_no] = row_count
    return dict(sorted(pending_counts.items()))
