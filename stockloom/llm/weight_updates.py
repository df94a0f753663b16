"""Merge weight updates from parallel trainers to approximate training with a single trainer.

Averaging the deltas dilutes the update for a rare context by the number of trainers, while summing
them overshoots on a common one. Gradient descent moves a weight row toward its optimum by a
fraction that grows with the row's visit count. Dividing the deltas by the trainers' convergence
fractions therefore estimates the optimum, and the total visit count determines the step toward it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockloom.llm.maxent import BRANCHES
from stockloom.llm.tasks import Columns, as_bytes, map_groups
from stockloom.operators.relational import derive
from stockloom.sources.scratch import materialize

# One record per trainer and weight block: per-row visit counts and the deltas of the visited rows.
UPDATES_SCHEMA = "trainer int, block int, visits binary, changes binary"

_BLOCK_ROWS = 2**13
# Maximum updates per block merged by one task. Larger sets are merged by tree aggregation.
_FAN_IN = 64
# Approximate value of visits * learning rate at which a row is halfway to its optimum.
_HALF_SATURATION = 4.0


def encode_updates(
    trainer_id: int, changes: np.ndarray, visits: np.ndarray
) -> Iterator[Columns]:
    """Serialize one trainer's weight deltas as rows matching `UPDATES_SCHEMA`."""
    for block_id, start in enumerate(range(0, len(visits), _BLOCK_ROWS)):
        rows = slice(start, start + _BLOCK_ROWS)
        if visits[rows].any():
            packed = _pack_update(changes[rows], visits[rows])
            yield {
                "trainer": [trainer_id],
                "block": [block_id],
                **{k: [v] for k, v in packed.items()},
            }


def apply_updates(
    weights: np.ndarray, updates_df: DataFrame, num_trainers: int, learning_rate: float
) -> None:
    """Merge the trainers' updates and add them to `weights` in place, regardless of partitioning."""
    num_blocks = len(weights) // _BLOCK_ROWS + 1

    def estimate_convergence(visits: np.ndarray) -> np.ndarray:
        return visits / (visits + _HALF_SATURATION / learning_rate)

    def merge_group(group: pa.RecordBatch) -> dict:
        changes = visits = convergence_sum = 0
        for trainer_changes, trainer_visits in map(
            _unpack_update, *_extract_payloads(group)
        ):
            changes = changes + trainer_changes
            visits = visits + trainer_visits
            convergence_sum = convergence_sum + estimate_convergence(trainer_visits)
        scale = np.divide(
            estimate_convergence(visits),
            convergence_sum,
            out=np.zeros_like(convergence_sum),
            where=convergence_sum > 0,
        )
        trainer_id, block_id = (group[name][0].as_py() for name in ("trainer", "block"))
        packed = _pack_update(changes * scale[:, None], visits)
        return {"trainer": trainer_id // _FAN_IN, "block": block_id, **packed}

    def merge_batch(batch: pa.RecordBatch, groups: list[slice]) -> Columns:
        merged_rows = [merge_group(batch[group]) for group in groups]
        return {name: [row[name] for row in merged_rows] for name in merged_rows[0]}

    while num_trainers > 1:
        keyed_df = derive(
            updates_df, team=f"trainer div {_FAN_IN} * {num_blocks} + block"
        )
        updates_df = map_groups(
            keyed_df, "team", ["trainer"], merge_batch, UPDATES_SCHEMA
        )
        num_trainers = -(-num_trainers // _FAN_IN)
    # Fetch blocks one file at a time so the driver holds only one copy of the weight table.
    for _, block_id, visits, changes in materialize(updates_df).toLocalIterator():
        weights[
            block_id * _BLOCK_ROWS : (block_id + 1) * _BLOCK_ROWS
        ] += _unpack_update(changes, visits)[0]


def _extract_payloads(updates: pa.RecordBatch) -> tuple[list[bytes], list[bytes]]:
    return as_bytes(updates["changes"]), as_bytes(updates["visits"])


def _pack_update(changes: np.ndarray, visits: np.ndarray) -> dict[str, bytes]:
    # Clipping is safe: a row converges long before its visit count reaches the uint16 limit.
    counts = np.minimum(visits, 2**16 - 1).astype("<u2")
    return {
        "visits": counts.tobytes(),
        "changes": changes[visits > 0].astype("<f2").tobytes(),
    }


def _unpack_update(changes: bytes, visits: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(visits, "<u2").astype(np.float32)
    dense_changes = np.zeros((len(counts), BRANCHES), np.float32)
    dense_changes[counts > 0] = np.frombuffer(changes, "<f2").reshape(-1, BRANCHES)
    return dense_changes, counts
