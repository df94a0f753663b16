"""Tiled cross join of queries and vectors, for exact search over integer vectors.

Queries are hash-partitioned into blocks and vectors into shards, and a task processes one tile (a
block-shard pair) at a time. Nothing is broadcast or collected, so task memory is independent of
the size of either table.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.llm.tasks import Columns, prepare_workers, take_over_worker
from stockloom.operators.relational import project, repartition_for_fanout

# Average number of vector components on each side of a tile.
TILE_COMPONENTS = 2**21
# Maximum number of scores that a task computes at once.
MAX_SCORES_PER_BLOCK = 2**19

# Small tables get smaller shards to use all cores, down to 1 / _MIN_SHARD_SIZE of a full tile.
_MIN_SHARD_SIZE = 16
_IS_FINITE = "x -> coalesce(abs(double(x)) < double('inf'), false)"


def quantize_embeddings(df: DataFrame, scale: float, /, **extra_cols: str) -> DataFrame:
    """Quantize each component x of `embedding` to floor(`scale` * x).

    Returns `vec_id`, the quantized `vector` and `extra_cols`. Rows with a null id, a null
    embedding, or a null or non-finite component are dropped.
    """
    valid_df = df.where(f"vec_id IS NOT NULL AND forall(embedding, {_IS_FINITE})")
    quantize_expr = f"transform(embedding, x -> floor({float(scale)}D * double(x)))"
    return project(
        valid_df, vec_id="bigint(vec_id)", vector=quantize_expr, **extra_cols
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack integer vectors into a matrix, truncating or zero-padding each row to `width`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = max(lengths.max(initial=0), width)
    matrix = np.zeros((len(lengths), max_length), np.int64)
    matrix[np.arange(max_length) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def inner_product_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the absolute inner product of any `left` row and `right` row.

    Raises `OverflowError` if the bound reaches 2**62, so that scores never overflow silently.
    """
    norms = (
        np.linalg.norm(rows.astype(float), axis=1).max(initial=0)
        for rows in (left, right)
    )
    bound = math.ceil(math.prod(norms) * (1 + 1e-9))
    if bound >= 2**62:
        raise OverflowError(
            "inner products may not fit in 64 bits; use a smaller scale"
        )
    return bound


@dataclass(frozen=True)
class Extent:
    """The row count and maximum vector length of a table."""

    rows: int
    width: int

    @classmethod
    def of(cls, vectors_df: DataFrame) -> "Extent":
        """Compute the extent of a DataFrame returned by `quantize_embeddings`."""
        return cls(
            *project(vectors_df, "count(*)", "coalesce(max(size(vector)), 0)").first()
        )

    def pieces(self, target_size: float) -> int:
        """Return the number of partitions needed for about `target_size` components in each."""
        return max(
            min(math.ceil(self.rows * max(self.width, 1) / target_size), self.rows), 1
        )


@dataclass(frozen=True)
class Tiling:
    """A partitioning of queries into `blocks` and vectors into `shards` by a hash of `vec_id`.

    Hashing the id avoids skew from duplicate vectors or rows that share a label.
    """

    blocks: int
    shards: int

    @classmethod
    def of(
        cls, queries_df: DataFrame, extent: Extent, tile_components: int
    ) -> "Tiling":
        """Choose a tiling with at most about `tile_components` components per side of a tile."""
        num_blocks = Extent.of(queries_df).pieces(tile_components)
        num_cores = queries_df.sparkSession.sparkContext.defaultParallelism
        min_shards = min(
            num_cores // num_blocks, extent.pieces(tile_components / _MIN_SHARD_SIZE)
        )
        return cls(num_blocks, max(extent.pieces(tile_components), min_shards))

    def apply(
        self,
        queries_df: DataFrame,
        vectors_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each tile's queries and vectors, with the vectors sorted by `vec_id`."""
        prepare_workers()
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        operator = func.__module__

        def process_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            take_over_worker(operator)
            results = (
                func(block, shard.sort_by("vec_id"))
                if len(block) and len(shard)
                else []
            )
            batches = [
                pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
            ]
            return pa.Table.from_batches(batches, arrow_schema)

        tile_keys = ["block", "shard"]
        blocks_df = project(
            queries_df,
            "*",
            block=_hash_bucket_expr(self.blocks),
            shard=_explode_buckets_expr(self.shards),
        )
        shards_df = project(
            vectors_df,
            "*",
            block=_explode_buckets_expr(self.blocks),
            shard=_hash_bucket_expr(self.shards),
        )
        cogrouped = (
            repartition_for_fanout(blocks_df, tile_keys)
            .groupBy(*tile_keys)
            .cogroup(repartition_for_fanout(shards_df, tile_keys).groupBy(*tile_keys))
        )
        return cogrouped.applyInArrow(process_tile, schema)


def _hash_bucket_expr(num_buckets: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {num_buckets}))"


def _explode_buckets_expr(num_buckets: int) -> str:
    return f"explode(sequence(0, {num_buckets - 1}))"
