"""Exact maximum inner product search using a vector-approximation file (VA-file).

A grid quantizes each dimension into a few cells, and each vector is indexed by its cell ids. A
search scans only the cell ids, which give lower and upper bounds on each score. It then reads exact
vectors in descending order of upper bound until no remaining candidate can enter the top k. This is
equivalent to ordering by lower bound with the negated score as the distance. The grid affects how
many vectors are read, but never the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockloom.llm.corpus import bounded_sample
from stockloom.llm.tasks import Chunks, Columns, as_bytes, map_chunks
from stockloom.llm.tiles import (
    MAX_SCORES_PER_BLOCK,
    TILE_COMPONENTS,
    Extent,
    Tiling,
    as_matrix,
    quantize_embeddings,
    inner_product_bound,
)
from stockloom.operators.relational import first_per_key, top_per_key
from stockloom.sources.scratch import materialize

_INDEX_SCHEMA = "vec_id bigint, cells binary, overhang double, vector array<bigint>"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
# Bounds are computed in doubles, so they are widened by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Grid:
    """A quantization grid. Each row of `marks` holds one dimension's integer cell boundaries.

    Every boundary starts a cell, except the last, which ends one. The cell count is a power of two.
    """

    marks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Grid":
        """Fit by averaging equal-frequency boundaries (wide outer cells) and equal-width ones."""
        values = sample.astype(float) if len(sample) else np.zeros((1, sample.shape[1]))
        sorted_values = np.sort(values, axis=0)
        quantiles = np.linspace(0, 1, 2**bits + 1)
        equal_frequency = sorted_values[
            np.rint(quantiles * (len(sorted_values) - 1)).astype(int)
        ]
        equal_width = np.linspace(sorted_values[0], sorted_values[-1], len(quantiles))
        return cls(np.rint((equal_frequency + equal_width) / 2 + quantiles[:, None]).T)

    @property
    def bits(self) -> int:
        """The number of bits per cell id."""
        return (self.marks.shape[1] - 2).bit_length()

    def approximate(self, vectors: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Return each vector's bit-packed cell ids and its maximum distance outside the grid."""
        cells = np.zeros(vectors.shape, np.uint8)
        for boundary in self.marks.T[1:-1]:
            cells += vectors >= boundary
        cell_bits = np.unpackbits(
            cells[:, :, None], axis=2, count=self.bits, bitorder="little"
        )
        packed = np.packbits(cell_bits.reshape(len(vectors), -1), axis=1)
        overshoot = np.maximum(
            self.marks[:, 0] - vectors, vectors - (self.marks[:, -1] - 1)
        )
        return [row.tobytes() for row in packed], overshoot.max(axis=1, initial=0)

    def boxes(
        self, cells: list[bytes], overhang: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-widths of each approximated vector's bounding box."""
        num_dims = len(self.marks)
        packed = np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), -1)
        cell_bits = np.unpackbits(packed, axis=1, count=num_dims * self.bits)
        cell_ids = cell_bits.reshape(len(cells), num_dims, self.bits) @ (
            1 << np.arange(self.bits)
        )
        dimensions = np.arange(num_dims)
        low = self.marks[dimensions, cell_ids]
        high = self.marks[dimensions, cell_ids + 1] - 1
        return (low + high) / 2, (high - low) / 2 + overhang[:, None]


def compute_score_bounds(
    queries: np.ndarray, centres: np.ndarray, half_widths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds of every bounding box."""
    max_abs = (np.abs(centres) + half_widths).max(axis=0)
    batch_size = max(MAX_SCORES_PER_BLOCK // len(centres), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(float)
        centre_scores = batch @ centres.T
        margin = np.abs(batch) @ half_widths.T
        margin += _ROUNDING_TOLERANCE * (np.abs(batch) @ max_abs)[:, None]
        yield from zip(
            centre_scores - margin, np.floor(centre_scores + margin), strict=True
        )


def refine_top_k(
    query: np.ndarray, vectors: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the indices and scores of the top `k` vectors, and the number of vectors read.

    `lower` and `upper` are score bounds, set to negative infinity for excluded vectors. Ties are
    broken by lowest index. Vectors are read in batches, each doubling the total read so far.
    """
    threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    candidates = np.flatnonzero(upper >= max(threshold, np.finfo(float).min))
    queue = candidates[np.argsort(-upper[candidates], kind="stable")]
    top_k = queue[:0]
    scores = np.empty(0, np.int64)
    num_read = 0
    while num_read < len(queue):
        next_idx = queue[num_read]
        if len(top_k) == k and (int(upper[next_idx]), -next_idx) < (
            int(scores[-1]),
            -top_k[-1],
        ):
            break
        batch = queue[num_read : num_read + max(num_read, k)]
        top_k = np.concatenate([top_k, batch])
        scores = np.concatenate([scores, vectors[batch] @ query])
        order = np.lexsort([top_k, -scores])[:k]
        top_k = top_k[order]
        scores = scores[order]
        num_read = num_read + len(batch)
    return top_k, scores, num_read


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index that stores each valid vector, quantized to integers, with its cell ids.

    Input tables need an integer `vec_id` and an array `embedding`; other columns are ignored.
    Rows are skipped if the id or embedding is null, or any component is null or non-finite.
    Shorter vectors, including empty ones, are zero-padded.
    """

    rows: DataFrame
    grid: Grid
    scale: float
    extent: Extent

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: float = 64,
        bits: int = 4,
        sample_components: int = 2**19,
    ) -> "ApproximationFile":
        """Build the index, quantizing component x to floor(`scale` * x) in one of 2**`bits` cells.

        The grid is fitted on a hash-based sample of about `sample_components` components.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell number takes from 1 to 8 bits")
        quantized = quantize_embeddings(vectors, scale)
        extent = Extent.of(quantized)
        sample = bounded_sample(
            quantized, sample_components // (extent.width + 1) + 1, "vec_id"
        )
        grid = Grid.fit(as_matrix(sample.toArrow()["vector"], extent.width), bits)

        def index_chunks(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                cells, overhang = grid.approximate(
                    as_matrix(chunk["vector"], extent.width)
                )
                passthrough = {name: chunk[name] for name in ("vec_id", "vector")}
                yield {"cells": cells, "overhang": overhang, **passthrough}

        return cls(
            materialize(map_chunks(quantized, index_chunks, _INDEX_SCHEMA)),
            grid,
            scale,
            extent,
        )

    def search(
        self, queries: DataFrame, k: int = 20, tile_components: int = TILE_COMPONENTS
    ) -> DataFrame:
        """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Ties are broken by lowest id. All indexed rows are candidates, including duplicates, except
        those with the query's own id. Queries are deduplicated by id, keeping the vector that sorts
        first. If either table is empty, so is the result. Fails if scores could exceed 2**62.
        """
        if k < 1:
            raise ValueError("ask for at least one result")
        grid, num_dims = self.grid, self.extent.width

        def search_tile(block: pa.Table, shard: pa.Table) -> Iterator[Columns]:
            query_vectors = as_matrix(block["vector"], num_dims)
            vectors = as_matrix(shard["vector"], num_dims)
            inner_product_bound(query_vectors, vectors)
            query_ids = block["vec_id"].to_numpy()
            ids = shard["vec_id"].to_numpy()
            boxes = grid.boxes(as_bytes(shard["cells"]), shard["overhang"].to_numpy())
            self_matches = map(
                slice, ids.searchsorted(query_ids), ids.searchsorted(query_ids, "right")
            )
            results = []
            for query, self_match, (lower, upper) in zip(
                query_vectors, self_matches, compute_score_bounds(query_vectors, *boxes)
            ):
                lower[self_match] = upper[self_match] = -np.inf
                results.append(refine_top_k(query, vectors, lower, upper, k))
            top_k, scores, _ = zip(*results, strict=True)
            yield {
                "query_id": np.repeat(query_ids, list(map(len, top_k))),
                "vec_id": ids[np.concatenate(top_k)],
                "score": np.concatenate(scores),
            }

        quantized = quantize_embeddings(queries, self.scale)
        unique_queries = materialize(first_per_key(quantized, ["vec_id"], ["vector"]))
        tiling = Tiling.of(unique_queries, self.extent, tile_components)
        matches = tiling.apply(unique_queries, self.rows, search_tile, _MATCH_SCHEMA)
        ranked = top_per_key(matches, ["query_id"], ["score DESC", "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")
