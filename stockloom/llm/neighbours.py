"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

A router fitted on a sample assigns each vector to one cell and routes each query to its most
probable cells, where candidates are reranked by exact cosine similarity. The number of cells to
probe depends on the data, so it is calibrated against a brute-force search.

The sample size limits how many cells a router can learn. For tables that need more, each cell is
split into sub-partitions (the `part` column) by its own router. These per-cell routers are fitted
on the executors and stored in a DataFrame.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.llm.corpus import (
    OVERSAMPLING_FACTOR,
    bounded_sample,
    broadcast_if_small,
    uniform_hash,
)
from stockloom.llm.learned_partitions import Router
from stockloom.llm.tasks import Chunks, Columns, map_chunks
from stockloom.operators.relational import (
    aggregate,
    derive,
    first_per_key,
    project,
    repartition_for_fanout,
    union_by_name,
    top_per_key,
)
from stockloom.sources.scratch import materialize

_log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_NEAREST_FIRST = ["score DESC", "vec_id"]
_PARTITION_KEY = ["cell", "part"]
_ROW_SCHEMA = "vec_id bigint, vector array<double>, cell int"
_SAMPLE_ROWS_PER_CELL = 16
_SHARD_ROWS = 4096
_QUERY_BLOCK_SIZE = 128
# The rounding error of cosine similarities from a matrix product is well below this tolerance.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of valid vectors by cell and sub-partition. `router` is None if it is empty.

    Input tables have an integer `vec_id` and an array `embedding`. A row is ignored if its id is
    null, or its vector is null, all zeros, or contains a null or non-finite value. All indexed
    vectors must have the same dimension; use `find_neighbours` for mixed dimensions.
    """

    rows: DataFrame
    router: Router | None = None
    # Two-level indexes only: one row per `cell`, with its `router` and sub-partition `sizes`.
    cell_routers: DataFrame | None = None

    @classmethod
    def build(
        cls, vectors: DataFrame, sample_rows: int = 16_384, parts: int | None = None
    ) -> "NeighbourIndex":
        """Build the index, fitting each router on a hash sample of at most `sample_rows` vectors.

        `parts` caps the total number of sub-partitions and defaults to the square root of the row
        count. A router learns at most one partition per 16 sampled vectors, so two levels support
        about a million sub-partitions. Raises `ValueError` if the vectors differ in dimension.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        stats = project(
            valid_vectors, "count(*)", "min(size(vector))", "max(size(vector))"
        )
        count, min_dimensions, dimensions = stats.first()
        if not count:
            return cls(valid_vectors)
        if min_dimensions != dimensions:
            raise ValueError(
                f"the vectors have from {min_dimensions} to {dimensions} components"
            )
        # Deduplicate so copies of one vector cannot dominate the sample and be split across cells.
        distinct = valid_vectors.select("vector").distinct()
        sample = _to_scaled_matrix(
            bounded_sample(distinct, sample_rows, "vector").toArrow(), dimensions
        )
        parts = parts or math.isqrt(count)
        router = _fit_router(sample, parts)

        def assign_cells(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                cell = router.best_cells(
                    _normalize_rows(_to_scaled_matrix(chunk, dimensions))
                )
                yield {
                    "vec_id": chunk["vec_id"],
                    "vector": chunk["vector"],
                    "cell": cell,
                }

        rows = materialize(map_chunks(valid_vectors, assign_cells, _ROW_SCHEMA))
        parts_per_cell = parts // router.cells
        if count <= sample_rows or parts_per_cell < 2:
            return cls(derive(rows, part="0"), router)
        rows, cell_routers = _partition_cells(
            rows, dimensions, parts_per_cell, sample_rows
        )
        return cls(rows, router, cell_routers)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.96,
        trial_queries: int = 512,
        tile_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        The score is the double-precision cosine similarity, with ties broken by the smaller id.
        Every indexed row is a candidate, including duplicates, except rows with the query's own id.
        Queries are deduplicated by id, keeping the vector that sorts first.

        The probe count is the smallest that reaches the target `recall` on a sample of
        `trial_queries` queries. Large or heavily probed sub-partitions are split into tiles of
        about `tile_rows` vectors by `tile_rows` queries.
        """
        if self.router is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        dimensions = self.router.dimensions
        valid_queries = _filter_valid_vectors(queries).where(
            f"size(vector) = {dimensions}"
        )
        queries = materialize(first_per_key(valid_queries, ["vec_id"], ["vector"]))
        query_sample = bounded_sample(queries, trial_queries, "vec_id").toArrow()
        probes = self._visits(queries, query_sample, k, recall)

        def rerank(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            query_idx, candidate_idx, scores = _find_k_nearest(
                tile_queries, candidates, dimensions, k
            )
            columns = (
                tile_queries["vec_id"].take(query_idx),
                candidates["vec_id"].take(candidate_idx),
                scores,
            )
            return pa.table(list(columns), ["query_id", "vec_id", "score"])

        shard_counts = _compute_shard_counts(self.rows, _PARTITION_KEY, shard=tile_rows)
        tile_counts = _materialize_and_maybe_broadcast(
            shard_counts.join(
                _compute_shard_counts(probes, _PARTITION_KEY, block=tile_rows),
                _PARTITION_KEY,
            )
        )
        tile_key = [*_PARTITION_KEY, "shard", "block"]
        query_groups = repartition_for_fanout(
            _assign_tiles(probes, tile_counts, "block", "shard"), tile_key
        ).groupBy(*tile_key)
        candidate_groups = repartition_for_fanout(
            _assign_tiles(self.rows, tile_counts, "shard", "block"), tile_key
        ).groupBy(*tile_key)
        neighbours = query_groups.cogroup(candidate_groups).applyInArrow(
            rerank, "query_id bigint, vec_id bigint, score double"
        )
        ranked = top_per_key(neighbours, ["query_id"], _NEAREST_FIRST, k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _visits(
        self, queries: DataFrame, query_sample: pa.Table, k: int, recall: float
    ) -> DataFrame:
        """Return one row per query and sub-partition to probe.

        In a two-level index, the allowed recall loss is split evenly between the levels.
        """
        ground_truth = self._true_places(query_sample, k)
        router = self.router
        if self.cell_routers is not None:
            recall = (1 + recall) / 2
        cell_probes = self._route(
            queries,
            _min_probes_for_recall(
                _probe_ranks(router, ground_truth, "cell"), recall, "cells"
            ),
            k,
        )
        if self.cell_routers is None:
            return derive(cell_probes, part="0")

        def compute_part_ranks(
            neighbours: pa.Table, cell_router: Router, sizes: np.ndarray
        ) -> Columns:
            return {"turn": _probe_ranks(cell_router, neighbours, "part")}

        ground_truth_df = queries.sparkSession.createDataFrame(ground_truth)
        ranks = _map_cell_shards(
            ground_truth_df, self.cell_routers, compute_part_ranks, "turn bigint"
        ).toArrow()["turn"]
        num_probes = _min_probes_for_recall(ranks.to_numpy(), recall, "parts of a cell")

        def route_to_parts(
            cell_queries: pa.Table, cell_router: Router, sizes: np.ndarray
        ) -> Columns:
            return _build_output_columns(
                cell_queries,
                parts=_select_probe_partitions(
                    cell_router, cell_queries, num_probes, sizes, k
                ),
            )

        routed = _map_cell_shards(
            cell_probes,
            self.cell_routers,
            route_to_parts,
            f"{_ROW_SCHEMA}, parts array<int>",
        )
        return project(
            materialize(routed), "vec_id", "vector", "cell", part="explode(parts)"
        )

    def _true_places(self, query_sample: pa.Table, k: int) -> pa.Table:
        """Pair each sampled query with the `cell` and `part` of its brute-force neighbours."""
        dimensions = self.router.dimensions

        def scan(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                query_idx, candidate_idx, scores = _find_k_nearest(
                    query_sample, chunk, dimensions, k
                )
                neighbour_columns = {
                    name: chunk[name].take(candidate_idx)
                    for name in ("vec_id", *_PARTITION_KEY)
                }
                yield {"query": query_idx, "score": scores, **neighbour_columns}

        schema = "query bigint, score double, vec_id bigint, cell int, part int"
        candidates = map_chunks(self.rows, scan, schema)
        ground_truth = top_per_key(
            candidates, ["query"], _NEAREST_FIRST, k, "rank"
        ).toArrow()
        matched_queries = query_sample.take(ground_truth["query"])
        return matched_queries.append_column(
            "cell", ground_truth["cell"]
        ).append_column("part", ground_truth["part"])

    def _route(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Return one row per query and cell to probe."""
        router = self.router
        sizes = _partition_sizes(self.rows.groupBy("cell").count().collect(), router)

        def route_to_cells(chunks: Chunks) -> Iterator[Columns]:
            for chunk in chunks:
                cells = _select_probe_partitions(router, chunk, num_probes, sizes, k)
                yield {
                    "vec_id": chunk["vec_id"],
                    "vector": chunk["vector"],
                    "cells": cells,
                }

        routed = map_chunks(
            queries,
            route_to_cells,
            "vec_id bigint, vector array<double>, cells array<int>",
        )
        return project(materialize(routed), "vec_id", "vector", cell="explode(cells)")


def find_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Index `vectors` and search them with `NeighbourIndex.search`.

    Cosine similarity requires equal dimensions, so one index is built per query dimension.
    Extra columns are ignored. The result is empty if either input is empty.
    """

    def search(length: int) -> DataFrame:
        return NeighbourIndex.build(
            vectors.where(f"size(embedding) = {length}")
        ).search(queries, k)

    # Safe to collect: the number of distinct lengths is bounded by the largest dimension.
    lengths = (
        project(_filter_valid_vectors(queries), length="size(vector)")
        .distinct()
        .collect()
    )
    return union_by_name(map(search, sorted(row.length for row in lengths) or [0]))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = project(
        vectors, vec_id="bigint(vec_id)", vector="CAST(embedding AS array<double>)"
    )
    # Also rejects NaN, which Spark orders above infinity, and nulls, which make the predicate null.
    all_finite = "forall(vector, x -> abs(x) < double('inf'))"
    return rows.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)"
    )


def _fit_router(sample: np.ndarray, max_partitions: int) -> Router:
    """Fit a router with at most `max_partitions` partitions, limited by the sample size."""
    target_partitions = max(
        1, min(max_partitions, len(sample) // _SAMPLE_ROWS_PER_CELL)
    )
    return Router.fit(_normalize_rows(sample), depth=target_partitions.bit_length() - 1)


def _partition_cells(
    rows: DataFrame, dimensions: int, parts: int, sample_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Sub-partition each cell and return the rows with `part` added, plus the per-cell routers."""

    def fit_cell_router(cell_sample: pa.Table) -> pa.Table:
        router = _fit_router(
            _to_scaled_matrix(cell_sample.sort_by("ticket")[:sample_rows], dimensions),
            parts,
        )
        return pa.table(
            {"cell": cell_sample["cell"][:1], "router": [router.to_bytes()]}
        )

    def assign_parts(
        shard: pa.Table, cell_router: Router, sizes: np.ndarray
    ) -> Columns:
        return _build_output_columns(
            shard,
            part=cell_router.best_cells(
                _normalize_rows(_to_scaled_matrix(shard, dimensions))
            ),
        )

    distinct = materialize(rows.select("cell", "vector").distinct())
    sampling_rates = aggregate(
        distinct, ["cell"], chance=f"{OVERSAMPLING_FACTOR * sample_rows}D / count(*)"
    )
    hashed = distinct.withColumn("ticket", uniform_hash("vector")).join(
        _materialize_and_maybe_broadcast(sampling_rates), "cell"
    )
    sampled = repartition_for_fanout(hashed.where("ticket < chance"), ["cell"])
    routers = materialize(
        sampled.groupBy("cell").applyInArrow(fit_cell_router, "cell int, router binary")
    )
    routers_with_empty_sizes = derive(routers, sizes="CAST(map() AS map<int, bigint>)")
    assigned = materialize(
        _map_cell_shards(
            rows, routers_with_empty_sizes, assign_parts, f"{_ROW_SCHEMA}, part int"
        )
    )
    counts = aggregate(assigned, _PARTITION_KEY, held="count(*)")
    sizes = aggregate(
        counts, ["cell"], sizes="map_from_entries(collect_list(struct(part, held)))"
    )
    return assigned, materialize(routers.join(sizes, "cell"))


def _map_cell_shards(
    rows: DataFrame,
    cell_routers: DataFrame,
    func: Callable[[pa.Table, Router, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each cell in bounded shards, passing its router and sub-partition sizes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_shard(shard: pa.Table, router_table: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return arrow_schema.empty_table()
        router = Router.from_bytes(router_table["router"][0].as_py())
        return pa.table(
            func(
                shard,
                router,
                _partition_sizes(router_table["sizes"][0].as_py(), router),
            ),
            arrow_schema,
        )

    shard_counts = _materialize_and_maybe_broadcast(
        _compute_shard_counts(rows, ["cell"], shard=_SHARD_ROWS)
    )
    shard_key = ["cell", "shard"]
    sharded_rows = repartition_for_fanout(
        _assign_shards(rows.join(shard_counts, "cell"), "shard"), shard_key
    )
    replicated_routers = repartition_for_fanout(
        _replicate_across_shards(cell_routers.join(shard_counts, "cell"), "shard"),
        shard_key,
    )
    return (
        sharded_rows.groupBy(*shard_key)
        .cogroup(replicated_routers.groupBy(*shard_key))
        .applyInArrow(process_shard, schema)
    )


def _build_output_columns(
    rows: pa.Table, **extra_columns: np.ndarray | list[np.ndarray]
) -> Columns:
    return {name: rows[name] for name in ("vec_id", "vector", "cell")} | extra_columns


def _partition_sizes(counts: list[tuple[int, int]], router: Router) -> np.ndarray:
    size_by_partition = dict(counts)
    return np.array(
        [size_by_partition.get(partition, 0) for partition in range(router.cells)]
    )


def _probe_ranks(
    router: Router, ground_truth: pa.Table, partition_col: str
) -> np.ndarray:
    """Return the 1-based rank of each row's `partition_col` value in its query's probe order."""
    ranks = (
        router.ranked_cells(
            _normalize_rows(_to_scaled_matrix(ground_truth, router.dimensions))
        ).argsort(axis=1)
        + 1
    )
    return ranks[np.arange(len(ground_truth)), ground_truth[partition_col].to_numpy()]


def _min_probes_for_recall(
    ranks: np.ndarray, recall: float, partition_label: str
) -> int:
    """Return the minimum number of probes needed to reach the target `recall`."""
    if not len(ranks):
        return 1
    num_probes = int(np.quantile(ranks, recall, method="higher"))
    _log.info(
        "probing %d %s gives recall %.3f",
        num_probes,
        partition_label,
        (ranks <= num_probes).mean(),
    )
    return num_probes


def _select_probe_partitions(
    router: Router,
    queries: pa.Table | pa.RecordBatch,
    num_probes: int,
    sizes: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Select each query's top `num_probes` partitions, adding more to cover over `k` rows."""
    ranked = router.ranked_cells(
        _normalize_rows(_to_scaled_matrix(queries, router.dimensions))
    )
    counts = np.maximum((sizes[ranked].cumsum(axis=1) <= k).sum(axis=1) + 1, num_probes)
    return [order[:count] for order, count in zip(ranked, counts, strict=True)]


def _compute_shard_counts(
    rows: DataFrame, keys: list[str], **shard_sizes: int
) -> DataFrame:
    """Count the shards needed per key. Each keyword maps an output column to a shard size."""
    counts = {
        name: f"int(ceil(count(*) / {size}))" for name, size in shard_sizes.items()
    }
    return aggregate(rows, keys, **counts)


def _materialize_and_maybe_broadcast(rows: DataFrame) -> DataFrame:
    materialized = materialize(rows)
    return broadcast_if_small(materialized, materialized.count())


def _assign_shards(rows: DataFrame, shard_col: str) -> DataFrame:
    """Replace the shard count in `shard_col` with each row's hash-based shard id."""
    return derive(
        rows, **{shard_col: f"int(pmod(xxhash64(vec_id, vector), {shard_col}))"}
    )


def _replicate_across_shards(rows: DataFrame, shard_col: str) -> DataFrame:
    """Explode the shard count in `shard_col` into one row per shard id."""
    return derive(rows, **{shard_col: f"explode(sequence(0, {shard_col} - 1))"})


def _assign_tiles(
    rows: DataFrame, tile_counts: DataFrame, shard_col: str, replica_col: str
) -> DataFrame:
    """Shard each sub-partition's rows along `shard_col` and replicate them along `replica_col`."""
    return _replicate_across_shards(
        _assign_shards(rows.join(tile_counts, _PARTITION_KEY), shard_col), replica_col
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Return the vectors as a matrix, with each row scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    matrix = pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _norms(matrix)[:, None]


def _find_k_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's `k` nearest candidates, excluding those with the same id.

    Returns the query indices, candidate indices and cosine similarities.
    """
    query_matrix = _to_scaled_matrix(queries, dimensions)
    candidate_matrix = _to_scaled_matrix(candidates, dimensions)
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_norms = _norms(query_matrix)
    candidate_norms = _norms(candidate_matrix)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, _QUERY_BLOCK_SIZE
    ):
        block = slice(start, start + _QUERY_BLOCK_SIZE)
        eligible = query_ids[block, None] != candidate_ids
        approx_scores = np.where(
            eligible,
            _normalize_rows(query_matrix[block]) @ candidate_matrix.T / candidate_norms,
            -np.inf,
        )
        kth = max(len(candidate_matrix) - k, 0)
        shortlists = eligible & (
            approx_scores
            >= np.partition(approx_scores, kth)[:, kth, None] - _ROUNDING_TOLERANCE
        )
        # Rescore the shortlist, since a matrix product may round identical vectors differently.
        for query_idx, shortlist in enumerate(map(np.flatnonzero, shortlists), start):
            dots = (candidate_matrix[shortlist] * query_matrix[query_idx]).sum(axis=1)
            scores = dots / (query_norms[query_idx] * candidate_norms[shortlist])
            top_k = np.lexsort((candidate_ids[shortlist], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_idx), shortlist[top_k], scores[top_k])
            )
    return tuple(map(np.concatenate, zip(*results, strict=True)))
