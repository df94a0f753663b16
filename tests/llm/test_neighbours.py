"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.llm import jobs, learned_partitions
from stockloom.llm.neighbours import NeighbourIndex
from tests.llm.corpora import write_tables
from tests.support.compare import assert_rows_close
from tests.support.frames import collect_sorted


def make_embeddings_table(rows) -> pa.Table:
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return pa.table({"vec_id": ids, "embedding": vectors, "cell": ids, "vector": ids})


def compute_recall(results, vectors: np.ndarray) -> float:
    """Check ranks and scores, then return recall@5. Vector ids must equal their row indices."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, len(unit_vectors), 50):
        cosines = (unit_vectors * unit_vectors[query]).sum(axis=1)
        cosines[query] = -2
        query_rows = [row for row in results if row[0] == query]
        ranked = sorted(
            (row[2] for row in query_rows),
            key=lambda vec_id: (-cosines[vec_id], vec_id),
        )
        assert_rows_close(
            query_rows,
            [(query, n + 1, ranked[n], cosines[ranked[n]]) for n in range(5)],
        )
        hits += len(set(ranked) & set(np.argsort(-cosines, kind="stable")[:5]))
    return hits / len(results)


def test_recall_on_sample_data(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet").sort_by("vec_id")
    actual = collect_sorted(jobs.nearest_neighbours(spark, f"{data_dir}/sf0.1"))
    assert compute_recall(actual, np.array(table["embedding"].to_pylist())) >= 0.9


def test_recall_with_small_samples_and_skew_across_tiles(large_spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    vectors = centres[rng.integers(20, size=3000)] + rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0]
    df = large_spark.createDataFrame(make_embeddings_table(list(enumerate(vectors))))

    index = NeighbourIndex.build(df, sample_rows=600)
    actual = collect_sorted(
        index.search(df.filter("vec_id % 50 = 0"), trial_queries=30, tile_rows=40)
    )

    assert index.rows.count() == len(vectors)
    assert [row[2] for row in actual[:5]] == [3, 6, 9, 12, 15]
    assert compute_recall(actual, vectors) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 0, 0],
    ]
    rows = [(0, [1, 0]), (0, [1, 0]), (3, [1e300, 0]), (2, [1e-300, 0])]
    rows += [(1, [-3, 4]), (None, [1, 0])]
    rows += [(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    result_df = jobs.nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=make_embeddings_table(rows))
    )
    assert collect_sorted(result_df) == [(0, 1, 2, 1), (0, 2, 3, 1), (0, 3, 1, -0.6)]


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    table = make_embeddings_table(
        [(0, [1, 0]), (1, [3, 4]), (50, [0, 0, 1]), (2, [0, 4, 3]), (3, [0, 3, 4])]
    )
    result_df = jobs.nearest_neighbours(spark, write_tables(tmp_path, embeddings=table))
    assert collect_sorted(result_df) == [
        (0, 1, 1, 0.6),
        (50, 1, 3, 0.8),
        (50, 2, 2, 0.6),
    ]
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        NeighbourIndex.build(spark.createDataFrame(table))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_vectors_candidates_or_queries(
    spark, tmp_path, rows
):
    result_df = jobs.nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=make_embeddings_table(rows))
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert result_df.collect() == []


def test_graph_partitions_and_router_are_balanced_and_preserve_locality():
    vectors = np.random.default_rng(1).normal(size=(1024, 4))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = learned_partitions.build_knn_graph(unit_vectors)

    partitions = learned_partitions.partition_graph(unit_vectors, graph, depth=3)
    cells = learned_partitions.Router.fit(unit_vectors, depth=3).best_cells(
        unit_vectors
    )

    assert np.bincount(partitions).tolist() == [128] * 8
    assert (partitions[graph] == partitions[:, None]).mean() > 0.75
    assert (cells[graph] == cells[:, None]).mean() > 0.7
    assert np.bincount(cells).max() < 170


def write_and_read_embeddings(spark, tmp_path, matrix: np.ndarray):
    table = pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    return jobs.read_table(
        spark, write_tables(tmp_path, embeddings=table), "embeddings"
    )


def test_per_cell_routers_allow_more_partitions_than_sample_rows(
    spark, tmp_path, caplog
):
    rng, num_vectors = np.random.default_rng(0), 2**16
    centres = rng.standard_normal((num_vectors // 32, 16))
    matrix = np.repeat(centres, 32, axis=0) + 0.05 * rng.standard_normal(
        (num_vectors, 16)
    )
    vectors = write_and_read_embeddings(spark, tmp_path, matrix)
    caplog.set_level("INFO", NeighbourIndex.__module__)

    index = NeighbourIndex.build(vectors, sample_rows=1024, parts=2048)
    actual = index.search(
        vectors.filter("vec_id % 100 = 0"), trial_queries=200
    ).collect()

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        query: np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
        for query in range(0, num_vectors, 100)
    }
    probed_cells, probed_partitions = (
        record.args[0] for record in caplog.records if "probing" in record.msg
    )
    partition_counts = index.rows.groupBy("cell", "part").count().collect()
    assert sum(row["count"] for row in partition_counts) == num_vectors
    assert index.router.cells == 64 < 1024 < len(partition_counts)
    assert len(actual) == 5 * len(expected)
    assert np.mean([row.vec_id in expected[row.query_id] for row in actual]) >= 0.9
    assert probed_cells * probed_partitions < len(partition_counts) / 50


def test_two_level_index_handles_duplicates_and_returns_k_results_per_query(
    spark, tmp_path
):
    matrix = np.random.default_rng(1).standard_normal((600, 4))
    matrix[:200] = matrix[0]
    vectors = write_and_read_embeddings(spark, tmp_path, matrix)

    index = NeighbourIndex.build(vectors, sample_rows=64)
    actual = index.search(
        vectors.filter("vec_id % 50 = 0"), k=40, tile_rows=64
    ).collect()

    assert index.cell_routers is not None
    assert len({(row.query_id, row.vec_id) for row in actual}) == len(actual) == 12 * 40
    assert sorted(row.vec_id for row in actual if row.query_id == 0) == list(
        range(1, 41)
    )
    assert index.search(vectors.limit(0)).isEmpty()
