"""Tests that exact top-k search matches brute force and reads few full-precision vectors."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import jobs
from stockloom.llm.approximation_file import (
    ApproximationFile,
    Grid,
    refine_top_k,
    compute_score_bounds,
)
from stockloom.llm.statements import HIGHEST_INNER_PRODUCTS_SQL
from tests.llm.corpora import run_reference_sql
from tests.llm.vectors import (
    EDGE_CASE_VECTORS,
    make_skewed_vectors,
    quantize_valid_rows,
    deduplicate_by_id,
    rank_neighbours,
    make_vectors_df,
)
from tests.support.compare import CollectedResult
from tests.support.frames import sort_rows, collect_sorted


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = quantize_valid_rows(rows, 64)
    return sort_rows(
        (query[0], rank, *hit)
        for query in deduplicate_by_id(row for row in valid_rows if row[0] % 10 == 0)
        for rank, hit in enumerate(rank_neighbours(query, valid_rows)[:k], 1)
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(0, 9), st.integers(1, 8), st.integers(0, 29))
def test_score_bounds_hold_and_top_k_is_exact_for_any_grid(
    seed, dimensions, bits, magnitude_bits
):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-(2**magnitude_bits), 2**magnitude_bits, (60, dimensions))
    # Fitting on such a small sample leaves most vectors outside the grid's range.
    grid = Grid.fit(vectors[: seed % 5], bits)
    k = seed % 70 + 1
    bounds = compute_score_bounds(vectors[:5], *grid.boxes(*grid.approximate(vectors)))
    for query, (lower, upper) in zip(vectors[:5], bounds, strict=True):
        scores = (vectors @ query).tolist()
        assert all(
            a <= b <= c for a, b, c in zip(lower.tolist(), scores, upper.tolist())
        )
        top_indices, top_scores, _ = refine_top_k(query, vectors, lower, upper, k)
        assert (
            top_indices.tolist() == sorted(range(60), key=lambda n: (-scores[n], n))[:k]
        )
        assert top_scores.tolist() == [scores[n] for n in top_indices]


def test_reads_few_exact_vectors_and_packs_two_cells_per_byte():
    vectors = np.floor(np.random.default_rng(1).normal(0, 8, (20_000, 64))).astype(int)
    grid = Grid.fit(vectors, bits=4)
    cells, overflow = grid.approximate(vectors)
    assert {len(packed) for packed in cells} == {32}
    for query, bounds in zip(
        vectors, compute_score_bounds(vectors[:20], *grid.boxes(cells, overflow))
    ):
        *_, num_read = refine_top_k(query, vectors, *bounds, k=20)
        assert num_read < 0.07 * len(vectors)


@pytest.mark.parametrize(
    ("k", "sample_components", "tile_components"),
    [(20, 10**6, 10**6), (3, 0, 70), (500, 40, 300)],
)
def test_ties_duplicates_and_edge_cases_match_brute_force(
    spark, k, sample_components, tile_components
):
    rows = make_skewed_vectors(200) + EDGE_CASE_VECTORS
    vectors = make_vectors_df(spark, rows)
    index = ApproximationFile.build(vectors, sample_components=sample_components)
    actual = index.search(vectors.filter("vec_id % 10 = 0"), k, tile_components)
    assert collect_sorted(actual) == brute_force_neighbours(rows, k)


def test_sample_matches_reference_sql(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    expected = run_reference_sql(HIGHEST_INNER_PRODUCTS_SQL, embeddings=embeddings)
    CollectedResult(jobs.highest_inner_products(spark, corpus_dir)).assert_equals(
        expected
    )


def test_query_can_have_more_dimensions_than_indexed_vectors(spark):
    index = ApproximationFile.build(
        make_vectors_df(spark, [(1, [2.0], 0), (2, [3.0], 0)]), scale=1
    )
    actual = index.search(make_vectors_df(spark, [(9, [-1.0, 100.0], 0)]))
    assert collect_sorted(actual) == [(9, 1, 1, -2), (9, 2, 2, -3)]


def test_empty_vectors_all_score_zero(spark):
    vectors = make_vectors_df(spark, [(0, [], 0), (1, [], 0)])
    assert collect_sorted(ApproximationFile.build(vectors).search(vectors)) == [
        (0, 1, 1, 0),
        (1, 1, 0, 0),
    ]


def test_returns_no_rows_without_queries_or_neighbours(spark):
    single = make_vectors_df(spark, [(0, [1.0], 0)])
    empty = make_vectors_df(spark, [])
    for queries, vectors in [
        (single, single),
        (empty, single),
        (single, empty),
        (empty, empty),
    ]:
        assert collect_sorted(ApproximationFile.build(vectors).search(queries)) == []
