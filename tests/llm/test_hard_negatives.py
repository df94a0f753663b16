"""Tests for hard-negative mining and packed inner products against a pure Python reference."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm import jobs
from stockloom.llm.hard_negatives import HardNegativeMiner
from stockloom.llm.packed_products import PackedCandidates
from stockloom.llm.statements import HARD_NEGATIVES_SQL
from stockloom.llm.tiles import Extent, Tiling, quantize_embeddings, inner_product_bound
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


def brute_force_triplets(rows: list[tuple], miner: HardNegativeMiner) -> list[tuple]:
    valid_rows = [
        row for row in quantize_valid_rows(rows, miner.scale) if row[2] is not None
    ]
    triplets = []
    for anchor in deduplicate_by_id(row for row in valid_rows if row[0] % 10 == 0):
        positives = rank_neighbours(
            anchor, (row for row in valid_rows if row[2] == anchor[2])
        )
        negatives = rank_neighbours(
            anchor, (row for row in valid_rows if row[2] != anchor[2])
        )
        for pos_rank, (pos_id, pos_score) in enumerate(positives[: miner.positives], 1):
            lower, upper = (
                miner.least_percent * pos_score,
                miner.most_percent * pos_score,
            )
            hard_negatives = [
                hit for hit in negatives if lower <= 100 * hit[1] <= upper
            ]
            for neg_rank, (neg_id, neg_score) in enumerate(
                hard_negatives[: miner.negatives], 1
            ):
                triplets.append(
                    (
                        anchor[0],
                        pos_id,
                        neg_rank,
                        neg_id,
                        pos_score,
                        neg_score,
                        pos_rank,
                    )
                )
    return sort_rows(triplets)


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(0, 9), st.integers(0, 29), st.integers(0, 29))
def test_packed_products_are_exact(seed, dim, anchor_bits, candidate_bits):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(1 - 2**anchor_bits, 2**anchor_bits, (4, dim))
    candidates = rng.integers(
        1 - 2**candidate_bits, 2**candidate_bits, (seed % 70 + 1, dim)
    )
    packed = PackedCandidates.of(candidates, inner_product_bound(anchors, candidates))
    expected = anchors.astype(object) @ candidates.astype(object).T
    assert packed.scores(anchors).tolist() == expected.tolist()


def test_extreme_scores_do_not_overflow_into_adjacent_bit_fields():
    anchor = np.array([[255, -256]])
    candidates = np.array([[255, -256], [-255, 256]] * 4)
    packed = PackedCandidates.of(candidates, bound=255**2 + 256**2)
    assert packed.per_word == 3
    assert packed.words.shape == (3, 2)
    assert packed.scores(anchor).tolist() == [[130_561, -130_561] * 4]


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 96, 3: 95, 4: 50, 5: 49}
    rows = [
        (0, [1.0], 0),
        *((n, [float(score)], int(n > 1)) for n, score in scores.items()),
    ]
    vectors = make_vectors_df(spark, rows)
    result_df = HardNegativeMiner(scale=1).mine(vectors.filter("vec_id = 0"), vectors)
    assert collect_sorted(result_df) == [
        (0, 1, 1, 3, 100, 95, 1),
        (0, 1, 2, 4, 100, 50, 1),
    ]


@pytest.mark.parametrize(
    "miner",
    [HardNegativeMiner(), HardNegativeMiner(8, 2, 7, 0, 100, tile_components=70)],
    ids=["one tile", "many tiles"],
)
def test_ties_duplicates_and_edge_cases_match_brute_force(spark, miner):
    rows = make_skewed_vectors(200) + EDGE_CASE_VECTORS
    vectors = make_vectors_df(spark, rows)
    actual = collect_sorted(miner.mine(vectors.filter("vec_id % 10 = 0"), vectors))
    assert actual == brute_force_triplets(rows, miner)
    assert len(actual) > 200


def test_hard_negatives_match_reference_sql(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet")
    expected = run_reference_sql(HARD_NEGATIVES_SQL, embeddings=embeddings)
    CollectedResult(jobs.hard_negatives(spark, corpus_dir)).assert_equals(expected)


def test_empty_input_or_single_label_returns_no_rows(spark):
    same_label = make_vectors_df(spark, [(n, [1.0 / (n + 1)], 0) for n in range(5)])
    empty = make_vectors_df(spark, [])
    for anchors, vectors in [
        (same_label, same_label),
        (empty, same_label),
        (same_label, empty),
        (empty, empty),
    ]:
        assert collect_sorted(HardNegativeMiner().mine(anchors, vectors)) == []


def test_raises_when_scores_may_overflow_int64(spark):
    vectors = make_vectors_df(spark, [(0, [1e9], 0), (1, [1e9], 0)])
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        HardNegativeMiner().mine(vectors, vectors).collect()


def test_duplicate_vectors_are_balanced_across_tiles(spark):
    duplicates = quantize_embeddings(
        make_vectors_df(spark, [(n, [1.0, 1.0], 0) for n in range(2000)]), 1
    )
    queries = duplicates.filter("vec_id % 4 = 0")
    tiling = Tiling.of(queries, Extent.of(duplicates), tile_components=500)

    def count_tile_rows(block, shard):
        yield {"asked": [len(block)], "offered": [len(shard)]}

    tile_sizes = collect_sorted(
        tiling.apply(queries, duplicates, count_tile_rows, "asked int, offered int")
    )
    assert len(tile_sizes) == 2 * 8
    assert max(map(max, tile_sizes)) < 1.25 * 250
    assert (
        sum(num_queries * num_candidates for num_queries, num_candidates in tile_sizes)
        == 500 * 2000
    )
