"""Tests for near-duplicate detection against all-pairs comparison, and for its helpers."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from stockloom.llm import jobs, minhash
from stockloom.llm.components import connected_components
from stockloom.llm.near_duplicates import NearDuplicateDetector
from stockloom.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from stockloom.llm.tasks import CHUNK_BYTES, map_groups
from stockloom.operators.relational import aggregate
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents_table,
    random_text,
    run_reference_sql,
)
from tests.support.compare import CollectedResult
from tests.support.frames import make_df, collect_sorted


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def brute_force_components(texts: list[str], width: int) -> list[tuple[int, int]]:
    """Return each text's index paired with the smallest index in its connected component."""
    tokenized = [text.split() for text in texts]
    shingle_sets = [
        {*zip(*(words[start:] for start in range(width)))} or {tuple(words)}
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if labels[a] != labels[b] and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(enumerate(labels))


@pytest.mark.parametrize(("width", "crowd"), [(2, 0), (5, 10), (1, 3)])
def test_prefix_filtering_of_hot_buckets_preserves_components(spark, width, crowd):
    rng = random.Random(width)
    template = random_text(20, 100)
    # Pages with up to 12 unique words match each other; with up to 24, they match the template.
    texts = [
        f"{template} {random_text(n, rng.randint(8, 30))}" for n in range(100, 300)
    ]
    texts += [template, *(apply_random_edits(text, 1, rng) for text in texts[::10])]
    texts += [
        f"{random_text(21, 60)} {random_text(n, rng.randint(5, 12), 'ab')}"
        for n in range(100)
    ]
    texts += [
        apply_random_edits(random_text(22, 25 * width), rng.randint(1, 4), rng)
        for _ in range(100)
    ]
    rng.shuffle(texts)
    detector = NearDuplicateDetector(
        shingle_words=width, crowd=crowd, block_bytes=100_000
    )

    actual = collect_sorted(
        detector.classify(make_corpus_df(spark, enumerate(texts))),
        "doc_id",
        "component_id",
    )

    assert actual == brute_force_components(texts, width)
    assert 20 < len({component_id for _, component_id in actual}) < 350


def test_templated_pages_produce_fewer_candidate_pairs_than_documents(spark):
    template = random_text(0, 300)
    texts = [
        template,
        *(f"{template} {random_text(n + 1, 60 + n % 30)}" for n in range(2000)),
    ]
    original = NearDuplicateDetector._plausible

    with patch.object(
        NearDuplicateDetector, "_plausible", autospec=True, side_effect=original
    ) as spy:
        NearDuplicateDetector().classify(make_corpus_df(spark, enumerate(texts)))

    _, tiles, _ = spy.call_args.args
    pair_counts = aggregate(tiles, ["tile"], pairs="count_if(turn = 0) * count(*)")
    assert sum(count for _, count in collect_sorted(pair_counts)) < len(texts)


def test_groups_match_all_pairs_reference_sql(spark, corpus_dir, sample):
    actual = CollectedResult(jobs.near_duplicate_groups(spark, corpus_dir))
    actual.assert_equals(run_reference_sql(NEAR_DUPLICATE_GROUPS_SQL, documents=sample))


def test_tiling_candidate_groups_preserves_components(large_spark):
    rng = random.Random(3)
    cluster = [
        apply_random_edits(random_text(10, 40), rng.randint(1, 4), rng)
        for _ in range(200)
    ]
    chain = [random_text(11, 60)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    at_threshold = ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    texts = [*cluster, *chain, *at_threshold, *[random_text(12)] * 100]
    rng.shuffle(texts)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]

    result_df = NearDuplicateDetector(shingle_words=2, block_bytes=20_000).classify(
        make_corpus_df(large_spark, rows)
    )

    CollectedResult(result_df).assert_equals(
        run_reference_sql(
            NEAR_DUPLICATE_GROUPS_SQL, documents=make_documents_table(rows)
        )
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(1, 200)
    retained_rows = [
        (1, text),
        (5, random_text(2)),
        (5, random_text(3)),
        (6, None),
        (7, ""),
        (None, text),
    ]
    duplicate_rows = [
        (1, text),
        (2, text.upper()),
        (3, apply_random_edits(text, 2, random.Random(0))),
    ]
    result_df = NearDuplicateDetector().deduplicate(
        make_corpus_df(spark, duplicate_rows + retained_rows)
    )
    expected_df = make_corpus_df(spark, retained_rows)
    assert (result_df.dtypes, collect_sorted(result_df)) == (
        expected_df.dtypes,
        collect_sorted(expected_df),
    )


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(300, size), dtype=np.uint64
    )
    full_signatures = minhash.compute_signatures(list(np.sort(hashes)), bins=192)
    subset_signatures = minhash.compute_signatures(
        list(np.sort(hashes[:, : size * 4 // 5])), bins=192
    )
    assert full_signatures.all()
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.8, abs=0.015
    )


def test_bitmap_filter_prunes_dissimilar_pairs_without_false_negatives():
    pool = np.random.default_rng(0).integers(2**64, size=700, dtype=np.uint64)
    sets = [
        np.sort(pool[start:end])
        for start in range(0, 200, 25)
        for end in range(400, 700, 30)
    ]
    sizes = np.array([*map(len, sets)])
    bitmaps = [*map(minhash.parity_bitmap, sets)]

    candidate_groups = minhash.iter_candidate_matches(
        sizes, bitmaps, np.arange(len(sets)), Fraction(4, 5)
    )

    def find_similar_pairs(threshold):
        pairs = ((a, b) for b in range(len(sets)) for a in range(b))
        return {
            (a, b) for a, b in pairs if minhash.is_similar(sets[a], sets[b], threshold)
        }

    candidate_pairs = {(a, b) for a, candidates in candidate_groups for b in candidates}
    assert (
        find_similar_pairs(Fraction(4, 5))
        <= candidate_pairs
        <= find_similar_pairs(Fraction(3, 4))
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 120)),
        (7, 7),
    ]
    result_df = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    star_rows = [(node, 100) for node in (*range(101, 120), 200)]
    assert collect_sorted(result_df) == [(node, 0) for node in range(1, 40)] + star_rows


def test_map_groups_does_not_split_groups_across_chunks(spark):
    df = spark.range(200).selectExpr(
        "floor(sqrt(id)) AS k", f"space({CHUNK_BYTES // 8}) AS wide"
    )

    def count_group_rows(chunk, groups):
        return {"size": [group.stop - group.start for group in groups]}

    sizes_df = map_groups(df.filter("k < 14"), "k", [], count_group_rows, "size int")
    assert collect_sorted(sizes_df) == [(2 * key + 1,) for key in range(14)]
