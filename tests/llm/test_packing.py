"""Tests for sequence packing: exact tokenization, padding bounds and Karmarkar-Karp differencing."""

import random
import zlib
from array import array
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockloom.llm import differencing, jobs
from stockloom.llm.packing import assemble_sequences, pack_documents, plan_sequences
from stockloom.llm.word_tokens import TextEncoder, pack_ids
from stockloom.llm.words import WordEncodingCache
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df


@pytest.fixture(scope="module")
def tokenizer_path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}"


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=[jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request, tokenizer_dir):
    tokenizer_json = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def group_and_assert_contiguous(pieces, key_col, offset_col) -> dict:
    """Group pieces by `key_col` and assert that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        expected_offsets = accumulate(
            (piece["length"] for piece in group[:-1]), initial=0
        )
        assert [piece[offset_col] for piece in group] == list(expected_offsets)
    return groups


def test_packs_every_token_exactly_once_with_low_padding(
    spark, corpus_dir, sample, ids_of
):
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()

    by_document = group_and_assert_contiguous(pieces, "doc_id", "start")
    for document in sample.to_pylist():
        ids, doc_pieces = ids_of(document["text"]), by_document[document["doc_id"]]
        assert (
            sum(piece.length for piece in doc_pieces)
            == doc_pieces[0].doc_tokens
            == len(ids)
        )
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                pack_ids(ids[piece.start :][: piece.length])
            )
    sequences = group_and_assert_contiguous(pieces, "sequence_id", "offset").values()
    lengths = [last.offset + last.length for *_, last in sequences]
    assert max(lengths) <= 2048
    assert sum(lengths) >= 0.98 * 2048 * len(lengths)


def test_packs_edge_cases_across_partitions_and_pools(spark, tokenizer_path, ids_of):
    packed_df = pack_documents(
        make_corpus_df(spark, EDGE_CASE_ROWS), tokenizer_path, 1, 64, pool_sequences=4
    )
    pieces = packed_df.collect()

    actual = Counter(
        (row.doc_id, token) for row in pieces for token in array("I", row.ids)
    )
    assert actual == Counter(
        (row[0], token) for row in EDGE_CASE_ROWS for token in ids_of(row[1])
    )
    sequences = group_and_assert_contiguous(pieces, "sequence_id", "offset")
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.length <= 64
        assert sequence.ids == b"".join(
            piece.ids for piece in sequences.pop(sequence.sequence_id)
        )
    assert not sequences
    assert pack_documents(make_corpus_df(spark, []), tokenizer_path, 1).collect() == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text() | st.text("aBsté'ÀİıŉßΣ\u0301 .,!\n1"), min_size=1, max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [
        pack_ids(reference.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode(pa.array(texts)) == expected


def test_fast_path_matches_reference_for_latin_characters(encoders):
    encoder, reference = encoders
    text = " ".join(f"{chr(code)}a{chr(code)}," for code in range(0x250))
    expected = pack_ids(reference.encode(text, add_special_tokens=False).ids)
    assert encoder.encode(pa.array([text])) == [expected]


def test_full_word_cache_retains_older_half():
    cache_misses = []
    cache = WordEncodingCache(
        lambda word: cache_misses.append(word) or word.upper(), max_bytes=60
    )
    for words in ("abcd", "dbefgh", "hca"):
        assert b"".join(cache(pa.array(list(words))).tolist()) == words.upper().encode()
    assert b"".join(cache_misses) == b"abcdefghh"


def test_differencing_matches_reference_karmarkar_karp():
    def karmarkar_karp(lengths, num_bins):
        partials = [[0] * (num_bins - 1) + [length] for length in lengths]
        while len(partials) > 1:
            partials.sort(key=lambda sums: sums[-1] - sums[0])
            paired_sums = zip(partials.pop(), reversed(partials.pop()), strict=True)
            partials.append(sorted(map(sum, paired_sums)))
        return partials[0]

    assert sorted(total for total, _ in differencing.balance([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    for num_bins in (1, 2, 5, 17):
        lengths = random.Random(num_bins).sample(range(10**12), 60)
        bins = differencing.balance(lengths, num_bins)
        assert sorted(total for total, _ in bins) == karmarkar_karp(lengths, num_bins)


def test_bin_count_increases_until_all_items_fit():
    assert len(differencing.fit([6] * 5, capacity=10, most_windows=5)) == 5
    assert differencing.fit([6] * 5, capacity=10, most_windows=4) is None


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 150), max_size=80) | st.just([33] * 200), st.integers(1, 64)
)
def test_arbitrary_lengths_are_packed_within_padding_bound(lengths, capacity):
    sequences = plan_sequences(lengths, capacity, max_padding=0.01)
    packed_positions = [
        (doc, pos)
        for pieces in sequences
        for doc, start, length in pieces
        for pos in range(start, start + length)
    ]
    assert sorted(packed_positions) == [
        (doc, pos) for doc, size in enumerate(lengths) for pos in range(size)
    ]
    assert all(
        0 < sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    assert len(sequences) <= 1.01 * -(-sum(lengths) // capacity) + 1


def test_padding_bound_holds_with_many_small_partitions(
    spark, data_dir, tokenizer_path
):
    docs = jobs.read_table(spark, f"{data_dir}/sf0.01", "documents").repartition(
        64, "doc_id"
    )
    pieces = pack_documents(docs, tokenizer_path, 1).drop("ids").collect()
    num_tokens = sum(piece.length for piece in pieces)
    assert sum(piece.start == 0 for piece in pieces) == docs.count()
    assert (
        len({piece.sequence_id for piece in pieces})
        <= 1.01 * -(-num_tokens // 2048) + 1
    )
