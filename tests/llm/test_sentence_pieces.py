"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stockloom.llm import jobs
from stockloom.llm.piece_model import PieceModel
from stockloom.llm.sentence_pieces import PieceCodec, SentencePieces
from tests.llm.corpora import (
    make_corpus_df,
    make_documents_table,
    write_tables,
    with_edge_case_rows,
)
from tests.support.frames import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.PIECE_MODEL}"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(PieceModel.parse(Path(model_path).read_bytes()))


def encode_texts(codec, texts):
    return [
        ids.tolist()
        for ids in codec.encode_all(pa.array(texts), begin=False, end=False)
    ]


def test_digests_match_library(spark, library, sample, tmp_path):
    def expected_row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        texts = " ".join(map(str, ids)), library.decode(ids)
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    rows = with_edge_case_rows(sample)
    result_df = jobs.sentence_piece_digests(
        spark, write_tables(tmp_path, documents=make_documents_table(rows))
    )
    assert collect_sorted(result_df) == sort_rows(expected_row(*row) for row in rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r-=*.aelnsté", max_size=60), min_size=1, max_size=4
    )
)
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert encode_texts(codec, texts) == [library.encode(text) for text in texts]


def test_encode_handles_merge_ties_concatenated_pieces_and_invalid_utf8(codec, library):
    rng = random.Random(2)
    texts = [symbol * count + "a" for symbol in " -=*a" for count in range(70)]
    pieces = library.id_to_piece(list(range(259, 32000)))
    texts += ["".join(rng.sample(pieces, 4)) for _ in range(5000)]
    assert encode_texts(codec, texts) == library.encode(texts)
    # Deliberately invalid UTF-8.
    invalid_utf8 = b"ab\xff \xe2\x96 c\xf0\x9f"
    assert encode_texts(codec, [invalid_utf8]) == [library.encode(invalid_utf8)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 35, 198, 172, 28705, 259]) | st.integers(0, 31999)
    )
)
def test_decode_matches_library_for_arbitrary_ids(codec, library, ids):
    assert codec.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encode_and_decode_work_as_standalone_column_expressions(
    spark, model_path, library
):
    tokenizer = SentencePieces.from_file(model_path)
    ids = tokenizer.encode("text", begin=True, end=False)
    round_trip_df = make_corpus_df(spark, [(1, " Hello 🙂")]).select(
        ids, tokenizer.decode(ids)
    )
    assert collect_sorted(round_trip_df) == [
        (library.encode(" Hello 🙂", add_bos=True), " Hello 🙂")
    ]

    ids_df = spark.sql(
        "VALUES (NULL), (array(5, NULL)), (array(32000)), (array()) AS lists(ids)"
    )
    assert collect_sorted(ids_df.coalesce(1).select(tokenizer.decode("ids"))) == [
        (None,)
    ] * 3 + [("",)]
    assert (
        make_corpus_df(spark, []).select(tokenizer.round_trip("text")).collect() == []
    )


def test_rejects_non_bpe_models():
    # A minimal model file that only sets the model type to unigram.
    with pytest.raises(ValueError, match="only BPE"):
        PieceModel.parse(b"\x12\x02\x18\x01")
