"""Tests for the corpus pipeline, using data that exercises every stage."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stockloom.llm import jobs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents_table,
    write_tables,
    random_text,
)
from tests.support.frames import collect_sorted


def random_sentence(lang: str, seed: int, num_words: int = 150) -> str:
    vocabulary = random_text(0, 300, {"aa": "aeiostnr", "bb": "uykwzvpg"}[lang]).split()
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def test_each_stage_removes_expected_rows_and_preserves_schema(
    spark, tmp_path, tokenizer_dir
):
    clean_texts = {
        doc_id: random_sentence("aa" if doc_id % 2 else "bb", doc_id)
        for doc_id in range(24)
    }
    rows = [
        (n, f"{text}\nShared footer", "aa" if n % 2 else "bb")
        for n, text in clean_texts.items()
    ]
    clean_texts |= {
        30: random_sentence("aa", 30, 20_000),
        None: random_sentence("bb", 31),
    }
    rows += [(30, clean_texts[30], None), (None, clean_texts[None], None), rows[1]]
    rows += [(40, None, "aa"), (41, "", "aa"), (42, "12345 " * 99, "aa")]
    rows += [
        (50, random_sentence("aa", 50, 30), "aa"),
        (51, random_sentence("aa", 51).upper(), "aa"),
    ]
    rows += [(60, clean_texts[3] + " extra", "aa"), (61, clean_texts[5], "aa")]
    base_dir = write_tables(tmp_path, documents=make_documents_table(rows))
    docs = jobs.read_table(spark, base_dir, "documents")
    input_dtypes = docs.dtypes
    remaining_ids = {row[0] for row in rows}
    removed_ids = {}
    outputs = {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, base_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
        outputs[name] = pq.read_table(f"{base_dir}/{name}").to_pylist()
        removed_ids[name] = remaining_ids - {row["doc_id"] for row in outputs[name]}
        remaining_ids -= removed_ids[name]

    assert list(removed_ids.values()) == [
        {40, 41, 42},
        {50, 51},
        set(),
        {60, 61},
        set(),
    ]
    assert len(outputs["near_dedup"]) == len(clean_texts)
    for row in outputs["near_dedup"]:
        text = clean_texts[row["doc_id"]]
        assert (row["text"], row["n_chars"], row["kept"]) == (text, len(text), "kept")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")
    num_tokens = sum(len(tokenizer.encode(text)) + 1 for text in clean_texts.values())
    assert sum(piece["length"] for piece in outputs["packing"]) == num_tokens


@pytest.mark.parametrize(
    ("name", "wordless_stay", "repeats_stay"),
    [
        ("language_id", False, 2),
        ("quality_rules", False, 2),
        ("line_dedup", False, 2),
        ("near_dedup", True, 1),
        ("packing", True, 2),
    ],
)
def test_single_stage_handles_edge_cases_and_large_document(
    spark, name, wordless_stay, repeats_stay
):
    large_text = "\n".join(random_text(1000 + n, 500) + "." for n in range(1000))
    duplicate_rows = [(100, random_sentence("aa", 100))] * 2
    docs = make_corpus_df(spark, [*EDGE_CASE_ROWS, *duplicate_rows, (101, large_text)])

    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")

    rows = collect_sorted(
        result_df.filter("start = 0") if name == "packing" else result_df
    )
    ids = [row[0] for row in rows]
    assert len(large_text) > 3 * 2**20
    assert [ids.count(doc_id) for doc_id in (0, 1, 2, 3)] == [wordless_stay] * 4
    assert (ids.count(100), ids.count(101)) == (repeats_stay, 1)
    assert name == "packing" or set(rows) <= set(collect_sorted(docs))


def test_line_dedup_drops_documents_with_no_remaining_words(spark):
    shared_line = random_sentence("aa", 0)
    rows = [
        *((n, f"{shared_line}\n \n") for n in range(10)),
        (10, f"{shared_line}\nown"),
    ]
    result_df = corpus_pipeline.drop_repeated_lines(
        spark, make_corpus_df(spark, rows), "unused"
    )
    assert collect_sorted(result_df, "doc_id", "text") == [(10, "own")]


def test_handles_empty_corpus(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=make_documents_table([]))
    )
    assert "sequence_id" in pieces.columns
    assert pieces.isEmpty()
