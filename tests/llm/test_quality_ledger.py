"""Tests for the quality ledger against reference SQL, labels and hand-computed cases."""

import re
from collections import Counter

import pyarrow.parquet as pq

from stockloom.llm import jobs, quality_ledger
from stockloom.llm.quality_ledger import BASE_POLICY, RULE_BITS
from stockloom.llm.statements import QUALITY_VERDICTS_SQL
from tests.llm.corpora import (
    make_corpus_df,
    make_documents_table,
    write_tables,
    random_text,
    run_reference_sql,
    with_edge_case_rows,
)
from tests.support.compare import CollectedResult
from tests.support.frames import get_final_plan, sort_rows, collect_sorted


def test_verdicts_match_reference_sql(spark, sample, tmp_path):
    extra_texts = [
        "- " + random_text(1),
        random_text(2) + "…\n" + random_text(3) + "... ",
        "12 34 " + random_text(4, 50, "a1"),
    ]
    table = make_documents_table(
        [*with_edge_case_rows(sample), *enumerate(extra_texts, 50)]
    )
    verdicts = jobs.quality_verdicts(spark, write_tables(tmp_path, documents=table))
    CollectedResult(verdicts).assert_equals(
        run_reference_sql(QUALITY_VERDICTS_SQL, documents=table)
    )


def test_base_metrics_match_python_reference(spark, sample):
    def compute_metrics(text: str) -> tuple:
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            pos + n
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        num_symbols = sum(map(text.count, "#*$%&|<>"))
        return (
            len(words),
            len("".join(words)),
            num_symbols,
            len(lines) - len({*lines}),
            len(repeated_positions),
        )

    rows = with_edge_case_rows(sample[:200])
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted(
        quality_ledger.build_quality_ledger(make_corpus_df(spark, rows)), *columns
    )
    assert actual == sort_rows(
        (doc_id, *compute_metrics(text or "")) for doc_id, text in rows
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b a b",
        "é#\n \né#\n \né# ",
        "a b c d\nz a b c d",
        None,
    ]
    ledger = quality_ledger.build_quality_ledger(
        make_corpus_df(spark, enumerate(texts))
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_sorted(ledger, *columns) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 4, 4, 0, 0, 0),
        (3, 3, 6, 3, 1, 0),
        (4, 9, 9, 0, 0, 8),
        (5, 0, 0, 0, 0, 0),
    ]


def test_web_policy_agrees_with_labels(spark, corpus_dir):
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    eligible_df = jobs.quality_verdicts(spark, corpus_dir).filter("n_words >= 50")
    verdicts = dict(collect_sorted(eligible_df, "doc_id", "kept"))
    is_correct = [
        verdicts[row["doc_id"]] == row["quality"]
        for row in labels
        if row["doc_id"] in verdicts
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    texts = [
        random_text(1),
        random_text(2).upper(),
        random_text(3, 10),
        random_text(4, 20),
        random_text(5, 10) + " ###",
    ]
    quality_ledger.build_quality_ledger(
        make_corpus_df(spark, enumerate(texts))
    ).write.parquet(f"{tmp_path}/ledger")
    ledger = spark.read.parquet(f"{tmp_path}/ledger")

    strict_df = quality_ledger.apply_policy(ledger)
    lenient_df = quality_ledger.apply_policy(strict_df, BASE_POLICY)

    assert collect_sorted(strict_df.filter("kept"), "doc_id", "policy_version") == [
        (0, 2)
    ]
    assert collect_sorted(lenient_df.filter("kept"), "doc_id", "policy_version") == [
        (0, 1),
        (1, 1),
    ]
    assert collect_sorted(
        quality_ledger.compute_rule_ablations(ledger).filter("failing_documents > 0")
    ) == [
        ("shouting", 1, 1, 80, 0),
        ("symbol_heavy", 1, 0, 0, RULE_BITS["too_few_words"]),
        ("too_few_words", 3, 2, 30, 0),
    ]


def test_filter_computes_metrics_once_in_jvm_and_preserves_columns(spark):
    docs = make_corpus_df(
        spark, [(1, random_text(1)), (1, random_text(1)), (2, "short"), (3, None)]
    )
    filtered_df = quality_ledger.filter_by_quality(docs)
    plan = get_final_plan(filtered_df)
    assert (filtered_df.dtypes, collect_sorted(filtered_df)) == (
        docs.dtypes,
        collect_sorted(docs.filter("doc_id = 1")),
    )
    assert plan.count("regexp_extract_all(text#") == plan.count("array_join") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_handles_empty_corpus(spark):
    assert quality_ledger.compute_rule_ablations(
        quality_ledger.build_quality_ledger(make_corpus_df(spark, []))
    ).isEmpty()
