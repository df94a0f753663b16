"""Tests for toxicity scoring: held-out accuracy, features and edge cases. Insults are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.llm import jobs
from stockloom.llm.toxicity import ToxicityModel
from stockloom.llm.toxicity_features import TIERS, Lexicon, dense_features
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents_table,
    write_tables,
    random_text,
)
from tests.support.frames import make_df, collect_sorted


def test_held_out_recall_precision_and_calibration(spark, data_dir):
    input_dir = f"{data_dir}/sf0.1"
    scores = jobs.toxicity_scores(spark, input_dir).toArrow()
    labelled_scores = scores.join(
        pq.read_table(f"{input_dir}/labels.parquet"), "doc_id", join_type="inner"
    )
    held_out = labelled_scores.to_pandas().query("held_out")

    assert len(scores) == pq.read_metadata(f"{input_dir}/documents.parquet").num_rows
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert true_positives >= 0.9 * held_out.toxic.sum()
    assert true_positives >= 0.9 * held_out.predicted.sum()
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_detects_learned_word_at_any_position_among_edge_case_rows(spark):
    examples = [
        (100 + n, random_text(n, 20 + n % 23) + " grobzilk" * (n % 4 == 0))
        for n in range(120)
    ]
    labels = [(doc_id, int("grobzilk" in text)) for doc_id, text in examples]
    labels += [(100, 0), (101, None), (None, 1), (0, 0), (9999, 1)]
    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    model = ToxicityModel.fit(
        make_corpus_df(spark, EDGE_CASE_ROWS + examples), labels_df, trees=3
    )
    toxic_rows = [(50, random_text(50, 20_000) + " GROBZILK!"), (51, "you gr0bz1lk")]

    scores = collect_sorted(
        model.score(make_corpus_df(spark, EDGE_CASE_ROWS + toxic_rows))
    )

    assert len(scores) == len(EDGE_CASE_ROWS) + 2
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.3] == [50, 51]
    assert model.score(make_corpus_df(spark, [])).isEmpty()


def test_lexicon_is_truncated_only_when_max_terms_is_set(spark, caplog):
    insults = random_text(0, 30_000, letters="bcdfghjklmpq")
    docs_df = make_corpus_df(
        spark, [(n, random_text(n) + f" {insults}" * (n < 8)) for n in range(40)]
    )
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n < 8)) for n in range(40)]
    )

    full_lexicon = ToxicityModel.fit(docs_df, labels_df, trees=1).lexicon
    assert len(full_lexicon.terms) > 30_000
    assert "max_terms" not in caplog.text

    truncated_lexicon = ToxicityModel.fit(
        docs_df, labels_df, trees=1, max_terms=5
    ).lexicon
    assert truncated_lexicon.terms == full_lexicon.terms[:5]
    assert "max_terms=5" in caplog.text


def test_lexicon_weights_and_densities_match_python_reference(spark):
    labels = [(n, int(n % 3 == 0)) for n in range(90)]
    texts = [
        f"{random_text(n, 30, 'abc')} {random_text(n, 9, 'xy' if toxic else 'yz')}"
        for n, toxic in labels
    ]
    # Break up tripled letters, which would count as obfuscation.
    texts = ["".join(c + "o" * (c != " ") for c in text) for text in texts]
    doc_freq_by_label = [Counter(), Counter()]
    for text, (_, toxic) in zip(texts, labels, strict=True):
        doc_freq_by_label[toxic].update(
            {term for word in text.split() for term in (word, word[:5] + "-")}
        )

    def expected_weight(term: str, z: int = 2, base_rate: float = 1 / 3) -> float:
        count = doc_freq_by_label[0][term] + doc_freq_by_label[1][term]
        toxic_rate = doc_freq_by_label[1][term] / count
        margin = z * math.sqrt(
            toxic_rate * (1 - toxic_rate) / count + z**2 / (4 * count**2)
        )
        wilson_lower_bound = (toxic_rate + z**2 / (2 * count) - margin) / (
            1 + z**2 / count
        )
        return (wilson_lower_bound - base_rate) / (1 - base_rate)

    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    lexicon = ToxicityModel.fit(
        make_corpus_df(spark, enumerate(texts)), labels_df, trees=1
    ).lexicon

    expected = {
        term: expected_weight(term)
        for term in doc_freq_by_label[1]
        if expected_weight(term) >= TIERS[0]
    }
    learned = zip(lexicon.terms.to_pylist(), lexicon.weights[-1], strict=True)
    assert {term: weight for term, weight in learned if weight} == pytest.approx(
        expected
    )
    densities = dense_features(pa.array(texts), lexicon, np.full(90, -1))[
        "word_density_0"
    ]
    expected_densities = [
        sum(word in expected for word in text.split()) / 39 for text in texts
    ]
    assert densities.tolist() == pytest.approx(expected_densities)
    assert max(expected_densities) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path, caplog):
    # Document 7 is held out.
    labels = pa.table({"doc_id": [7], "toxic": [1]})
    input_dir = write_tables(
        tmp_path,
        documents=make_documents_table([(7, "idiot"), (8, None)]),
        labels=labels,
    )
    assert collect_sorted(jobs.toxicity_scores(spark, input_dir)) == [
        (7, True, 0, 0),
        (8, False, 0, 0),
    ]
    assert "0 examples" in caplog.text


def test_features_match_hand_computed_values():
    texts = [
        "You 1d10t!!",
        "idiot a b c d you",
        "stuuuupid",
        "so GROBZILKEN here",
        None,
    ]
    lexicon = Lexicon(pa.array(["grobz-"], pa.large_string()), np.array([[0.0], [0.5]]))

    features = dense_features(pa.array(texts), lexicon, np.ones(len(texts), int))

    assert features["insult_count"].tolist() == [1, 1, 1, 0, 0]
    assert features["aimed_abuse"].tolist() == [1, 0, 0, 0, 0]
    assert features["obfuscation_rate"].tolist() == [0.5, 0, 1, 0, 0]
    assert features["exclamation_rate"].tolist() == [1, 0, 0, 0, 0]
    assert features["capitals_rate"].tolist() == [0, 0, 0, 1 / 3, 0]
    assert features["top_stem_weight"].tolist() == [0, 0, 0, 0.5, 0]
    out_of_fold_features = dense_features(
        pa.array(texts), lexicon, np.zeros(len(texts), int)
    )
    assert not out_of_fold_features["top_stem_weight"].any()


def test_learns_terms_of_any_length(spark):
    toxic_terms = ["呸", "grobzilken" * 9]
    labels = [(n, int(n % 3 == 0)) for n in range(60)]
    rows = [
        (n, random_text(n, 20) + toxic * f" {toxic_terms[n % 2]} ?!")
        for n, toxic in labels
    ]
    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    terms = ToxicityModel.fit(
        make_corpus_df(spark, rows), labels_df, trees=1
    ).lexicon.terms.to_pylist()
    assert set(toxic_terms) <= set(terms)
    assert not {"", "-"} & set(terms)
