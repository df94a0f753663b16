"""Tests for language identification: held-out accuracy, rejections and edge cases."""

import logging
from collections import Counter

import pytest
import zstandard

from stockloom.llm import jobs, language_id
from stockloom.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents_table,
    write_tables,
    random_text,
)
from tests.support.frames import sort_rows, collect_sorted


def predict_languages(spark, identifier, texts):
    result_df = make_corpus_df(spark, enumerate(texts)).select(
        "doc_id", identifier.predict("text")
    )
    return [prediction for _, prediction in sorted(result_df.collect())]


def test_accuracy_on_held_out_documents(spark, corpus_dir, sample):
    labels = dict(
        zip(sample["doc_id"].to_pylist(), sample["lang"].to_pylist(), strict=True)
    )
    predictions = jobs.predicted_languages(spark, corpus_dir).collect()
    is_correct = [
        row.accepted and row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(labels)
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0


def test_handles_edge_cases_and_excludes_held_out_rows_from_training(spark, tmp_path):
    # Document 7 is held out.
    rows = [*EDGE_CASE_ROWS, (7, random_text(9), "secret"), (20, "123 ?! 🙂 ٣", None)]
    result_df = jobs.predicted_languages(
        spark, write_tables(tmp_path, documents=make_documents_table(rows))
    )
    assert collect_sorted(result_df, "doc_id", "lang_pred", "score") == sort_rows(
        (doc_id, "xx", 1) if any(map(str.isalpha, text or "")) else (doc_id, "und", 0)
        for doc_id, text, *_ in rows
    )


def test_dictionaries_and_predictions_match_python_reference(spark, caplog):
    alphabets = {"aa": "aeiost", "bb": "aeiukz", "cc": "wzvpgo"}
    rows = [
        (n, random_text(n, 60, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 40)
    ]
    rows += [(200 + n, f"{'a' * 40} {n}", "aa") for n in range(9)]
    dictionaries = {}
    for lang in alphabets:
        texts = (text for _, text, doc_lang in rows if doc_lang == lang)
        counts = Counter(
            word for text in texts for word in {*text.split()} if word.isalpha()
        )
        by_frequency_asc = sorted(
            counts, key=lambda word: (-counts[word], word), reverse=True
        )
        dictionaries[lang] = f" {' '.join(by_frequency_asc)} ".encode()[-8000:]

    with caplog.at_level(logging.INFO, "stockloom"):
        identifier = LanguageIdentifier.fit(
            make_corpus_df(spark, rows), dictionary_bytes=8000
        )

    def get_compressed_size(text: str, lang: str) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        return len(zstandard.ZstdCompressor(19, zstd_dict).compress(text.encode()))

    assert identifier.dictionaries == dictionaries
    assert "leave out the rarest words" in caplog.text
    vocabularies = [content.decode().split() for content in dictionaries.values()]
    texts = [" ".join(words[start::20]) for words in vocabularies for start in range(5)]
    expected = [
        min(alphabets, key=lambda lang: get_compressed_size(text, lang))
        for text in texts
    ]
    assert [
        prediction.lang for prediction in predict_languages(spark, identifier, texts)
    ] == expected


def test_low_margin_prediction_has_language_but_is_rejected(spark):
    shared = random_text(1, 200)
    unique = random_text(2, 200, "uvwxyz")
    texts = {"aa": shared, "bb": shared, "cc": unique}
    identifier = LanguageIdentifier(
        {lang: text.encode() for lang, text in texts.items()}
    )

    tied, confident, mixed = predict_languages(
        spark, identifier, [shared, unique.upper(), shared * 3 + unique * 9]
    )

    assert (tied.lang, tied.margin, tied.accepted) == ("aa", 0, False)
    assert tied.score == pytest.approx(0.5)
    assert (confident.lang, confident.accepted, mixed.lang) == ("cc", True, "cc")


def test_fit_limits_documents_per_language_and_language_count(spark, monkeypatch):
    rows = [
        (doc_id, random_text(doc_id, 1, "abcdefghijklmnop"), "big")
        for doc_id in range(200)
    ]
    docs = make_corpus_df(spark, [*rows, (200, "rare", "small")])
    dictionaries = LanguageIdentifier.fit(docs, documents_per_language=20).dictionaries
    assert 10 <= len(dictionaries["big"].split()) <= 20
    assert dictionaries["small"] == b" rare "
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageIdentifier.fit(docs)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(make_corpus_df(spark, []))
    assert predict_languages(spark, identifier, ["words"]) == [("und", 0, 0, False)]
    assert predict_languages(spark, identifier, []) == []
