"""Tests for the language model: exact counts, normalized probabilities and held-out gain."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stockloom.llm import jobs, maxent
from stockloom.llm.language_model import LanguageModel, _tokenize
from stockloom.llm.words import GOLDEN_RATIO_64, mix64
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, random_text
from tests.support.compare import assert_rows_close
from tests.support.frames import sort_rows, collect_sorted


def reference_unigram_scores(rows, train_rows):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), score


def test_model_beats_exact_unigram_baseline_on_held_out_text(spark, corpus_dir, sample):
    rows = list(
        zip(sample["doc_id"].to_pylist(), sample["text"].to_pylist(), strict=True)
    )
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 != 2]

    actual = sorted(jobs.language_model_scores(spark, corpus_dir).collect())

    expected = sorted(reference_unigram_scores(rows, train_rows))
    assert_rows_close([(row[0], *row[2:6]) for row in actual], expected)
    held_out = [row for row in actual if row.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.05


def test_scores_edge_cases_with_most_words_looked_up_by_join(large_spark):
    train_rows = [*EDGE_CASE_ROWS[::2], *[(30, "the cat sat on the mat " * 20)] * 200]
    rows = [
        *EDGE_CASE_ROWS,
        (31, "the cat sat on the mat"),
        (32, "mat the on cat the sat"),
    ]

    model = LanguageModel.fit(
        make_corpus_df(large_spark, train_rows), table_bits=12, max_common_words=8
    )
    scored_df = model.score(make_corpus_df(large_spark, rows))

    columns = (
        "doc_id",
        "n_tokens",
        "n_known",
        str(model.train_tokens),
        "base_score",
        "score",
    )
    actual = collect_sorted(scored_df, *columns)
    assert len(model.common.value.hashes) <= 8
    assert_rows_close(
        [row[:-1] for row in actual],
        sort_rows(reference_unigram_scores(rows, train_rows)),
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)
    (*_, in_order_score), (*_, shuffled_score) = actual[-2:]
    assert in_order_score > shuffled_score + 1


@pytest.mark.parametrize("max_common_words", [2**19, 8], ids=["broadcast", "hashed"])
def test_rare_words_are_used_as_context_and_target(spark, max_common_words):
    filler_text = " ".join(f"filler{n}" for n in range(17_000))
    pairs = [f"left{n} right{n}" for n in range(50)]
    mismatched = [f"left{n} right{(n + 1) % 50}" for n in range(50)]
    # Texts in the same replica share a doc_id so that trainers see all pairs equally often.
    replicated_rows = [
        (replica, text) for replica in range(30) for text in [filler_text, *pairs]
    ]
    train_df = make_corpus_df(spark, [*replicated_rows, (30, filler_text)])

    model = LanguageModel.fit(train_df, max_common_words=max_common_words)

    scores = collect_sorted(
        model.score(make_corpus_df(spark, enumerate(pairs + mismatched))),
        "doc_id",
        "score",
    )
    seen_scores, unseen_scores = np.array(scores)[:, 1].reshape(2, -1)
    assert (seen_scores > unseen_scores + 0.1).all()


def test_leaves_and_weights_scale_with_vocabulary_size(spark):
    texts = [" ".join(f"w{row}_{n}" for n in range(11_000)) for row in range(100)]

    model = LanguageModel.fit(
        make_corpus_df(spark, enumerate(texts)), max_common_words=2**21
    )

    assert (
        len(model.weights) >= len(model.common.value.tree.word_log_shares) > 1_100_000
    )


def test_hashed_and_unseen_words_share_one_normalized_distribution(spark):
    words = ["the", *(f"word{n}" for n in range(40))]
    train_df = make_corpus_df(spark, enumerate([" the ".join(words)] * 20))
    counts = {"the": 820, **dict.fromkeys(words[1:], 20), "": 20, "unseen": 0}
    model = LanguageModel.fit(train_df, table_bits=12, max_common_words=8)
    vocabulary = model.common.value
    tree = model.common.value.tree

    def compute_probability(context, word):
        tokens, offsets = _tokenize(pa.array([" ".join([*context, word])]))
        leaves = vocabulary.leaves(tokens, vocabulary.ranks(tokens))
        pos = len(context)
        if not counts[word]:
            leaves[pos] = vocabulary.unseen_leaf
        log_probs = maxent.log_probabilities(
            tree, model.weights, leaves, offsets, tokens
        )
        unigram_prob = (counts[word] + 1) / (sum(counts.values()) + len(counts))
        return unigram_prob * math.exp(
            log_probs[pos] - tree.word_log_shares[leaves[pos]]
        )

    # The empty string represents the end-of-text token.
    text = ["word3", "the", "word4", "the", "unseen", ""]
    assert sum(compute_probability(text[:2], word) for word in counts) == pytest.approx(
        1, abs=1e-5
    )
    expected = sum(
        math.log10(compute_probability(text[:pos], word))
        for pos, word in enumerate(text)
    )
    scored_df = model.score(make_corpus_df(spark, [(1, " ".join(text))]))
    assert scored_df.first().score == pytest.approx(expected, abs=1e-4)


def test_distributed_training_matches_single_trainer_gain(spark, corpus_dir):
    docs = jobs.read_table(spark, corpus_dir, "documents")

    def fit_and_evaluate(tokens_per_trainer: int) -> tuple[int, float]:
        train_df = docs.filter("doc_id % 7 != 2")
        model = LanguageModel.fit(
            train_df, table_bits=17, tokens_per_trainer=tokens_per_trainer
        )
        ((gain,),) = collect_sorted(
            model.score(docs.filter("doc_id % 7 = 2")), "sum(score - base_score)"
        )
        return model.train_tokens, gain

    num_tokens, baseline_gain = fit_and_evaluate(10**9)
    # Using 70 trainers exercises the two-level aggregation.
    for num_trainers in (32, 70):
        assert fit_and_evaluate(num_tokens // (2 * num_trainers) + 1)[
            1
        ] == pytest.approx(baseline_gain, rel=0.1)


def test_model_is_independent_of_input_partitioning(spark, large_spark, corpus_dir):
    single_file_df = jobs.read_table(spark, corpus_dir, "documents")
    repartitioned_df = jobs.read_table(
        large_spark, corpus_dir, "documents"
    ).repartition(11, "n_chars")
    single_file_weights, repartitioned_weights = (
        LanguageModel.fit(docs, table_bits=14, tokens_per_trainer=50_000).weights
        for docs in (single_file_df, repartitioned_df)
    )
    assert single_file_weights.any()
    np.testing.assert_array_equal(single_file_weights, repartitioned_weights)


def test_vocabulary_over_broadcast_limit_shares_leaves_and_preserves_counts(
    spark, caplog
):
    rows = [(n, random_text(n, 500)) for n in range(10)]
    model = LanguageModel.fit(
        make_corpus_df(spark, rows), max_common_words=8, max_table_bits=6
    )

    assert len(model.weights) == len(model.common.value.tree.word_log_shares) == 64
    assert "max_table_bits" in caplog.text
    columns = ("doc_id", "n_tokens", "n_known", str(model.train_tokens), "base_score")
    actual = collect_sorted(model.score(make_corpus_df(spark, rows)), *columns)
    assert_rows_close(actual, sort_rows(reference_unigram_scores(rows, rows)))


def test_score_matches_reference_hierarchical_softmax(spark):
    model = LanguageModel.fit(
        make_corpus_df(spark, [(n, random_text(n % 3, 30)) for n in range(40)]), 10
    )
    vocabulary = model.common.value
    text = random_text(1, 12) + " unseen " + random_text(2, 5)
    vocab_hashes = vocabulary.hashes.tolist()
    choices = vocabulary.tree.choices.tolist()
    tokens = _tokenize(pa.array([text]))[0].tolist()

    def hash_context(feature: int, pos: int) -> int:
        context = feature + 1
        for lag in maxent.FEATURES[feature]:
            context = (
                context * int(GOLDEN_RATIO_64) + (tokens[pos - lag] + 1) * (pos >= lag)
            ) % 2**64
        return int(mix64(np.array([context], np.uint64))[0]) >> 34

    expected = 0
    for pos, token in enumerate(tokens):
        node = vocab_hashes.index(token) if token in vocab_hashes else len(vocab_hashes)
        while choices[node] >= 0:
            parent, branch = divmod(choices[node], maxent.BRANCHES)
            weight_rows = [
                (hash_context(feature, pos) + parent) % 2**10 for feature in range(3)
            ]
            terms = [vocabulary.tree.priors[parent], *model.weights[weight_rows]]
            exp_logits = [
                math.exp(sum(map(float, logits))) for logits in zip(*terms, strict=True)
            ]
            expected += math.log10(exp_logits[branch] / sum(exp_logits))
            node = len(vocab_hashes) + 1 + parent

    scored_df = model.score(make_corpus_df(spark, [(1, text)]))
    assert scored_df.first().score == pytest.approx(expected, abs=1e-4)


def test_handles_empty_corpus(spark):
    model = LanguageModel.fit(make_corpus_df(spark, []), table_bits=4)
    assert collect_sorted(model.score(make_corpus_df(spark, [(1, "new words")]))) == [
        (1, 3, 0, 0, 0)
    ]
    assert model.score(make_corpus_df(spark, [])).isEmpty()


@pytest.mark.parametrize("words", [1, 5, 8, 9, 300])
def test_probabilities_sum_to_one_before_and_after_training(words):
    rng = np.random.default_rng(words)
    counts = rng.zipf(1.5, words)
    tree = maxent.ClassTree.build(counts)
    weights = np.zeros((256, maxent.BRANCHES), np.float32)
    trigrams = np.array(
        [[0, words - 1, next_word] for next_word in range(words)]
    ).ravel()

    def compute_next_word_probs():
        offsets = np.arange(0, len(trigrams) + 1, 3)
        return np.exp(maxent.log_probabilities(tree, weights, trigrams, offsets)[2::3])

    np.testing.assert_allclose(
        compute_next_word_probs(), counts / counts.sum(), rtol=1e-4
    )
    maxent.run_sgd_epoch(
        tree, weights, rng.integers(words, size=5000), np.array([0, 5000]), rate=0.5
    )
    assert compute_next_word_probs().sum() == pytest.approx(1, abs=1e-4)
