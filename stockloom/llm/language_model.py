"""Score documents with a maximum-entropy language model trained on the full corpus.

Exact counts of all training words are kept in a distributed table, and every word keeps its own
identity as a context feature. Each common word (one whose count is broadcast) has its own leaf in
the model's class tree. Rare words are hashed into leaves of a few words each, and a leaf's
probability is split among its words by count. One extra leaf represents unseen words. The model
therefore covers the same vocabulary as the add-one-smoothed unigram model it starts from, so the
two scores are comparable.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from stockloom.llm import maxent
from stockloom.llm.corpus import select_id_and_text
from stockloom.llm.tasks import Chunks, Columns, map_chunks
from stockloom.llm.weight_updates import UPDATES_SCHEMA, apply_updates, encode_updates
from stockloom.llm.words import hash_words
from stockloom.operators.joins import lookup
from stockloom.operators.relational import aggregate, derive, project
from stockloom.sources.scratch import materialize

_log = logging.getLogger(__name__)

# Sentinel hash for the end-of-text token.
_END_TOKEN = 0

_COUNTING_TOKENS = 2**22
_WORDS_PER_BUCKET = 4
# A smaller table suffers from hash collisions between contexts, even on a small corpus.
_MIN_TABLE_BITS = 20
# A trainer may shuffle the whole table, so scale its input to keep the per-token cost constant.
_TOKENS_PER_ROW = 4


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent words, sorted by descending count, and the class tree over all words.

    Leaves are ordered as common words, then hash buckets of rare words, then the unseen-word leaf.
    """

    hashes: np.ndarray
    counts: np.ndarray
    bucket_leaves: np.ndarray
    tree: maxent.ClassTree

    @property
    def unseen_leaf(self) -> int:
        return len(self.tree.word_log_shares) - 1

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in `hashes`, or `len(hashes)` if it is not a common word."""
        indices = self._index.get_indexer(tokens)
        return np.where(indices < 0, len(self.hashes), indices)

    def leaves(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each token's leaf given its rank, assuming it occurred in training."""
        leaves = ranks.copy()
        is_rare = ranks == len(self.hashes)
        leaves[is_rare] = self.bucket_leaves[tokens[is_rare] % len(self.bucket_leaves)]
        return leaves


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model, holding word counts and feature weights.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
    Words are identified by a 64-bit hash. Null text is treated as empty.
    """

    train_tokens: int
    distinct_tokens: int
    common: Broadcast[_Vocabulary]
    rare_counts: DataFrame
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        table_bits: int | None = None,
        mixing_steps: int = 2,
        learning_rate: float = 0.06,
        max_common_words: int = 2**19,
        max_table_bits: int = 22,
        tokens_per_trainer: int | None = None,
    ) -> "LanguageModel":
        """Fit on every token of every row, including duplicate rows.

        The corpus is processed in `mixing_steps` splits. Each split is hash-partitioned across
        trainers of about `tokens_per_trainer` tokens each (by default, four per weight row). All
        trainers run SGD from the same table of 2**`table_bits` weight rows. Their updates are
        merged (see `weight_updates`) so that the result barely depends on the number of trainers
        and is independent of cluster size and file layout.

        By default the table and tree grow with the vocabulary, with one row per leaf. Both are
        broadcast, so they are capped at 2**`max_table_bits` (128 MB of weights by default). Beyond
        the cap, more words share a leaf, more contexts share a row, and a warning is logged. At
        most `max_common_words` word counts are broadcast; rarer words are looked up with a join.
        A model fit on no documents scores every text as 0.
        """
        docs = select_id_and_text(docs)
        counts = materialize(_count_tokens(docs))
        total_tokens, distinct_tokens, min_common_count = _summarize_token_counts(
            counts, max_common_words
        )
        rare_counts = counts.where(f"count < {min_common_count}")
        common_counts = counts.where(f"count >= {min_common_count}")
        vocabulary = _build_vocabulary(
            common_counts, rare_counts, distinct_tokens, 2**max_table_bits
        )
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
        pa.default_memory_pool().release_unused()

        if table_bits is None:
            table_bits = max(vocabulary.unseen_leaf.bit_length(), _MIN_TABLE_BITS)
        weights = np.zeros(
            (2 ** min(table_bits, max_table_bits), maxent.BRANCHES), np.float32
        )
        tokens_per_trainer = tokens_per_trainer or _TOKENS_PER_ROW * len(weights)
        num_trainers = max(
            math.ceil(total_tokens / mixing_steps / tokens_per_trainer), 1
        )
        for step in range(mixing_steps):
            step_docs = docs.where(f"pmod(hash(doc_id), {mixing_steps}) = {step}")
            _train(step_docs, vocabulary_bc, weights, num_trainers, learning_rate)
        return cls(total_tokens, distinct_tokens, vocabulary_bc, rare_counts, weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row.

        `n_known` counts tokens seen in training. `base_score` is the full text's log10 probability
        under the add-one-smoothed unigram model, and `score` is the same under this model.
        Duplicate rows and rows with null ids are scored normally.
        """
        scored = self._score_common_words(select_id_and_text(docs))
        # Materialize the row ids so they stay stable if later stages are recomputed.
        scored = materialize(derive(scored, row="monotonically_increasing_id()"))
        rare_tokens = project(scored, "row", "inline(rare_tokens)")
        rare_sums = aggregate(
            lookup(rare_tokens, self.rare_counts, ["token"], "inner"),
            ["row"],
            n_rare="count(*)",
            rare_logs="sum(log10(count + 1))",
            rare_gain="sum(gain_if_known)",
        )
        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return project(
            scored.drop("rare_tokens").join(rare_sums, "row", "left"),
            "doc_id",
            "n_tokens",
            n_known="n_common + coalesce(n_rare, 0)",
            base_score=f"common_logs + coalesce(rare_logs, 0) - n_tokens * {log_normalizer!r}D",
            score="least(base_score + gain + coalesce(rare_gain, 0), 0D)",
        )

    def _score_common_words(self, docs: DataFrame) -> DataFrame:
        """Score non-common words as unseen, listing each one's gain if it occurred in training."""
        vocabulary_bc = self.common
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_partition(chunks: Chunks) -> Iterator[Columns]:
            vocabulary = vocabulary_bc.value
            tree = vocabulary_bc.value.tree
            log_counts = np.log10(np.append(vocabulary.counts, 0) + 1.0)
            for chunk in chunks:
                tokens, offsets = _tokenize(chunk["text"])
                ranks = vocabulary.ranks(tokens)
                leaves = vocabulary.leaves(tokens, ranks)
                rare_idx = np.flatnonzero(ranks == len(vocabulary.counts))
                gains_if_known = _compute_context_gains(
                    tree, weights_bc.value, leaves, offsets, tokens, rare_idx
                )
                leaves[rare_idx] = vocabulary.unseen_leaf
                gains = _compute_context_gains(
                    tree, weights_bc.value, leaves, offsets, tokens, slice(None)
                )
                rare_tokens = pa.StructArray.from_arrays(
                    [
                        tokens[rare_idx],
                        (gains_if_known - gains[rare_idx]).astype(np.float32),
                    ],
                    ["token", "gain_if_known"],
                )
                rare_offsets = np.searchsorted(rare_idx, offsets)
                yield {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_common": np.diff(offsets - rare_offsets),
                    "common_logs": np.add.reduceat(log_counts[ranks], offsets[:-1]),
                    "gain": np.add.reduceat(gains, offsets[:-1]),
                    "rare_tokens": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
                }

        return map_chunks(
            docs,
            score_partition,
            "doc_id bigint, n_tokens bigint, n_common bigint, common_logs double, gain double, "
            "rare_tokens array<struct<token: bigint, gain_if_known: float>>",
        )


def _compute_context_gains(
    tree: maxent.ClassTree,
    weights: np.ndarray,
    leaves: np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray | slice,
) -> np.ndarray:
    """Return the log10 probability gain from context for the leaf at each of `positions`."""
    context_log_probs = maxent.log_probabilities(
        tree, weights, leaves, offsets, tokens, positions
    )
    return (context_log_probs - tree.word_log_shares[leaves[positions]]) / math.log(10)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    return np.insert(
        word_hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_buffer(buffer: list[np.ndarray]) -> Columns:
        tokens, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return {"token": tokens, "count": counts}

    def count_partition(chunks: Chunks) -> Iterator[Columns]:
        buffer = []
        for chunk in chunks:
            buffer.append(_tokenize(chunk["text"])[0])
            if sum(map(len, buffer)) >= _COUNTING_TOKENS:
                yield count_buffer(buffer)
                buffer = []
        if buffer:
            yield count_buffer(buffer)

    partial_counts = map_chunks(
        docs.select("text"), count_partition, "token bigint, count bigint"
    )
    return aggregate(partial_counts, ["token"], count="sum(count)")


def _summarize_token_counts(
    counts: DataFrame, max_common_words: int
) -> tuple[int, int, int]:
    """Return the total token count, distinct token count and minimum count for a common word.

    At most `max_common_words` distinct tokens reach the minimum count.
    """
    histogram = aggregate(
        derive(counts, level="floor(8 * log2(count))"),
        ["level"],
        words="count(*)",
        tokens="sum(count)",
        least="min(count)",
    ).collect()
    total_tokens = sum(bucket.tokens for bucket in histogram)
    distinct_tokens = 0
    min_common_count = total_tokens + 1
    for bucket in sorted(histogram, reverse=True):
        distinct_tokens += bucket.words
        if distinct_tokens <= max_common_words:
            min_common_count = bucket.least
    return total_tokens, distinct_tokens, min_common_count


def _build_vocabulary(
    common_counts: DataFrame,
    rare_counts: DataFrame,
    distinct_tokens: int,
    max_leaves: int,
) -> _Vocabulary:
    table = common_counts.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    counts = table["count"].to_numpy()
    num_buckets = max(math.ceil((distinct_tokens - len(counts)) / _WORDS_PER_BUCKET), 1)
    if num_buckets > (max_buckets := max(max_leaves - len(counts) - 1, 1)):
        _log.warning(
            "max_table_bits leaves room for %d of %d leaves of rare words",
            max_buckets,
            num_buckets,
        )
        num_buckets = max_buckets
    bucketed = derive(rare_counts, bucket=f"pmod(token, {num_buckets})")
    bucket_totals = (
        aggregate(bucketed, ["bucket"], mass="sum(count + 1)")
        .toArrow()
        .sort_by("bucket")
    )
    leaf_masses = np.concatenate([counts + 1, bucket_totals["mass"].to_numpy(), [1]])
    # Only an unseen word can hash to an empty bucket.
    bucket_leaves = np.full(num_buckets, len(leaf_masses) - 1, np.int32)
    bucket_leaves[bucket_totals["bucket"].to_numpy()] = len(counts) + np.arange(
        len(bucket_totals)
    )
    tree = maxent.ClassTree.build(leaf_masses)
    return _Vocabulary(table["token"].to_numpy(), counts, bucket_leaves, tree)


def _train(
    docs: DataFrame,
    vocabulary_bc: Broadcast[_Vocabulary],
    weights: np.ndarray,
    num_trainers: int,
    learning_rate: float,
) -> None:
    """Update `weights` in place with one pass over `docs`, split across `num_trainers` tasks."""
    initial_weights_bc = docs.sparkSession.sparkContext.broadcast(weights)

    def train_partition(chunks: Chunks) -> Iterator[Columns]:
        vocabulary = vocabulary_bc.value
        local_weights = initial_weights_bc.value.copy()
        visit_counts = np.zeros(len(local_weights), np.int32)
        trainer_id = None
        for chunk in chunks:
            tokens, offsets = _tokenize(chunk["text"])
            leaves = vocabulary.leaves(tokens, vocabulary.ranks(tokens))
            maxent.run_sgd_epoch(
                vocabulary.tree,
                local_weights,
                leaves,
                offsets,
                learning_rate,
                tokens,
                visit_counts,
            )
            trainer_id = chunk["trainer"][0].as_py()
        local_weights -= initial_weights_bc.value
        yield from encode_updates(trainer_id, local_weights, visit_counts)

    assigned = derive(
        docs, draw="xxhash64(doc_id, text)", trainer=f"int(pmod(draw, {num_trainers}))"
    )
    partitioned = assigned.repartitionById(
        num_trainers, assigned["trainer"]
    ).sortWithinPartitions("draw")
    updates = map_chunks(
        partitioned.select("trainer", "text"), train_partition, UPDATES_SCHEMA
    )
    apply_updates(weights, updates, num_trainers, learning_rate)
    initial_weights_bc.destroy()
