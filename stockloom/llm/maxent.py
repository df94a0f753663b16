"""A maximum-entropy language model with feature hashing and a hierarchical softmax.

Words are the leaves of a class tree, so a word's probability is the product of a few eight-way
decisions. Each decision's logits are the log corpus frequencies of its branches, plus one row of a
hashed weight table per context feature. With all weights zero, this reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stockloom.llm.words import GOLDEN_RATIO_64, mix64

BRANCHES = 8

# Lookback distances of each feature's context words: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 768
_MAX_LOGIT = 60.0
_WEIGHT_ROW = np.dtype((np.void, 4 * BRANCHES))
_ONES = np.ones(BRANCHES, np.float32)


@dataclass(frozen=True)
class ClassTree:
    """A Huffman tree over the vocabulary, in which frequent words have the shortest paths."""

    # The incoming edge of each node (words, then classes), encoded as class * BRANCHES + branch.
    # The last class is the root, marked with -1.
    choices: np.ndarray
    # The log prior probability of each branch, per class.
    priors: np.ndarray
    word_log_shares: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray) -> "ClassTree":
        """Build the tree from word counts, which must be positive."""
        num_words = len(counts)
        padding = (
            BRANCHES - num_words
            if num_words < BRANCHES
            else (1 - num_words) % (BRANCHES - 1)
        )
        num_classes = (num_words + padding - 1) // (BRANCHES - 1)
        choices = np.empty(num_words + num_classes, np.int32)
        priors = np.empty((num_classes, BRANCHES), np.float32)
        nodes = np.append(np.full(padding, -1), np.arange(num_words))
        node_counts = np.append(np.zeros(padding, np.int64), counts)
        num_built = 0
        while num_built < num_classes:
            order = np.argsort(node_counts, kind="stable")
            nodes = nodes[order]
            node_counts = node_counts[order]
            # The first new class has the lowest count, so nodes up to that count merge in one pass.
            num_groups = (
                np.searchsorted(node_counts, node_counts[:BRANCHES].sum(), "right")
                // BRANCHES
            )
            num_merged = num_groups * BRANCHES
            new_classes = num_built + np.arange(num_groups)
            child_counts = node_counts[:num_merged].reshape(num_groups, BRANCHES)
            totals = child_counts.sum(axis=1)
            choices[nodes[:num_merged]] = num_built * BRANCHES + np.arange(num_merged)
            priors[new_classes] = np.log(
                np.maximum(child_counts / totals[:, None], np.exp(-_MAX_LOGIT))
            )
            nodes = np.append(nodes[num_merged:], num_words + new_classes)
            node_counts = np.append(node_counts[num_merged:], totals)
            num_built = num_built + num_groups
        choices[-1] = -1
        return cls(choices, priors, np.log(counts / counts.sum()))

    def paths(self, words: np.ndarray) -> np.ndarray:
        """Return the edges on each word's leaf-to-root path, padded with -1."""
        class_choices = self.choices[len(self.word_log_shares) :]
        levels = [self.choices.take(words)]
        while ((level := class_choices.take(levels[-1] // BRANCHES)) >= 0).any():
            levels.append(level)
        return np.column_stack(levels)


def context_hashes(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token's context per feature, without crossing the text boundaries in `offsets`."""
    positions = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    symbols = words.astype(np.uint64) + 1
    hashes = []
    for feature_id, distances in enumerate(FEATURES, 1):
        context = np.full(len(words), feature_id, np.uint64)
        for distance in distances:
            context = context * GOLDEN_RATIO_64 + np.roll(symbols, distance) * (
                positions >= distance
            )
        hashes.append((mix64(context) >> 34).astype(np.int32))
    return np.array(hashes)


class _Batch:
    """The forward pass for a token batch: tree decisions and unnormalized branch probabilities."""

    def __init__(
        self,
        tree: ClassTree,
        weights: np.ndarray,
        paths: np.ndarray,
        contexts: np.ndarray,
    ) -> None:
        valid_indices = np.flatnonzero(paths >= 0)
        self.tokens = valid_indices // paths.shape[1]
        classes, branches = np.divmod(paths.take(valid_indices), BRANCHES)
        self.taken = np.arange(len(valid_indices)) * BRANCHES + branches
        self.rows = (contexts.take(self.tokens, axis=1) + classes) & (len(weights) - 1)
        self.weights = weights.take(self.rows, axis=0)
        logits = tree.priors.take(classes, axis=0)
        for feature_weights in self.weights:
            logits += feature_weights
        self.odds = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        self.totals = self.odds @ _ONES


def _iter_batches(
    tree: ClassTree,
    weights: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    context_ids: np.ndarray | None,
    positions: np.ndarray | slice = slice(None),
) -> Iterator[_Batch]:
    contexts = context_hashes(words if context_ids is None else context_ids, offsets)[
        :, positions
    ]
    paths = tree.paths(words[positions])
    for start in range(0, len(paths), _BATCH_TOKENS):
        batch_slice = slice(start, start + _BATCH_TOKENS)
        yield _Batch(tree, weights, paths[batch_slice], contexts[:, batch_slice])


def log_probabilities(
    tree: ClassTree,
    weights: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    context_ids: np.ndarray | None = None,
    positions: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Return each token's natural log probability given the preceding tokens in its text.

    `words` holds the tokens' leaf indices. When tokens share a leaf, `context_ids` distinguishes
    them in context features. `positions` selects the tokens to score.
    """
    log_probs = [
        np.bincount(
            batch.tokens, np.log(batch.odds.ravel()[batch.taken] / batch.totals)
        )
        for batch in _iter_batches(
            tree, weights, words, offsets, context_ids, positions
        )
    ]
    return np.concatenate([np.empty(0), *log_probs])


def run_sgd_epoch(
    tree: ClassTree,
    weights: np.ndarray,
    words: np.ndarray,
    offsets: np.ndarray,
    rate: float,
    context_ids: np.ndarray | None = None,
    update_counts: np.ndarray | None = None,
) -> None:
    """Run one epoch of stochastic gradient descent over the texts, updating `weights` in place.

    As in lock-free (Hogwild) SGD, updates to the same row within a batch overwrite each other.
    This damps the most frequent features and keeps a text that repeats one word from destabilizing
    training. The number of updates applied to each row is added to `update_counts`.
    """
    weight_rows = weights.view(_WEIGHT_ROW).ravel()
    for batch in _iter_batches(tree, weights, words, offsets, context_ids):
        updates = batch.odds
        updates *= (-rate / batch.totals)[:, None]
        updates.ravel()[batch.taken] += rate
        batch.weights += updates
        weight_rows.put(batch.rows, batch.weights.view(_WEIGHT_ROW))
        if update_counts is not None:
            update_counts.put(batch.rows, update_counts.take(batch.rows) + 1)
