"""Mine training triplets: an anchor, a same-label positive, and a similar different-label negative.

Scores are exact integer inner products, packed several per multiplication (see `packed_products`).
The first pass over all candidates finds each anchor's positives. Their scores define the ranges
that the second pass searches for negatives. Each tile emits only its local top-k, so the full set
of pairs is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stockloom.llm.packed_products import PackedCandidates
from stockloom.llm.tasks import Columns
from stockloom.llm.tiles import (
    MAX_SCORES_PER_BLOCK,
    TILE_COMPONENTS,
    Extent,
    Tiling,
    as_matrix,
    quantize_embeddings,
    inner_product_bound,
)
from stockloom.operators.relational import (
    aggregate,
    first_per_key,
    project,
    top_per_key,
)
from stockloom.sources.scratch import materialize

_POSITIVES_SCHEMA = "anchor_id bigint, positive_id bigint, positive_score bigint"
_NEGATIVES_SCHEMA = (
    f"{_POSITIVES_SCHEMA}, positive_rank int, negative_id bigint, negative_score bigint"
)
_MASKED_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class HardNegativeMiner:
    """Hard negative miner for labelled embeddings.

    Attributes:
        scale: Quantization scale. Each component x becomes floor(scale * x).
        positives: Maximum number of positives per anchor.
        negatives: Maximum number of negatives per anchor-positive pair.
        least_percent: Minimum score of a negative, as a percentage of the positive's score.
            Lower-scoring candidates are too easy.
        most_percent: Maximum score of a negative, as a percentage of the positive's score.
            Higher-scoring candidates may be mislabelled positives.
        tile_components: Approximate number of vector components on each side of a task's tile.
    """

    scale: float = 256
    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    tile_components: int = TILE_COMPONENTS

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("ask for at least one positive and one negative")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the band must run upwards, within 0 to 100 percent")

    def mine(self, anchors: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return the top negatives in `vectors` for each anchor and each of its top positives.

        Both inputs need `vec_id`, `embedding` and `label`, which is compared as a string; other
        columns are ignored. The result has `anchor_id`, `positive_id`, the negative's 1-based
        `rank`, `negative_id`, `positive_score`, `negative_score` and `positive_rank`.

        Candidates are ranked by descending score, then ascending id. Rows with a null id, label
        or embedding, or a null or non-finite component, are skipped. Shorter vectors, including
        empty ones, are zero-padded. Duplicate rows are separate candidates, but never match an
        anchor with the same id. Anchors are deduplicated by id, keeping the smallest vector and
        label. No rows are returned for a positive that scores below zero (its score range is
        empty), an anchor with no other row of its label, or an empty input. The job fails if
        scores could exceed 2**62.
        """
        candidates = materialize(self._labelled(vectors))
        unique_anchors = materialize(
            first_per_key(self._labelled(anchors), ["vec_id"], ["vector", "label"])
        )
        extent = Extent.of(candidates)
        tiling = Tiling.of(unique_anchors, extent, self.tile_components)
        width = extent.width

        matches = tiling.apply(
            unique_anchors,
            candidates,
            lambda *tile: self._positives(*tile, width),
            _POSITIVES_SCHEMA,
        )
        order_by = ["positive_score DESC", "positive_id"]
        positives = aggregate(
            top_per_key(
                matches, ["anchor_id"], order_by, self.positives, "positive_rank"
            ),
            ["anchor_id"],
            positives="collect_list(struct(anchor_id, positive_id, positive_score, positive_rank))",
        )
        anchors_with_positives = unique_anchors.join(
            project(positives, "positives", vec_id="anchor_id"), "vec_id"
        )

        matches = tiling.apply(
            materialize(anchors_with_positives),
            candidates,
            lambda *tile: self._negatives(*tile, width),
            _NEGATIVES_SCHEMA,
        )
        pair_keys = ["anchor_id", "positive_rank"]
        order_by = ["negative_score DESC", "negative_id"]
        return top_per_key(matches, pair_keys, order_by, self.negatives, "rank").select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
            "positive_rank",
        )

    def _labelled(self, vectors: DataFrame) -> DataFrame:
        labelled = vectors.filter("label IS NOT NULL")
        return quantize_embeddings(labelled, self.scale, label="string(label)")

    def _positives(
        self, block: pa.Table, shard: pa.Table, width: int
    ) -> Iterator[Columns]:
        """Yield each anchor's top positives in one tile, scoring only same-label pairs."""
        anchors, candidates = _Side.both(block, shard, width)
        for label in np.intersect1d(anchors.labels, candidates.labels):
            label_anchors = anchors.with_label(label)
            label_candidates = candidates.with_label(label)
            for start, scores in _score_in_batches(label_anchors, label_candidates):
                anchor_ids = label_anchors.ids[start : start + len(scores)]
                anchor_idx, candidate_idx = _top_k_indices(
                    scores, anchor_ids[:, None] != label_candidates.ids, self.positives
                )
                yield {
                    "anchor_id": anchor_ids[anchor_idx],
                    "positive_id": label_candidates.ids[candidate_idx],
                    "positive_score": scores[anchor_idx, candidate_idx],
                }

    def _negatives(
        self, block: pa.Table, shard: pa.Table, width: int
    ) -> Iterator[Columns]:
        """Yield a tile's top different-label candidates within each positive's score range."""
        anchors, candidates = _Side.both(block, shard, width)
        positives = pc.list_flatten(block["positives"]).combine_chunks()
        positive_counts = pc.list_value_length(block["positives"]).to_numpy()
        positive_offsets = np.cumsum(positive_counts) - positive_counts
        min_scores, max_scores = self._bands(
            positives.field("positive_score").to_pylist()
        )
        for start, scores in _score_in_batches(anchors, candidates):
            batch = slice(start, start + len(scores))
            scores[anchors.labels[batch, None] == candidates.labels] = _MASKED_SCORE
            scores[anchors.ids[batch, None] == candidates.ids] = _MASKED_SCORE
            for positive_idx in range(positive_counts[batch].max()):
                has_positive = positive_counts[batch] > positive_idx
                pairs = positive_offsets[batch][has_positive] + positive_idx
                pair_scores = scores[has_positive]
                in_range = (min_scores[pairs, None] <= pair_scores) & (
                    pair_scores <= max_scores[pairs, None]
                )
                pair_idx, candidate_idx = _top_k_indices(
                    pair_scores, in_range, self.negatives
                )
                matched_positives = positives.take(pairs[pair_idx])
                yield {
                    **{
                        field.name: matched_positives.field(field.name)
                        for field in matched_positives.type
                    },
                    "negative_id": candidates.ids[candidate_idx],
                    "negative_score": pair_scores[pair_idx, candidate_idx],
                }

    def _bands(self, scores: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer score bounds for each positive's negatives."""
        min_scores = [-(-score * self.least_percent // 100) for score in scores]
        max_scores = [score * self.most_percent // 100 for score in scores]
        return np.array(min_scores), np.array(max_scores)


@dataclass(frozen=True)
class _Side:
    """A tile's anchors or candidates, with an integer label encoding shared by both sides."""

    ids: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def both(cls, block: pa.Table, shard: pa.Table, width: int) -> list["_Side"]:
        anchor_labels = block["label"].unique()
        return [
            cls(
                table["vec_id"].to_numpy(),
                as_matrix(table["vector"], width),
                pc.index_in(table["label"], anchor_labels).fill_null(-1).to_numpy(),
            )
            for table in (block, shard)
        ]

    def with_label(self, label: int) -> "_Side":
        indices = np.flatnonzero(self.labels == label)
        return _Side(self.ids[indices], self.vectors[indices], self.labels[indices])


def _score_in_batches(
    anchors: _Side, candidates: _Side
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and score matrix for each batch of anchors."""
    packed = PackedCandidates.of(
        candidates.vectors, inner_product_bound(anchors.vectors, candidates.vectors)
    )
    batch_size = max(MAX_SCORES_PER_BLOCK // len(candidates.ids), 1)
    for start in range(0, len(anchors.ids), batch_size):
        yield start, packed.scores(anchors.vectors[start : start + batch_size])


def _top_k_indices(
    scores: np.ndarray, valid_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, column) indices of each row's top `k` valid scores, leftmost first on ties."""
    remaining = np.where(valid_mask, scores, _MASKED_SCORE)
    rows = np.arange(len(scores))
    top_indices = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        top_indices.append(
            np.stack([rows, columns])[:, remaining[rows, columns] != _MASKED_SCORE]
        )
        remaining[rows, columns] = _MASKED_SCORE
    return tuple(np.concatenate(top_indices, axis=1))
