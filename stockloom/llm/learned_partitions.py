"""Learn a partitioning of unit vectors into cells that keep nearest neighbours together.

A sample's k-NN graph is split into balanced partitions with few cut edges, and a small neural
network is trained to predict each vector's partition (Dong, Indyk, Razenshteyn and Wagner, 2020).
"""

import io
from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 10
_GRAPH_BLOCK_SIZE = 256
_SMOOTHING_STEPS = 10
_SWAP_PASSES = 10

_HIDDEN_UNITS = 128
_EPOCHS = 15
_MIN_STEPS = 200
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that ranks the cells for a vector."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, depth: int) -> "Router":
        """Fit a router with 2**`depth` cells on a sample of at least that many unit vectors."""
        vectors = vectors.astype(np.float32)
        neighbours = build_knn_graph(vectors)
        partition_ids = partition_graph(vectors, neighbours, depth)
        rng = np.random.default_rng(0)
        router = cls(
            rng.standard_normal((vectors.shape[1], _HIDDEN_UNITS), np.float32),
            np.zeros(_HIDDEN_UNITS, np.float32),
            np.zeros((_HIDDEN_UNITS, 2**depth), np.float32),
            np.zeros(2**depth, np.float32),
        )
        # Use the neighbours' partitions as soft labels, so the next-best cells are worth probing.
        router._train(vectors, partition_ids[neighbours], rng)
        return router

    @classmethod
    def from_bytes(cls, data: bytes) -> "Router":
        """Deserialize a router written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the weights for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.hidden)

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.output_bias)

    def ranked_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cells for each unit vector, ordered by descending probability."""
        return np.argsort(-self._forward(vectors)[1], axis=1, kind="stable").astype(
            np.int32
        )

    def best_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable cell for each unit vector."""
        return self._forward(vectors)[1].argmax(axis=1).astype(np.int32)

    def _forward(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(vectors @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def _train(
        self, vectors: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy with RMSProp, using multiple labels per vector."""
        parameters = (self.hidden, self.hidden_bias, self.output, self.output_bias)
        mean_squares = [np.zeros_like(parameter) for parameter in parameters]
        num_steps = max(_MIN_STEPS, _EPOCHS * len(vectors) // _BATCH_SIZE)
        for step in range(num_steps):
            batch = rng.integers(len(vectors), size=_BATCH_SIZE)
            activations, logits = self._forward(vectors[batch])
            logit_grad = np.exp(logits - logits.max(axis=1, keepdims=True))
            logit_grad /= logit_grad.sum(axis=1, keepdims=True)
            np.subtract.at(
                logit_grad,
                (np.arange(_BATCH_SIZE)[:, None], labels[batch]),
                1 / labels.shape[1],
            )
            hidden_grad = (logit_grad @ self.output.T) * (activations > 0)
            gradients = (
                vectors[batch].T @ hidden_grad,
                hidden_grad.sum(0),
                activations.T @ logit_grad,
                logit_grad.sum(0),
            )
            learning_rate = _LEARNING_RATE * (1 - step / num_steps)
            for parameter, mean_square, gradient in zip(
                parameters, mean_squares, gradients, strict=True
            ):
                mean_square += 0.1 * (gradient**2 - mean_square)
                parameter -= learning_rate * gradient / (np.sqrt(mean_square) + 1e-6)


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, including itself."""
    k = min(_GRAPH_DEGREE + 1, len(vectors))
    neighbours = np.empty((len(vectors), k), np.intp)
    for start in range(0, len(vectors), _GRAPH_BLOCK_SIZE):
        block = slice(start, start + _GRAPH_BLOCK_SIZE)
        neighbours[block] = np.argpartition(vectors[block] @ vectors.T, -k, axis=1)[
            :, -k:
        ]
    return neighbours


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, depth: int
) -> np.ndarray:
    """Return each unit vector's partition id after `depth` levels of recursive graph bisection."""
    sources = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    edges = np.array([sources, neighbours.ravel()])[:, sources != neighbours.ravel()]
    edges = np.hstack([edges, edges[::-1]])
    partition_ids = np.zeros(len(vectors), np.intp)
    for level in range(depth):
        edges = edges[:, partition_ids[edges[0]] == partition_ids[edges[1]]]
        edge_partition_ids = partition_ids[edges[0]]
        sides = np.zeros(len(vectors), bool)
        for partition_id in range(2**level):
            members = np.flatnonzero(partition_ids == partition_id)
            local_edges = np.searchsorted(
                members, edges[:, edge_partition_ids == partition_id]
            )
            sides[members] = _bisect_graph(vectors[members], *local_edges)
        partition_ids = 2 * partition_ids + sides
    return partition_ids


def _bisect_graph(
    vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute a balanced spectral bisection, then swap nodes to reduce the number of cut edges."""
    num_nodes = len(vectors)
    centred = vectors - vectors.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(_SMOOTHING_STEPS):
        projection = centred @ (projection @ centred)
        projection /= np.abs(projection).max() or 1
    # Neighbour averaging moves the principal component projection towards the graph's main axis.
    degrees = np.bincount(sources, minlength=num_nodes) + 1
    for _ in range(_SMOOTHING_STEPS):
        projection = (
            projection + np.bincount(sources, projection[targets], num_nodes)
        ) / degrees
    sides = np.zeros(num_nodes, bool)
    sides[np.argsort(projection)[num_nodes // 2 :]] = True

    for _ in range(_SWAP_PASSES):
        gains = np.bincount(
            sources, np.where(sides[sources] == sides[targets], -1, 1), num_nodes
        )
        nodes_by_gain = np.argsort(-gains)
        pairs = np.array(
            [
                nodes_by_gain[sides[nodes_by_gain] == side][: num_nodes // 2]
                for side in (False, True)
            ]
        )
        swapped = sides.copy()
        swapped[pairs[:, gains[pairs].sum(axis=0) > 0]] ^= True
        if (swapped[sources] != swapped[targets]).sum() >= (
            sides[sources] != sides[targets]
        ).sum():
            break
        sides = swapped
    return sides
