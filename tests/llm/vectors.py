"""Small labelled embedding datasets and a brute-force inner product reference for search tests."""

import math
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# (id, embedding, label) rows. Only the last eight have a valid id and embedding.
EDGE_CASE_VECTORS = [
    (1000, None, 0),
    (1001, [0.5, None, 0.5], 0),
    (1002, [0.5, math.nan, 0.5], 1),
    (1003, [math.inf, 0.5, 0.5], 1),
    (1004, [-math.inf, 0.5, 0.5], 0),
    (None, [0.5, 0.5, 0.5], 0),
    (1010, [0.5, 0.5, 0.5], None),
    (1020, [], 0),
    (1030, [0.0, -0.0, 0.0], 1),
    (1040, [0.75], 2),
    (1050, [0.25, 0.25, 0.25, 0.5, -0.5], 0),
    (1060, [3000.5, -2000.25, 0.001], 1),
    (-10, [-0.001, 0.4, 0.4], 0),
    (1070, [0.1, 0.2, 0.3], 77),
]


def make_skewed_vectors(count: int, seed: int = 0) -> list[tuple]:
    """Generate rows with many ties and a few duplicate ids; a third share the same vector."""
    rng = random.Random(seed)

    def make_embedding(vec_id: int) -> list[float]:
        return (
            [0.5, 0.25, -0.25]
            if vec_id % 3 == 0
            else [rng.randint(-8, 8) / 8 for _ in "xyz"]
        )

    rows = [
        (vec_id, make_embedding(vec_id), rng.choice([0, 0, 1, 2]))
        for vec_id in range(count)
    ]
    return [*rows, rows[10], rows[11], (20, [-1.0, 1.0, 1.0], rows[20][2])]


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a vector DataFrame with extra columns that collide with the operators' own names."""
    rows = list(rows)
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
        "label": pa.array([row[2] for row in rows], pa.int32()),
    }
    for name in "vector block shard cells score rank positives x a.b".split():
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns))


def quantize_valid_rows(rows: Iterable[tuple], scale: int) -> list[tuple]:
    """Drop invalid rows and quantize the remaining embeddings to integers."""
    return [
        (vec_id, [math.floor(scale * x) for x in embedding], label)
        for vec_id, embedding, label in rows
        if vec_id is not None and embedding is not None
        if all(x is not None and math.isfinite(x) for x in embedding)
    ]


def deduplicate_by_id(rows: Iterable[tuple]) -> list[tuple]:
    """Keep the row that sorts first for each id."""
    return list({row[0]: row for row in sorted(rows, reverse=True)}.values())


def rank_neighbours(query: tuple, rows: Iterable[tuple]) -> list[tuple[int, int]]:
    """Return (id, score) pairs by descending inner product, excluding the query's id."""
    candidates = (row for row in rows if row[0] != query[0])
    scored = [
        (row[0], sum(a * b for a, b in zip(query[1], row[1]))) for row in candidates
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))
