"""Small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "original kept score lines words node label fold row n_words text_hash a.b".split()
)


def random_text(seed: int, num_words: int = 80, letters: str = "aeiostnr") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ONE",
    "two words",
    "  padded   and\tspaced \n",
    "É é İstanbul ΟΔΟΣ Straße e\u0301 no\u00a0break\u2028here\x1c\x85",
    "漢字のテキスト 🙂🙂 \U0010ffff nul\x00byte ▁marked▁▁",
    "It's 12:30, isn't it?! <|endoftext|> <s> </s> #1 $5 <b>&</b>",
    "again " * 3000,
    "x" * 20_000,
    random_text(0, 30_000),
]

# The edge-case texts, plus a duplicate row, a duplicate id with different text, and two null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (6, "two words"),
    (6, random_text(1)),
    (None, random_text(2)),
    (None, None),
    (-5, random_text(3)),
]


def make_documents_table(rows: Iterable[tuple], lang: str | None = "xx") -> pa.Table:
    """Build a table from (id, text[, lang]) rows, adding extra columns with conflicting names."""
    rows = [(*row, lang)[:3] for row in rows]
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.array([row[2] for row in rows], pa.string()),
            "n_chars": pa.array([len(row[1] or "") for row in rows], pa.int64()),
            **{
                name: pa.array([name] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
    )


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "xx"
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows, lang)).coalesce(3)


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_reference_sql(sql: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name, table in tables.items():
        connection.register(name, table)
    return connection.sql(sql)


def with_edge_case_rows(sample: pa.Table) -> list[tuple]:
    """Return the edge-case rows followed by the sample's texts with new ids."""
    return [*EDGE_CASE_ROWS, *enumerate(sample["text"].to_pylist(), 100)]
