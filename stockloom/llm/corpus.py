"""Shared conventions and query plan helpers for the corpus operators.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Extra columns are allowed.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom import limits
from stockloom.operators.relational import project

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sampling first filters to this multiple of the target size, then applies the limit.
OVERSAMPLING_FACTOR = 1.25


def ascii_lower(text: str) -> str:
    """Return a SQL expression that lowercases only the ASCII letters A-Z."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def held_out(num_folds: int, test_fold: int = 2) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to the test fold. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(test_fold)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return select_with_original_row(docs).drop("original")


def select_with_original_row(docs: DataFrame) -> DataFrame:
    """Like `select_id_and_text`, plus the input row as struct `original` to avoid name clashes."""
    return project(
        docs, doc_id="bigint(doc_id)", text="coalesce(text, '')", original="struct(*)"
    )


def project_with_barrier(
    rows: DataFrame, /, *columns: str, **computed: str
) -> DataFrame:
    """Like `project`, but stop the optimizer from inlining costly expressions in later filters."""
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in computed.items()
    )
    return rows.selectExpr(*columns, f"inline(array(named_struct({fields})))")


def uniform_hash(*columns: str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def bounded_sample(rows: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, selected by hashing `hash_cols`."""
    fraction = OVERSAMPLING_FACTOR * size / max(rows.count(), 1)
    return (
        rows.filter(uniform_hash(*hash_cols) < fraction)
        .orderBy(uniform_hash(*hash_cols))
        .limit(size)
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is within the broadcast limit."""
    return (
        F.broadcast(rows)
        if row_count <= limits.MAX_BROADCAST_KEYS.of(rows.sparkSession) // 4
        else rows
    )
