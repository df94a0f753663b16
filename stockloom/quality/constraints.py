"""Validation and enforcement of a table's declared constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.sql import comma_separated, literal
from stockloom.operators.merge import BATCH, VERSION
from stockloom.operators.relational import aggregate, project
from stockloom.sources.schemas import StagingTable


class DuplicateKeyError(Exception):
    """Raised when a key that must be unique occurs more than once."""


def length_violation_exprs(table: StagingTable) -> dict[str, str]:
    """Map each column with a maximum length to a SQL predicate matching values that exceed it."""
    return {
        name: f"length({name}) > {limit}" for name, limit in table.max_lengths.items()
    }


def constraint_violations(staged: DataFrame, table: StagingTable) -> DataFrame:
    """Count violations of each table constraint in a single scan of the staged rows.

    The rules are 'not_null' for the key and version columns, 'max_length' for length-limited
    strings, and 'unique_key', which counts the rows beyond the first for each key in each batch.
    """
    distinct_key_count = (
        f"count(DISTINCT struct({comma_separated([*table.key, BATCH])}))"
    )
    rules = [
        *(
            ("not_null", name, f"count_if({name} IS NULL)")
            for name in (*table.key, VERSION)
        ),
        *(
            ("max_length", name, f"count_if({predicate})")
            for name, predicate in length_violation_exprs(table).items()
        ),
        ("unique_key", "", f"count(*) - {distinct_key_count}"),
    ]
    result_structs = comma_separated(
        f"struct({literal(rule)} AS rule, {literal(name)} AS column_name, {count} AS violations)"
        for rule, name, count in rules
    )
    counts = project(
        staged, findings=f"array({result_structs})", rows_checked="count(*)"
    )
    return project(
        counts,
        f"{literal(table.name)} AS table_name",
        "inline(findings)",
        "rows_checked",
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise `DuplicateKeyError` with an example duplicate if `key` is not unique."""
    duplicate = (
        aggregate(df, key, occurrences="count(*)").filter("occurrences > 1").first()
    )
    if duplicate:
        raise DuplicateKeyError(f"key is not unique: {duplicate.asDict()}")
