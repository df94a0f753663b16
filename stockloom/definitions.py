"""Reference queries in DuckDB SQL that define the expected output of each job.

Each domain package keeps its queries in a `sql` directory. They favour obvious correctness over
performance, use the default settings, and serve as the test oracle for the Spark jobs. A query
can reference staging tables and other reference queries by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the raw SQL of every reference query, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the queries that `sql` transitively depends on, in topological order."""
    dependencies: dict[str, None] = {}
    for name in _TABLE_REFERENCE_PATTERN.findall(sql):
        if name in statements() and name not in dependencies:
            dependencies |= dict.fromkeys(
                [*resolve_dependencies(statements()[name]), name]
            )
    return list(dependencies)


def build_standalone_sql(name: str) -> str:
    """Build the named query with its dependencies inlined, so it reads only staging tables."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(sql: str) -> str:
    """Prepend the reference queries that `sql` depends on as CTEs."""
    ctes = (
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in resolve_dependencies(sql)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({sql})"
