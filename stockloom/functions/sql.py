"""Helpers for building SQL literals, lists, predicates and window clauses."""

from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal

Scalar = str | bool | int | float | Decimal | date | None

PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# The dollar sign is escaped so that Spark does not substitute ${...} inside a value.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal. All arguments embedded in SQL must use this."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value}' AS double)"
        case Decimal():
            return f"{value:f}BD"
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated argument list."""
    return ", ".join(expressions)


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate. Evaluates to false if `values` is empty."""
    in_list = comma_separated(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_not_null(expressions: Iterable[str]) -> str:
    """Build a predicate that is true when every expression is non-null."""
    return all_of(f"{expression} IS NOT NULL" for expression in expressions)


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause for a window function."""
    partition_by = (
        f"PARTITION BY {comma_separated(partition_cols)}" if partition_cols else ""
    )
    order_by = f"ORDER BY {comma_separated(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"
