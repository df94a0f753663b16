"""Arithmetic on quantities and money. Sums and products are exact; only ratios are doubles."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockloom.functions import precise

# Decimal types for a staged quantity or price, a sum, a quantity times a price, and a reported mean.
AMOUNT = "decimal(18,4)"
TOTAL = "decimal(28,4)"
VALUE = "decimal(38,8)"
MEAN = "decimal(28,2)"


def cast_to_total(expression: str) -> str:
    """Cast an expression to the decimal type used for reported totals."""
    return f"CAST({expression} AS {TOTAL})"


def or_zero(expression: str) -> str:
    """Replace null with zero."""
    return f"coalesce({expression}, 0)"


def total(expression: str) -> str:
    """Sum an expression across rows, returning null if there are no non-null values."""
    return cast_to_total(f"sum({expression})")


def sum_or_zero(expression: str) -> str:
    """Sum an expression across rows, returning zero if there are no non-null values."""
    return cast_to_total(or_zero(f"sum({expression})"))


def extended(quantity: str, unit_amount: str) -> str:
    """Multiply a quantity by a unit cost or price, preserving all eight decimal places.

    Spark reduces the scale of a product whose precision exceeds 38. Narrowing the quantity to
    15 integer digits first keeps the product exact. Higher-scale inputs are rounded to the four
    decimal places they are displayed with.
    """
    return f"CAST(CAST({quantity} AS decimal(19,4)) * CAST({unit_amount} AS {AMOUNT}) AS {VALUE})"


def round_to_two_places(expression: str) -> str:
    """Round to two decimal places, with ties away from zero."""
    return f"CAST(round({expression}, 2) AS {MEAN})"


def to_whole_number(expression: str) -> str:
    """Round to an integer, with ties away from zero. A plain cast would truncate."""
    return f"CAST(round({expression}) AS bigint)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless the denominator is positive."""
    return (
        f"CASE WHEN {denominator} > 0 "
        f"THEN CAST({numerator} AS double) / CAST({denominator} AS double) END"
    )


class DecimalArithmetic(NamedTuple):
    """Expression builders for exact arithmetic at a given decimal scale.

    Attributes:
        total: Aggregate sum of the terms, minus an optional `less` term. Rows with a null term
            are skipped. `times` is an optional integer weight for each row.
        mean: Aggregate mean of a small number of totals, rounded once to two decimal places.
        product: A quantity times a unit cost or price.
        total_value: Aggregate sum of `product` values.
        extended: A total quantity times a unit cost or price.
        added: Row-wise sum of totals, minus any totals in `less`.
        magnitude: Absolute value of a total.
    """

    total: Callable[..., str]
    mean: Callable[[str], str]
    product: Callable[[str, str], str]
    total_value: Callable[[str], str]
    extended: Callable[[str, str], str]
    added: Callable[..., str]
    magnitude: Callable[[str], str]


def _signed_sum(terms: Sequence[str], less: Sequence[str]) -> str:
    return " + ".join(terms) + "".join(f" - {term}" for term in less)


def _weighted_total(
    *terms: str, less: str | None = None, times: str | None = None
) -> str:
    row_sum = _signed_sum(terms, [less] if less else [])
    return total(f"({row_sum}) * ({times})" if times else row_sum)


def _precise_mean(amount: str) -> str:
    # Rounding ties occur only when the total is a multiple of 0.005, so four decimal places suffice.
    truncated_total = precise.truncate_to_four_places(precise.total(amount))
    return round_to_two_places(f"try_divide({truncated_total}, int(count({amount})))")


SCALE_4_ARITHMETIC = DecimalArithmetic(
    total=_weighted_total,
    mean=lambda amount: round_to_two_places(f"avg({amount})"),
    product=lambda quantity, unit_amount: f"{quantity} * {unit_amount}",
    total_value=lambda value: f"CAST(sum({value}) AS {VALUE})",
    extended=extended,
    added=lambda *terms, less=(): cast_to_total(_signed_sum(terms, less)),
    magnitude=lambda amount: f"abs({amount})",
)
SCALE_20_ARITHMETIC = DecimalArithmetic(
    total=precise.total,
    mean=_precise_mean,
    product=precise.product,
    total_value=precise.total,
    extended=precise.product,
    added=precise.added,
    magnitude=precise.magnitude,
)


def select_arithmetic(df: DataFrame, *amount_columns: str) -> DecimalArithmetic:
    """Select the arithmetic that preserves the full scale of the given columns."""
    column_types = dict(df.dtypes)
    return (
        SCALE_20_ARITHMETIC
        if precise.PRECISE_DECIMAL in map(column_types.get, amount_columns)
        else SCALE_4_ARITHMETIC
    )


def exact_total(df: DataFrame, amount: str) -> str:
    """Sum a column across rows, preserving its scale."""
    return select_arithmetic(df, amount).total(amount)


def negated_total(df: DataFrame, amount: str) -> str:
    """Return the negated `exact_total`. Spark's unary minus would round to 34 digits."""
    return select_arithmetic(df, amount).total(less=amount)
