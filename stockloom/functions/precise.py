"""SQL expression builders for exact arithmetic on decimal(38,20) amounts.

These amounts use Spark's full 38-digit precision, so Spark rounds a sum of two to scale 19 and a
product to scale 6. To avoid this, each amount is split into three integer *limbs*: the integer part
and the first and second ten fractional digits. Limbs are added and multiplied exactly, then
recombined. Splitting is slow, so smaller amounts are added in a narrower type, which is also exact.

A result with more than 18 integer digits fails the job, regardless of ANSI mode.
"""

from collections.abc import Sequence

from stockloom.functions.sql import all_of, literal, all_not_null

PRECISE_DECIMAL = "decimal(38,20)"

_SCALE_10_FACTOR = f"{10**10}BD"
_SCALE_20_FACTOR = f"{10**20}BD"
_OVERFLOW_MESSAGE = literal("an amount needs more than 18 whole digits")
_INTEGER_DIGITS = 18
# A native sum of fewer than 10**11 amounts with this many integer digits cannot overflow.
_SUMMED_DIGITS = 7


def product(left: str, right: str) -> str:
    """Multiply two amounts, rounding once to scale 20 (half away from zero).

    Limbs have the same sign as their amount, so all partial products share a sign. None can
    overflow unless the result does, and truncating the lowest digits never affects the rounding.
    """
    (a2, a1, a0), (b2, b1, b0) = _split_into_limbs(left), _split_into_limbs(right)
    low_order = f"{a1} * {b0} + {a0} * {b1} + {a0} * {b0} div {_SCALE_10_FACTOR}"
    rounded = f"round(CAST({low_order} AS decimal(21,0)) * 0.0000000001BD)"
    unscaled = f"""{a2} * {b2} * {_SCALE_20_FACTOR} + ({a2} * {b1} + {a1} * {b2}) * {_SCALE_10_FACTOR}
        + {a2} * {b0} + {a1} * {b1} + {a0} * {b2} + {rounded}"""
    return _amount_from_unscaled(unscaled, all_not_null([left, right]))


def added(*terms: str, less: Sequence[str] = ()) -> str:
    """Add `terms` and subtract `less` within a row. The result is null if any operand is null."""
    limb_sum = _joined(*_sum_integer_and_fraction(terms, less))
    # Each addition increases the result type's precision by one digit.
    digits = _INTEGER_DIGITS - len(terms) - len(less)
    if digits < 1 or not terms:
        return limb_sum
    addends, subtrahends = (
        [_narrowed(term, digits) for term in side] for side in (terms, less)
    )
    native_sum = " - ".join([" + ".join(addends), *subtrahends])
    all_fit = all_of(_fits_in_digits(term, digits) for term in (*terms, *less))
    return f"if({all_fit}, CAST({native_sum} AS {PRECISE_DECIMAL}), {limb_sum})"


def magnitude(amount: str) -> str:
    """Return the absolute value of an amount, casting through a string to avoid rounding."""
    return f"CAST(trim(LEADING '-' FROM string({amount})) AS {PRECISE_DECIMAL})"


def total(*terms: str, less: str | None = None, times: str | None = None) -> str:
    """Sum `terms` minus `less` over rows with no null operand; null if there are no such rows.

    `times` is an integer row weight and may be negative. Integer and fractional parts are summed
    separately with spare precision, so row order cannot cause an intermediate overflow when the
    final total fits. Without `times`, only large amounts need to be split.
    """
    subtrahends = [less] if less else []
    if times:
        parts = _sum_integer_and_fraction(terms, subtrahends)
        return _joined(*(f"sum({part} * ({times}))" for part in parts))
    split_terms = [_split_large_amount(term) for term in terms]
    split_terms += [
        [f"(-{part})" for part in _split_large_amount(term)] for term in subtrahends
    ]
    large_sum, small_sum = (
        f"sum({' + '.join(parts)})" for parts in zip(*split_terms, strict=True)
    )
    integer, fraction = _sum_integer_and_fraction([small_sum], [])
    combined = _amount_from_parts(f"({large_sum} + {integer})", fraction, "true")
    return f"if({large_sum} != 0, {combined}, CAST({small_sum} AS {PRECISE_DECIMAL}))"


def cast_to_precise(number: str) -> str:
    """Cast a number with a scale of at most 20 to decimal(38,20), failing on overflow."""
    return _check_overflow(
        f"try_cast({number} AS {PRECISE_DECIMAL})", f"{number} IS NOT NULL"
    )


def truncate_to_four_places(amount: str) -> str:
    """Truncate an amount to four decimal places, leaving spare precision for division."""
    integer, high, _ = _split_into_limbs(amount)
    return f"(CAST({integer} * 10000 + {high} div 1000000 AS decimal(22,0)) * 0.0001BD)"


def _fits_in_digits(amount: str, digits: int) -> str:
    # Spark's abs would round to 34 digits.
    return f"({amount}) > -{10**digits}BD AND ({amount}) < {10**digits}BD"


def _narrowed(amount: str, digits: int) -> str:
    return f"CAST({amount} AS decimal({digits + 20},20))"


def _split_large_amount(amount: str) -> list[str]:
    """Return the integer and fractional parts of a large amount, otherwise zero and the amount."""
    fits = _fits_in_digits(amount, _SUMMED_DIGITS)
    integer = f"CAST(if({fits}, 0L, ({amount}) div 1BD) AS decimal(20,0))"
    remainders = (
        _narrowed(part, _SUMMED_DIGITS) for part in (amount, f"({amount}) % 1BD")
    )
    return [integer, f"if({fits}, {', '.join(remainders)})"]


def _sum_integer_and_fraction(
    terms: Sequence[str], less: Sequence[str]
) -> tuple[str, str]:
    """Return the signed sums of the integer parts and of the fractions (in units of 1E-20)."""
    limbs = [_split_into_limbs(term) for term in terms]
    limbs += [[f"(-{limb})" for limb in _split_into_limbs(term)] for term in less]
    integer_sum = " + ".join(integer for integer, _, _ in limbs)
    fraction_sum = " + ".join(
        f"{high} * {_SCALE_10_FACTOR} + {low}" for _, high, low in limbs
    )
    return f"({integer_sum})", f"({fraction_sum})"


def _joined(integer_sum: str, fraction_sum: str) -> str:
    integer = f"({integer_sum} + {fraction_sum} div {_SCALE_20_FACTOR})"
    return _amount_from_parts(
        integer, f"{fraction_sum} % {_SCALE_20_FACTOR}", f"{integer_sum} IS NOT NULL"
    )


def _amount_from_parts(integer: str, fraction: str, has_value: str) -> str:
    # A fraction of the opposite sign can bring an integer part of 10**18 back within range.
    borrow = f"int(sign({integer}))"
    fraction = f"({fraction} + {borrow} * {_SCALE_20_FACTOR})"
    return _amount_from_unscaled(
        f"({integer} - {borrow}) * {_SCALE_20_FACTOR} + {fraction}", has_value
    )


def _split_into_limbs(amount: str) -> list[str]:
    high = f"({amount}) % 1BD * {_SCALE_10_FACTOR}"
    parts = amount, high, f"{high} % 1BD * {_SCALE_10_FACTOR}"
    # Casting to bigint would also truncate, but fails on a zero that was widened to scale 20.
    return [f"CAST(({part}) div 1BD AS decimal(38,0))" for part in parts]


def _amount_from_unscaled(unscaled: str, has_value: str) -> str:
    """Convert an unscaled integer to an amount. Only a string cast rescales it losslessly."""
    return _check_overflow(
        f"CAST(concat(string({unscaled}), 'E-20') AS {PRECISE_DECIMAL})", has_value
    )


def _check_overflow(amount: str, has_value: str) -> str:
    return (
        f"coalesce({amount}, if({has_value}, raise_error({_OVERFLOW_MESSAGE}), NULL))"
    )
