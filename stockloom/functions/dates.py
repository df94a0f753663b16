"""Date string parsing, date keys and week arithmetic.

Weeks start on Monday unless overridden by `first_weekday` (0 is Monday).
All functions are independent of the session time zone and ANSI mode.
"""

from calendar import MONDAY, monthrange
from datetime import date, timedelta

from stockloom.functions.sql import all_of, literal

# Sentinel values that the source systems use for a missing date.
UNDATED = date(1, 1, 1)
LEGACY_UNDATED = date(1753, 1, 1)

# Partition value for rows without a valid date in tables partitioned by month.
UNDATED_MONTH = 0

# Earlier dates are placeholders, not real business dates.
EARLIEST_REAL_DATE = date(1900, 1, 1)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_date(text: str) -> str:
    """Parse `text` strictly as yyyy-MM-dd, returning null if it is invalid.

    A plain cast would also accept padding, a missing day or a trailing time.
    """
    return (
        f"CASE WHEN {text} RLIKE {literal(_ISO_DATE)} THEN try_cast({text} AS date) END"
    )


def parse_calendar_date(text: str) -> str:
    """Parse `text` as day/month/year or yyyy-MM-dd, returning null if it is invalid."""
    day_first = f"try_cast(array_join(reverse(split({text}, '/')), '-') AS date)"
    return (
        f"if({text} RLIKE {literal(_DAY_FIRST_DATE)}, {day_first}, {parse_date(text)})"
    )


def is_date_between(
    text: str, first: date | None = None, last: date | None = None
) -> str:
    """Check that `text` is a valid date within the given inclusive bounds.

    ISO dates sort lexicographically, so the bounds are applied to the raw string. This lets
    Parquet predicate pushdown skip row groups.
    """
    conditions = []
    if first:
        conditions.append(f"{text} >= {literal(first.isoformat())}")
    if last:
        conditions.append(f"{text} <= {literal(last.isoformat())}")
    return all_of([*conditions, f"{parse_date(text)} IS NOT NULL"])


def hour_start(date_text: str, time_text: str) -> str:
    """Truncate a date and HH:mm:ss time to an hourly timestamp_ntz; null if either is invalid."""
    hour = f"try_cast(left({time_text}, 2) AS int)"
    midnight = f"CAST({parse_date(date_text)} AS timestamp_ntz)"
    return (
        f"CASE WHEN {time_text} RLIKE {literal(_TIME_OF_DAY)} "
        f"THEN {midnight} + make_dt_interval(0, {hour}) END"
    )


def month_id(day: str) -> str:
    """Convert a date to an integer yyyyMM key."""
    return f"(year({day}) * 100 + month({day}))"


def partition_month(text: str) -> str:
    """Return the `month_id` of a date string, or `UNDATED_MONTH` if it is invalid."""
    return f"coalesce({month_id(parse_date(text))}, {UNDATED_MONTH})"


def date_id(day: str) -> str:
    """Convert a date to an integer yyyyMMdd key."""
    return f"CAST({month_id(day)} * 100 + day({day}) AS bigint)"


def date_of_id(number: str) -> str:
    """Convert an integer yyyyMMdd key to a date."""
    return f"make_date({number} div 10000, {number} div 100 % 100, {number} % 100)"


def week_start(day: str, first_weekday: int = MONDAY) -> str:
    """Return the first day of the week containing `day`."""
    return f"date_sub({day}, pmod(weekday({day}) - {first_weekday}, 7))"


def month_start(day: str) -> str:
    """Return the first day of the month containing `day`."""
    return f"trunc({day}, 'month')"


def financial_year(day: str, start_month: int) -> str:
    """Return the calendar year in which the financial year containing `day` ends."""
    return f"year(add_months({day}, {(13 - start_month) % 12}))"


def financial_month(day: str, start_month: int) -> str:
    """Return the month of the financial year, from 1 to 12."""
    return f"(pmod(month({day}) - {start_month}, 12) + 1)"


def days_since(day: str, as_of: date) -> str:
    """Count the days from `day` to `as_of`; negative if `day` is later."""
    return f"datediff({literal(as_of)}, {day})"


def weeks_since(day: str, as_of: date, first_weekday: int = MONDAY) -> str:
    """Count week boundaries crossed from `day` to `as_of`; consecutive days may cross one."""
    days = days_since(
        week_start(day, first_weekday), start_of_week(as_of, first_weekday)
    )
    return f"CAST({days} div 7 AS int)"


def id_of_date(day: date) -> int:
    """Convert a Python date to an integer yyyyMMdd key."""
    return day.year * 10_000 + day.month * 100 + day.day


def start_of_week(day: date, first_weekday: int = MONDAY) -> date:
    """Return the first day of the week containing a Python date."""
    return day - timedelta(days=(day.weekday() - first_weekday) % 7)


def end_of_week(day: date, first_weekday: int = MONDAY) -> date:
    """Return the last day of the week containing a Python date."""
    return start_of_week(day, first_weekday) + timedelta(days=6)


def one_month_after(day: date) -> date:
    """Add one month to a Python date, clamping to the last day of a shorter month."""
    year = day.year + day.month // 12
    month = day.month % 12 + 1
    return date(year, month, min(day.day, monthrange(year, month)[1]))


def weekly_dates(weekday: int, first: date, last: date) -> list[date]:
    """List every date within the inclusive bounds that falls on `weekday` (0 is Monday)."""
    start = first + timedelta(days=(weekday - first.weekday()) % 7)
    return [
        start + timedelta(days=offset)
        for offset in range(0, (last - start).days + 1, 7)
    ]
