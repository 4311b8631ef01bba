"""Column expressions that type the raw text of landed order lines.

Every rule here is a plain Spark SQL expression, so it runs inside whole-stage
code generation and needs no Python worker. The rules are deliberately strict
and independent of row order: a value either matches an explicit pattern or it
is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names a landed file's header must contain, exactly as written.
REQUIRED_HEADER_NAMES = ("Order Date", "Sales")

# Accepted amount text: optional sign, digits with an optional fraction (or a
# point and digits alone), optional exponent.
AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date text: month/day/four-digit year, or ISO year-month-day.
US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters counted as surrounding white space.
WHITE_SPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column | str) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def series_key(c: Column | str) -> Column:
    """Case- and padding-insensitive series key: trimmed and lower-cased."""
    return F.lower(trim_ws(c))


def parse_order_date(c: Column | str) -> Column:
    """Type order-date text as midnight of that day, or null when unusable.

    Accepts ``M/d/yyyy`` (one- or two-digit month and day) and ``yyyy-MM-dd``
    after trimming; the day must exist in the calendar. Any other text,
    including two-digit years and day-first dates whose month exceeds 12, is
    null. Years far from the business range are kept.
    """
    s = trim_ws(c)
    # The shape checks keep the rule strict (four-digit years, two-digit ISO
    # fields); Spark's strict date parser then rejects impossible days.
    day = (
        F.when(s.rlike(US_DATE_PATTERN), F.try_to_date(s, "M/d/yyyy"))
        .when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
    )
    return day.cast("timestamp_ntz")


def parse_amount(c: Column | str) -> Column:
    """Type amount text as a double, or null when it is not a plain number.

    Currency signs, thousands separators, decimal commas, type suffixes such
    as ``12d``, ``NaN`` and infinities are all unusable. Negative amounts
    (refunds and corrections) stay negative.
    """
    s = trim_ws(c)
    return F.when(s.rlike(AMOUNT_PATTERN), s.cast("double"))


def amount_or_zero(c: Column | str) -> Column:
    """The amount rule of a clean load: unusable amounts become 0."""
    return F.coalesce(parse_amount(c), F.lit(0.0))


def normalize_name(name: str) -> str:
    """SQL-style column name: lower case, space and hyphen to ``_``, no dots."""
    return name.lower().replace(" ", "_").replace("-", "_").replace(".", "")


def normalize_name_expr(c: Column | str) -> Column:
    """:func:`normalize_name` as a column expression over header text."""
    return F.translate(F.lower(_col(c)), " -.", "__")


def header_names(header: Column | str) -> Column:
    """Raw header split on commas, nothing trimmed."""
    return F.split(_col(header), ",", -1)


def header_has(header: Column | str, name: str) -> Column:
    """True when the comma-split header holds ``name`` exactly."""
    return F.array_contains(header_names(header), F.lit(name))
