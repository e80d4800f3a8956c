"""Column expressions for raw feed text: nulls, numbers and compact times.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value that are folded to null before staging.
NULL_TOKENS = ("None", "nan", "NaN", "nat", "NaT")

# A number as feeds write it: optional sign, digits with an optional
# fraction, optional exponent.  NaN, Infinity, separators and suffixes fail.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A plain decimal number: sign, digits and an optional fraction, no spaces.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
COMPACT_TS_PATTERN = r"^[0-9]{14}\z"
COMPACT_TS_FORMAT = "yyyyMMddHHmmss"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty field counts as missing; other text is kept exactly."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def fold_null_tokens(c) -> Column:
    """Exact null tokens and the empty string become null (nothing trimmed)."""
    c = col_of(c)
    return F.when(c.isin(*NULL_TOKENS) | (c == ""), F.lit(None).cast("string")).otherwise(c)


def numeric_value(c) -> Column:
    """The double value of numeric text (trimmed of spaces), else null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast("double"))


def is_numeric_text(c) -> Column:
    return F.coalesce(F.trim(col_of(c)).rlike(NUMERIC_PATTERN), F.lit(False))


def integer_value(c) -> Column:
    """Trimmed, optionally signed digits in the bigint range, else null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def digits_value(c) -> Column:
    """Trimmed unsigned digits as bigint, else null (run numbers)."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def plain_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """A plain decimal number cast to decimal(p, s) rounding half up, else null."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def numeric_decimal(c, precision: int = 18, scale: int = 2) -> Column:
    """Numeric text (exponent allowed, trimmed) as decimal(p, s), else null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(NUMERIC_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def compact_timestamp(c) -> Column:
    """Parse exactly 14 digits yyyyMMddHHmmss into timestamp_ntz.

    Impossible dates and times (Feb 30, hour 24, second 60) give null instead
    of an error, and the result does not depend on the session time zone.
    """
    c = col_of(c)

    def part(pos, length):
        return F.substring(c, pos, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2),
                                    part(11, 2), part(13, 2))
    return F.when(c.rlike(COMPACT_TS_PATTERN) & (part(13, 2) < 60), made)


def compact_text(ts) -> Column:
    """timestamp -> yyyyMMddHHmmss text."""
    return F.date_format(col_of(ts), COMPACT_TS_FORMAT)


def whole_seconds(ts) -> Column:
    """Cut a timestamp_ntz to whole seconds."""
    ts = col_of(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts))


def before_first(c, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when absent)."""
    return F.substring_index(col_of(c), sep, 1)


def ends_with_ci(c, *suffixes: str) -> Column:
    low = F.lower(col_of(c))
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | low.endswith(s.lower())
    return cond
