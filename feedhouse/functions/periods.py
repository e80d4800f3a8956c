"""Reporting periods derived from a run-time column.

Each function takes a ``timestamp_ntz`` column ``t`` (wall clock, no zone) and
returns a struct ``(target, period_start, period_end)``; every end is the last
microsecond of its last unit.  Because they are column expressions a single
job can derive the periods of a whole run calendar at once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedhouse.functions.text import col_of

WEEKDAYS = ("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY")
# Business hours of the hourly report: the run in the overnight hour reports
# from the evening close of the previous day to the morning open.
OVERNIGHT_RUN_HOUR = 8
EVENING_CLOSE_HOUR = 19
MORNING_OPEN_HOUR = 7


def _start_of(d) -> Column:
    """date -> timestamp_ntz at 00:00."""
    return col_of(d).cast("timestamp_ntz")


def _hour_of(date_col, hour) -> Column:
    d = col_of(date_col)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour) if isinstance(hour, int) else hour,
                                F.lit(0), F.lit(0))


def _trunc_hour(t) -> Column:
    t = col_of(t)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def _period(target, start, end_exclusive) -> Column:
    return F.struct(target.alias("target"), start.alias("period_start"),
                    (end_exclusive - F.expr("INTERVAL 1 MICROSECOND")).alias("period_end"))


def _minus_months(t, n: int) -> Column:
    return col_of(t) - F.make_ym_interval(F.lit(0), F.lit(n))


def period_half_year(t) -> Column:
    """Last completed half-year (April-September or October-March)."""
    t = col_of(t)
    y, m = F.year(t), F.month(t)
    start = (F.when((m >= 4) & (m <= 9), F.make_date(y - 1, F.lit(10), F.lit(1)))
             .when(m >= 10, F.make_date(y, F.lit(4), F.lit(1)))
             .otherwise(F.make_date(y - 1, F.lit(4), F.lit(1))))
    end_excl = F.add_months(start, 6)
    return _period(_start_of(start), _start_of(start), _start_of(end_excl))


def period_quarter(t) -> Column:
    """The calendar quarter holding ``t`` minus one month."""
    target = _minus_months(t, 1)
    start = F.trunc(F.to_date(target), "quarter")
    return _period(target, _start_of(start), _start_of(F.add_months(start, 3)))


def period_month(t) -> Column:
    """The previous calendar month."""
    target = _minus_months(t, 1)
    start = F.trunc(F.to_date(target), "month")
    return _period(target, _start_of(start), _start_of(F.add_months(start, 1)))


def period_week(t, first_day: str = "MONDAY") -> Column:
    """The previous seven-day week starting on ``first_day``."""
    first = WEEKDAYS.index(first_day.upper())
    target = col_of(t) - F.expr("INTERVAL 7 DAYS")
    d = F.to_date(target)
    start = F.date_sub(d, F.pmod(F.weekday(d) - F.lit(first), F.lit(7)))
    return _period(target, _start_of(start), _start_of(F.date_add(start, 7)))


def period_day(t) -> Column:
    """Yesterday; on a Monday, Friday to Sunday with Monday 00:00 as target."""
    t = col_of(t)
    d = F.to_date(t)
    monday = F.weekday(d) == 0
    start = F.when(monday, F.date_sub(d, 3)).otherwise(F.date_sub(d, 1))
    target = F.when(monday, _start_of(d)).otherwise(t - F.expr("INTERVAL 1 DAY"))
    return _period(target, _start_of(start), _start_of(d))


def period_hour(t) -> Column:
    """The hour holding ``t`` minus two hours; the overnight span in the 08 hour."""
    t = col_of(t)
    d = F.to_date(t)
    overnight = F.hour(t) == OVERNIGHT_RUN_HOUR
    night_start = _hour_of(F.date_sub(d, 1), EVENING_CLOSE_HOUR)
    night_end = _hour_of(d, MORNING_OPEN_HOUR)
    back = _trunc_hour(t - F.expr("INTERVAL 2 HOURS"))
    start = F.when(overnight, night_start).otherwise(back)
    end_excl = F.when(overnight, night_end).otherwise(back + F.expr("INTERVAL 1 HOUR"))
    target = F.when(overnight, night_start).otherwise(_trunc_hour(t))
    return _period(target, start, end_excl)


_UNIT_STEP = {
    "year": "INTERVAL 1 YEAR", "quarter": "INTERVAL 3 MONTHS", "month": "INTERVAL 1 MONTH",
    "week": "INTERVAL 7 DAYS", "day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR",
}


def period_current(t, unit: str = "year", start_override=None, end_override=None) -> Column:
    """The current unit holding ``t``; explicit start and end win when given."""
    unit = unit.lower()
    t = col_of(t)
    if unit == "hour":
        start = _trunc_hour(t)
    elif unit == "week":
        d = F.to_date(t)
        start = _start_of(F.date_sub(d, F.weekday(d)))
    else:
        start = _start_of(F.trunc(F.to_date(t), unit))
    end_excl = start + F.expr(_UNIT_STEP[unit])
    period = _period(start, start, end_excl)
    if start_override is not None and end_override is not None:
        s = F.lit(start_override).cast("timestamp_ntz")
        e = F.lit(end_override).cast("timestamp_ntz")
        period = F.struct(s.alias("target"), s.alias("period_start"), e.alias("period_end"))
    return period


FREQUENCIES = {
    "half_year": period_half_year, "quarter": period_quarter, "month": period_month,
    "week": period_week, "day": period_day, "hour": period_hour,
}


def period_for(t, frequency: str, first_day: str = "MONDAY") -> Column:
    """Dispatch on a report frequency; any other unit is the current one."""
    f = frequency.lower()
    if f == "week":
        return period_week(t, first_day)
    if f in FREQUENCIES:
        return FREQUENCIES[f](t)
    return period_current(t, f)
