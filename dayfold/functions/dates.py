"""Date and time helpers.

Spark runs with ANSI mode on, where ``to_date`` and ``cast`` raise on bad
input.  Every parser here is a ``try_`` variant guarded by an exact layout
test, so malformed text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between year 0 (day 1 = 0001-01-01 proleptic, as counted by TO_DAYS) and 1970-01-01.
DAYS_TO_UNIX_EPOCH = 719528

# Percent-style date format specifiers and their Spark datetime-pattern equivalents.
PERCENT_FORMAT_PATTERNS = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%W": "EEEE",
    "%M": "MMMM",
    "%b": "MMM",
    "%a": "EEE",
    "%H": "HH",
    "%i": "mm",
    "%s": "ss",
    "%f": "SSSSSS",
}

_LAYOUT_REGEX = {
    "%Y": "[0-9]{4}",
    "%m": "[0-9]{2}",
    "%d": "[0-9]{2}",
    "%H": "[0-9]{2}",
    "%i": "[0-9]{2}",
    "%s": "[0-9]{2}",
}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spark_pattern(fmt: str) -> str:
    """Translate a percent-style format into a Spark pattern; literal text is quoted."""
    out: list[str] = []
    literal: list[str] = []
    i = 0

    def flush() -> None:
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'" if any(ch.isalpha() for ch in text) else text)
            literal.clear()

    while i < len(fmt):
        spec = fmt[i:i + 2]
        if fmt[i] == "%":
            if spec not in PERCENT_FORMAT_PATTERNS:
                raise ValueError(f"unsupported format specifier {spec!r}")
            flush()
            out.append(PERCENT_FORMAT_PATTERNS[spec])
            i += 2
        else:
            literal.append(fmt[i])
            i += 1
    flush()
    return "".join(out)


def _layout_regex(fmt: str) -> str:
    out = []
    i = 0
    while i < len(fmt):
        spec = fmt[i:i + 2]
        if fmt[i] == "%" and spec in _LAYOUT_REGEX:
            out.append(_LAYOUT_REGEX[spec])
            i += 2
        else:
            ch = fmt[i]
            out.append("\\" + ch if not ch.isalnum() else ch)
            i += 1
    return "^" + "".join(out) + "\\z"


def str_to_date(c: str | Column, fmt: str = "%Y-%m-%d") -> Column:
    """STR_TO_DATE: the text as a date when it has exactly ``fmt``'s layout and is a real day."""
    col = _c(c)
    return F.when(col.rlike(_layout_regex(fmt)), F.try_to_date(col, spark_pattern(fmt)))


def iso_date(c: str | Column) -> Column:
    """Exactly ``yyyy-mm-dd`` text as a date, else NULL (never an error).

    The layout test makes the fast text-to-date cast exact; ``try_cast``
    turns impossible days such as 2024-02-30 into NULL.
    """
    col = _c(c)
    return F.when(col.rlike(_layout_regex("%Y-%m-%d")), col.try_cast("date"))


def text_date(c: str | Column) -> Column:
    """A yyyy-mm-dd partition or folder value as a date; malformed text gives NULL, never an error."""
    return _c(c).try_cast("date")


def date_format(c: str | Column, fmt: str) -> Column:
    """DATE_FORMAT with percent specifiers, e.g. ``'%W, %M %d, %Y'``."""
    return F.date_format(_c(c), spark_pattern(fmt))


def day_of(c: str | Column) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_c(c))


def day_name(c: str | Column) -> Column:
    """Full English weekday name (Spark's ``dayname`` abbreviates)."""
    return F.date_format(_c(c), "EEEE")


def month_name(c: str | Column) -> Column:
    """Full English month name (Spark's ``monthname`` abbreviates)."""
    return F.date_format(_c(c), "MMMM")


def to_days(c: str | Column) -> Column:
    """TO_DAYS: days since year 0 (2025-04-14 gives 739720)."""
    return (F.unix_date(_c(c)) + F.lit(DAYS_TO_UNIX_EPOCH)).cast("int")


def from_days(n: str | Column) -> Column:
    """FROM_DAYS: the date of a TO_DAYS day number."""
    return F.date_from_unix_date((_c(n) - F.lit(DAYS_TO_UNIX_EPOCH)).cast("int"))


def sunday_week(c: str | Column) -> Column:
    """Week number with weeks starting on Sunday: (day_of_year + 7 - day_of_week) div 7."""
    d = _c(c)
    return ((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def iso_yearweek(c: str | Column) -> Column:
    """YEARWEEK in ISO mode: ISO week-year * 100 + ISO week."""
    d = _c(c)
    return (F.extract(F.lit("YEAROFWEEK"), d) * F.lit(100) + F.weekofyear(d)).cast("int")


def sunday_yearweek(c: str | Column) -> Column:
    """YEARWEEK with weeks starting on Sunday; days before a year's first Sunday belong to the year before."""
    d = _c(c)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    return (F.year(sunday) * F.lit(100) + F.floor((F.dayofyear(sunday) + F.lit(6)) / F.lit(7))).cast("int")


def weekday_monday0(c: str | Column) -> Column:
    """WEEKDAY: Monday 0 .. Sunday 6."""
    return ((F.dayofweek(_c(c)) + F.lit(5)) % F.lit(7)).cast("int")


def period(c: str | Column) -> Column:
    """The year-month period yyyymm of a date."""
    d = _c(c)
    return (F.year(d) * F.lit(100) + F.month(d)).cast("int")


def period_add(p: str | Column, months: int | Column) -> Column:
    """PERIOD_ADD: add months to a yyyymm period."""
    pc = _c(p)
    m = months if isinstance(months, Column) else F.lit(months)
    base = F.make_date((pc / 100).cast("int"), (pc % 100).cast("int"), F.lit(1))
    return F.date_format(F.add_months(base, m), "yyyyMM").cast("int")


def period_diff(a: str | Column, b: str | Column) -> Column:
    """PERIOD_DIFF: months from period b to period a."""
    ac, bc = _c(a), _c(b)
    return (((ac / 100).cast("int") - (bc / 100).cast("int")) * 12 + ac % 100 - bc % 100).cast("int")


def makedate(year: str | Column, day_of_year: int | Column) -> Column:
    """MAKEDATE: the n-th day of a year; NULL when n < 1."""
    n = day_of_year if isinstance(day_of_year, Column) else F.lit(day_of_year)
    return F.when(n > 0, F.date_add(F.make_date(_c(year).cast("int"), F.lit(1), F.lit(1)), (n - 1).cast("int")))


def time_of_day(c: str | Column) -> Column:
    """TIME(ts): the duration since midnight of the timestamp's day."""
    ts = _c(c)
    return ts - F.to_date(ts).cast("timestamp_ntz")


def duration_seconds(c: str | Column) -> Column:
    """TIME_TO_SEC: whole seconds of a day-time interval."""
    return _c(c).cast("long")


def duration_hour(c: str | Column) -> Column:
    """HOUR of a duration: whole hours, which may exceed 23."""
    return F.floor(F.abs(duration_seconds(c)) / F.lit(3600)).cast("int")


def duration_minute(c: str | Column) -> Column:
    """MINUTE of a duration (0 .. 59)."""
    return (F.floor(F.abs(duration_seconds(c)) / F.lit(60)) % F.lit(60)).cast("int")


def duration_second(c: str | Column) -> Column:
    """SECOND of a duration (0 .. 59)."""
    return (F.abs(duration_seconds(c)) % F.lit(60)).cast("int")


def duration_text(c: str | Column) -> Column:
    """TIME_FORMAT of a duration as hours, minutes and seconds: ``-26:03:04``."""
    sign = F.when(F.signum(_c(c)) < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.format_string("%02d:%02d:%02d", duration_hour(c), duration_minute(c), duration_second(c))
    return F.when(_c(c).isNotNull(), F.concat(sign, text))


def sec_to_time(n: str | Column) -> Column:
    """SEC_TO_TIME: a duration of n seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _c(n).cast("decimal(18,6)"))


def maketime(h: int, m: int, s: float) -> Column:
    """MAKETIME: a duration from hours, minutes and seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(h), F.lit(m), F.lit(s).cast("decimal(18,6)"))


def microsecond(c: str | Column) -> Column:
    """MICROSECOND: the fraction of the second in microseconds (0 .. 999999)."""
    return F.date_format(_c(c), "SSSSSS").cast("int")
