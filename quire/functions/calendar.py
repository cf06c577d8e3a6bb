"""Calendar keys and calendar arithmetic for timestamps without a time zone.

Months are grouped and ordered by their first day (a date), never by the
two-digit ``yy-MM`` label, which sorts 2000 before 1999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000
# An interval month counts as thirty days when a calendar gap becomes seconds.
DAYS_PER_INTERVAL_MONTH = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def yy_mm(day) -> Column:
    """Two-digit year, dash, two-digit month (a label only)."""
    return F.date_format(_col(day), "yy-MM")


def weekday_index(ts) -> Column:
    """ISO weekday number: Monday 1 ... Sunday 7."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


# English weekday names, Monday first, as the reports print them.
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def weekday_name_of_index(idx) -> Column:
    """Weekday name for an ISO weekday number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, _col(idx).cast("int"))


def week_of_month(ts) -> Column:
    """Week of the month where days 1-7 are week 1 (up to week 5)."""
    return (F.floor((F.dayofmonth(_col(ts)) - 1) / 7) + 1).cast("int")


def month_number(ts) -> Column:
    """Months since year zero: 12 * year + month."""
    ts = _col(ts)
    return (F.year(ts) * 12 + F.month(ts)).cast("long")


def month_of_number(n) -> Column:
    """First day of the month whose ``month_number`` is ``n``, as a date."""
    n = _col(n)
    return F.make_date(F.floor((n - 1) / 12).cast("int"), (F.pmod(n - 1, F.lit(12)) + 1).cast("int"), F.lit(1))


def local_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone, read from its own fields.

    Only the date and the wall-clock fields are used, so the result does not
    depend on the session time zone or its daylight-saving rules.
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("long")
    clock = F.hour(ts).cast("long") * 3_600_000_000 + F.minute(ts).cast("long") * 60_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock + seconds


# Offset that maps every bigint id onto 0 .. 2^64 - 1, and the factor that keeps
# it below the time part of an ordering key.
_ID_OFFSET = 2 ** 63
_ID_SPAN = 10 ** 20


def time_then_id_key(ts, id_col) -> Column:
    """One decimal(38,0) that orders like (timestamp, id), for min/max in a hash aggregate.

    A (timestamp, id) struct would force Spark's sort-based aggregate, because
    a struct cannot sit in the hash aggregate's buffer; a decimal can.  The key
    is local_micros(ts) * 10^20 + (id + 2^63), exact for every bigint id and
    every timestamp of years 1-9999.
    """
    micros = local_micros(ts).cast("decimal(38,0)")
    shifted = _col(id_col).cast("decimal(38,0)") + F.lit(str(_ID_OFFSET)).cast("decimal(38,0)")
    return micros * F.lit(str(_ID_SPAN)).cast("decimal(38,0)") + shifted


def month_offset_micros(ts) -> Column:
    """Microseconds elapsed since the start of the timestamp's own month."""
    ts = _col(ts)
    start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("MICROSECOND", start, ts)


def month_length_micros(ts) -> Column:
    """Length of the timestamp's month in microseconds."""
    return (F.dayofmonth(F.last_day(_col(ts))).cast("long")
            * (SECONDS_PER_DAY * MICROS_PER_SECOND))


def elapsed_micros(start, end) -> Column:
    """Exact elapsed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def calendar_gap_parts(start, end) -> tuple[Column, Column]:
    """Whole months and remaining microseconds from ``start`` to ``end``.

    The months are the difference of ``12 * year + month``; the rest is the
    difference of the two offsets into their own months.  A negative rest
    borrows one month, adding the length of ``start``'s month, which is how a
    calendar age such as "1 month 1 day" from 31 January to 1 March arises.
    """
    start, end = _col(start), _col(end)
    m0 = month_number(end) - month_number(start)
    r0 = month_offset_micros(end) - month_offset_micros(start)
    borrow = r0 < 0
    months = F.when(borrow, m0 - 1).otherwise(m0)
    rest = F.when(borrow, r0 + month_length_micros(start)).otherwise(r0)
    return months, rest


def interval_month_micros() -> Column:
    """One interval month (thirty days) in microseconds."""
    return F.lit(DAYS_PER_INTERVAL_MONTH * SECONDS_PER_DAY * MICROS_PER_SECOND).cast("long")


def calendar_gap_micros(start, end) -> Column:
    """Calendar gap in microseconds with a month counted as thirty days."""
    months, rest = calendar_gap_parts(start, end)
    return months * interval_month_micros() + rest


def month_bounds(month: str) -> tuple[Column, Column]:
    """First instant of ``month`` ('YYYY-MM') and of the month after it."""
    year, mon = (int(p) for p in month.split("-"))
    nxt_year, nxt_mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    start = F.lit(f"{year:04d}-{mon:02d}-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{nxt_year:04d}-{nxt_mon:02d}-01 00:00:00").cast("timestamp_ntz")
    return start, end


def in_month(ts, month: str) -> Column:
    """True for times inside ``month``; a plain range, so it reaches the Parquet scan."""
    start, end = month_bounds(month)
    ts = _col(ts)
    return (ts >= start) & (ts < end)
