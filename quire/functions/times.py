"""Parsing of the submission-time text found in questionnaire exports.

Two forms occur: ISO-like ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of
one to three digits, and ``M d yyyy H:mm:ss`` with unpadded numbers.  The text
is matched against each form, its fields are extracted, and the timestamp is
built with ``try_make_timestamp_ntz`` so impossible dates give null instead of
an error, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.binding import bind

ISO_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]{1,3})?\z"
MDY_FORM = r"^([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-5][0-9])\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(parts: Column) -> Column:
    def num(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    seconds = F.concat(F.try_element_at(parts, F.lit(6)), F.lit("."),
                       F.coalesce(F.try_element_at(parts, F.lit(7)), F.lit("0"))).cast("decimal(9,6)")
    return F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)


def _mdy(parts: Column) -> Column:
    def num(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).cast("int")

    seconds = F.try_element_at(parts, F.lit(6)).cast("decimal(9,6)")
    return F.try_make_timestamp_ntz(num(3), num(1), num(2), num(4), num(5), seconds)


def parse_submission_time(c) -> Column:
    """Timestamp (without zone) for either export form; null when the text fits neither.

    The text is checked against each form; its digit groups are extracted once
    and the timestamp is built from them (the lambdas see only those groups,
    never an outer column, so the expression is safe under any alias).
    """
    text = _col(c)
    parts = F.regexp_extract_all(text, F.lit("([0-9]+)"), 1)
    return (F.when(text.rlike(ISO_FORM), bind(parts, _iso))
            .when(text.rlike(MDY_FORM), bind(parts, _mdy))
            .otherwise(F.lit(None).cast("timestamp_ntz")))
