"""Fragments for the DuckDB statements that restate the analyses."""

from __future__ import annotations


def round_ratio(num: str, den: str, digits: int) -> str:
    """``num / den`` rounded half away from zero, in exact integer arithmetic."""
    s = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * CAST(((2 * {s} * abs({num}) + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {s} END)")


def scaled_ratio(num: str, den: str, digits: int, factor: int) -> str:
    """``round_ratio(...) * factor`` kept whole where it is whole."""
    s = 10 ** digits
    return (f"(CASE WHEN ({den}) > 0 THEN sign({num}) * CAST(((2 * {s} * abs({num}) + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) * {factor} / {s} END)")


def month_start(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS DATE)"


def month_offset_us(ts: str) -> str:
    return f"(epoch_us({ts}) - epoch_us(CAST(date_trunc('month', {ts}) AS TIMESTAMP)))"


def calendar_gap_us(prev: str, cur: str) -> str:
    """Calendar gap with thirty-day months, in microseconds."""
    m0 = f"((year({cur}) * 12 + month({cur})) - (year({prev}) * 12 + month({prev})))"
    r0 = f"({month_offset_us(cur)} - {month_offset_us(prev)})"
    return (f"(CASE WHEN {r0} < 0 THEN ({m0} - 1) * 2592000000000 + {r0} + day(last_day({prev})) * 86400000000 "
            f"ELSE {m0} * 2592000000000 + {r0} END)")
