"""Three strategies for turning the free-text overall score into a number.

* strategy 0 (strict): keep text shorter than three characters that is a plain
  decimal number, so '80' survives and '100' and '90+' are lost;
* strategy 1 (repaired): first turn every literal '0+' into '5' ('90+' -> '95'),
  then apply the strict rule;
* strategy 2 (full): apply ordered text repairs, split listed answers on ', '
  and take the median of the numbers; any piece that is not a number makes
  the whole score null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.binding import bind
from quire.functions.text import is_plain_decimal, ordered_replace, split_literal, strip_unicode_space

# Literal repairs applied in order before the median rule: a garbled
# 'below 30' label, the 'N0+' spelling, and 'below 30' in English and Russian.
SCORE_REPAIR_RULES = [
    ("???? 30", "50"),
    ("0+", "5"),
    ("Below 30", "25"),
    ("Ниже 30", "25"),
]

# The single repair of strategy 1.
PLUS_REPAIR_RULES = [("0+", "5")]

STRATEGIES = (0, 1, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_strict(c) -> Column:
    """Strategy 0: the number for text shorter than three characters, else null."""
    raw = _col(c)
    trimmed = strip_unicode_space(raw)
    return F.when((F.length(raw) < 3) & is_plain_decimal(trimmed), trimmed.cast("double"))


def score_repaired(c) -> Column:
    """Strategy 1: '0+' becomes '5', then the strict rule."""
    return score_strict(ordered_replace(_col(c), PLUS_REPAIR_RULES))


def _sorted_median(ordered: Column) -> Column:
    n = F.size(ordered)
    lo = F.try_element_at(ordered, (F.floor((n - 1) / 2) + 1).cast("int"))
    hi = F.try_element_at(ordered, (F.floor(n / 2) + 1).cast("int"))
    return F.when(n > 0, (lo + hi) / 2)


def list_median(numbers: Column) -> Column:
    """Median of a numeric array: the middle value, or the mean of the middle two."""
    return bind(F.array_sort(numbers), _sorted_median)


def score_full(c, rules: Sequence[tuple[str, str]] = SCORE_REPAIR_RULES, sep: str = ", ") -> Column:
    """Strategy 2: repaired text, split into numbers, reduced to their median."""
    repaired = ordered_replace(_col(c), rules)
    pieces = F.transform(split_literal(repaired, sep), lambda p: strip_unicode_space(p))
    return bind(pieces, lambda ps: F.when(
        F.forall(ps, lambda p: is_plain_decimal(p)),
        list_median(F.transform(ps, lambda p: p.cast("double")))))


def score_by_strategy(c, strategy: int) -> Column:
    """Cleaned score for strategy 0, 1 or 2."""
    return {0: score_strict, 1: score_repaired, 2: score_full}[strategy](c)
