"""Text cleaning for questionnaire cells."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The character decoders put in place of bytes that are not valid UTF-8.
REPLACEMENT_CHAR = "\ufffd"

# Characters trimmed from token ends under the default convention.
ASCII_BLANKS = " \t\r\n"

# Every character Python's str.isspace() accepts, as a regex class body:
# ASCII tab to carriage return, the four information separators, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = ("\\x09-\\x0d\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
                       "\\u2028\\u2029\\u202f\\u205f\\u3000")

# Ordered, case-sensitive fixes that fold the spelling variants of one genre;
# 'Strategies' becomes 'Strategy' by passing through 'Strategys'.
STRATEGY_SPELLING_RULES = [
    ("Strategie", "Strategy"),
    ("strategy", "Strategy"),
    ("Strategys", "Strategy"),
]

# Plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c, chars: str = ASCII_BLANKS) -> Column:
    """Trim the given characters from both ends (spaces, tabs, CR, LF by default)."""
    return F.btrim(_col(c), F.lit(chars))


def strip_unicode_space(c) -> Column:
    """Trim every Unicode white-space character from both ends."""
    cls = UNICODE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^[{cls}]+|[{cls}]+$", "")


def scrub_replacement(c) -> Column:
    """Delete U+FFFD characters left behind by invalid bytes."""
    return F.replace(_col(c), F.lit(REPLACEMENT_CHAR), F.lit(""))


def scrub_utf8(c) -> Column:
    """Make binary or string input valid UTF-8 and drop what could not be decoded."""
    return scrub_replacement(F.make_valid_utf8(_col(c)))


def ordered_replace(c, rules: Sequence[tuple[str, str]], first_only: bool = False) -> Column:
    """Apply literal replacements in order; every occurrence unless ``first_only``."""
    out = _col(c)
    for old, new in rules:
        if first_only:
            pattern = "(?s)^(.*?)" + re.escape(old)
            out = F.regexp_replace(out, pattern, "$1" + new.replace("$", "\\$"))
        else:
            out = F.replace(out, F.lit(old), F.lit(new))
    return out


def split_literal(c, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (also trailing ones)."""
    return F.split(_col(c), re.escape(sep), -1)


def multiselect_tokens(c, sep: str = ", ", lower: bool = True,
                       scrub: bool = True, unicode_strip: bool = False) -> Column:
    """Tokens of a multi-select cell: scrub, fold case, split, trim each piece."""
    cell = _col(c)
    if scrub:
        cell = scrub_replacement(cell)
    if lower:
        cell = F.lower(cell)
    trim = strip_unicode_space if unicode_strip else strip_blanks
    return F.transform(split_literal(cell, sep), lambda piece: trim(piece))


def is_plain_decimal(c) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(PLAIN_DECIMAL)
