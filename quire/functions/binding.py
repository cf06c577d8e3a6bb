"""Evaluate a column expression once and reuse it.

Composed expressions such as "sort these numbers, then read the two middle
elements" refer to an intermediate value several times; written naively the
intermediate is rebuilt at every reference, and a chain of such steps grows
the expression tree multiplicatively.  ``bind`` wraps the value in a
one-element array and hands it to a lambda, so it is computed once per row and
every reference reads the lambda variable.  All of it stays JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)
