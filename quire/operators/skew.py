"""Skew helpers: hot keys with a bound on their number, and spreading large groups of copies.

A key is hot when it holds more rows than a threshold.  The threshold is the
larger of a fixed row count and ``total rows / max_keys``; since at most
``max_keys`` keys can each hold more than ``total / max_keys`` rows, the hot
list never has more than ``max_keys`` rows and can be broadcast safely
whatever the size of the table.

Identical rows are best collapsed into one row with a count by an aggregate
(copies then combine on each task before any shuffle) and expanded again
only at the end; ``expand_counts`` does the expanding without letting one
huge group of copies fall on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a key is worth splitting across tasks.
HOT_KEY_ROWS = 1_000_000
# Most keys that can ever be reported hot; bounds the broadcast hot list.
MAX_HOT_KEYS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS,
             max_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys (non-null) holding more than ``max(min_rows, total / max_keys)`` rows.

    Per-key counts are an aggregate with map-side partial counts and the total
    is a scalar subquery over them, so only one row per key is ever shuffled.
    """
    per = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = per.select(F.sum("_n")).scalar()
    threshold = F.greatest(F.lit(min_rows).cast("double"), total / F.lit(float(max_keys)))
    return per.where(F.col("_n") > threshold).select(key)


# Most rows one task emits for one counted row; larger counts are emitted in
# chunks of this size, spread over tasks.
COPY_CHUNK_ROWS = 1_000_000


def expand_counts(df: DataFrame, count_col: str, index_col: str = "copy_no",
                  chunk_rows: int = COPY_CHUNK_ROWS) -> DataFrame:
    """Each row repeated ``count_col`` times, numbered 0 .. count - 1 in ``index_col``.

    The inverse of collapsing identical rows into a count.  Counts up to
    ``chunk_rows`` are exploded where they are; a larger count is first cut
    into chunk rows, which are hash-partitioned by chunk so the chunks of one
    huge group land on different tasks, and each chunk is exploded there.
    A row whose count is null or below 1 gives no row.
    """
    n = F.col(count_col).cast("long")
    step = F.lit(chunk_rows).cast("long")
    small = df.where((n >= 1) & (n <= step)).select("*", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias(index_col))
    chunked = (df.where(n > step)
               .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / step).cast("long") - 1))
                       .alias("_chunk")))
    spread = chunked.repartition(*[F.col(c) for c in chunked.columns])
    first = F.col("_chunk") * step
    big = (spread.select("*", F.explode(F.sequence(first, F.least(n, first + step) - 1)).alias(index_col))
           .drop("_chunk"))
    return small.unionByName(big)
