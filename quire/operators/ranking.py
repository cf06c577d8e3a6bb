"""Ordering, top-k and per-group winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (which must break ties), optionally numbered.

    ``orderBy(...).limit(k)`` plans as a take-ordered operator: each task keeps
    its own best ``k`` and only those reach the final merge, so no full sort or
    single-partition shuffle of the input happens.  Numbering runs over the
    ``k`` survivors only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_by_count(df: DataFrame, count: str, tie: str, rank_col: str) -> DataFrame:
    """Number all rows by descending ``count``, then ascending ``tie``.

    A row's number is that of the rows with a larger count, plus its place among
    equal counts.  Only one row for each distinct count goes through a single
    task, and N counts in all have at most about the square root of 2 N distinct
    values.
    """
    before = Window.orderBy(F.desc("_count")).rowsBetween(Window.unboundedPreceding, -1)
    larger = (df.groupBy(F.col(count).alias("_count")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_count", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_larger")))
    place = F.row_number().over(Window.partitionBy(count).orderBy(tie))
    return (df.join(larger, df[count] == larger["_count"])
            .select(*[df[c] for c in df.columns], (F.col("_larger") + place).cast("int").alias(rank_col)))


def best_per_group(df: DataFrame, keys: Sequence[str], score: Column, tie: Column,
                   fields: dict[str, Column]) -> DataFrame:
    """One row per group: the row with the highest ``score``, then the lowest ``tie``.

    Written as a ``max`` over a struct, so it is an ordinary aggregate with
    map-side partial results instead of a window that would gather each group
    into one task.
    """
    packed = F.struct(score.alias("_score"), (-tie).alias("_tie"),
                      *[c.alias(name) for name, c in fields.items()])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{name}").alias(name) for name in fields])
