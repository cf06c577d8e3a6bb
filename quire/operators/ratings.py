"""Rating-scale questions: matrices, means and out-of-scale checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.numeric import round_ratio
from quire.operators.ranking import top_k


def stack_items(df: DataFrame, items: Sequence[str]) -> DataFrame:
    """One (item, rating) row per input row and item."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("item"), F.col(i).alias("rating")) for i in items])))


def rating_matrix(df: DataFrame, items: Sequence[str], max_rating: int = 5,
                  anchor_first: bool = False) -> DataFrame:
    """Rating x item counts from one scan.

    One row per rating any item received (values above ``max_rating`` and
    nulls left out); a count is null where the item never received the rating.
    With ``anchor_first`` only ratings the first item received are kept, as
    when per-item frequency tables are left-joined onto the first one.
    """
    items = list(items)
    stacked = stack_items(df, items).where(F.col("rating").isNotNull() & (F.col("rating") <= max_rating))
    matrix = stacked.groupBy("rating").pivot("item", items).agg(F.count(F.lit(1)))
    for i in items:
        matrix = matrix.withColumn(i, F.when(F.col(i) > 0, F.col(i)))
    if anchor_first:
        matrix = matrix.where(F.col(items[0]).isNotNull())
    return matrix.select("rating", *items).orderBy("rating")


def out_of_scale_rows(df: DataFrame, items: Sequence[str], max_rating: int = 5,
                      keep: Sequence[str] = ("row_id",), how: str = "any") -> DataFrame:
    """Rows where any (or, with ``how='all'``, every) item is above ``max_rating``."""
    above = [F.coalesce(F.col(i) > max_rating, F.lit(False)) for i in items]
    cond = above[0]
    for more in above[1:]:
        cond = (cond | more) if how == "any" else (cond & more)
    return df.where(cond).select(*keep, *items)


def _means(sums_counts: DataFrame, items: Sequence[str]) -> DataFrame:
    return sums_counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("item"),
                 round_ratio(F.col(f"s_{i}"), F.col(f"c_{i}"), 2).alias("mean_rating"),
                 F.col(f"c_{i}").alias("n_rated"))
        for i in items])))


def rating_means(df: DataFrame, items: Sequence[str], max_rating: int | None = 5) -> DataFrame:
    """Mean (two decimals, exact rounding) and count of each item's in-scale ratings.

    One global aggregate, so every item gets a row even when it has no rating.
    """
    aggs = []
    for i in items:
        v = F.col(i) if max_rating is None else F.when(F.col(i) <= max_rating, F.col(i))
        aggs += [F.sum(v).alias(f"s_{i}"), F.count(v).alias(f"c_{i}")]
    return _means(df.agg(*aggs), items)


def rating_means_skip_first(df: DataFrame, items: Sequence[str], skip: int = 3,
                            order_col: str = "row_id") -> DataFrame:
    """Item means after dropping the ``skip`` first rows in file order.

    Instead of removing rows by position (which would need a global sort, or
    an anti-join that cannot tell copies apart), the ``skip`` first rows are
    found with a take-ordered limit and added again with weight -1, so one
    aggregate over the union gives the sums and counts without them.
    """
    head = top_k(df.select(order_col, *items), [F.asc(order_col)], skip)
    signed = (df.select(F.lit(1).alias("_w"), *items)
              .unionByName(head.select(F.lit(-1).alias("_w"), *items)))
    aggs = []
    for i in items:
        aggs += [F.sum(F.col("_w") * F.col(i)).alias(f"s_{i}"),
                 F.coalesce(F.sum(F.when(F.col(i).isNotNull(), F.col("_w"))), F.lit(0)).alias(f"c_{i}")]
    return _means(signed.agg(*aggs), items)
