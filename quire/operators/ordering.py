"""Positions in a total order, found without gathering the rows in one task.

Rows are sorted into ranges, one range a task.  A row's position is its place in
its range plus the rows of all ranges before, and only one count for each range
is summed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.sources.landing import land

_RANGE_BITS = 33  # monotonically_increasing_id keeps the row's place below these and the task above


def sort_into_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df`` sorted and landed, with ``_range`` (ascending in the order) and ``_place`` (from 0 in each range).

    Rows that ``order`` does not tell apart share a range.  The number of ranges follows
    the size of the data unless ``ranges`` sets it.
    """
    spread = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    placed = (spread.sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    return land(placed, "ordered").withColumns(
        {"_range": F.shiftright("_place", _RANGE_BITS).cast("int"),
         "_place": F.col("_place").bitwiseAND(F.lit((1 << _RANGE_BITS) - 1))})


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with each row's position under ``order`` in column ``name``, from 1."""
    ranged = sort_into_ranges(df, order)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.count("*").alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (ranged.join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(name)))


def with_previous(df: DataFrame, by: str, order: Sequence[Column], value: str, name: str,
                  ranges: int | None = None) -> DataFrame:
    """``df`` with ``value`` of the row before in the same ``by`` group, under ``order``, in column ``name``.

    Unlike a window over whole groups, this cuts a large group into ranges.  Each range
    receives the last value of its group from the ranges before, so the first row of a
    range has its predecessor too.  The first row of a group has none.
    """
    ranged = sort_into_ranges(df, [F.asc(by), *order], ranges)
    last = ranged.groupBy(by, "_range").agg(F.max_by(value, "_place").alias("_last"))
    carried = (last.select(by, "_range", F.lag("_last").over(Window.partitionBy(by).orderBy("_range")).alias("_last"))
               .where(F.col("_last").isNotNull())
               .select(F.col(by), "_range", F.col("_last").alias(value), F.lit(-1).cast("long").alias("_place")))
    before = F.lag(value).over(Window.partitionBy("_range", by).orderBy("_place"))
    return (ranged.unionByName(carried, allowMissingColumns=True).withColumn(name, before).where("_place >= 0")
            .select(*df.columns, name))


def quantiles(df: DataFrame, by: str, value: str, shares: Sequence[float], ranges: int | None = None) -> DataFrame:
    """Exact quantiles of each ``by`` group as an array ``q``, interpolated between neighbouring ranks.

    Equal values are counted first.  The counts of each range tell in which ranges the
    wanted ranks lie, and only these are searched, so no task holds the values of a large
    group.  Null values do not count; a group without values has no row.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count("*").alias("_f"))
    ranged = sort_into_ranges(counted, [F.asc(by), F.asc(value)], ranges)
    along = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = (ranged.groupBy(by, "_range").agg(F.sum("_f").alias("_rows"))
              .select(by, "_range", "_rows", (F.sum("_rows").over(along) - F.col("_rows")).alias("_before"),
                      F.sum("_rows").over(Window.partitionBy(by)).alias("_n")))
    places = [F.lit(float(share)) * (F.col("_n") - 1) for share in shares]
    ranks = F.array_distinct(F.array(*[side(place).cast("long") for place in places for side in (F.floor, F.ceil)]))
    here = F.filter(ranks, lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("_rows")))
    wanted = (totals.withColumn("_ranks", here).where(F.size("_ranks") > 0)
              .select(F.col(by).alias("_by"), F.col("_range").alias("_at"), "_before", "_n", "_ranks"))
    upto = F.col("_before") + F.sum("_f").over(
        Window.partitionBy(by, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (ranged.join(wanted, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_range") == F.col("_at")))
             .withColumn("_upto", upto)
             .select(by, value, "_n", F.explode(F.filter("_ranks", lambda rank: (rank >= F.col("_upto") - F.col("_f"))
                                                         & (rank < F.col("_upto")))).alias("_rank"))
             .groupBy(by, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_rank", value))).alias("_values")))

    def between(place: Column) -> Column:
        low, high = F.floor(place).cast("long"), F.ceil(place).cast("long")
        lower, upper = (F.element_at("_values", rank).cast("double") for rank in (low, high))
        return F.when(low == high, lower).otherwise((high - place) * lower + (place - low) * upper)

    return found.select(by, F.array(*map(between, places)).alias("q"))
