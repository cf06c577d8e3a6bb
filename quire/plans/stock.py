"""Stock planning: parts by their share of revenue and by how steady their demand is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.sources.tables import scan_table


def abc_xyz_analysis(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95, x_variation: float = 0.5,
                     y_variation: float = 1.0) -> DataFrame:
    """Each sold part's ABC class by revenue and XYZ class by the variation of its quarterly demand.

    A part is 'A' while the parts with more revenue hold less than ``a_share`` of it
    all, else 'B' up to ``b_share``, else 'C'.  Variation is the standard deviation
    of quarterly quantities, quarters without sales included, over their mean: 'X' up
    to ``x_variation``, 'Y' up to ``y_variation``, else 'Z'.

    Revenue adds up in whole cents.  The running share needs all parts in order, so
    it is taken over ranges of revenue first (a thousandth of a power of two wide)
    and then within each range.
    """
    quantity, price = F.col("l_quantity").cast("double"), F.col("l_extendedprice").cast("double")
    infinite = F.lit(float("inf"))
    sold = (lines.where(F.col("l_partkey").isNotNull() & F.col("l_shipdate").isNotNull()
                        & (quantity > 0) & (quantity < infinite) & (price > 0) & (price < infinite))
            .select("l_partkey", quantity.alias("quantity"), F.round(price * 100).cast("long").alias("cents"),
                    (F.year("l_shipdate") * 4 + F.quarter("l_shipdate")).alias("quarter")))
    quarters = (sold.groupBy("l_partkey", "quarter")
                .agg(F.sum("quantity").alias("quantity"), F.sum("cents").alias("cents")))
    count = quarters.select(F.max("quarter") - F.min("quarter") + 1).scalar()
    parts = (quarters.groupBy("l_partkey")
             .agg(F.sum("cents").alias("cents"), F.sum("quantity").alias("total"), F.collect_list("quantity").alias("sales"))
             .withColumn("n_quarters", count).withColumn("mean_quantity", F.col("total") / F.col("n_quarters"))
             .withColumn("band", F.floor(F.log2(F.greatest("cents", F.lit(1))) * 1000)))
    mean = F.col("mean_quantity")
    squares = (F.aggregate(F.transform("sales", lambda sale: F.pow(sale - mean, 2)), F.lit(0.0), lambda total, one: total + one)
               + (F.col("n_quarters") - F.size("sales")) * F.pow(mean, 2))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = (parts.groupBy("band").agg(F.sum("cents").alias("band_cents"))
             .select("band", F.coalesce(F.sum("band_cents").over(above), F.lit(0)).alias("before"),
                     F.sum("band_cents").over(Window.partitionBy(F.lit(0))).alias("all_cents")))
    higher = Window.partitionBy("band").orderBy(F.desc("cents")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    equal = Window.partitionBy("band", "cents")
    more = F.col("before") + F.sum("cents").over(higher) - F.sum("cents").over(equal)
    cv = F.sqrt(squares / F.col("n_quarters")) / mean
    classed = parts.join(bands, "band").select(
        "l_partkey", (F.col("cents") / 100).alias("revenue"), (more / F.col("all_cents")).alias("share"), "mean_quantity",
        cv.alias("cv"))
    steady = F.round("cv", 4)
    return classed.select(
        "l_partkey", "revenue",
        F.when(F.col("share") < a_share, "A").when(F.col("share") < b_share, "B").otherwise("C").alias("abc"),
        "mean_quantity", "cv",
        F.when(steady <= x_variation, "X").when(steady <= y_variation, "Y").otherwise("Z").alias("xyz"))


ABC_XYZ_ANALYSIS_SQL = """
WITH s AS (
  SELECT l_partkey, l_quantity::DOUBLE AS qty, round(l_extendedprice::DOUBLE * 100)::BIGINT AS cents,
         year(l_shipdate) * 4 + quarter(l_shipdate) AS qn
  FROM lineitem
  WHERE l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity::DOUBLE) AND l_quantity > 0
    AND isfinite(l_extendedprice::DOUBLE) AND l_extendedprice > 0),
n AS (SELECT max(qn) - min(qn) + 1 AS n FROM s),
p AS (SELECT l_partkey, sum(cents) AS cents, sum(qty) / any_value(n) AS mean_quantity FROM s, n GROUP BY 1),
g AS (SELECT l_partkey, qn, sum(qty) AS qty FROM s GROUP BY 1, 2),
v AS (
  SELECT g.l_partkey, sqrt((sum((qty - mean_quantity) ** 2) + (any_value(n) - count(*)) * any_value(mean_quantity) ** 2)
                           / any_value(n)) / any_value(mean_quantity) AS cv
  FROM g JOIN p USING (l_partkey), n GROUP BY 1),
r AS (
  SELECT *, (sum(cents) OVER (ORDER BY cents DESC RANGE UNBOUNDED PRECEDING) - sum(cents) OVER (PARTITION BY cents))
            / sum(cents) OVER ()::DOUBLE AS share FROM p)
SELECT l_partkey, cents / 100 AS revenue, CASE WHEN share < 0.8 THEN 'A' WHEN share < 0.95 THEN 'B' ELSE 'C' END AS abc,
       mean_quantity, cv, CASE WHEN round(cv, 4) <= 0.5 THEN 'X' WHEN round(cv, 4) <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM r JOIN v USING (l_partkey)
"""


def abc_xyz_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    return abc_xyz_analysis(scan_table(spark, root, "lineitem", ["l_partkey", "l_quantity", "l_extendedprice", "l_shipdate"]))
