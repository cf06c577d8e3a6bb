"""Descriptive statistics and histograms per group of a numeric column.

Order statistics (quartiles, median, trimmed mean, MAD) are computed from a
value-frequency table ``(group, value, count)``: it is built from the raw rows
by an aggregate with map-side partial counts and has one row per distinct
value, so nothing ever sorts or buffers the raw rows.  Exact percentiles over
that table use Spark's weighted ``percentile``.  For a column with very many
distinct values use the approximate variant (``approx_quantiles``).

Moments (mean, standard deviation, skew, kurtosis) use Spark's one-pass,
numerically stable aggregates directly on the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordering import quantiles

# R's consistency constant that makes the median absolute deviation estimate
# the standard deviation of a normal distribution.
MAD_CONSTANT = 1.4826
# Share trimmed from each end for the trimmed mean.
TRIM_SHARE = 0.1


def frequencies(df: DataFrame, by: str, value: str, keep_null: bool = False) -> DataFrame:
    """(by, value, f): values and how often they occur; null values only with ``keep_null``.

    Keeping the null value gives every group of ``df`` a row, so a group whose
    values are all missing still reports n = 0.
    """
    rows = df if keep_null else df.where(F.col(value).isNotNull())
    return rows.groupBy(by, value).agg(F.count(F.lit(1)).alias("f"))


def _with_group_totals(freq: DataFrame, by: str, value: str, median: bool = False,
                       running: bool = False) -> DataFrame:
    """Frequency rows with the group's n and mean (and median), plus the running count c.

    Group totals are an aggregate with one row per group, joined back on the
    group key (null-safe), so they gather nothing into one task.  Only the
    running count, which needs each group's values in order, is a window over
    the frequency table; it is computed only when ``running`` is set.
    """
    x = F.col(value)
    f = F.when(x.isNotNull(), F.col("f"))
    aggs = [F.sum(f).alias("n"), (F.sum(f * x) / F.sum(f)).alias("mu")]
    if median:
        aggs.append(F.percentile(x, 0.5, f).alias("med"))
    totals = freq.groupBy(by).agg(*aggs).withColumnRenamed(by, "_by")
    out = (freq.join(totals, freq[by].eqNullSafe(totals["_by"]), "inner")
           .select(by, value, "f", *[a for a in ("n", "mu", "med") if a in totals.columns]))
    if running:
        upto = Window.partitionBy(by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn("c", F.sum(f).over(upto))
    return out


def _moments(value: str) -> list:
    x, mu = F.col(value), F.col("mu")
    f = F.when(x.isNotNull(), F.col("f"))
    n = F.sum(f)
    return [F.coalesce(n, F.lit(0)).cast("long").alias("n"), F.first("mu", ignorenulls=True).alias("mean"),
            F.min(x).alias("min"), F.max(x).alias("max"),
            (F.sum(f * F.pow(x - mu, 2)) / n).alias("m2"),
            (F.sum(f * F.pow(x - mu, 3)) / n).alias("m3"),
            (F.sum(f * F.pow(x - mu, 4)) / n).alias("m4")]


def _sd(n, m2):
    return F.when(n > 1, F.sqrt(m2 * n / (n - 1)))


def describe_basic(df: DataFrame, by: str, value: str) -> DataFrame:
    """n, mean, sample sd, min, interpolated quartiles and max for each group.

    Quartiles interpolate linearly between order statistics at position
    ``p * (n - 1)``.  They are found by rank in sorted ranges, so a column may have
    any number of different values.  A group whose values are all null gets n = 0
    and nulls.
    """
    freq = _with_group_totals(frequencies(df, by, value, keep_null=True), by, value)
    order = quantiles(df, by, value, [0.25, 0.5, 0.75]).withColumnRenamed(by, "_by")
    per = freq.groupBy(by).agg(*_moments(value))
    per = per.join(order, per[by].eqNullSafe(order["_by"]), "left")
    n = F.col("n")
    return (per.select(by, n, "mean", _sd(n, F.col("m2")).alias("sd"), "min",
                       F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
            .orderBy(by))


def describe_extended(df: DataFrame, by: str, value: str) -> DataFrame:
    """The extended summary: n, mean, sd, median, trimmed mean, MAD, min, max,
    range, skew, kurtosis and standard error for each group.

    Skew and kurtosis follow the small-sample conventions
    ``g1 * ((n - 1) / n) ** 1.5`` and ``(g2 + 3) * (1 - 1 / n) ** 2 - 3``, with
    moments about the mean.  The trimmed mean drops ``floor(n / 10)`` values
    at each end, weighting each distinct value by how many of its copies fall
    inside the kept ranks.  MAD is the weighted median of absolute deviations
    from the median.  All of it comes from one scan and one frequency table.
    """
    freq = _with_group_totals(frequencies(df, by, value, keep_null=True), by, value, median=True, running=True)
    f, x, n_all, c = F.col("f"), F.col(value), F.col("n"), F.col("c")
    k = F.floor(n_all * TRIM_SHARE)
    kept = F.when(x.isNotNull(), F.greatest(F.lit(0), F.least(c, n_all - k) - F.greatest(c - f, k)))
    per = freq.groupBy(by).agg(
        *_moments(value), F.first("med", ignorenulls=True).alias("median"),
        (F.sum(kept * x) / F.sum(kept)).alias("trimmed"),
        (F.percentile(F.abs(x - F.col("med")), 0.5, f) * MAD_CONSTANT).alias("mad"))
    n, m2 = F.col("n"), F.col("m2")
    sd = _sd(n, m2)
    varied = F.col("min") < F.col("max")  # m2 of equal values can be a rounding error above 0
    skew = F.when(varied, F.col("m3") / F.pow(m2, 1.5) * F.pow((n - 1) / n, 1.5))
    kurt = F.when(varied, F.col("m4") / F.pow(m2, 2) * F.pow(1 - 1 / n, 2) - 3)
    return (per.select(by, "n", "mean", sd.alias("sd"), "median", "trimmed", "mad", "min", "max",
                       (F.col("max") - F.col("min")).alias("range"), skew.alias("skew"),
                       kurt.alias("kurtosis"), (sd / F.sqrt(n)).alias("se"))
            .orderBy(by))


def histogram(df: DataFrame, by: str, value: str, bins: int = 25) -> DataFrame:
    """Equal-width bins over each group's own range, every bin present.

    Bin ``i`` spans ``[lo0 + (i-1) w, lo0 + i w)`` with ``w = (max - min) / bins``;
    the last bin also holds the maximum.  The bin of a value is computed by
    division and then corrected against those exact edges, so a value on an
    edge always lands in the bin the edges say.  When min equals max, bin 1
    holds everything.  Counting works on the frequency table; the per-group
    counts (at most ``bins`` entries) are gathered into a map so empty bins can
    be emitted without a second pass.  Each group's range is an aggregate of
    one row per group joined back, so no window gathers a group's distinct
    values into one task.
    """
    freq = frequencies(df, by, value)
    counted = F.when(F.col("f") > 0, F.col(value))  # reads f too, so both uses share one frequency table
    ranges = freq.groupBy(by).agg(F.min(counted).alias("lo0"), F.max(counted).alias("hi0"))
    freq = freq.join(ranges, on=by, how="inner")
    w = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    x, lo0 = F.col(value), F.col("lo0")
    guess = F.least(F.greatest(F.floor(F.try_divide(x - lo0, w)).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (x < lo0 + (guess - 1) * w), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (x >= lo0 + down * w), down + 1).otherwise(down)
    bin_of = F.when(w > 0, up).otherwise(F.lit(1))
    counted = (freq.groupBy(by, "lo0", "hi0", bin_of.alias("bin")).agg(F.sum("f").alias("n"))
               .groupBy(by, "lo0", "hi0")
               .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts")))
    grid = counted.select(by, "lo0", "hi0", "counts", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w_grid = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    return (grid.select(by, F.col("bin").cast("int").alias("bin"),
                        (F.col("lo0") + (F.col("bin") - 1) * w_grid).alias("lo"),
                        (F.col("lo0") + F.col("bin") * w_grid).alias("hi"),
                        F.coalesce(F.element_at(F.col("counts"), F.col("bin")), F.lit(0)).cast("long").alias("n"))
            .orderBy(by, "bin"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """(q, value) rows from a mergeable quantile sketch; rank error about n / accuracy."""
    qs = df.agg(F.percentile_approx(value, list(probs), accuracy).alias("_v"))
    values = F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast("double"), len(probs)))
    return qs.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"),
                                           values.alias("value"))))


def side_by_side(stats: DataFrame, by: str, groups: Sequence, stat_columns: dict[str, str],
                 prefix: str) -> DataFrame:
    """One row per statistic and one column per group (``prefix`` + group)."""
    order = list(stat_columns)
    long = stats.select(by, F.inline(F.array(*[
        F.struct(F.lit(label).alias("statistic"), F.col(col).cast("double").alias("v"))
        for label, col in stat_columns.items()])))
    wide = long.groupBy("statistic").pivot(by, list(groups)).agg(F.first("v"))
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col("statistic"))
    return wide.orderBy(pos).select("statistic", *[F.col(f"`{g}`").alias(f"{prefix}{g}") for g in groups])
