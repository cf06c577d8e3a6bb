"""Cleaning and summarising the free-text overall score.

The score question was meant to hold a number from 0 to 100 but holds text
such as '90+', 'Below 30' or '70, 75'.  Three cleaning strategies of growing
tolerance (see ``quire.functions.scores``) are compared by how many answers
they keep and by the distribution they produce.

The comparison works on a long table ``(strategy, score)`` built with
``inline`` in the same scan that reads the raw text, so every summary is one
pass over the answers followed by aggregates over at most one row per distinct
score value.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.numeric import round_ratio
from quire.functions.scores import STRATEGIES, score_by_strategy
from quire.operators import stats
from quire.plans import sqltext as q
from quire.sources import tables

# Deciles reported by the approximate quantile summary.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Statistic labels of the side-by-side table and the describe columns behind them.
SIDE_BY_SIDE_STATS = {"count": "n", "mean": "mean", "std": "sd", "min": "min", "25%": "q25",
                      "50%": "q50", "75%": "q75", "max": "max"}


def score_raw_counts(df: DataFrame, prefix: str | None = None) -> DataFrame:
    """Raw score spellings and their counts; with ``prefix``, only texts starting with it."""
    rows = df.where(F.col("overall_score").startswith(prefix)) if prefix is not None else df
    return rows.groupBy(F.col("overall_score").alias("value")).agg(F.count(F.lit(1)).alias("n"))


SCORE_RAW_COUNTS_SQL = "SELECT overall_score AS value, count(*) AS n FROM survey_responses GROUP BY 1"


def _scored(df: DataFrame, strategy: int) -> DataFrame:
    return df.select("row_id", F.col("overall_score").alias("score_raw"),
                     score_by_strategy("overall_score", strategy).alias("score"))


def score_strict(df: DataFrame) -> DataFrame:
    """Strategy 0 score of every answer."""
    return _scored(df, 0)


def score_repaired(df: DataFrame) -> DataFrame:
    """Strategy 1 score of every answer."""
    return _scored(df, 1)


def score_full(df: DataFrame) -> DataFrame:
    """Strategy 2 score of every answer."""
    return _scored(df, 2)


# DuckDB restatement of the three strategies as columns s0, s1, s2 per answer.
_WS = r"[\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _strict_sql(text: str) -> str:
    trimmed = f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"(CASE WHEN length({text}) < 3 AND regexp_matches({trimmed}, {_NUM}) "
            f"THEN CAST({trimmed} AS DOUBLE) END)")


_REPAIRED_TEXT = ("replace(replace(replace(replace(overall_score, '???? 30', '50'), '0+', '5'), "
                  "'Below 30', '25'), 'Ниже 30', '25')")

SCORES_SQL = f"""
SELECT * EXCLUDE (pieces), overall_score AS score_raw,
       {_strict_sql('overall_score')} AS s0,
       {_strict_sql("replace(overall_score, '0+', '5')")} AS s1,
       CASE WHEN overall_score IS NOT NULL AND list_bool_and(list_transform(pieces, lambda x: regexp_matches(x, {_NUM})))
            THEN list_median(list_transform(pieces, lambda x: CAST(x AS DOUBLE))) END AS s2
FROM (SELECT *, list_transform(string_split({_REPAIRED_TEXT}, ', '),
                               lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')) AS pieces
      FROM survey_responses)
"""

SCORE_STRICT_SQL = f"SELECT row_id, score_raw, s0 AS score FROM ({SCORES_SQL})"
SCORE_REPAIRED_SQL = f"SELECT row_id, score_raw, s1 AS score FROM ({SCORES_SQL})"
SCORE_FULL_SQL = f"SELECT row_id, score_raw, s2 AS score FROM ({SCORES_SQL})"
LONG_SCORES_SQL = " UNION ALL ".join(
    f"SELECT {k} AS strategy, s{k} AS score FROM ({SCORES_SQL})" for k in STRATEGIES)


def long_scores(df: DataFrame) -> DataFrame:
    """(strategy, score) for each answer and strategy; the score may be null."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(k).cast("int").alias("strategy"), score_by_strategy("overall_score", k).alias("score"))
        for k in STRATEGIES])))


def cleaning_loss(df: DataFrame) -> DataFrame:
    """Answers kept and lost by each strategy, with the lost percentage."""
    counts = df.agg(F.count(F.lit(1)).alias("total"), *[
        F.count(score_by_strategy("overall_score", k)).alias(f"k{k}") for k in STRATEGIES])
    rows = counts.select("total", F.inline(F.array(*[
        F.struct(F.lit(k).cast("int").alias("strategy"), F.col(f"k{k}").alias("n_kept"))
        for k in STRATEGIES])))
    lost = F.col("total") - F.col("n_kept")
    return rows.select("strategy", "n_kept", lost.alias("n_lost"),
                       round_ratio(lost * 100, F.col("total"), 2).alias("pct_lost"))


CLEANING_LOSS_SQL = f"""
SELECT strategy, count(score) AS n_kept, count(*) - count(score) AS n_lost,
       {q.round_ratio('100 * (count(*) - count(score))', 'count(*)', 2)} AS pct_lost
FROM ({LONG_SCORES_SQL}) GROUP BY strategy ORDER BY strategy
"""


def score_describe(df: DataFrame) -> DataFrame:
    """count, mean, sd, min, quartiles and max of each strategy's scores."""
    return stats.describe_basic(long_scores(df), "strategy", "score")


SCORE_DESCRIBE_SQL = f"""
SELECT strategy, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS sd, min(score) AS min,
       quantile_cont(score, 0.25) AS q25, quantile_cont(score, 0.5) AS q50, quantile_cont(score, 0.75) AS q75,
       max(score) AS max
FROM ({LONG_SCORES_SQL}) GROUP BY strategy ORDER BY strategy
"""


def score_describe_extended(df: DataFrame) -> DataFrame:
    """The extended summary (trimmed mean, MAD, skew, kurtosis, ...) per strategy."""
    return stats.describe_extended(long_scores(df), "strategy", "score")


SCORE_DESCRIBE_EXTENDED_SQL = f"""
WITH s AS (SELECT * FROM ({LONG_SCORES_SQL}) WHERE score IS NOT NULL),
r AS (SELECT strategy, score, row_number() OVER (PARTITION BY strategy ORDER BY score) AS rn,
             count(*) OVER (PARTITION BY strategy) AS n, avg(score) OVER (PARTITION BY strategy) AS mu,
             median(score) OVER (PARTITION BY strategy) AS med FROM s),
g AS (SELECT strategy, count(*) AS n, avg(score) AS mean, stddev_samp(score) AS sd, median(score) AS median,
             avg(score) FILTER (WHERE rn > floor(n / 10) AND rn <= n - floor(n / 10)) AS trimmed,
             1.4826 * median(abs(score - med)) AS mad, min(score) AS min, max(score) AS max,
             avg(power(score - mu, 2)) AS m2, avg(power(score - mu, 3)) AS m3, avg(power(score - mu, 4)) AS m4
      FROM r GROUP BY strategy)
SELECT strategy, n, mean, sd, median, trimmed, mad, min, max, max - min AS range,
       CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) * power((n - 1) / n, 1.5) END AS skew,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) * power(1 - 1 / n, 2) - 3 END AS kurtosis,
       sd / sqrt(n) AS se
FROM g ORDER BY strategy
"""


def score_histograms(df: DataFrame, bins: int = 25) -> DataFrame:
    """Equal-width histogram of each strategy's scores over its own range."""
    return stats.histogram(long_scores(df), "strategy", "score", bins)


SCORE_HISTOGRAMS_SQL = f"""
WITH s AS (SELECT * FROM ({LONG_SCORES_SQL}) WHERE score IS NOT NULL),
rg AS (SELECT strategy, min(score) AS lo0, (max(score) - min(score)) / 25.0 AS w FROM s GROUP BY strategy),
b AS (SELECT s.strategy, s.score, rg.lo0, rg.w,
             least(greatest(CAST(floor(CASE WHEN rg.w > 0 THEN (s.score - rg.lo0) / rg.w ELSE 0 END) AS INTEGER) + 1, 1), 25) AS g
      FROM s JOIN rg USING (strategy)),
c AS (SELECT strategy, g, score, lo0, w,
             CASE WHEN g > 1 AND score < lo0 + (g - 1) * w THEN g - 1 ELSE g END AS d FROM b),
e AS (SELECT strategy, CASE WHEN w = 0 THEN 1 WHEN d < 25 AND score >= lo0 + d * w THEN d + 1 ELSE d END AS bin
      FROM c),
k AS (SELECT strategy, bin, count(*) AS n FROM e GROUP BY 1, 2)
SELECT rg.strategy, CAST(gs.bin AS INTEGER) AS bin, rg.lo0 + (gs.bin - 1) * rg.w AS lo, rg.lo0 + gs.bin * rg.w AS hi,
       coalesce(k.n, 0) AS n
FROM rg CROSS JOIN (SELECT unnest(generate_series(1, 25)) AS bin) gs
LEFT JOIN k ON k.strategy = rg.strategy AND k.bin = gs.bin
ORDER BY 1, 2
"""


def score_stats_side_by_side(df: DataFrame) -> DataFrame:
    """The basic statistics with one column per strategy."""
    described = score_describe(df)
    return stats.side_by_side(described, "strategy", list(STRATEGIES), SIDE_BY_SIDE_STATS, "strategy_")


SCORE_STATS_SIDE_BY_SIDE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS statistic, "
    + ", ".join(f"max(CAST({col} AS DOUBLE)) FILTER (WHERE strategy = {k}) AS strategy_{k}" for k in STRATEGIES)
    + f" FROM ({SCORE_DESCRIBE_SQL})"
    for label, col in SIDE_BY_SIDE_STATS.items())


def score_value_counts(df: DataFrame) -> DataFrame:
    """Frequency of each fully cleaned score, unusable answers as one null row."""
    return (df.select(score_by_strategy("overall_score", 2).alias("score"))
            .groupBy("score").agg(F.count(F.lit(1)).alias("n")))


SCORE_VALUE_COUNTS_SQL = f"SELECT s2 AS score, count(*) AS n FROM ({SCORES_SQL}) GROUP BY 1"


def score_strategy_agreement(df: DataFrame) -> DataFrame:
    """How closely each pair of cleaning strategies agrees, answer by answer.

    For every pair ``strategy_a < strategy_b``: answers both keep, answers
    only one of them keeps, jointly kept answers whose values differ (with
    their share of the jointly kept answers, two decimals) and the largest
    difference.  It shows what a more tolerant strategy changes beyond the
    extra answers it keeps.  All counts come from one global aggregate, whose
    partial results are combined on each task, so nothing but one row per
    task is shuffled; the pairs are then turned into rows with ``inline``.
    """
    scored = df.select(*[score_by_strategy("overall_score", k).alias(f"s{k}") for k in STRATEGIES])
    pairs = list(combinations(STRATEGIES, 2))
    aggs = []
    for a, b in pairs:
        sa, sb = F.col(f"s{a}"), F.col(f"s{b}")
        both = sa.isNotNull() & sb.isNotNull()
        aggs += [F.count_if(both).alias(f"both_{a}_{b}"),
                 F.count_if(sa.isNotNull() & sb.isNull()).alias(f"only_a_{a}_{b}"),
                 F.count_if(sa.isNull() & sb.isNotNull()).alias(f"only_b_{a}_{b}"),
                 F.count_if(both & (sa != sb)).alias(f"differ_{a}_{b}"),
                 F.max(F.abs(sa - sb)).alias(f"max_diff_{a}_{b}")]
    per_pair = scored.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("int").alias("strategy_a"), F.lit(b).cast("int").alias("strategy_b"),
                 F.col(f"both_{a}_{b}").alias("n_both"), F.col(f"only_a_{a}_{b}").alias("n_only_a"),
                 F.col(f"only_b_{a}_{b}").alias("n_only_b"), F.col(f"differ_{a}_{b}").alias("n_differ"),
                 F.col(f"max_diff_{a}_{b}").alias("max_abs_diff"))
        for a, b in pairs])))
    return per_pair.select("strategy_a", "strategy_b", "n_both", "n_only_a", "n_only_b", "n_differ",
                           round_ratio(F.col("n_differ") * 100, F.col("n_both"), 2).alias("pct_differ"),
                           "max_abs_diff")


SCORE_STRATEGY_AGREEMENT_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({a} AS INTEGER) AS strategy_a, CAST({b} AS INTEGER) AS strategy_b, "
    f"count(*) FILTER (WHERE s{a} IS NOT NULL AND s{b} IS NOT NULL) AS n_both, "
    f"count(*) FILTER (WHERE s{a} IS NOT NULL AND s{b} IS NULL) AS n_only_a, "
    f"count(*) FILTER (WHERE s{a} IS NULL AND s{b} IS NOT NULL) AS n_only_b, "
    f"count(*) FILTER (WHERE s{a} <> s{b}) AS n_differ, "
    + q.round_ratio(f"100 * count(*) FILTER (WHERE s{a} <> s{b})",
                    f"count(*) FILTER (WHERE s{a} IS NOT NULL AND s{b} IS NOT NULL)", 2)
    + f" AS pct_differ, max(abs(s{a} - s{b})) AS max_abs_diff FROM ({SCORES_SQL})"
    for a, b in combinations(STRATEGIES, 2))


def score_quantiles_approx(df: DataFrame, probs=tuple(DECILES), accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of the fully cleaned score from a mergeable sketch.

    The rank error is at most ``n / accuracy``, far inside 1% of ``n``, and the
    sketch never holds more than a few thousand entries per task.
    """
    scored = df.select(score_by_strategy("overall_score", 2).alias("score"))
    return stats.approx_quantiles(scored, "score", list(probs), accuracy)


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(tables.responses(spark, root))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the ``survey_responses`` table under ``root``."
    return run


score_raw_counts_job = _job(score_raw_counts)
score_strict_job = _job(score_strict)
score_repaired_job = _job(score_repaired)
score_full_job = _job(score_full)
cleaning_loss_job = _job(cleaning_loss)
score_describe_job = _job(score_describe)
score_describe_extended_job = _job(score_describe_extended)
score_histograms_job = _job(score_histograms)
score_stats_side_by_side_job = _job(score_stats_side_by_side)
score_value_counts_job = _job(score_value_counts)
score_quantiles_approx_job = _job(score_quantiles_approx)
score_strategy_agreement_job = _job(score_strategy_agreement)
