"""Cohorts and churn in the booking log: who comes back, and who stops.

``mentee_retention`` follows mentees from the month of their first booking;
``mentor_churn`` counts mentors who stop booking for a month and whether they
come back; ``mentee_first_domain_switch`` follows mentees from the subject
area of their first session to the first other area they book;
``mentee_cancellation_streaks`` finds the longest run of cancellations in
each mentee's bookings.

A mentee's cohort is the month of their first timed session (any status: a
cancelled booking still shows the mentee came to the site, as in the
inactive-user report).  For every cohort and every later month the report
counts the cohort's mentees who booked in that month.

Scale: the raw rows are reduced to one set of active months per mentee by an
aggregate whose partial sets are merged on each task before the only shuffle
keyed by mentee, so a mentee who books thousands of times ships at most one
entry per active month, and a set never holds more entries than the log has
months.  The final counts have one row per (cohort, months since), a few
hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import calendar as cal
from quire.functions.numeric import round_ratio
from quire.operators import skew
from quire.operators.joins import lookup_names
from quire.plans import sqltext as q
from quire.plans.audits import PLACEHOLDER_TIME
from quire.sources import tables

TS = "session_date_time"


def mentee_retention(sessions: DataFrame, skip_placeholder: bool = True) -> DataFrame:
    """Per cohort month and months since it: mentees active, cohort size and retained share.

    ``months_since`` 0 is the cohort month itself, where ``n_mentees`` equals
    ``cohort_size``; only months in which at least one cohort mentee booked
    appear.  ``retention`` is ``n_mentees / cohort_size`` rounded half away
    from zero to three decimals.  Rows without a time or a mentee are left
    out, and so, unless ``skip_placeholder`` is off, are rows carrying the
    export's 1970 placeholder time, which would otherwise open a 1970 cohort.
    """
    rows = sessions.where(F.col(TS).isNotNull() & F.col("mentee_id").isNotNull())
    if skip_placeholder:
        rows = rows.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    per_mentee = _month_sets(rows, "mentee_id")
    pairs = per_mentee.select(F.array_min("months").alias("cohort_no"), F.explode("months").alias("month_no"))
    counts = (pairs.groupBy("cohort_no", (F.col("month_no") - F.col("cohort_no")).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_mentees"))
              .select(cal.month_of_number("cohort_no").alias("cohort_month"), "months_since", "n_mentees"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_mentees"))).over(Window.partitionBy("cohort_month"))
    return (counts.select("cohort_month", cal.yy_mm("cohort_month").alias("cohort_yy_mm"), "months_since",
                          "n_mentees", size.alias("cohort_size"))
            .withColumn("retention", round_ratio("n_mentees", "cohort_size", 3))
            .orderBy("cohort_month", "months_since"))


MENTEE_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT mentee_id, {q.month_start('session_date_time')} AS m
  FROM mentor_sessions
  WHERE session_date_time IS NOT NULL AND mentee_id IS NOT NULL
    AND session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}'),
c AS (SELECT m, min(m) OVER (PARTITION BY mentee_id) AS cohort FROM a),
k AS (
  SELECT cohort AS cohort_month,
         CAST((year(m) * 12 + month(m)) - (year(cohort) * 12 + month(cohort)) AS INTEGER) AS months_since,
         count(*) AS n_mentees
  FROM c GROUP BY 1, 2),
s AS (
  SELECT *, max(CASE WHEN months_since = 0 THEN n_mentees END) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM k)
SELECT cohort_month, strftime(cohort_month, '%y-%m') AS cohort_yy_mm, months_since, n_mentees, cohort_size,
       {q.round_ratio('n_mentees', 'cohort_size', 3)} AS retention
FROM s ORDER BY cohort_month, months_since
"""


def _active_months(sessions: DataFrame, key: str, skip_placeholder: bool) -> DataFrame:
    """(key, months): the set of month numbers in which each key has a timed session."""
    rows = sessions.where(F.col(TS).isNotNull() & F.col(key).isNotNull())
    if skip_placeholder:
        rows = rows.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    return _month_sets(rows, key)


def _month_sets(rows: DataFrame, key: str) -> DataFrame:
    """Each key's months, reduced to distinct pairs by a hash aggregate before they are collected."""
    pairs = rows.select(key, cal.month_number(TS).alias("month")).distinct()
    return pairs.groupBy(key).agg(F.collect_list("month").alias("months"))


def mentor_churn(sessions: DataFrame, skip_placeholder: bool = True) -> DataFrame:
    """Per month: mentors active the month before, how many of them have no session this month, and
    how many of those book again in a later month.

    Active means any timed session, any status; the 1970 placeholder time is
    left out unless ``skip_placeholder`` is off.  A month appears when some
    mentor was active in the month before it and it is not after the log's
    last month.  ``churn_rate`` is ``n_churned / n_active_prev`` rounded half
    away from zero to three decimals.  Churn is read from each mentor's set
    of active months (a month in the set whose successor is not; a return is
    any later month in the set), so the only shuffle of the log is the
    map-side merged set per mentor, followed by one small aggregate per month.
    """
    sets = _active_months(sessions, "mentor_id", skip_placeholder)
    last = sets.select(F.max(F.array_max("months"))).scalar()
    m, months = F.col("m"), F.col("months")
    per_month = sets.select("months", F.explode("months").alias("m")).where(m + 1 <= last)
    gone = ~F.array_contains(months, m + 1)
    out = (per_month.groupBy((m + 1).alias("month_no"))
           .agg(F.count(F.lit(1)).alias("n_active_prev"), F.count_if(gone).alias("n_churned"),
                F.count_if(gone & (F.array_max(months) > m + 1)).alias("n_returned")))
    return (out.select(cal.month_of_number("month_no").alias("month_start"),
                       cal.yy_mm(cal.month_of_number("month_no")).alias("yy_mm"),
                       "n_active_prev", "n_churned", "n_returned",
                       round_ratio("n_churned", "n_active_prev", 3).alias("churn_rate"))
            .orderBy("month_start"))


MENTOR_CHURN_SQL = f"""
WITH a AS (
  SELECT DISTINCT mentor_id, year(session_date_time) * 12 + month(session_date_time) AS m
  FROM mentor_sessions
  WHERE session_date_time IS NOT NULL AND session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}'),
l AS (SELECT max(m) AS last_m FROM a),
p AS (SELECT m + 1 AS k, count(*) AS n_active_prev FROM a, l WHERE m + 1 <= last_m GROUP BY 1),
c AS (
  SELECT a.m + 1 AS k, count(*) AS n_churned,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM a a3 WHERE a3.mentor_id = a.mentor_id AND a3.m > a.m + 1))
           AS n_returned
  FROM a, l
  WHERE a.m + 1 <= l.last_m
    AND NOT EXISTS (SELECT 1 FROM a a2 WHERE a2.mentor_id = a.mentor_id AND a2.m = a.m + 1)
  GROUP BY 1)
SELECT make_date(CAST((k - 1) // 12 AS INTEGER), CAST((k - 1) % 12 + 1 AS INTEGER), 1) AS month_start,
       strftime(make_date(CAST((k - 1) // 12 AS INTEGER), CAST((k - 1) % 12 + 1 AS INTEGER), 1), '%y-%m') AS yy_mm,
       n_active_prev, coalesce(n_churned, 0) AS n_churned, coalesce(n_returned, 0) AS n_returned,
       {q.round_ratio('coalesce(n_churned, 0)', 'n_active_prev', 3)} AS churn_rate
FROM p LEFT JOIN c USING (k) ORDER BY 1
"""


def mentor_churn_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``mentor_churn`` over the ``mentor_sessions`` table under ``root``."""
    return mentor_churn(tables.sessions(spark, root))


def mentee_first_domain_switch(sessions: DataFrame, areas: DataFrame, skip_placeholder: bool = True) -> DataFrame:
    """Per subject area of mentees' first sessions: where those mentees went first when they
    booked another area, with the count and the share of the area's mentees (three decimals).

    Sessions of any status with a time, a mentee and an area count; the 1970
    placeholder time is left out unless ``skip_placeholder`` is off.  A
    mentee's sessions are ordered by time, then ``session_id``; the first
    area is that of the first session and the next area that of the first
    session in any other area (null when the mentee never switched).  Names
    come from ``areas`` (null for an unknown id).

    Each (mentee, area) pair is first reduced to its earliest (time,
    session_id) by a hash aggregate with partial results over one fixed-width
    key that orders like the pair, so a mentee's rows never meet in one place; the per-mentee step then sorts one entry per area
    the mentee used, a set bounded by the area dimension.  The next area is
    the second entry: the area whose first use comes earliest after the
    first area's.
    """
    rows = sessions.where(F.col(TS).isNotNull() & F.col("mentee_id").isNotNull()
                          & F.col("mentor_domain_id").isNotNull())
    if skip_placeholder:
        rows = rows.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    first_use = (rows.groupBy("mentee_id", "mentor_domain_id")
                 .agg(F.min(cal.time_then_id_key(TS, "session_id")).alias("first")))
    ordered = (first_use.groupBy("mentee_id")
               .agg(F.array_sort(F.collect_list(F.struct("first", "mentor_domain_id"))).alias("uses")))
    pairs = ordered.select(F.col("uses")[0]["mentor_domain_id"].alias("first_domain_id"),
                           F.try_element_at("uses", F.lit(2))["mentor_domain_id"].alias("next_domain_id"))
    counts = pairs.groupBy("first_domain_id", "next_domain_id").agg(F.count(F.lit(1)).alias("n_mentees"))
    size = F.sum("n_mentees").over(Window.partitionBy("first_domain_id"))
    named = lookup_names(lookup_names(counts.withColumn("mentees_in_area", size), areas, "first_domain_id")
                         .withColumnRenamed("name", "first_domain"), areas, "next_domain_id")
    return (named.select("first_domain_id", "first_domain", "next_domain_id",
                         F.col("name").alias("next_domain"), "n_mentees",
                         round_ratio("n_mentees", "mentees_in_area", 3).alias("share"))
            .orderBy("first_domain_id", F.asc_nulls_first("next_domain_id")))


MENTEE_FIRST_DOMAIN_SWITCH_SQL = f"""
WITH r AS (
  SELECT mentee_id, mentor_domain_id AS d,
         row_number() OVER (PARTITION BY mentee_id ORDER BY session_date_time, session_id) AS rn,
         session_date_time, session_id
  FROM mentor_sessions
  WHERE session_date_time IS NOT NULL AND mentee_id IS NOT NULL AND mentor_domain_id IS NOT NULL
    AND session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}'),
f AS (SELECT mentee_id, d AS first_d FROM r WHERE rn = 1),
n AS (
  SELECT f.mentee_id, f.first_d,
         (SELECT r.d FROM r WHERE r.mentee_id = f.mentee_id AND r.d <> f.first_d
          ORDER BY r.session_date_time, r.session_id LIMIT 1) AS next_d
  FROM f),
c AS (SELECT first_d, next_d, count(*) AS n_mentees FROM n GROUP BY 1, 2)
SELECT c.first_d AS first_domain_id, a1.name AS first_domain, c.next_d AS next_domain_id, a2.name AS next_domain,
       c.n_mentees,
       {q.round_ratio('c.n_mentees', 'sum(c.n_mentees) OVER (PARTITION BY c.first_d)', 3)} AS share
FROM c LEFT JOIN subject_areas a1 ON a1.id = c.first_d LEFT JOIN subject_areas a2 ON a2.id = c.next_d
ORDER BY 1, 3 NULLS FIRST
"""


def mentee_first_domain_switch_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``mentee_first_domain_switch`` over ``mentor_sessions`` and ``subject_areas`` under ``root``."""
    return mentee_first_domain_switch(tables.sessions(spark, root), tables.subject_areas(spark, root))


CANCELED = "canceled"


def _fold_runs(summaries: Column) -> Column:
    """Longest run over time-ordered bucket summaries (n, prefix, suffix, best), folded left to right.

    The state is (best so far, run still open at the end); a bucket that is
    cancelled throughout extends the open run, any other bucket closes it
    with its leading run and opens its trailing run.
    """
    zero = F.lit(0).cast("long")

    def step(acc, x):
        full = x["prefix"] == x["n"]
        joined = acc["cur"] + x["prefix"]
        best = F.greatest(acc["best"], joined, x["best"])
        cur = F.when(full, joined).otherwise(x["suffix"])
        return F.struct(best.alias("best"), cur.alias("cur"))

    return F.aggregate(summaries, F.struct(zero.alias("best"), zero.alias("cur")), step,
                       lambda acc: F.greatest(acc["best"], acc["cur"]))


def mentee_cancellation_streaks(sessions: DataFrame, bucket: str = "HOUR", hot_rows: int = skew.HOT_KEY_ROWS,
                                max_hot_keys: int = skew.MAX_HOT_KEYS, skip_placeholder: bool = True) -> DataFrame:
    """Per mentee: booked sessions, cancelled ones, and the longest run of consecutive cancellations.

    Sessions are counted once however often the export repeats them, ordered
    by time, then ``session_id``; only the exact status 'canceled' counts as
    a cancellation.  Rows without a time or a mentee are left out, and so,
    unless ``skip_placeholder`` is off, are rows with the 1970 placeholder.

    A hot mentee (see ``quire.operators.skew``) is cut into ``bucket`` units
    of time, every other mentee is one bucket.  Within a bucket one ordered
    window gives, for each session, the run of cancellations ending there; an
    aggregate over the same partitioning summarises the bucket as (sessions,
    leading run, trailing run, longest run).  Each mentee's summaries (at
    most one per bucket of the log's time span) are then folded in time order
    with ``aggregate``, joining runs across bucket edges, so the result is
    exact and no task holds a mentee's whole history.
    """
    rows = sessions.where(F.col(TS).isNotNull() & F.col("mentee_id").isNotNull())
    if skip_placeholder:
        rows = rows.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    cancelled = F.coalesce(F.col("session_status") == F.lit(CANCELED), F.lit(False))
    booked = rows.select("mentee_id", "session_id", TS, cancelled.alias("is_cancel")).distinct()
    hot = (skew.hot_keys(booked, "mentee_id", hot_rows, max_hot_keys)
           .select("mentee_id", F.lit(True).alias("_hot")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    split = F.when(F.col("_hot"), F.timestamp_diff(bucket, epoch, F.col(TS))).otherwise(F.lit(0).cast("long"))
    b = (booked.join(F.broadcast(hot), on="mentee_id", how="left")
         .select("mentee_id", "session_id", TS, "is_cancel", split.alias("bucket")))
    order = Window.partitionBy("mentee_id", "bucket").orderBy(TS, "session_id")
    rn = F.row_number().over(order)
    last_kept = F.max(F.when(~F.col("is_cancel"), rn)).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = b.select("mentee_id", "bucket", "is_cancel", rn.alias("rn"), last_kept.alias("last_kept"))
    run = (F.col("rn") - F.coalesce(F.col("last_kept"), F.lit(0))).cast("long")
    per_bucket = (ranked.withColumn("run", run)
                  .groupBy("mentee_id", "bucket")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_cancel").alias("n_cancel"),
                       F.coalesce(F.max(F.when(F.col("last_kept").isNull(), F.col("run"))),
                                  F.lit(0).cast("long")).alias("prefix"),
                       F.max_by("run", "rn").alias("suffix"), F.max("run").alias("best")))
    summary = F.struct("bucket", "n", "prefix", "suffix", "best")
    per_mentee = per_bucket.groupBy("mentee_id").agg(
        F.sum("n").alias("n_sessions"), F.sum("n_cancel").alias("n_canceled"),
        F.array_sort(F.collect_list(summary)).alias("buckets"))
    return per_mentee.select("mentee_id", F.col("n_sessions").cast("long").alias("n_sessions"),
                             F.col("n_canceled").cast("long").alias("n_canceled"),
                             _fold_runs(F.col("buckets")).alias("longest_cancel_streak"))


MENTEE_CANCELLATION_STREAKS_SQL = f"""
WITH s AS (
  SELECT DISTINCT mentee_id, session_id, session_date_time AS ts,
         coalesce(session_status = 'canceled', false) AS c
  FROM mentor_sessions
  WHERE session_date_time IS NOT NULL AND mentee_id IS NOT NULL
    AND session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}'),
g AS (
  SELECT *, row_number() OVER (PARTITION BY mentee_id ORDER BY ts, session_id)
          - row_number() OVER (PARTITION BY mentee_id, c ORDER BY ts, session_id) AS island
  FROM s),
runs AS (SELECT mentee_id, max(len) AS longest FROM (
           SELECT mentee_id, island, count(*) AS len FROM g WHERE c GROUP BY 1, 2) GROUP BY 1),
t AS (SELECT mentee_id, count(*) AS n_sessions, count(*) FILTER (WHERE c) AS n_canceled FROM s GROUP BY 1)
SELECT t.mentee_id, t.n_sessions, t.n_canceled, CAST(coalesce(runs.longest, 0) AS BIGINT) AS longest_cancel_streak
FROM t LEFT JOIN runs USING (mentee_id)
"""


def mentee_cancellation_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``mentee_cancellation_streaks`` over the ``mentor_sessions`` table under ``root``."""
    return mentee_cancellation_streaks(tables.sessions(spark, root))


def mentee_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``mentee_retention`` over the ``mentor_sessions`` table under ``root``."""
    return mentee_retention(tables.sessions(spark, root))
