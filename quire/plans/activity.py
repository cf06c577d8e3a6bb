"""Session analytics for a mentoring site's booking log.

Inputs are the booking export ``mentor_sessions`` (one row per booking line;
repeated lines are kept and counted, as the reports always did), the user
table and two small dimensions (subject areas and regions).  Status tests are
exact: only ``'finished'`` and ``'canceled'`` in that spelling count.

Scale notes, for a log of billions of rows where one mentor may hold a third
of them:

* every per-key statistic is an aggregate with map-side partial results, so a
  hot key is combined on each task before it is shuffled;
* mean gaps between consecutive sessions are computed from per-(key, month)
  aggregates instead of a window over raw rows (see ``mean_calendar_gap``);
* the only raw-row window (``session_calendar_gaps``) windows ordinary
  mentors whole and splits hot mentors into (mentor, hour) groups, so no
  window group grows with the size of the log;
* dimension joins happen after aggregation and leave the broadcast decision to
  Spark's size check.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import calendar as cal
from quire.functions.numeric import round_ratio
from quire.operators import ordering, skew
from quire.operators.joins import anti_join, keep_dimension, lookup_names
from quire.operators.ranking import best_per_group, top_k
from quire.plans import sqltext as q
from quire.session import fresh_path
from quire.sources import tables

TS = "session_date_time"
FINISHED = "finished"
CANCELED = "canceled"
# Month used by the single-month reports unless another is given.
DEFAULT_MONTH = "2022-08"
# Every month counts as four weeks in the weekly-load report.
WEEKS_PER_MONTH = 4
# Roles whose activity is read from the mentee and mentor columns.
ROLE_COLUMNS = {"mentee": "mentee_id", "mentor": "mentor_id"}


def _timed(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col(TS).isNotNull())


def _status_is(status: str) -> Column:
    return F.col("session_status") == F.lit(status)


# ---------------------------------------------------------------- growth

def monthly_growth(sessions: DataFrame) -> DataFrame:
    """Sessions per calendar month and the change from the previous observed month.

    Months are keyed by their first day; ``session_yy_mm`` is a label only.
    ``pct_session_growth`` is ``round(n / previous, 2) - 1``, a fraction, and
    both change columns are null for the first month.  The window runs over
    the per-month aggregate (one row per month), so a single partition is safe.
    """
    monthly = (_timed(sessions)
               .groupBy(cal.month_start(TS).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n_sessions")))
    prev = F.lag("n_sessions").over(Window.orderBy("month_start"))
    return (monthly.select(
        "month_start",
        cal.yy_mm("month_start").alias("session_yy_mm"),
        "n_sessions",
        (F.col("n_sessions") - prev).alias("n_session_growth"),
        (round_ratio("n_sessions", prev, 2) - F.lit(1.0)).alias("pct_session_growth"))
        .orderBy("month_start"))


MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT {q.month_start('session_date_time')} AS month_start, count(*) AS n
  FROM mentor_sessions WHERE session_date_time IS NOT NULL GROUP BY 1),
l AS (SELECT month_start, n, lag(n) OVER (ORDER BY month_start) AS p FROM m)
SELECT month_start, strftime(month_start, '%y-%m') AS session_yy_mm, n AS n_sessions,
       n - p AS n_session_growth, {q.round_ratio('n', 'p', 2)} - 1 AS pct_session_growth
FROM l ORDER BY month_start
"""


# ---------------------------------------------------------------- inactive users

def _active_pairs(sessions: DataFrame) -> DataFrame:
    """Distinct (role, user_id) seen in each role's column, any status or time."""
    stacked = sessions.select(F.inline(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(column).alias("user_id"))
        for role, column in ROLE_COLUMNS.items()])))
    return stacked.where(F.col("user_id").isNotNull())


def inactive_user_list(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Users of role exactly 'mentee' or 'mentor' absent from their role's column.

    ``user_id`` is the users table's key, so each inactive user appears once.
    """
    candidates = users.where(F.col("role").isin(*ROLE_COLUMNS)).select("user_id", "role")
    inactive = anti_join(candidates, _active_pairs(sessions), ["role", "user_id"])
    return inactive.select("user_id", "role")


INACTIVE_USER_LIST_SQL = """
SELECT DISTINCT u.user_id, u.role FROM platform_users u
WHERE (u.role = 'mentee' AND u.user_id NOT IN (SELECT mentee_id FROM mentor_sessions WHERE mentee_id IS NOT NULL))
   OR (u.role = 'mentor' AND u.user_id NOT IN (SELECT mentor_id FROM mentor_sessions WHERE mentor_id IS NOT NULL))
"""


def inactive_users(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count of inactive users per role: always one row for each role, zero included."""
    inactive = inactive_user_list(users, sessions)
    counts = inactive.agg(*[F.count_if(F.col("role") == role).alias(role) for role in ROLE_COLUMNS])
    return counts.unpivot([], list(ROLE_COLUMNS), "user_role", "n_users")


INACTIVE_USERS_SQL = f"""
WITH i AS ({INACTIVE_USER_LIST_SQL})
SELECT 'mentee' AS user_role, count(DISTINCT user_id) FILTER (WHERE role = 'mentee') AS n_users FROM i
UNION ALL
SELECT 'mentor', count(DISTINCT user_id) FILTER (WHERE role = 'mentor') FROM i
"""


# ---------------------------------------------------------------- load

def _finished_per_mentor_month(sessions: DataFrame) -> DataFrame:
    done = _timed(sessions).where(_status_is(FINISHED))
    return (done.groupBy("mentor_id", cal.month_start(TS).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def weekly_load(sessions: DataFrame, weeks: int = WEEKS_PER_MONTH) -> DataFrame:
    """Finished sessions per mentor and month divided by a constant week count.

    Every month counts as ``weeks`` weeks whatever its length, so five sessions
    give 1.25.  Ordered by mentor, then month.
    """
    per = _finished_per_mentor_month(sessions)
    return (per.select("mentor_id", "month_start", cal.yy_mm("month_start").alias("yy_mm"),
                       (F.col("n") / F.lit(float(weeks))).alias("avg_sessions"))
            .orderBy("mentor_id", "month_start"))


WEEKLY_LOAD_SQL = f"""
SELECT mentor_id, {q.month_start('session_date_time')} AS month_start,
       strftime({q.month_start('session_date_time')}, '%y-%m') AS yy_mm,
       count(*) / 4.0::DOUBLE AS avg_sessions
FROM mentor_sessions WHERE session_status = 'finished' AND session_date_time IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def weekly_load_by_month(sessions: DataFrame, weeks: int = WEEKS_PER_MONTH) -> DataFrame:
    """The weekly-load rows, month first, to compare mentors within a month."""
    per = _finished_per_mentor_month(sessions)
    return (per.select("month_start", cal.yy_mm("month_start").alias("yy_mm"), "mentor_id",
                       (F.col("n") / F.lit(float(weeks))).alias("avg_sessions"))
            .orderBy("month_start", "mentor_id"))


WEEKLY_LOAD_BY_MONTH_SQL = f"""
SELECT {q.month_start('session_date_time')} AS month_start,
       strftime({q.month_start('session_date_time')}, '%y-%m') AS yy_mm, mentor_id,
       count(*) / 4.0::DOUBLE AS avg_sessions
FROM mentor_sessions WHERE session_status = 'finished' AND session_date_time IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""


def top_mentors(sessions: DataFrame, month: str = DEFAULT_MONTH, k: int = 5) -> DataFrame:
    """The ``k`` mentors with most sessions (any status) in ``month`` ('YYYY-MM').

    The month is a timestamp range, so it is pushed into the Parquet scan.
    Ties go to the lower mentor id.
    """
    counts = (sessions.where(cal.in_month(TS, month))
              .groupBy("mentor_id").agg(F.count(F.lit(1)).alias("n_sessions")))
    return top_k(counts, [F.desc("n_sessions"), F.asc("mentor_id")], k, "rank_no")


TOP_MENTORS_SQL = """
SELECT mentor_id, n_sessions, CAST(row_number() OVER (ORDER BY n_sessions DESC, mentor_id) AS INTEGER) AS rank_no
FROM (SELECT mentor_id, count(*) AS n_sessions FROM mentor_sessions
      WHERE session_date_time >= TIMESTAMP '2022-08-01' AND session_date_time < TIMESTAMP '2022-09-01'
      GROUP BY 1)
ORDER BY n_sessions DESC, mentor_id LIMIT 5
"""


# ---------------------------------------------------------------- gaps

def mean_calendar_gap(sessions: DataFrame, key: str) -> DataFrame:
    """Mean calendar gap between consecutive sessions of each ``key``, in seconds.

    A gap is the calendar difference in whole months (thirty days each) plus
    the difference of offsets into each month, borrowing the earlier month's
    length when that difference is negative.

    Without the borrow the gaps telescope: their sum is ``f(last) - f(first)``
    with ``f(t) = 30 days * month_number(t) + offset(t)``.  A borrow can only
    happen where consecutive times lie in different months, i.e. between the
    last session of one active month and the first of the next, and adds
    ``length(earlier month) - 30 days``.  So the mean needs only per-(key,
    month) count, first and last time: an aggregate with partial results, and
    a window over at most one row per active month of each key.
    """
    timed = _timed(sessions).where(F.col(key).isNotNull())
    monthly = (timed.groupBy(key, cal.month_number(TS).alias("month_no"))
               .agg(F.count(F.lit(1)).alias("n"), F.min(TS).alias("first_ts"),
                    F.max(TS).alias("last_ts")))
    prev_last = F.lag("last_ts").over(Window.partitionBy(key).orderBy("month_no"))
    borrow = F.when(
        prev_last.isNotNull()
        & (cal.month_offset_micros("first_ts") < cal.month_offset_micros(prev_last)),
        cal.month_length_micros(prev_last) - cal.interval_month_micros()).otherwise(F.lit(0))
    per_key = (monthly.withColumn("borrow", borrow)
               .groupBy(key)
               .agg(F.sum("n").alias("n"), F.min("first_ts").alias("first_ts"),
                    F.max("last_ts").alias("last_ts"), F.sum("borrow").alias("borrow")))
    total = (cal.interval_month_micros() * (cal.month_number("last_ts") - cal.month_number("first_ts"))
             + cal.month_offset_micros("last_ts") - cal.month_offset_micros("first_ts")
             + F.col("borrow"))
    avg = F.when(F.col("n") > 1, total / (F.col("n") - 1) / F.lit(1e6))
    return per_key.select(key, avg.alias("avg_gap_seconds"))


def _gap_sql(key: str, extra: str = "") -> str:
    return f"""
WITH t AS (
  SELECT {key}, session_date_time AS ts,
         lag(session_date_time) OVER (PARTITION BY {key} ORDER BY session_date_time) AS p
  FROM mentor_sessions WHERE session_date_time IS NOT NULL {extra})
SELECT {key}, avg(CASE WHEN p IS NOT NULL THEN {q.calendar_gap_us('p', 'ts')} END) / 1e6 AS avg_gap_seconds
FROM t GROUP BY {key}
"""


def mentor_gap(sessions: DataFrame) -> DataFrame:
    """Mean calendar gap between each mentor's consecutive sessions (any status)."""
    return mean_calendar_gap(sessions, "mentor_id")


MENTOR_GAP_SQL = _gap_sql("mentor_id")


def mentee_gap(sessions: DataFrame) -> DataFrame:
    """Mean calendar gap between each mentee's consecutive sessions (any status)."""
    return mean_calendar_gap(sessions, "mentee_id")


MENTEE_GAP_SQL = _gap_sql("mentee_id", "AND mentee_id IS NOT NULL")


def mentor_gap_elapsed(sessions: DataFrame) -> DataFrame:
    """Mean elapsed seconds between each mentor's consecutive sessions.

    The elapsed gaps telescope, so the mean is ``(last - first) / (n - 1)``:
    one aggregate, no ordering of rows at all.
    """
    per = (_timed(sessions).groupBy("mentor_id")
           .agg(F.count(F.lit(1)).alias("n"), F.min(TS).alias("first_ts"), F.max(TS).alias("last_ts")))
    avg = F.when(F.col("n") > 1,
                 cal.elapsed_micros("first_ts", "last_ts") / (F.col("n") - 1) / F.lit(1e6))
    return per.select("mentor_id", avg.alias("avg_gap_seconds"))


MENTOR_GAP_ELAPSED_SQL = """
WITH t AS (
  SELECT mentor_id, session_date_time AS ts,
         lag(session_date_time) OVER (PARTITION BY mentor_id ORDER BY session_date_time) AS p
  FROM mentor_sessions WHERE session_date_time IS NOT NULL)
SELECT mentor_id, avg(epoch_us(ts) - epoch_us(p)) / 1e6 AS avg_gap_seconds FROM t GROUP BY mentor_id
"""


def session_calendar_gaps(sessions: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every timed session with the mentor's previous session time and the calendar gap.

    Rows are sorted by mentor and time into ranges, and each range receives the last time
    before it (``ordering.with_previous``), so a mentor or an hour that holds a third of the
    log is cut like any other.  Copies of a session are counted first and expanded again:
    the first has the earlier time as the previous one, the others their own.  Of several
    sessions at one time the lowest ``session_id`` comes first.
    """
    counted = _timed(sessions).groupBy("session_id", "mentor_id", TS).agg(F.count("*").alias("copies"))
    firsts = ordering.with_previous(counted, "mentor_id", [F.asc(TS), F.asc_nulls_last("session_id")], TS,
                                    "prev_date_time", ranges)
    others = (skew.expand_counts(firsts.where("copies > 1").withColumn("copies", F.col("copies") - 1), "copies")
              .withColumn("prev_date_time", F.col(TS)))
    columns = ["session_id", "mentor_id", TS, "prev_date_time"]
    with_prev = firsts.select(*columns).unionByName(others.select(*columns))
    months, rest = cal.calendar_gap_parts("prev_date_time", TS)
    rest_seconds = F.floor(rest / F.lit(1_000_000)).cast("long")
    return with_prev.select(
        "session_id", "mentor_id", TS, "prev_date_time",
        months.cast("int").alias("gap_months"),
        rest_seconds.alias("gap_rest_seconds"),
        (months.cast("long") * F.lit(30 * 86400) + rest_seconds).alias("gap_seconds"))


SESSION_CALENDAR_GAPS_SQL = f"""
WITH t AS (
  SELECT session_id, mentor_id, session_date_time,
         lag(session_date_time) OVER (PARTITION BY mentor_id ORDER BY session_date_time, session_id) AS prev_date_time
  FROM mentor_sessions WHERE session_date_time IS NOT NULL),
g AS (
  SELECT *, ((year(session_date_time) * 12 + month(session_date_time))
             - (year(prev_date_time) * 12 + month(prev_date_time))) AS m0,
            ({q.month_offset_us('session_date_time')} - {q.month_offset_us('prev_date_time')}) AS r0
  FROM t)
SELECT session_id, mentor_id, session_date_time, prev_date_time,
       CAST(CASE WHEN r0 < 0 THEN m0 - 1 ELSE m0 END AS INTEGER) AS gap_months,
       CAST(floor((CASE WHEN r0 < 0 THEN r0 + day(last_day(prev_date_time)) * 86400000000 ELSE r0 END) / 1e6) AS BIGINT) AS gap_rest_seconds,
       CAST((CASE WHEN r0 < 0 THEN m0 - 1 ELSE m0 END) * 2592000
            + floor((CASE WHEN r0 < 0 THEN r0 + day(last_day(prev_date_time)) * 86400000000 ELSE r0 END) / 1e6) AS BIGINT) AS gap_seconds
FROM g
"""


# ---------------------------------------------------------------- cancellations

def avg_monthly_cancellations(sessions: DataFrame, areas: DataFrame) -> DataFrame:
    """Mean cancellations per month for each area name, over months that had one.

    Counts are per (month, area id); ids are then named, and the mean is taken
    per name, so equal names merge and unknown or null ids form one null group.
    Rounded to two decimals.
    """
    canceled = _timed(sessions).where(_status_is(CANCELED))
    per = (canceled.groupBy(cal.month_start(TS).alias("month_start"), "mentor_domain_id")
           .agg(F.count(F.lit(1)).alias("n")))
    named = lookup_names(per, areas, "mentor_domain_id")
    return (named.groupBy("name")
            .agg(round_ratio(F.sum("n"), F.count(F.lit(1)), 2).alias("sessions_canceled_avg")))


AVG_MONTHLY_CANCELLATIONS_SQL = f"""
WITH per AS (
  SELECT {q.month_start('session_date_time')} AS m, mentor_domain_id, count(*) AS n
  FROM mentor_sessions WHERE session_status = 'canceled' AND session_date_time IS NOT NULL
  GROUP BY 1, 2)
SELECT a.name, {q.round_ratio('sum(per.n)', 'count(*)', 2)} AS sessions_canceled_avg
FROM per LEFT JOIN subject_areas a ON per.mentor_domain_id = a.id
GROUP BY a.name
"""


def cancellation_ratio(sessions: DataFrame) -> DataFrame:
    """Cancelled share of all timed sessions per month, from one scan.

    ``n_canceled`` is null (not 0) in a month without cancellations and the
    ratio is then 0; otherwise it is rounded to three decimals.
    """
    per = (_timed(sessions).groupBy(cal.month_start(TS).alias("month_start"))
           .agg(F.nullif(F.count_if(_status_is(CANCELED)), F.lit(0)).alias("n_canceled"),
                F.count(F.lit(1)).alias("n_sessions")))
    ratio = F.coalesce(round_ratio("n_canceled", "n_sessions", 3), F.lit(0.0))
    return (per.select("month_start", cal.yy_mm("month_start").alias("yy_mm"), "n_canceled",
                       "n_sessions", ratio.alias("canceled_ratio"))
            .orderBy("month_start"))


CANCELLATION_RATIO_SQL = f"""
WITH per AS (
  SELECT {q.month_start('session_date_time')} AS month_start,
         nullif(count(*) FILTER (WHERE session_status = 'canceled'), 0) AS n_canceled,
         count(*) AS n_sessions
  FROM mentor_sessions WHERE session_date_time IS NOT NULL GROUP BY 1)
SELECT month_start, strftime(month_start, '%y-%m') AS yy_mm, n_canceled, n_sessions,
       coalesce({q.round_ratio('n_canceled', 'n_sessions', 3)}, 0.0) AS canceled_ratio
FROM per ORDER BY month_start
"""


# ---------------------------------------------------------------- weekdays

def weekday_load(sessions: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Sessions per weekday of ``month`` (any status), busiest first, ties Monday first."""
    per = (sessions.where(cal.in_month(TS, month))
           .groupBy(cal.weekday_index(TS).alias("wd"))
           .agg(F.count(F.lit(1)).alias("n_sessions")))
    return (per.orderBy(F.desc("n_sessions"), F.asc("wd"))
            .select(cal.weekday_name_of_index("wd").alias("weekday"), "n_sessions"))


WEEKDAY_LOAD_SQL = """
SELECT lower(dayname(session_date_time)) AS weekday, count(*) AS n_sessions
FROM mentor_sessions
WHERE session_date_time >= TIMESTAMP '2022-08-01' AND session_date_time < TIMESTAMP '2022-09-01'
GROUP BY isodow(session_date_time), 1 ORDER BY 2 DESC, isodow(session_date_time)
"""


def weekday_hour_load(sessions: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Sessions per weekday and hour of day within ``month`` (any status), Monday 0 h first.

    The hour-of-week view of the weekday report, to plan when mentors should
    be available.  Only (weekday, hour) cells with a session appear; ``share``
    is the cell's part of the month's sessions, rounded half away from zero to
    three decimals.  The month is a timestamp range, so it reaches the Parquet
    scan; the count is one aggregate with map-side partial counts into at
    most 168 cells, and the share's total is a window over those cells only.
    """
    per = (sessions.where(cal.in_month(TS, month))
           .groupBy(cal.weekday_index(TS).alias("weekday_no"), F.hour(TS).alias("hour"))
           .agg(F.count(F.lit(1)).alias("n_sessions")))
    total = F.sum("n_sessions").over(Window.partitionBy())
    return (per.select("weekday_no", cal.weekday_name_of_index("weekday_no").alias("weekday"),
                       F.col("hour").cast("int").alias("hour"), "n_sessions",
                       round_ratio(F.col("n_sessions"), total, 3).alias("share"))
            .orderBy("weekday_no", "hour"))


WEEKDAY_HOUR_LOAD_SQL = f"""
WITH c AS (
  SELECT isodow(session_date_time) AS wd, hour(session_date_time) AS h, count(*) AS n
  FROM mentor_sessions
  WHERE session_date_time >= TIMESTAMP '2022-08-01' AND session_date_time < TIMESTAMP '2022-09-01'
  GROUP BY 1, 2)
SELECT CAST(wd AS INTEGER) AS weekday_no,
       (['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday'])[wd] AS weekday,
       CAST(h AS INTEGER) AS hour, n AS n_sessions, {q.round_ratio('n', 'sum(n) OVER ()', 3)} AS share
FROM c ORDER BY 1, 3
"""


def peak_weekday(sessions: DataFrame, areas: DataFrame) -> DataFrame:
    """Per subject area, the weekday with most finished sessions (ties Monday first).

    Every area is kept; one without finished sessions has null weekday and
    count.  The winner per area is an aggregate (max over a struct), not a
    window.
    """
    done = (_timed(sessions).where(_status_is(FINISHED) & F.col("mentor_domain_id").isNotNull()))
    per = (done.groupBy("mentor_domain_id", cal.weekday_index(TS).alias("wd"))
           .agg(F.count(F.lit(1)).alias("n")))
    best = best_per_group(per, ["mentor_domain_id"], F.col("n"), F.col("wd"),
                          {"wd": F.col("wd"), "n_sessions": F.col("n")})
    best = best.select(F.col("mentor_domain_id").alias("id"),
                       cal.weekday_name_of_index("wd").alias("weekday"), "n_sessions")
    return keep_dimension(areas, best, "id", "id").select("id", "name", "weekday", "n_sessions")


PEAK_WEEKDAY_SQL = """
WITH per AS (
  SELECT mentor_domain_id AS id, isodow(session_date_time) AS wd,
         lower(dayname(session_date_time)) AS weekday, count(*) AS n
  FROM mentor_sessions
  WHERE session_status = 'finished' AND session_date_time IS NOT NULL AND mentor_domain_id IS NOT NULL
  GROUP BY 1, 2, 3),
best AS (
  SELECT id, weekday, n FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, wd) AS rn FROM per) WHERE rn = 1)
SELECT a.id, a.name, best.weekday, best.n AS n_sessions
FROM subject_areas a LEFT JOIN best ON a.id = best.id
"""


# ---------------------------------------------------------------- regions and areas

def top_regions(users: DataFrame, regions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known regions with most users and their share of all users.

    The share's denominator counts every user, also those with a null or
    unknown region; it is a scalar subquery, computed once.
    """
    total = users.select(F.count(F.lit(1))).scalar()
    per = (users.where(F.col("region_id").isNotNull())
           .groupBy(F.col("region_id").alias("id")).agg(F.count(F.lit(1)).alias("n_users")))
    known = per.join(regions, on="id", how="inner")
    ranked = top_k(known, [F.desc("n_users"), F.asc("id")], k)
    return ranked.select("id", "name", "n_users", round_ratio("n_users", total, 3).alias("pct_users"))


TOP_REGIONS_SQL = f"""
WITH per AS (SELECT region_id AS id, count(*) AS n_users FROM platform_users
             WHERE region_id IS NOT NULL GROUP BY 1),
tot AS (SELECT count(*) AS t FROM platform_users)
SELECT r.id, r.name, per.n_users, {q.round_ratio('per.n_users', 'tot.t', 3)} AS pct_users
FROM per JOIN user_regions r ON per.id = r.id, tot
ORDER BY per.n_users DESC, r.id LIMIT 10
"""


def region_activity(users: DataFrame, sessions: DataFrame, regions: DataFrame) -> DataFrame:
    """Per known region: users, users active in their role, sessions they took part in, and
    sessions per active user (two decimals, half away from zero).

    A mentee is active when named in ``mentee_id`` of any session, a mentor in
    ``mentor_id`` (any status or time, as in the inactive-user report);
    ``n_sessions`` counts those session rows, repeated rows each time, so a
    session between two users of one region counts for both.  Users of other
    roles count as users only.  Regions without users are left out.

    Session counts per (role, user) are an aggregate with map-side partial
    counts, joined to the users on that key; the per-region totals are a
    second aggregate, so a region holding a third of the users is combined on
    each task before its shuffle.
    """
    per_user = _active_pairs(sessions).groupBy("role", "user_id").agg(F.count(F.lit(1)).alias("n"))
    joined = users.join(per_user, on=["role", "user_id"], how="left")
    per_region = (joined.where(F.col("region_id").isNotNull())
                  .groupBy(F.col("region_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("n_users"),
                       F.count_if((F.col("role") == "mentee") & F.col("n").isNotNull()).alias("n_active_mentees"),
                       F.count_if((F.col("role") == "mentor") & F.col("n").isNotNull()).alias("n_active_mentors"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_sessions")))
    known = per_region.join(regions, on="id", how="inner")
    active = F.col("n_active_mentees") + F.col("n_active_mentors")
    return (known.select("id", "name", "n_users", "n_active_mentees", "n_active_mentors", "n_sessions",
                         round_ratio("n_sessions", active, 2).alias("sessions_per_active_user"))
            .orderBy("id"))


REGION_ACTIVITY_SQL = f"""
WITH a AS (
  SELECT 'mentee' AS role, mentee_id AS user_id FROM mentor_sessions WHERE mentee_id IS NOT NULL
  UNION ALL
  SELECT 'mentor', mentor_id FROM mentor_sessions WHERE mentor_id IS NOT NULL),
pu AS (SELECT role, user_id, count(*) AS n FROM a GROUP BY 1, 2),
pr AS (
  SELECT u.region_id AS id, count(*) AS n_users,
         count(*) FILTER (WHERE u.role = 'mentee' AND pu.n IS NOT NULL) AS n_active_mentees,
         count(*) FILTER (WHERE u.role = 'mentor' AND pu.n IS NOT NULL) AS n_active_mentors,
         CAST(coalesce(sum(pu.n), 0) AS BIGINT) AS n_sessions
  FROM platform_users u LEFT JOIN pu ON pu.role = u.role AND pu.user_id = u.user_id
  WHERE u.region_id IS NOT NULL GROUP BY 1)
SELECT r.id, r.name, pr.n_users, pr.n_active_mentees, pr.n_active_mentors, pr.n_sessions,
       {q.round_ratio('pr.n_sessions', 'pr.n_active_mentees + pr.n_active_mentors', 2)} AS sessions_per_active_user
FROM pr JOIN user_regions r ON r.id = pr.id ORDER BY r.id
"""


def mentors_per_domain(sessions: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct mentors per subject area; idle areas kept with null, listed first."""
    per = (sessions.where(F.col("mentor_domain_id").isNotNull())
           .groupBy(F.col("mentor_domain_id").alias("id"))
           .agg(F.count_distinct("mentor_id").alias("n_mentors")))
    return (keep_dimension(areas, per, "id", "id").select("id", "name", "n_mentors")
            .orderBy(F.desc_nulls_first("n_mentors"), F.asc("id")))


MENTORS_PER_DOMAIN_SQL = """
SELECT a.id, a.name, per.n_mentors
FROM subject_areas a LEFT JOIN (
  SELECT mentor_domain_id AS id, count(DISTINCT mentor_id) AS n_mentors
  FROM mentor_sessions WHERE mentor_domain_id IS NOT NULL GROUP BY 1) per ON a.id = per.id
ORDER BY per.n_mentors DESC NULLS FIRST, a.id
"""


def domain_breadth(sessions: DataFrame, status: str | None = None) -> DataFrame:
    """How many mentees used 1, 2, ... distinct subject areas.

    ``n_sessions`` keeps its historical name but counts mentees.  With
    ``status`` only sessions of that exact status are considered.  A hash
    aggregate reduces the log to distinct (mentee, area) pairs, which are then
    counted for each mentee.
    """
    rows = sessions.where(F.col("mentee_id").isNotNull())
    if status is not None:
        rows = rows.where(_status_is(status))
    per_mentee = (rows.select("mentee_id", "mentor_domain_id").distinct()
                  .groupBy("mentee_id").agg(F.count("mentor_domain_id").alias("n_domains")))
    return (per_mentee.groupBy("n_domains").agg(F.count(F.lit(1)).alias("n_sessions"))
            .orderBy("n_domains"))


DOMAIN_BREADTH_SQL = """
SELECT n_domains, count(*) AS n_sessions FROM (
  SELECT mentee_id, count(DISTINCT mentor_domain_id) AS n_domains
  FROM mentor_sessions WHERE mentee_id IS NOT NULL GROUP BY 1)
GROUP BY 1 ORDER BY 1
"""


def domain_breadth_canceled(sessions: DataFrame) -> DataFrame:
    """How many mentees cancelled in 1, 2, ... distinct subject areas."""
    return domain_breadth(sessions, CANCELED)


DOMAIN_BREADTH_CANCELED_SQL = """
SELECT n_domains, count(*) AS n_sessions FROM (
  SELECT mentee_id, count(DISTINCT mentor_domain_id) AS n_domains
  FROM mentor_sessions WHERE mentee_id IS NOT NULL AND session_status = 'canceled' GROUP BY 1)
GROUP BY 1 ORDER BY 1
"""


def cancellations_per_domain(sessions: DataFrame, areas: DataFrame) -> DataFrame:
    """Cancelled sessions per subject area; idle areas kept with null, listed first."""
    per = (sessions.where(_status_is(CANCELED))
           .groupBy(F.col("mentor_domain_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("n_sessions_canceled")))
    return (keep_dimension(areas, per, "id", "id").select("id", "name", "n_sessions_canceled")
            .orderBy(F.desc_nulls_first("n_sessions_canceled"), F.asc("id")))


CANCELLATIONS_PER_DOMAIN_SQL = """
SELECT a.id, a.name, per.n AS n_sessions_canceled
FROM subject_areas a LEFT JOIN (
  SELECT mentor_domain_id AS id, count(*) AS n FROM mentor_sessions
  WHERE session_status = 'canceled' GROUP BY 1) per ON a.id = per.id
ORDER BY per.n DESC NULLS FIRST, a.id
"""


# ---------------------------------------------------------------- jobs

def monthly_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_growth(tables.sessions(spark, root))


def inactive_users_job(spark: SparkSession, root: str) -> DataFrame:
    return inactive_users(tables.users(spark, root), tables.sessions(spark, root))


def inactive_user_list_job(spark: SparkSession, root: str) -> DataFrame:
    return inactive_user_list(tables.users(spark, root), tables.sessions(spark, root))


def weekly_load_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_load(tables.sessions(spark, root))


def weekly_load_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_load_by_month(tables.sessions(spark, root))


def top_mentors_job(spark: SparkSession, root: str) -> DataFrame:
    return top_mentors(tables.sessions(spark, root))


def mentor_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return mentor_gap(tables.sessions(spark, root))


def mentee_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return mentee_gap(tables.sessions(spark, root))


def mentor_gap_elapsed_job(spark: SparkSession, root: str) -> DataFrame:
    return mentor_gap_elapsed(tables.sessions(spark, root))


def session_calendar_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return session_calendar_gaps(tables.sessions(spark, root))


def avg_monthly_cancellations_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_monthly_cancellations(tables.sessions(spark, root), tables.subject_areas(spark, root))


def cancellation_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_ratio(tables.sessions(spark, root))


def weekday_load_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_load(tables.sessions(spark, root))


def weekday_hour_load_job(spark: SparkSession, root: str) -> DataFrame:
    return weekday_hour_load(tables.sessions(spark, root))


def peak_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_weekday(tables.sessions(spark, root), tables.subject_areas(spark, root))


def top_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return top_regions(tables.users(spark, root), tables.user_regions(spark, root))


def region_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return region_activity(tables.users(spark, root), tables.sessions(spark, root), tables.user_regions(spark, root))


def mentors_per_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return mentors_per_domain(tables.sessions(spark, root), tables.subject_areas(spark, root))


def domain_breadth_job(spark: SparkSession, root: str) -> DataFrame:
    return domain_breadth(tables.sessions(spark, root))


def domain_breadth_canceled_job(spark: SparkSession, root: str) -> DataFrame:
    return domain_breadth_canceled(tables.sessions(spark, root))


def cancellations_per_domain_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellations_per_domain(tables.sessions(spark, root), tables.subject_areas(spark, root))


# The sixteen statements of the activity report, in report order.
REPORT_STATEMENTS = {
    "monthly_growth": monthly_growth_job,
    "inactive_users": inactive_users_job,
    "weekly_load": weekly_load_job,
    "weekly_load_by_month": weekly_load_by_month_job,
    "top_mentors": top_mentors_job,
    "mentor_gap": mentor_gap_job,
    "mentee_gap": mentee_gap_job,
    "avg_monthly_cancellations": avg_monthly_cancellations_job,
    "cancellation_ratio": cancellation_ratio_job,
    "weekday_load": weekday_load_job,
    "peak_weekday": peak_weekday_job,
    "top_regions": top_regions_job,
    "mentors_per_domain": mentors_per_domain_job,
    "domain_breadth": domain_breadth_job,
    "domain_breadth_canceled": domain_breadth_canceled_job,
    "cancellations_per_domain": cancellations_per_domain_job,
}


def session_report(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Run the whole activity report, landing each statement as a Parquet table.

    The result lists every landed table with its location and row count, read
    back from what was written.
    """
    landed = []
    for name, job in REPORT_STATEMENTS.items():
        path = os.path.join(out_dir, name)
        job(spark, root).write.mode("overwrite").parquet(path)
        landed.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(name).alias("statement"), F.lit(path).alias("table_path"), "n_rows"))
    out = landed[0]
    for more in landed[1:]:
        out = out.unionByName(more)
    return out


def session_report_job(spark: SparkSession, root: str) -> DataFrame:
    return session_report(spark, root, fresh_path(spark, "session_report"))
