"""Booking quality and capacity: a clean session table, cancellations' lead times,
regions that meet, and the load in each week of the month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import calendar as cal
from quire.functions.numeric import round_ratio
from quire.functions.text import strip_blanks
from quire.operators.ordering import quantiles
from quire.plans import sqltext as q
from quire.plans.audits import PLACEHOLDER_TIME
from quire.session import fresh_path
from quire.sources import tables
from quire.sources.landing import land

TS = "session_date_time"
STATUSES = ("finished", "canceled", "scheduled")
# Whole status values that are spelled differently from the reports' own.
STATUS_RECODES = {"cancelled": "canceled"}


def unified_status(column: str) -> Column:
    """A session status trimmed, in lower case and in the reports' own spelling."""
    status = F.lower(strip_blanks(column))
    for old, new in STATUS_RECODES.items():
        status = F.when(status == old, new).otherwise(status)
    return status


def prepare_sessions(sessions: DataFrame, users: DataFrame, areas: DataFrame) -> DataFrame:
    """Each session once, with a unified status, its area's name and a list of its problems.

    ``problems`` names the columns that are missing or hold an unknown person,
    area or status; it is empty for a sound session.  Copies collapse in an
    aggregate that combines them on each task.
    """
    real_time = F.nullif(F.col(TS), F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    rows = (sessions.select("session_id", real_time.alias(TS), "mentor_id", "mentee_id",
                            unified_status("session_status").alias("session_status"),
                            "mentor_domain_id").distinct())
    people = users.select("user_id")  # unique, and without an aggregate Spark can split a busy mentor's join
    rows = (rows.join(people.select(F.col("user_id").alias("mentor_id"), F.lit(True).alias("known_mentor")), "mentor_id", "left")
            .join(people.select(F.col("user_id").alias("mentee_id"), F.lit(True).alias("known_mentee")), "mentee_id", "left")
            .join(areas.select(F.col("id").alias("mentor_domain_id"), F.col("name").alias("area_name"),
                               F.lit(True).alias("known_area")), "mentor_domain_id", "left"))
    faults = {TS: F.col(TS).isNull(), "mentor_id": F.col("known_mentor").isNull(),
              "mentee_id": F.col("known_mentee").isNull(),
              "session_status": ~F.coalesce(F.col("session_status").isin(*STATUSES), F.lit(False)),
              "mentor_domain_id": F.col("known_area").isNull()}
    problems = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return rows.select("session_id", TS, "mentor_id", "mentee_id", "session_status", "mentor_domain_id", "area_name",
                       problems.alias("problems"))


def sessions_prepare(sessions: DataFrame, users: DataFrame, areas: DataFrame, out_dir: str) -> DataFrame:
    """Write sound sessions to ``clean`` and all others to ``quarantine`` under ``out_dir``; return both.

    One write deals the rows into the two folders, so the log is read once.
    """
    folder = F.when(F.size("problems") == 0, "clean").otherwise("quarantine")
    prepared = prepare_sessions(sessions, users, areas)
    prepared.withColumn("outcome", folder).write.partitionBy("outcome").parquet(out_dir)
    return sessions.sparkSession.read.schema(prepared.schema).parquet(out_dir).select(*prepared.columns)


SESSIONS_PREPARE_SQL = f"""
WITH s AS (
  SELECT DISTINCT session_id, nullif(session_date_time, TIMESTAMP '{PLACEHOLDER_TIME}') AS session_date_time,
         mentor_id, mentee_id, lower(trim(session_status, ' ' || chr(9) || chr(10) || chr(13))) AS raw, mentor_domain_id
  FROM mentor_sessions),
r AS (SELECT *, CASE WHEN raw = 'cancelled' THEN 'canceled' ELSE raw END AS session_status FROM s)
SELECT session_id, session_date_time, mentor_id, mentee_id, session_status, mentor_domain_id, a.name AS area_name,
       list_filter([
         CASE WHEN session_date_time IS NULL THEN 'session_date_time' END,
         CASE WHEN mentor_id IS NULL OR mentor_id NOT IN (SELECT user_id FROM platform_users) THEN 'mentor_id' END,
         CASE WHEN mentee_id IS NULL OR mentee_id NOT IN (SELECT user_id FROM platform_users) THEN 'mentee_id' END,
         CASE WHEN session_status IS NULL OR session_status NOT IN ('finished', 'canceled', 'scheduled')
              THEN 'session_status' END,
         CASE WHEN a.id IS NULL THEN 'mentor_domain_id' END], lambda x: x IS NOT NULL) AS problems
FROM r LEFT JOIN subject_areas a ON a.id = mentor_domain_id
"""


def cancellation_lead_time(sessions: DataFrame, changes: DataFrame, areas: DataFrame) -> DataFrame:
    """How many hours before the planned start sessions are cancelled, by subject-area name.

    A session counts as cancelled by its latest logged cancellation.  Both logs
    are reduced to one row for each session before they meet.  Nearly every lead time is
    different, so quartiles are found by rank in sorted ranges.
    """
    canceled = (sessions.where((F.col("session_status") == "canceled") & F.col(TS).isNotNull()
                               & (F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")))
                .select("session_id", TS, "mentor_domain_id").distinct())
    latest = (changes.where((F.col("change") == "canceled") & F.col("changed_at").isNotNull())
              .groupBy("session_id").agg(F.max("changed_at").alias("canceled_at")))
    lead = cal.elapsed_micros("canceled_at", TS) / F.lit(3_600_000_000)
    names = areas.select(F.col("id").alias("mentor_domain_id"), "name")
    leads = land(canceled.join(latest, "session_id", "left").join(names, "mentor_domain_id", "left")
                 .select("name", lead.alias("lead")), "lead-times")
    per = leads.groupBy("name").agg(F.count(F.lit(1)).alias("n_canceled"), F.count("lead").alias("n_logged"),
                                    F.count_if(F.col("lead") < 0).alias("n_after_start"))
    order = quantiles(leads, "name", "lead", [0.25, 0.5, 0.75]).withColumnRenamed("name", "area")
    return per.join(order, per["name"].eqNullSafe(order["area"]), "left").select(
        "name", "n_canceled", "n_logged", "n_after_start",
        *[F.col("q")[k].alias(f"q{p}") for k, p in enumerate((25, 50, 75))])


CANCELLATION_LEAD_TIME_SQL = f"""
WITH c AS (
  SELECT DISTINCT session_id, session_date_time, mentor_domain_id FROM mentor_sessions
  WHERE session_status = 'canceled' AND session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}'),
l AS (SELECT session_id, max(changed_at) AS t FROM booking_changes WHERE change = 'canceled' GROUP BY 1),
j AS (
  SELECT a.name, (epoch_us(c.session_date_time) - epoch_us(l.t)) / 3.6e9 AS lead
  FROM c LEFT JOIN l USING (session_id) LEFT JOIN subject_areas a ON a.id = c.mentor_domain_id)
SELECT name, count(*) AS n_canceled, count(lead) AS n_logged, count(*) FILTER (WHERE lead < 0) AS n_after_start,
       quantile_cont(lead, 0.25) AS q25, quantile_cont(lead, 0.5) AS q50, quantile_cont(lead, 0.75) AS q75
FROM j GROUP BY name
"""


def region_pairs(sessions: DataFrame, users: DataFrame, regions: DataFrame) -> DataFrame:
    """Sessions and cancellations for each pair of mentee and mentor region, null included.

    Sessions are first counted by pair of persons, so a busy mentor reaches the
    joins as one row for each of their mentees.
    """
    home = (users.join(regions.select(F.col("id").alias("region_id"), F.col("name").alias("region")), "region_id")
            .select("user_id", "region_id", "region"))
    pairs = (sessions.select("session_id", "mentee_id", "mentor_id", "session_status").distinct()
             .groupBy("mentee_id", "mentor_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("session_status") == "canceled").alias("c")))
    keys = ["mentee_region_id", "mentor_region_id", "mentee_region", "mentor_region"]
    per = (pairs.join(home.toDF("mentee_id", "mentee_region_id", "mentee_region"), "mentee_id", "left")
           .join(home.toDF("mentor_id", "mentor_region_id", "mentor_region"), "mentor_id", "left")
           .groupBy(*keys).agg(F.sum("n").alias("n_sessions"), F.sum("c").alias("n_canceled")))
    return per.withColumn("canceled_ratio", round_ratio("n_canceled", "n_sessions", 3))


REGION_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT session_id, mentee_id, mentor_id, session_status FROM mentor_sessions),
h AS (SELECT user_id, r.id, r.name FROM platform_users u JOIN user_regions r ON r.id = u.region_id),
p AS (
  SELECT a.id AS mentee_region_id, b.id AS mentor_region_id, a.name AS mentee_region, b.name AS mentor_region,
         count(*) AS n_sessions, count(*) FILTER (WHERE session_status = 'canceled') AS n_canceled
  FROM s LEFT JOIN h a ON a.user_id = mentee_id LEFT JOIN h b ON b.user_id = mentor_id GROUP BY ALL)
SELECT *, {q.round_ratio('n_canceled', 'n_sessions', 3)} AS canceled_ratio FROM p
"""


def sessions_by_week_of_month(sessions: DataFrame) -> DataFrame:
    """Finished sessions of each mentor in every week of the month, days 1 to 7 being week 1."""
    done = sessions.where((F.col("session_status") == "finished") & F.col(TS).isNotNull())
    return (done.groupBy("mentor_id", cal.month_start(TS).alias("month_start"), cal.week_of_month(TS).alias("week_of_month"))
            .agg(F.count(F.lit(1)).alias("n_sessions")))


SESSIONS_BY_WEEK_OF_MONTH_SQL = """
SELECT mentor_id, CAST(date_trunc('month', session_date_time) AS DATE) AS month_start,
       CAST((day(session_date_time) - 1) // 7 + 1 AS INTEGER) AS week_of_month, count(*) AS n_sessions
FROM mentor_sessions WHERE session_status = 'finished' AND session_date_time IS NOT NULL GROUP BY ALL
"""


def sessions_prepare_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions_prepare(tables.sessions(spark, root), tables.users(spark, root), tables.subject_areas(spark, root),
                            fresh_path(spark, "sessions"))


def cancellation_lead_time_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_lead_time(tables.sessions(spark, root), tables.scan_table(spark, root, "booking_changes"),
                                  tables.subject_areas(spark, root))


def region_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return region_pairs(tables.sessions(spark, root), tables.users(spark, root), tables.user_regions(spark, root))


def sessions_by_week_of_month_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions_by_week_of_month(tables.sessions(spark, root))
