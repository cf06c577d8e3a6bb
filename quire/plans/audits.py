"""Data-quality audits of the booking log.

The activity reports compare statuses exactly and count placeholder times in
their own month; these audits show how much of the log those rules leave out
or fold in, and how concentrated the load is on the busiest mentors (the hot
keys every per-mentor job must tolerate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.numeric import round_ratio
from quire.operators.joins import lookup_names
from quire.operators.ranking import top_k
from quire.plans import sqltext as q
from quire.sources import tables

# The time the booking export writes when a session has no real time.
PLACEHOLDER_TIME = "1970-01-01 00:00:00"
# Statuses the reports count, in their exact spelling.
COUNTED_STATUSES = ["finished", "canceled"]
# Sizes of the busiest-mentor groups whose share of all sessions is reported.
CONCENTRATION_SIZES = (1, 10, 100)


def session_status_audit(sessions: DataFrame) -> DataFrame:
    """Every raw status spelling with its count, what the reports count it as, and its folded form."""
    status = F.col("session_status")
    counted = F.when(status.isin(*COUNTED_STATUSES), status).otherwise(F.lit("other"))
    return (sessions.groupBy("session_status").agg(F.count(F.lit(1)).alias("n"))
            .select("session_status", "n", counted.alias("counted_as"),
                    F.lower(F.btrim(status, F.lit(" \t\r\n"))).alias("folded")))


SESSION_STATUS_AUDIT_SQL = """
SELECT session_status, count(*) AS n,
       CASE WHEN session_status IN ('finished', 'canceled') THEN session_status ELSE 'other' END AS counted_as,
       lower(trim(session_status, ' \t\r\n')) AS folded
FROM mentor_sessions GROUP BY session_status
"""


def placeholder_time_audit(sessions: DataFrame) -> DataFrame:
    """Per mentor, rows with the placeholder time or no time, for mentors that have any."""
    ts = F.col("session_date_time")
    placeholder = ts == F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")
    per = sessions.groupBy("mentor_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(placeholder).alias("n_placeholder"),
        F.count_if(ts.isNull()).alias("n_null_time"))
    return per.where((F.col("n_placeholder") > 0) | (F.col("n_null_time") > 0))


PLACEHOLDER_TIME_AUDIT_SQL = """
SELECT mentor_id, count(*) AS n_rows,
       count(*) FILTER (WHERE session_date_time = TIMESTAMP '1970-01-01 00:00:00') AS n_placeholder,
       count(*) FILTER (WHERE session_date_time IS NULL) AS n_null_time
FROM mentor_sessions GROUP BY mentor_id
HAVING count(*) FILTER (WHERE session_date_time = TIMESTAMP '1970-01-01 00:00:00') > 0
    OR count(*) FILTER (WHERE session_date_time IS NULL) > 0
"""


def mentor_load_concentration(sessions: DataFrame, sizes: Sequence[int] = CONCENTRATION_SIZES) -> DataFrame:
    """Share of all session rows held by the 1, 10 and 100 busiest mentors (three decimals).

    Per-mentor counts are an aggregate; only the ``max(sizes)`` busiest survive
    a take-ordered limit, and the running sum runs over those few rows.  The
    total is a scalar subquery.  Ties in count go to the lower mentor id.
    """
    total = sessions.select(F.count(F.lit(1))).scalar()
    per = sessions.groupBy("mentor_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("mentor_id")]
    busiest = top_k(per, order, max(sizes), "rank_no")
    running = busiest.select("rank_no", F.sum("n").over(
        Window.orderBy("rank_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("n_sessions"))
    n_mentors = busiest.select(F.max("rank_no")).scalar()
    wanted = F.col("rank_no") == F.least(F.col("top_k"), n_mentors)
    sizes_df = running.select(F.explode(F.array(*[F.lit(k) for k in sizes])).alias("top_k"), "rank_no", "n_sessions")
    return (sizes_df.where(wanted)
            .select(F.col("top_k").cast("int").alias("top_k"), "n_sessions",
                    round_ratio("n_sessions", total, 3).alias("share")))


MENTOR_LOAD_CONCENTRATION_SQL = f"""
WITH per AS (SELECT mentor_id, count(*) AS n FROM mentor_sessions GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY n DESC, mentor_id) AS rank_no,
             sum(n) OVER (ORDER BY n DESC, mentor_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_sessions
      FROM per),
tot AS (SELECT count(*) AS t FROM mentor_sessions),
k AS (SELECT unnest([1, 10, 100]) AS top_k)
SELECT CAST(k.top_k AS INTEGER) AS top_k, r.n_sessions, {q.round_ratio('r.n_sessions', 'tot.t', 3)} AS share
FROM k, tot, r WHERE r.rank_no = least(k.top_k, (SELECT count(*) FROM per))
"""


def mentor_area_consistency(sessions: DataFrame, areas: DataFrame) -> DataFrame:
    """Per mentor: the most used subject area and how many sessions fall in it, in other areas or in none.

    ``main_domain_id`` is the known or unknown (non-null) area with the most
    sessions, ties to the lower id, null when every session lacks an area;
    its name comes from ``areas`` (null for an unknown id).  ``share_main``
    is ``n_main / n_sessions`` rounded half away from zero to three
    decimals; ``n_areas`` counts distinct non-null areas.  Repeated rows count
    each time.  Counts per (mentor, area) are an aggregate with map-side
    partial counts, so a hot mentor reaches the second aggregate as at most
    one row per area; the main area is a max over (count, -id) structs there.
    """
    d, n = F.col("mentor_domain_id"), F.col("n")
    per_area = sessions.groupBy("mentor_id", "mentor_domain_id").agg(F.count(F.lit(1)).alias("n"))
    per_mentor = per_area.groupBy("mentor_id").agg(
        F.sum(n).alias("n_sessions"),
        F.sum(F.when(d.isNull(), n).otherwise(F.lit(0))).alias("n_no_area"),
        F.count(d).alias("n_areas"),
        F.max(F.when(d.isNotNull(), F.struct(n.alias("n"), (-d).alias("neg_id")))).alias("best"))
    n_main = F.coalesce(F.col("best.n"), F.lit(0)).cast("long")
    rows = per_mentor.select(
        "mentor_id", (-F.col("best.neg_id")).alias("main_domain_id"), "n_sessions", n_main.alias("n_main"),
        (F.col("n_sessions") - n_main - F.col("n_no_area")).alias("n_other"),
        F.col("n_no_area").cast("long").alias("n_no_area"), "n_areas",
        round_ratio(n_main, F.col("n_sessions"), 3).alias("share_main"))
    named = lookup_names(rows, areas, "main_domain_id")
    return named.select("mentor_id", "main_domain_id", F.col("name").alias("main_domain"), "n_sessions",
                        "n_main", "n_other", "n_no_area", "n_areas", "share_main")


MENTOR_AREA_CONSISTENCY_SQL = f"""
WITH pa AS (SELECT mentor_id, mentor_domain_id AS d, count(*) AS n FROM mentor_sessions GROUP BY 1, 2),
b AS (SELECT mentor_id, d, n, row_number() OVER (PARTITION BY mentor_id ORDER BY n DESC, d) AS rn
      FROM pa WHERE d IS NOT NULL),
t AS (SELECT mentor_id, CAST(sum(n) AS BIGINT) AS n_sessions,
             CAST(coalesce(sum(n) FILTER (WHERE d IS NULL), 0) AS BIGINT) AS n_no_area, count(d) AS n_areas
      FROM pa GROUP BY 1)
SELECT t.mentor_id, b.d AS main_domain_id, a.name AS main_domain, t.n_sessions,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_main,
       CAST(t.n_sessions - coalesce(b.n, 0) - t.n_no_area AS BIGINT) AS n_other, t.n_no_area, t.n_areas,
       {q.round_ratio('coalesce(b.n, 0)', 't.n_sessions', 3)} AS share_main
FROM t LEFT JOIN b ON b.mentor_id = t.mentor_id AND b.rn = 1 LEFT JOIN subject_areas a ON a.id = b.d
"""


def session_status_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return session_status_audit(tables.sessions(spark, root))


def placeholder_time_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return placeholder_time_audit(tables.sessions(spark, root))


def mentor_area_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return mentor_area_consistency(tables.sessions(spark, root), tables.subject_areas(spark, root))


def mentor_load_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return mentor_load_concentration(tables.sessions(spark, root))
