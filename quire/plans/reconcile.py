"""Bookings rebuilt from their change log and held against the session table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import strip_blanks
from quire.plans.bookings import STATUS_RECODES
from quire.session import fresh_path
from quire.sources import tables

CHANGES = ("booked", "moved", "canceled")


def reconcile_bookings(sessions: DataFrame, changes: DataFrame) -> DataFrame:
    """Each booking's status, its log in short, and what is wrong between the two.

    ``finding`` is ``unknown session`` for a logged booking that the session table lacks,
    ``cancellation not logged`` for a canceled session whose latest change is another, and
    ``canceled only in log`` for the reverse.  It is null for sound bookings and for those
    without a dated change, since the log starts later than the sessions.  Copies of log
    entries and sessions count once.  Each table is reduced to one row for each booking
    before the two meet.
    """
    status = F.lower(strip_blanks("session_status"))
    for old, new in STATUS_RECODES.items():
        status = F.when(status == old, new).otherwise(status)
    known = sessions.groupBy("session_id").agg(F.max(status).alias("status"), F.lit(True).alias("known"))
    entry = F.struct("changed_at", "change_id", "change")
    dated = F.col("change").isNotNull() & F.col("changed_at").isNotNull()
    logged = (changes.select("change_id", "session_id", "changed_at", "change").distinct().groupBy("session_id")
              .agg(*[F.count_if(F.col("change") == change).alias(f"n_{change}") for change in CHANGES],
                   F.max(F.when(dated, entry)).alias("last")))
    joined = known.join(logged, "session_id", "full").withColumns(
        {"last_change": F.col("last.change"), "last_changed_at": F.col("last.changed_at")})
    is_canceled = F.coalesce(F.col("status") == "canceled", F.lit(False))
    finding = (F.when(F.col("known").isNull(), "unknown session").when(F.col("last_change").isNull(), None)
               .when(is_canceled & (F.col("last_change") != "canceled"), "cancellation not logged")
               .when(~is_canceled & (F.col("last_change") == "canceled"), "canceled only in log"))
    counts = [F.coalesce(f"n_{change}", F.lit(0).cast("long")).alias(f"n_{change}") for change in CHANGES]
    return joined.select("session_id", "status", *counts, "last_change", "last_changed_at", finding.alias("finding"))


def booking_reconciliation(sessions: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Write all bookings under ``out_dir``, those with a finding to ``faulty`` and others to ``sound``; return all."""
    found = reconcile_bookings(sessions, changes)
    outcome = F.when(F.col("finding").isNull(), "sound").otherwise("faulty")
    found.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_dir)
    return sessions.sparkSession.read.schema(found.schema).parquet(out_dir).select(*found.columns)


BOOKING_RECONCILIATION_SQL = """
WITH s AS (
  SELECT session_id, max(regexp_replace(lower(trim(session_status, ' ' || chr(9) || chr(10) || chr(13))), '^cancelled$', 'canceled')) AS status
  FROM mentor_sessions GROUP BY 1),
e AS (SELECT DISTINCT * FROM booking_changes),
c AS (
  SELECT session_id, count(*) FILTER (WHERE change = 'booked') AS n_booked, count(*) FILTER (WHERE change = 'moved') AS n_moved,
         count(*) FILTER (WHERE change = 'canceled') AS n_canceled FROM e GROUP BY 1),
l AS (
  SELECT session_id, change AS last_change, changed_at AS last_changed_at FROM e
  WHERE change IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT session_id, status, coalesce(n_booked, 0) AS n_booked, coalesce(n_moved, 0) AS n_moved,
       coalesce(n_canceled, 0) AS n_canceled, last_change, last_changed_at,
       CASE WHEN session_id NOT IN (SELECT session_id FROM s) THEN 'unknown session'
            WHEN last_change IS NULL THEN NULL
            WHEN status = 'canceled' AND last_change <> 'canceled' THEN 'cancellation not logged'
            WHEN last_change = 'canceled' AND status IS DISTINCT FROM 'canceled' THEN 'canceled only in log' END AS finding
FROM s FULL JOIN c USING (session_id) LEFT JOIN l USING (session_id)
"""


def booking_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return booking_reconciliation(tables.sessions(spark, root), tables.scan_table(spark, root, "booking_changes"),
                                  fresh_path(spark, "bookings"))
