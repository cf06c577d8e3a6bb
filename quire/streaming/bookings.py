"""Slots freed by late cancellations, reported while the booking log arrives.

A log entry is matched with the session table as soon as it lands.  Only entries that
free a slot enter the state store, by their id, so copies are told however far apart
they arrive and the state grows with the freed slots, not with the log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions import calendar as cal
from quire.session import fresh_path
from quire.streaming.survey import with_trigger

TS = "session_date_time"
CHANGES_SCHEMA = "change_id long, session_id long, changed_at timestamp_ntz, change string"
FREED_SCHEMA = ("change_id long, session_id long, mentor_id long, mentor_domain_id long, session_date_time timestamp_ntz, "
                "canceled_at timestamp_ntz, hours_left double")
HOUR = 3_600_000_000
BUCKET_ROWS = 1 << 20


def change_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files of the booking log (Parquet) as a streaming DataFrame."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def sessions_by_id(sessions: DataFrame) -> DataFrame:
    """Store once, in buckets by id, what the stream needs of the session table.

    Each micro-batch then moves only its own log entries for the join, never the sessions.
    """
    spark = sessions.sparkSession
    timed = sessions.select("session_id", "mentor_id", "mentor_domain_id", TS).where(F.col(TS).isNotNull())
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-timed.count() // BUCKET_ROWS))
    name = f"sessions_by_id_{uuid.uuid4().hex}"
    (timed.repartition(buckets, "session_id").write.bucketBy(buckets, "session_id")
     .option("path", fresh_path(spark, "sessions_by_id")).option("compression", "zstd").saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay
    return stored


def freed_slots(changes: DataFrame, sessions: DataFrame, notice: float = 24) -> DataFrame:
    """Cancellations logged at most ``notice`` hours before the planned start, one row per log entry.

    Works on a stream of ``changes`` and on a table.  Copies of a session match an entry
    several times; like the entry's own copies, they end in one row.
    """
    canceled = changes.where("change = 'canceled'").select("change_id", "session_id", F.col("changed_at").alias("canceled_at"))
    left = cal.elapsed_micros("canceled_at", TS)
    return (canceled.join(sessions.select("session_id", "mentor_id", "mentor_domain_id", TS), "session_id")
            .where((left > 0) & (left <= notice * HOUR)).dropDuplicates(["change_id"])
            .select("change_id", "session_id", "mentor_id", "mentor_domain_id", TS, "canceled_at", (left / F.lit(HOUR)).alias("hours_left")))


def start_freed_slots(changes: DataFrame, sessions: DataFrame, out_path: str, checkpoint: str, notice: float = 24,
                      available_now: bool = True) -> StreamingQuery:
    """Append each freed slot once to the Parquet table at ``out_path``."""
    writer = (freed_slots(changes, sessions, notice).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return with_trigger(writer, available_now).start()


FREED_SLOTS_SQL = """
SELECT DISTINCT c.change_id, c.session_id, s.mentor_id, s.mentor_domain_id, s.session_date_time, c.changed_at AS canceled_at,
       (epoch_us(s.session_date_time) - epoch_us(c.changed_at)) / 3.6e9 AS hours_left
FROM booking_changes c JOIN mentor_sessions s USING (session_id)
WHERE c.change = 'canceled' AND s.session_date_time > c.changed_at AND s.session_date_time <= c.changed_at + INTERVAL 24 HOUR
"""
