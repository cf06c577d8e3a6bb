"""Continuous preparation and counting of arriving questionnaire answers.

New export rows land as Parquet files in a folder; a file stream picks them
up.  Progress lives in a checkpoint folder, so a stopped job resumes where it
left off:

* ``start_prepare`` appends prepared rows to a Parquet table.  The file sink
  records each committed batch in its own log, so a batch replayed after a
  failure is not written twice: exactly-once output.
* ``start_daily_counts`` and ``start_genre_counts`` keep running counts in
  the state store.  No watermark is set, because a late answer must still be
  counted in its own day; the state holds one row per day or per token, so it
  stays small.  Each batch writes the full, updated table as a snapshot into one
  of a few slots, taken in turn, so it replaces the oldest snapshot; a replayed
  batch writes its own slot again, and readers take the newest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import STRATEGY_SPELLING_RULES
from quire.functions.times import parse_submission_time
from quire.operators.tokens import explode_tokens
from quire.plans.prepare import prepare_responses
from quire.sources.tables import RESPONSES_SCHEMA

SNAPSHOT_COLUMN = "batch_id"
SLOT_COLUMN = "slot"
KEPT_SNAPSHOTS = 3


def response_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving answer files (Parquet, raw export schema) as a streaming DataFrame."""
    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def with_trigger(writer, available_now: bool):
    """Run once over all that has arrived, or every 30 seconds."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_prepare(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append prepared rows of every arriving answer to the Parquet table at ``out_path``."""
    writer = (prepare_responses(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return with_trigger(writer, available_now).start()


def _snapshot_writer(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumns({SNAPSHOT_COLUMN: F.lit(batch_id).cast("long"), SLOT_COLUMN: F.lit(batch_id % KEPT_SNAPSHOTS)})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SLOT_COLUMN).parquet(out_path))
    return write


def _start_counts(counts: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out_path)))
    return with_trigger(writer, available_now).start()


def daily_counts(stream: DataFrame) -> DataFrame:
    """Responses per calendar day of the parsed submission time (unreadable times left out)."""
    at = parse_submission_time("submitted_at")
    return (stream.select(at.alias("at")).where(F.col("at").isNotNull())
            .groupBy(F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n")))


def genre_counts(stream: DataFrame, canonical: bool = False) -> DataFrame:
    """Running mention counts of favourite-genre tokens."""
    rules = STRATEGY_SPELLING_RULES if canonical else ()
    return explode_tokens(stream, "fav_genres", rules=rules).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def start_daily_counts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start_counts(daily_counts(stream), out_path, checkpoint, available_now)


def start_genre_counts(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start_counts(genre_counts(stream), out_path, checkpoint, available_now)


def latest_snapshot(spark: SparkSession, out_path: str, counts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The newest committed snapshot of a running count table, empty before the first answer.

    ``counts`` is the function that makes the counts, ``daily_counts`` or ``genre_counts``.
    """
    columns = counts(spark.createDataFrame([], RESPONSES_SCHEMA)).schema
    snaps = spark.read.schema(columns.add(SNAPSHOT_COLUMN, "long").add(SLOT_COLUMN, "integer")).parquet(out_path)
    newest = snaps.select(F.max(SNAPSHOT_COLUMN)).scalar()
    return snaps.where(F.col(SNAPSHOT_COLUMN) == newest).drop(SNAPSHOT_COLUMN, SLOT_COLUMN)
