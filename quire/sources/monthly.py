"""A table stored by calendar month, brought up to date month by month.

A merge writes the months that it touches anew, beside their earlier state, and then
enters them in the list of current months.  So no other month is written or read, readers
never see half a merge, and a merge that is cut off leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions import calendar as cal
from quire.sources.landing import land

MONTH, STATE = "month_start", "state"
_LIST = f"{MONTH} date, number long, {STATE} string"


def _store(rows: DataFrame, path: str) -> str:
    """Write ``rows`` by month beside the current ones and name their state."""
    state = uuid.uuid4().hex
    rows.write.partitionBy(MONTH).parquet(os.path.join(path, "data", f"{STATE}={state}"))
    return state


def _enter(spark: SparkSession, path: str, state: str, months: list, number: int) -> None:
    """Make ``state``, which holds all there is of ``months``, their current one."""
    (spark.createDataFrame([(month, number, state) for month in months], _LIST).coalesce(1)
     .write.mode("append").parquet(os.path.join(path, "months")))


def _months(rows: DataFrame) -> list:
    return [row[0] for row in rows.select(MONTH).distinct().collect()]


def in_months(months: list) -> Column:
    """Whether a row's ``month_start`` is one of ``months``, null included."""
    return reduce(or_, [F.equal_null(MONTH, F.lit(month).cast("date")) for month in months], F.lit(False))


def _by_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(MONTH, cal.month_start(time))


def create_by_month(rows: DataFrame, path: str, time: str) -> None:
    """Store ``rows`` by the month of ``time`` under a new ``path``; rows without a time form a month of their own."""
    spark, rows = rows.sparkSession, _by_month(rows, time)
    state = _store(rows, path)
    stored = spark.read.schema(rows.schema).parquet(os.path.join(path, "data", f"{STATE}={state}"))
    _enter(spark, path, state, _months(stored), 0)


def read_by_month(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows with their ``month_start``, on which a filter prunes the scan to the months it names."""
    newest = spark.read.schema(_LIST).parquet(os.path.join(path, "months")).groupBy(MONTH).agg(
        F.max_by(STATE, "number").alias(STATE)).collect()
    stored = T.StructType([*schema.fields, T.StructField(STATE, T.StringType()), T.StructField(MONTH, T.DateType())])
    current = [(F.col(STATE) == state) & F.equal_null(MONTH, F.lit(month).cast("date")) for month, state in newest]
    rows = spark.read.schema(stored).parquet(os.path.join(path, "data"))
    return rows.where(reduce(or_, current, F.lit(False))).drop(STATE)


def merge_by_month(export: DataFrame, path: str, key: str, time: str) -> list:
    """Add the rows of ``export`` that are new to the table at ``path`` and replace those that changed.

    Returns the months that were written anew: those with an added, replaced or moved row.
    Merging the same export again writes nothing.  Copies within the export count once, and
    each key may have one state in it.
    """
    spark, columns = export.sparkSession, export.columns
    stored = read_by_month(spark, path, export.schema)
    fresh = land(_by_month(export.distinct(), time), "export")
    # A row that is stored as it is lies in its own month, an older state of it in any.
    own = stored.where(in_months(_months(fresh)))
    changed = land(fresh.join(own, [fresh[column].eqNullSafe(own[column]) for column in columns], "left_anti"), "changed")
    keys = changed.select(key)
    months = _months(stored.select(key, MONTH).join(keys, key, "left_semi").select(MONTH).unionByName(changed.select(MONTH)))
    if months:
        number = spark.read.schema(_LIST).parquet(os.path.join(path, "months")).agg(F.coalesce(F.max("number"), F.lit(-1))).first()[0] + 1
        kept = stored.where(in_months(months)).join(keys, key, "left_anti").select(*changed.columns)
        _enter(spark, path, _store(kept.unionByName(changed), path), months, number)
    return months
