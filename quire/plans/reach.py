"""How many different people use the site, over spans of months.

Each month's people are kept as exact bitmaps, one for each block of neighbouring ids.
Bitmaps merge, so the people of any run of months come from the monthly ones, without
reading the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import calendar as cal
from quire.plans.audits import PLACEHOLDER_TIME
from quire.sources import tables
from quire.sources.landing import land

TS = "session_date_time"
SPANS = {"n_month": 1, "n_3_months": 3, "n_12_months": 12}


def monthly_people(sessions: DataFrame) -> DataFrame:
    """``month_start, role, block, people``: a bitmap of the mentors or mentees of each month.

    Every month with a session has a row for both roles, if need be with an empty bitmap.
    Sessions without a real time are left out.
    """
    person = F.inline(F.array(F.struct(F.lit("mentor").alias("role"), F.col("mentor_id").alias("person")),
                              F.struct(F.lit("mentee").alias("role"), F.col("mentee_id").alias("person"))))
    return (sessions.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
            .select(cal.month_start(TS).alias("month_start"), person)
            .groupBy("month_start", "role", F.bitmap_bucket_number("person").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("person")).alias("people")))


def people_over_spans(monthly: DataFrame, spans: dict[str, int] | None = None) -> DataFrame:
    """Different people of each month and role in the spans of months that end with it.

    ``spans`` names each result column and its number of months.  Only months with
    sessions are reported; those without count as part of a span.
    """
    spans = spans or SPANS
    back = F.explode(F.sequence(F.lit(0), F.lit(max(spans.values()) - 1))).alias("back")
    reached = monthly.select("month_start", "role", "block", "people", back).withColumn(
        "month_start", F.add_months("month_start", F.col("back")))
    merged = (reached.join(monthly.select("month_start").distinct(), "month_start")
              .groupBy("month_start", "role", "block")
              .agg(*[F.bitmap_or_agg(F.when(F.col("back") < months, F.col("people"))).alias(name)
                     for name, months in spans.items()]))
    return merged.groupBy("month_start", "role").agg(
        *[F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)).cast("long").alias(name) for name in spans])


def active_people(sessions: DataFrame) -> DataFrame:
    """Different mentors and mentees active in each month and in the 3 and 12 months ending with it."""
    return people_over_spans(land(monthly_people(sessions), "monthly-people"))


ACTIVE_PEOPLE_SQL = f"""
WITH s AS (
  SELECT CAST(date_trunc('month', session_date_time) AS DATE) AS m, unnest(['mentor', 'mentee']) AS role,
         unnest([mentor_id, mentee_id]) AS person
  FROM mentor_sessions WHERE session_date_time <> TIMESTAMP '{PLACEHOLDER_TIME}')
SELECT months.m AS month_start, months.role, count(DISTINCT CASE WHEN s.m = months.m THEN person END) AS n_month,
       count(DISTINCT CASE WHEN s.m > months.m - INTERVAL 3 MONTH THEN person END) AS n_3_months,
       count(DISTINCT person) AS n_12_months
FROM (SELECT DISTINCT m, role FROM s) months
JOIN s ON s.role = months.role AND s.m <= months.m AND s.m > months.m - INTERVAL 12 MONTH
GROUP BY ALL
"""


def active_people_job(spark: SparkSession, root: str) -> DataFrame:
    return active_people(tables.sessions(spark, root))
