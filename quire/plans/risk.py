"""How likely the sessions of the latest month are to be cancelled.

The estimate starts from the canceled share of all earlier sessions and moves, in log
odds, by one effect for each hour, weekday, subject area, mentor and mentee.  An effect
is learned on top of those before it, so what a mentor owes to their area counts once.
Keys with few sessions are drawn towards no effect, by as much as the differences
between all keys of that kind exceed chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions import calendar as cal
from quire.plans.audits import PLACEHOLDER_TIME
from quire.plans.bookings import unified_status
from quire.sources import tables
from quire.sources.landing import land

TS = "session_date_time"
# From kinds of few keys to kinds of many.
FACTORS = ("hour", "weekday", "mentor_domain_id", "mentor_id", "mentee_id")
MOST_ALIKE = 0.9  # correlation within a key beyond which its share would be taken at face value
LEAST_RISK = 1e-6


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def key_effects(rows: DataFrame, factor: str) -> DataFrame:
    """``key, effect``: how far each key's canceled share is from the one expected, in log odds.

    ``rows`` hold ``canceled`` (null where not to be learned from) and the ``log_odds`` expected so far.
    """
    p = 1 / (1 + F.exp(-F.col("log_odds")))
    per = land(rows.where("canceled is not null").groupBy(F.col(factor).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("canceled").alias("seen"), F.sum(p).alias("expected"),
        F.sum(p * (1 - p)).alias("chance")), f"{factor}-shares")
    excess, most = per.agg(F.sum(F.pow(F.col("seen") - F.col("expected"), 2) - F.col("chance")),
                           F.sum((F.col("n") - 1) * F.col("chance"))).first()
    alike = min(MOST_ALIKE, excess / most) if most else 0
    if alike <= 0:
        return per.select("key", F.lit(0.0).alias("effect"))
    weight = (1 - alike) / alike  # sessions' worth of the expected share that each key starts with
    share = F.col("expected") / F.col("n")
    return per.select("key", (_log_odds((F.col("seen") + weight * share) / (F.col("n") + weight)) - _log_odds(share)).alias("effect"))


def cancellation_risk(sessions: DataFrame) -> DataFrame:
    """``session_id, mentor_id, session_date_time, risk, base_rate`` of each session in the latest month.

    Earlier sessions that were finished or canceled are learned from; without any, both
    figures are null.  Copies count once, and sessions without a real time are left out.
    """
    timed = sessions.where(F.col(TS) != F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz"))
    status = unified_status("session_status")
    rows = timed.select("session_id", TS, "mentor_id", "mentee_id", "mentor_domain_id", status.alias("status")).distinct()
    latest = timed.agg(cal.month_start(F.max(TS))).first()[0]
    target = cal.month_start(TS) == F.lit(latest).cast("date")
    # Sessions to learn from are needed without their id and time.
    rows = land(rows.where(target | F.col("status").isin("canceled", "finished")).select(
        F.when(target, F.col("session_id")).alias("session_id"), F.when(target, F.col(TS)).alias(TS),
        "mentor_id", "mentee_id", "mentor_domain_id", F.hour(TS).alias("hour"), F.weekday(TS).alias("weekday"),
        target.alias("target"), F.when(~target, (F.col("status") == "canceled").cast("int")).alias("canceled")), "risk-sessions")
    n, canceled = rows.agg(F.count("canceled"), F.sum("canceled")).first()
    found = ["session_id", "mentor_id", TS]
    if not n:
        nothing = F.lit(None).cast("double")
        return rows.where("target").select(*found, nothing.alias("risk"), nothing.alias("base_rate"))
    rows = rows.withColumn("log_odds", _log_odds(F.lit((canceled + 0.5) / (n + 1))))
    for factor in FACTORS:
        effects = key_effects(rows, factor)
        rows = (rows.join(effects, rows[factor].eqNullSafe(effects["key"]), "left")
                .withColumn("log_odds", F.col("log_odds") + F.coalesce("effect", F.lit(0.0))).drop("key", "effect"))
    risk = F.greatest(F.lit(LEAST_RISK), F.least(F.lit(1 - LEAST_RISK), 1 / (1 + F.exp(-F.col("log_odds")))))
    return rows.where("target").select(*found, risk.alias("risk"), F.lit(canceled / n).alias("base_rate"))


def cancellation_risk_job(spark: SparkSession, root: str) -> DataFrame:
    return cancellation_risk(tables.sessions(spark, root))
