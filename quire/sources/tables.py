"""Parquet table scans with the column layout each job expects.

Projecting the named columns right after the scan lets Catalyst prune every
other column from the Parquet read (``ReadSchema``) and push filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS_COLUMNS = ["session_id", "session_date_time", "mentor_id", "mentee_id",
                    "session_status", "mentor_domain_id"]
USERS_COLUMNS = ["user_id", "role", "region_id"]
DIMENSION_COLUMNS = ["id", "name"]

RESPONSES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("gamer_type", T.IntegerType()),
    T.StructField("series_games_played", T.StringType()),
    T.StructField("games_played", T.StringType()),
    T.StructField("fav_genres", T.StringType()),
    T.StructField("gaming_platforms", T.StringType()),
    T.StructField("teaser_device", T.StringType()),
    T.StructField("teaser_finished", T.StringType()),
    T.StructField("visuals", T.IntegerType()),
    T.StructField("animations", T.IntegerType()),
    T.StructField("sound", T.IntegerType()),
    T.StructField("music", T.IntegerType()),
    T.StructField("controls", T.IntegerType()),
    T.StructField("combat_system", T.IntegerType()),
    T.StructField("interpretation_approach", T.StringType()),
    T.StructField("next_game", T.StringType()),
    T.StructField("diehard_fan", T.StringType()),
    T.StructField("fav_series_title", T.StringType()),
    T.StructField("voice_over", T.IntegerType()),
    T.StructField("overall_score", T.StringType()),
    T.StructField("continue_development", T.StringType()),
    T.StructField("ui", T.IntegerType()),
    T.StructField("unnamed_24", T.StringType()),
])
RESPONSES_COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table, optionally keeping only ``columns`` in order."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Booked meetings: one row per booking export line (copies included)."""
    return scan_table(spark, root, "mentor_sessions", SESSIONS_COLUMNS)


def users(spark: SparkSession, root: str) -> DataFrame:
    """Platform users with role and home region."""
    return scan_table(spark, root, "platform_users", USERS_COLUMNS)


def subject_areas(spark: SparkSession, root: str) -> DataFrame:
    """Subject-area dimension (id, name)."""
    return scan_table(spark, root, "subject_areas", DIMENSION_COLUMNS)


def user_regions(spark: SparkSession, root: str) -> DataFrame:
    """Region dimension (id, name)."""
    return scan_table(spark, root, "user_regions", DIMENSION_COLUMNS)


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Raw questionnaire answers in export column order."""
    return scan_table(spark, root, "survey_responses", RESPONSES_COLUMNS)
