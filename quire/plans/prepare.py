"""From the raw questionnaire export to the prepared analysis table, and CSV exchange.

Preparation is one projection and one filter: parse the submission time,
fold genre spellings, turn the overall score into a number (strategy 2), drop
the always-empty export column and the file name, and keep only complete rows.
It has no shuffle, so it scales linearly and also runs unchanged on a stream
(``quire.streaming.survey``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.scores import score_full
from quire.functions.text import STRATEGY_SPELLING_RULES, ordered_replace
from quire.functions.times import parse_submission_time
from quire.operators.profile import head_rows
from quire.session import fresh_path
from quire.sources import csv, tables, workbooks

# Columns the prepared table leaves out: the export's empty trailing column
# and the name of the file a row came from.
DROPPED_COLUMNS = ("unnamed_24", "source_file")


def prepare_responses(raw: DataFrame, drop: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """The prepared table: typed time, fixed genres, numeric score, complete rows only.

    The empty column is dropped before the completeness filter; otherwise no
    row would survive it.
    """
    kept = [c for c in raw.columns if c not in set(drop)]
    fixed = {
        "submitted_at": parse_submission_time("submitted_at"),
        "fav_genres": ordered_replace("fav_genres", STRATEGY_SPELLING_RULES),
        "overall_score": score_full("overall_score"),
    }
    prepared = raw.select(*[fixed.get(c, F.col(c)).alias(c) for c in kept])
    return prepared.dropna(how="any")


def write_prepared(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Land the prepared table as Parquet, optionally partitioned (for example by day)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _prepare_sql() -> str:
    from quire.plans.scores import SCORES_SQL
    from quire.plans.survey import PARSED_AT_SQL

    genres = "fav_genres"
    for old, new in STRATEGY_SPELLING_RULES:
        genres = f"replace({genres}, '{old}', '{new}')"
    fixed = {"submitted_at": PARSED_AT_SQL, "fav_genres": genres, "overall_score": "s2"}
    kept = [c for c in tables.RESPONSES_COLUMNS if c not in DROPPED_COLUMNS]
    select = ", ".join(f"{fixed.get(c, c)} AS {c}" for c in kept)
    return (f"SELECT * FROM (SELECT {select} FROM ({SCORES_SQL})) "
            f"WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in kept))


SURVEY_PREPARE_SQL = _prepare_sql()

SURVEY_SAMPLE_EXPORT_SQL = "SELECT * FROM survey_responses ORDER BY row_id LIMIT 6"

SURVEY_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {f.name} = 'NA' THEN NULL ELSE {f.name} END AS {f.name}" if f.dataType.simpleString() == "string"
    else f.name for f in tables.RESPONSES_SCHEMA.fields) + " FROM survey_responses"


def survey_prepare(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Prepare ``raw``, write it to ``out_path`` and return the written table."""
    write_prepared(prepare_responses(raw), out_path)
    return spark.read.parquet(out_path)


def survey_prepare_job(spark: SparkSession, root: str) -> DataFrame:
    return survey_prepare(spark, tables.responses(spark, root), fresh_path(spark, "survey_prepared"))


def survey_from_workbooks(spark: SparkSession, folder: str, questions: Mapping[str, str], out_path: str) -> DataFrame:
    """Prepare a folder of spreadsheet exports; ``questions`` maps question texts to column names.

    An answer is known by its workbook and its row there, the header being row 1.
    """
    raw = workbooks.type_columns(workbooks.ingest_workbooks(spark, folder, questions), tables.RESPONSES_SCHEMA)
    prepared = prepare_responses(raw, drop=["unnamed_24"])
    answers = [c for c in prepared.columns if c not in ("source_file", "row_id")]
    write_prepared(prepared.select("source_file", F.col("row_id").alias("sheet_row"), *answers), out_path)
    return spark.read.parquet(out_path)


def survey_sample_export(spark: SparkSession, raw: DataFrame, out_path: str, n: int = 6) -> DataFrame:
    """Save the ``n`` first rows in file order as one quoted CSV file; return them read back."""
    csv.write_quoted_csv(head_rows(raw, n), out_path, single_file=True)
    return csv.read_quoted_csv(spark, out_path, raw.schema)


def survey_sample_export_job(spark: SparkSession, root: str) -> DataFrame:
    return survey_sample_export(spark, tables.responses(spark, root), fresh_path(spark, "survey_sample"))


def survey_csv_roundtrip(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write answers in the quoted CSV dialect and read them back under the declared schema.

    Every row comes back equal, except that a text cell holding exactly 'NA'
    reads as missing, which the dialect cannot tell apart.
    """
    csv.write_quoted_csv(raw, out_path)
    return csv.read_quoted_csv(spark, out_path, raw.schema)


def survey_csv_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    return survey_csv_roundtrip(spark, tables.responses(spark, root), fresh_path(spark, "survey_csv"))


