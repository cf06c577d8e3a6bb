"""The full survey analysis, each result written as a table of its own."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.plans import scores, survey
from quire.plans.prepare import prepare_responses
from quire.session import fresh_path
from quire.sources import tables

RESULTS = {
    "null_profile": survey.null_profile,
    "collection_span": survey.collection_span,
    "daily_responses": survey.daily_responses,
    "peak_days": survey.peak_days,
    "age_filter_impact": survey.age_filter_impact,
    "age_distribution_clean": survey.age_distribution_clean,
    "genre_mentions_canonical": survey.genre_mentions_canonical,
    "genre_top7": survey.genre_top,
    "games_played_mentions": survey.games_played_mentions,
    "games_top10": survey.games_top,
    "question_report": survey.question_report,
    "platform_report": survey.platform_report,
    "next_game_counts": survey.next_game_counts,
    "teaser_no_share": survey.teaser_no_share,
    "out_of_scale_rows": survey.out_of_scale_rows,
    "rating_matrix_visual": survey.rating_matrix_visual,
    "rating_matrix_audio": survey.rating_matrix_audio,
    "rating_matrix_interface": survey.rating_matrix_interface,
    "rating_means": survey.rating_means,
    "cleaning_loss": scores.cleaning_loss,
    "score_describe_extended": scores.score_describe_extended,
    "score_histograms": scores.score_histograms,
    "score_value_counts": scores.score_value_counts,
    "survey_prepare": prepare_responses,
}


def survey_report(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write every result under ``out_dir`` and list the tables with their row counts."""
    spark, counts = raw.sparkSession, []
    for name, analysis in RESULTS.items():
        path = os.path.join(out_dir, name)
        result = analysis(raw)
        result.write.parquet(path)
        counts.append((name, spark.read.schema(result.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows long")


def survey_report_job(spark: SparkSession, root: str) -> DataFrame:
    return survey_report(tables.responses(spark, root), fresh_path(spark, "survey_report"))
