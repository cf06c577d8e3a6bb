"""Survey profiles and tabulations against their DuckDB restatements."""

import pytest

from quire.plans import survey as s
from tests.compare import assert_same

CASES = [
    ("table_shape", s.table_shape_job, s.TABLE_SHAPE_SQL, False),
    ("null_profile", s.null_profile_job, s.NULL_PROFILE_SQL, True),
    ("schema_profile", s.schema_profile_job, s.SCHEMA_PROFILE_SQL, False),
    ("answer_cardinality", s.answer_cardinality_job, s.ANSWER_CARDINALITY_SQL, False),
    ("preview_edges", s.preview_edges_job, s.PREVIEW_EDGES_SQL, False),
    ("drop_empty_columns", s.drop_empty_columns_job, s.DROP_EMPTY_COLUMNS_SQL, False),
    ("distinct_ages", s.distinct_ages_job, s.DISTINCT_AGES_SQL, False),
    ("parse_submission_times", s.parse_submission_times_job, s.PARSE_SUBMISSION_TIMES_SQL, False),
    ("collection_span", s.collection_span_job, s.COLLECTION_SPAN_SQL, False),
    ("daily_responses", s.daily_responses_job, s.DAILY_RESPONSES_SQL, True),
    ("peak_days", s.peak_days_job, s.PEAK_DAYS_SQL, True),
    ("age_filter_impact", s.age_filter_impact_job, s.AGE_FILTER_IMPACT_SQL, False),
    ("age_distribution_clean", s.age_distribution_clean_job, s.AGE_DISTRIBUTION_CLEAN_SQL, False),
    ("genre_mentions", s.genre_mentions_job, s.GENRE_MENTIONS_SQL, False),
    ("genre_mentions_canonical", s.genre_mentions_canonical_job, s.GENRE_MENTIONS_CANONICAL_SQL, False),
    ("genre_top7", s.genre_top7_job, s.GENRE_TOP7_SQL, True),
    ("genre_above_threshold", s.genre_above_threshold_job, s.GENRE_ABOVE_THRESHOLD_SQL, False),
    ("genre_ranking", s.genre_ranking_job, s.GENRE_RANKING_SQL, False),
    ("games_played_mentions", s.games_played_mentions_job, s.GAMES_PLAYED_MENTIONS_SQL, False),
    ("games_played_mentions_raw", s.games_played_mentions_raw_job, s.GAMES_PLAYED_MENTIONS_RAW_SQL, False),
    ("games_top10", s.games_top10_job, s.GAMES_TOP10_SQL, True),
    ("platform_report", s.platform_report_job, s.PLATFORM_REPORT_SQL, False),
    ("next_game_counts", s.next_game_counts_job, s.NEXT_GAME_COUNTS_SQL, False),
    ("question_report", s.question_report_job, s.QUESTION_REPORT_SQL, False),
    ("teaser_no_share", s.teaser_no_share_job, s.TEASER_NO_SHARE_SQL, False),
    ("rating_matrix_visual", s.rating_matrix_visual_job, s.RATING_MATRIX_VISUAL_SQL, True),
    ("rating_matrix_audio", s.rating_matrix_audio_job, s.RATING_MATRIX_AUDIO_SQL, True),
    ("rating_matrix_interface", s.rating_matrix_interface_job, s.RATING_MATRIX_INTERFACE_SQL, True),
    ("rating_frequency_join", s.rating_frequency_join_job, s.RATING_FREQUENCY_JOIN_SQL, True),
    ("out_of_scale_rows", s.out_of_scale_rows_job, s.OUT_OF_SCALE_ROWS_SQL, False),
    ("rating_means", s.rating_means_job, s.RATING_MEANS_SQL, False),
    ("rating_means_skip_first", s.rating_means_skip_first_job, s.RATING_MEANS_SKIP_FIRST_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)
