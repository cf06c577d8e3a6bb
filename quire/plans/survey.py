"""Profiling and tabulation of a questionnaire export.

The raw table has one row per submitted answer sheet, in sheet order
(``row_id``), ratings as integers and everything else as text.  Repeated
rows (an overlapping re-export) are counted each time, like any other row.

All analyses here are single scans ending in small aggregates; the wide
table is never collected, sorted or windowed as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.numeric import scaled_ratio
from quire.functions.text import REPLACEMENT_CHAR, STRATEGY_SPELLING_RULES
from quire.functions.times import parse_submission_time
from quire.operators import profile as prof
from quire.operators import ratings as rate
from quire.operators import tokens as tok
from quire.operators.ranking import rank_by_count, top_k
from quire.plans import sqltext as q
from quire.sources import tables

# Age answers that carry no age: a date typed into the field and an opt-out.
JUNK_AGES = ["Dec 16", "Dont want to answer"]
# Questions answered by choosing whole options (combinations are not split).
CATEGORICAL_QUESTIONS = ["age", "series_games_played", "gaming_platforms", "teaser_device",
                         "teaser_finished", "interpretation_approach", "diehard_fan",
                         "fav_series_title", "continue_development", "next_game"]
VISUAL_ITEMS = ["visuals", "animations"]
AUDIO_ITEMS = ["sound", "music", "voice_over"]
INTERFACE_ITEMS = ["controls", "combat_system", "ui"]
RATED_ITEMS = ["visuals", "animations", "sound", "music", "controls", "combat_system", "voice_over", "ui"]
# Highest value of the current rating scale; larger values come from an older one.
SCALE_MAX = 5

# The same two submission-time forms, restated for DuckDB.
ISO_FORM_SQL = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{1,3})?$'"
MDY_FORM_SQL = r"'^[0-9]{1,2} [0-9]{1,2} [0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-5][0-9]$'"
PARSED_AT_SQL = (f"(CASE WHEN regexp_matches(submitted_at, {ISO_FORM_SQL}) THEN try_cast(submitted_at AS TIMESTAMP) "
                 f"WHEN regexp_matches(submitted_at, {MDY_FORM_SQL}) THEN try_strptime(submitted_at, '%m %d %Y %H:%M:%S') END)")


def _genre_sql_tokens(column: str, canonical: bool) -> str:
    cell = column
    if canonical:
        for old, new in STRATEGY_SPELLING_RULES:
            cell = f"replace({cell}, '{old}', '{new}')"
    return (f"SELECT trim(unnest(string_split(lower(replace({cell}, '{REPLACEMENT_CHAR}', '')), ', ')), ' \t\r\n') AS token "
            f"FROM survey_responses WHERE {column} IS NOT NULL")


# ---------------------------------------------------------------- structure

def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns of the raw table."""
    return prof.table_shape(df)


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(26 AS INTEGER) AS n_cols FROM survey_responses"


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column, most first: finds empty and sparse questions."""
    return prof.null_profile(df)


def schema_profile(df: DataFrame) -> DataFrame:
    """Position, name, type and filled count of every column."""
    return prof.schema_profile(df)


def answer_cardinality(df: DataFrame) -> DataFrame:
    """Distinct answers per column, missing counted as one answer."""
    return prof.cardinality(df)


NULL_PROFILE_SQL = ("SELECT column_name, n_missing FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS position, '{c}' AS column_name, count(*) - count({c}) AS n_missing FROM survey_responses"
    for i, c in enumerate(tables.RESPONSES_COLUMNS)) + "\n) ORDER BY n_missing DESC, position")

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS n_non_null FROM survey_responses"
    for i, f in enumerate(tables.RESPONSES_SCHEMA.fields))

ANSWER_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + CAST(count(*) > count({c}) AS BIGINT) AS n_distinct "
    f"FROM survey_responses" for c in tables.RESPONSES_COLUMNS)

PREVIEW_EDGES_SQL = """
SELECT * FROM (SELECT 'head' AS edge, * FROM survey_responses ORDER BY row_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS edge, * FROM survey_responses ORDER BY row_id DESC LIMIT 5)
"""

DROP_EMPTY_COLUMNS_SQL = "SELECT * EXCLUDE (unnamed_24) FROM survey_responses"


def distinct_ages(df: DataFrame) -> DataFrame:
    """Each distinct age answer with the sheet row where it first appears."""
    return prof.first_seen(df, "age")


DISTINCT_AGES_SQL = "SELECT age, min(row_id) AS first_row_id FROM survey_responses GROUP BY age"


def preview_edges(df: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows in sheet order, labelled head and tail."""
    return prof.preview_edges(df, n)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """The raw table without the columns that never hold a value."""
    return prof.drop_empty_columns(df)


# ---------------------------------------------------------------- time

def parse_submission_times(df: DataFrame) -> DataFrame:
    """Submission text of every row next to the timestamp it denotes."""
    parsed = df.select("row_id", F.col("submitted_at").alias("submitted_raw"),
                       parse_submission_time("submitted_at").alias("parsed_at"))
    return parsed.select("row_id", "submitted_raw", F.col("parsed_at").alias("submitted_at"),
                         F.col("parsed_at").isNotNull().alias("parsed_ok"))


PARSE_SUBMISSION_TIMES_SQL = f"""
SELECT row_id, submitted_at AS submitted_raw, {PARSED_AT_SQL} AS submitted_at,
       {PARSED_AT_SQL} IS NOT NULL AS parsed_ok
FROM survey_responses
"""


def _parsed(df: DataFrame) -> DataFrame:
    return df.select(parse_submission_time("submitted_at").alias("at")).where(F.col("at").isNotNull())


def collection_span(df: DataFrame) -> DataFrame:
    """First and last readable submission and the whole days between them."""
    span = _parsed(df).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at"))
                   / F.lit(86_400_000_000)).cast("long")
    return span.select("first_at", "last_at", days.alias("n_days"))


COLLECTION_SPAN_SQL = f"""
SELECT min(t) AS first_at, max(t) AS last_at,
       CAST(floor((epoch_us(max(t)) - epoch_us(min(t))) / 86400000000) AS BIGINT) AS n_days
FROM (SELECT {PARSED_AT_SQL} AS t FROM survey_responses) WHERE t IS NOT NULL
"""


def daily_responses(df: DataFrame) -> DataFrame:
    """Responses per calendar day with a readable submission time."""
    return (_parsed(df).groupBy(F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
            .orderBy("day"))


DAILY_RESPONSES_SQL = f"""
SELECT CAST(t AS DATE) AS day, count(*) AS n
FROM (SELECT {PARSED_AT_SQL} AS t FROM survey_responses) WHERE t IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def peak_days(df: DataFrame, above: int = 1000) -> DataFrame:
    """Days with strictly more than ``above`` responses."""
    return daily_responses(df).where(F.col("n") > above)


PEAK_DAYS_SQL = f"""
SELECT CAST(t AS DATE) AS day, count(*) AS n
FROM (SELECT {PARSED_AT_SQL} AS t FROM survey_responses) WHERE t IS NOT NULL
GROUP BY 1 HAVING count(*) > 1000 ORDER BY 1
"""


# ---------------------------------------------------------------- age

def _junk_age():
    age = F.col("age")
    return age.isNull() | (age == "") | age.isin(*JUNK_AGES)


def age_filter_impact(df: DataFrame) -> DataFrame:
    """How many answers the junk-age filter removes, and their percentage."""
    return prof.filter_impact(df, _junk_age())


AGE_FILTER_IMPACT_SQL = f"""
SELECT n_removed, n_total, {q.round_ratio('100 * n_removed', 'n_total', 2)} AS pct_removed FROM (
  SELECT count(*) FILTER (WHERE age IS NULL OR age = '' OR age IN ('Dec 16', 'Dont want to answer')) AS n_removed,
         count(*) AS n_total FROM survey_responses)
"""


def age_distribution_clean(df: DataFrame) -> DataFrame:
    """Age-band counts without junk and missing answers (exact text)."""
    return df.where(~_junk_age()).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


AGE_DISTRIBUTION_CLEAN_SQL = """
SELECT age, count(*) AS n FROM survey_responses
WHERE NOT (age IS NULL OR age = '' OR age IN ('Dec 16', 'Dont want to answer')) GROUP BY age
"""


# ---------------------------------------------------------------- multi-select tokens

def genre_mentions(df: DataFrame) -> DataFrame:
    """Mentions of each favourite genre: U+FFFD removed, lower-cased, split on ', '."""
    return tok.token_counts(df, "fav_genres")


GENRE_MENTIONS_SQL = f"SELECT token, count(*) AS n FROM ({_genre_sql_tokens('fav_genres', False)}) GROUP BY token"


def genre_mentions_canonical(df: DataFrame) -> DataFrame:
    """Genre mentions after folding the spelling variants of 'Strategy'."""
    return tok.token_counts(df, "fav_genres", rules=STRATEGY_SPELLING_RULES)


GENRE_MENTIONS_CANONICAL_SQL = (f"SELECT token, count(*) AS n FROM ({_genre_sql_tokens('fav_genres', True)}) "
                                f"GROUP BY token")


def genre_top(df: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` most mentioned genres after spelling repair; ties by token text."""
    return top_k(genre_mentions_canonical(df), [F.desc("n"), F.asc("token")], k, "rank_no")


GENRE_TOP7_SQL = f"""
SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank_no
FROM ({GENRE_MENTIONS_CANONICAL_SQL}) ORDER BY n DESC, token LIMIT 7
"""


def genre_above_threshold(df: DataFrame, above: int = 500) -> DataFrame:
    """Genres mentioned strictly more than ``above`` times, after spelling repair."""
    return genre_mentions_canonical(df).where(F.col("n") > above)


GENRE_ABOVE_THRESHOLD_SQL = f"SELECT token, n FROM ({GENRE_MENTIONS_CANONICAL_SQL}) WHERE n > 500"


def genre_ranking(df: DataFrame, above: int = 200) -> DataFrame:
    """Frequent genres numbered by mention count, for a ranked bar list.

    Free text makes the list of tokens grow with the answers, so no task numbers
    them all.
    """
    return rank_by_count(genre_above_threshold(df, above), "n", "token", "position")


GENRE_RANKING_SQL = f"""
SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS position
FROM ({GENRE_MENTIONS_CANONICAL_SQL}) WHERE n > 200
"""


def games_played_mentions(df: DataFrame) -> DataFrame:
    """Mentions of each other game, lower-cased and split on ', '."""
    return tok.token_counts(df, "games_played")


GAMES_PLAYED_MENTIONS_SQL = (f"SELECT token, count(*) AS n FROM ({_genre_sql_tokens('games_played', False)}) "
                             f"GROUP BY token")


def games_played_mentions_raw(df: DataFrame) -> DataFrame:
    """Mentions under the case-keeping convention: split on ',', Unicode-trimmed, nulls as '_NA'."""
    return tok.token_counts(df, "games_played", sep=",", lower=False, scrub=False,
                            unicode_strip=True, null_label="_NA")


_UNICODE_SPACE_SQL = ("[\\x09-\\x0d\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}"
                      "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")

GAMES_PLAYED_MENTIONS_RAW_SQL = f"""
SELECT token, count(*) AS n FROM (
  SELECT regexp_replace(unnest(string_split(games_played, ',')), '^{_UNICODE_SPACE_SQL}+|{_UNICODE_SPACE_SQL}+$', '', 'g') AS token
  FROM survey_responses WHERE games_played IS NOT NULL
  UNION ALL
  SELECT '_NA' FROM survey_responses WHERE games_played IS NULL)
GROUP BY token
"""


def games_top(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most named other games; ties by token text."""
    return top_k(games_played_mentions(df), [F.desc("n"), F.asc("token")], k, "rank_no")


GAMES_TOP10_SQL = f"""
SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank_no
FROM ({GAMES_PLAYED_MENTIONS_SQL}) ORDER BY n DESC, token LIMIT 10
"""


def token_cardinality_approx(df: DataFrame) -> DataFrame:
    """Estimated distinct tokens of the two multi-select questions, from mergeable sketches."""
    genres = tok.approx_distinct_tokens(df, "fav_genres", rules=STRATEGY_SPELLING_RULES)
    games = tok.approx_distinct_tokens(df, "games_played")
    return (genres.select(F.lit("fav_genres").alias("column_name"), F.col("n").alias("n_distinct_approx"))
            .unionByName(games.select(F.lit("games_played").alias("column_name"),
                                      F.col("n").alias("n_distinct_approx"))))


# ---------------------------------------------------------------- whole answers

def platform_report(df: DataFrame, above: int = 20) -> DataFrame:
    """Whole platform answers (combinations not split) given more than ``above`` times."""
    return prof.value_counts(df, "gaming_platforms", "value", above=above)


PLATFORM_REPORT_SQL = ("SELECT gaming_platforms AS value, count(*) AS n FROM survey_responses "
                       "GROUP BY 1 HAVING count(*) > 20")


def next_game_counts(df: DataFrame, above: int = 50) -> DataFrame:
    """Whole next-game wishes given more than ``above`` times."""
    return prof.value_counts(df, "next_game", "value", above=above)


NEXT_GAME_COUNTS_SQL = ("SELECT next_game AS value, count(*) AS n FROM survey_responses "
                        "GROUP BY 1 HAVING count(*) > 50")


def question_report(df: DataFrame, questions=tuple(CATEGORICAL_QUESTIONS)) -> DataFrame:
    """Counts of whole answers for every categorical question, in one scan."""
    stacked = prof.stack_as_text(df, list(questions), "question", "value")
    return stacked.groupBy("question", "value").agg(F.count(F.lit(1)).alias("n"))


QUESTION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS question, {c} AS value, count(*) AS n FROM survey_responses GROUP BY {c}"
    for c in CATEGORICAL_QUESTIONS)


def teaser_no_share(df: DataFrame) -> DataFrame:
    """Whole-percent share of all answers saying the teaser was not finished."""
    counts = df.agg(F.count_if(F.col("teaser_finished") == "No").alias("n_no"),
                    F.count(F.lit(1)).alias("n_total"))
    return counts.select("n_no", "n_total", scaled_ratio("n_no", "n_total", 2, 100).alias("pct_no"))


TEASER_NO_SHARE_SQL = f"""
SELECT n_no, n_total, {q.scaled_ratio('n_no', 'n_total', 2, 100)} AS pct_no FROM (
  SELECT count(*) FILTER (WHERE teaser_finished = 'No') AS n_no, count(*) AS n_total FROM survey_responses)
"""


# ---------------------------------------------------------------- ratings

def _matrix_sql(items: list[str], anchor_first: bool = False) -> str:
    counts = ", ".join(f"nullif(count(*) FILTER (WHERE item = '{i}'), 0) AS {i}" for i in items)
    stacked = " UNION ALL ".join(f"SELECT '{i}' AS item, {i} AS rating FROM survey_responses" for i in items)
    having = f" HAVING count(*) FILTER (WHERE item = '{items[0]}') > 0" if anchor_first else ""
    return (f"SELECT rating, {counts} FROM ({stacked}) WHERE rating IS NOT NULL AND rating <= 5 "
            f"GROUP BY rating{having} ORDER BY rating")


def rating_matrix_visual(df: DataFrame) -> DataFrame:
    """Rating x question counts for visuals and animations, five-point scale."""
    return rate.rating_matrix(df, VISUAL_ITEMS, SCALE_MAX)


RATING_MATRIX_VISUAL_SQL = _matrix_sql(VISUAL_ITEMS)


def rating_matrix_audio(df: DataFrame) -> DataFrame:
    """Rating x question counts for sound, music and voice-over."""
    return rate.rating_matrix(df, AUDIO_ITEMS, SCALE_MAX)


RATING_MATRIX_AUDIO_SQL = _matrix_sql(AUDIO_ITEMS)


def rating_matrix_interface(df: DataFrame) -> DataFrame:
    """Rating x question counts for controls, combat system and interface."""
    return rate.rating_matrix(df, INTERFACE_ITEMS, SCALE_MAX)


RATING_MATRIX_INTERFACE_SQL = _matrix_sql(INTERFACE_ITEMS)


def rating_frequency_join(df: DataFrame) -> DataFrame:
    """Rating counts aligned on the ratings the first question (visuals) received."""
    return rate.rating_matrix(df, VISUAL_ITEMS, SCALE_MAX, anchor_first=True)


RATING_FREQUENCY_JOIN_SQL = _matrix_sql(VISUAL_ITEMS, anchor_first=True)


def out_of_scale_rows(df: DataFrame, max_rating: int = SCALE_MAX) -> DataFrame:
    """Answers with a visual rating above the five-point scale."""
    return rate.out_of_scale_rows(df, VISUAL_ITEMS, max_rating)


OUT_OF_SCALE_ROWS_SQL = ("SELECT row_id, visuals, animations FROM survey_responses "
                         "WHERE coalesce(visuals > 5, false) OR coalesce(animations > 5, false)")


def rating_means(df: DataFrame) -> DataFrame:
    """Mean in-scale rating of every rated question, two decimals."""
    return rate.rating_means(df, RATED_ITEMS, SCALE_MAX)


RATING_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{i}' AS item, {q.round_ratio(f'sum({i}) FILTER (WHERE {i} <= 5)', f'count({i}) FILTER (WHERE {i} <= 5)', 2)} "
    f"AS mean_rating, count({i}) FILTER (WHERE {i} <= 5) AS n_rated FROM survey_responses"
    for i in RATED_ITEMS)


def rating_means_skip_first(df: DataFrame, skip: int = 3) -> DataFrame:
    """Mean visual ratings without the ``skip`` first sheet rows (older scale)."""
    return rate.rating_means_skip_first(df, VISUAL_ITEMS, skip)


RATING_MEANS_SKIP_FIRST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{i}' AS item, {q.round_ratio(f'sum({i})', f'count({i})', 2)} AS mean_rating, count({i}) AS n_rated "
    f"FROM (SELECT * FROM survey_responses ORDER BY row_id OFFSET 3)"
    for i in VISUAL_ITEMS)


# ---------------------------------------------------------------- jobs

def over_responses(fn):
    """A runner of ``fn`` over the survey table of a folder."""
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(tables.responses(spark, root))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the ``survey_responses`` table under ``root``."
    return run


table_shape_job = over_responses(table_shape)
null_profile_job = over_responses(null_profile)
schema_profile_job = over_responses(schema_profile)
answer_cardinality_job = over_responses(answer_cardinality)
distinct_ages_job = over_responses(distinct_ages)
preview_edges_job = over_responses(preview_edges)
drop_empty_columns_job = over_responses(drop_empty_columns)
parse_submission_times_job = over_responses(parse_submission_times)
collection_span_job = over_responses(collection_span)
daily_responses_job = over_responses(daily_responses)
peak_days_job = over_responses(peak_days)
age_filter_impact_job = over_responses(age_filter_impact)
age_distribution_clean_job = over_responses(age_distribution_clean)
genre_mentions_job = over_responses(genre_mentions)
genre_mentions_canonical_job = over_responses(genre_mentions_canonical)
genre_top7_job = over_responses(genre_top)
genre_above_threshold_job = over_responses(genre_above_threshold)
genre_ranking_job = over_responses(genre_ranking)
games_played_mentions_job = over_responses(games_played_mentions)
games_played_mentions_raw_job = over_responses(games_played_mentions_raw)
games_top10_job = over_responses(games_top)
token_cardinality_approx_job = over_responses(token_cardinality_approx)
platform_report_job = over_responses(platform_report)
next_game_counts_job = over_responses(next_game_counts)
question_report_job = over_responses(question_report)
teaser_no_share_job = over_responses(teaser_no_share)
rating_matrix_visual_job = over_responses(rating_matrix_visual)
rating_matrix_audio_job = over_responses(rating_matrix_audio)
rating_matrix_interface_job = over_responses(rating_matrix_interface)
rating_frequency_join_job = over_responses(rating_frequency_join)
out_of_scale_rows_job = over_responses(out_of_scale_rows)
rating_means_job = over_responses(rating_means)
rating_means_skip_first_job = over_responses(rating_means_skip_first)
