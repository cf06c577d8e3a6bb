"""Plan properties the jobs rely on at scale: filters reach the Parquet scan, each scan reads only the
columns its job needs, the log is shuffled no more often than the design says, and skew handling stays
in the plan."""

import re

from quire.plans import activity as a
from quire.plans import cohorts, survey


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


def exchanges(text: str, first_key: str) -> list[str]:
    """Hash exchanges whose partitioning starts with ``first_key``, as their key lists."""
    return re.findall(rf"Exchange hashpartitioning\(({first_key}#\d+L?(?:, [a-z_]+#\d+L?)*), \d+\)", text)


def test_month_filter_and_pruning_reach_the_scan(spark, root):
    text = plan(a.top_mentors_job(spark, root))
    assert "GreaterThanOrEqual(session_date_time,2022-08-01T00:00)" in text
    assert read_schemas(text) == ["struct<session_date_time:timestamp_ntz,mentor_id:bigint>"]
    text = plan(a.weekday_load_job(spark, root))
    assert "GreaterThanOrEqual(session_date_time,2022-08-01T00:00)" in text
    assert read_schemas(text) == ["struct<session_date_time:timestamp_ntz>"]


def test_monthly_growth_reads_one_column(spark, root):
    assert read_schemas(plan(a.monthly_growth_job(spark, root))) == ["struct<session_date_time:timestamp_ntz>"]


def test_genre_counts_read_one_column_and_shuffle_once(spark, root):
    text = plan(survey.genre_mentions_job(spark, root))
    assert read_schemas(text) == ["struct<fav_genres:string>"]
    assert text.count("Exchange hashpartitioning") == 1


def final_plan(df) -> str:
    """The plan adaptive execution actually ran (reused exchanges marked as such)."""
    df.collect()
    return plan(df).split("== Initial Plan ==")[0]


def test_set_based_jobs_reduce_the_log_to_distinct_pairs_once(spark, root):
    for df, key in [(cohorts.mentee_retention_job(spark, root), "mentee_id"),
                    (cohorts.mentor_churn_job(spark, root), "mentor_id"),
                    (a.domain_breadth_job(spark, root), "mentee_id")]:
        assert any("," in k for k in exchanges(plan(df), key))
        lines = final_plan(df).splitlines()
        fresh = [k for line in lines if "ReusedExchange" not in line for k in exchanges(line, key)]
        assert sum("," in k for k in fresh) <= 1 and sum("," not in k for k in fresh) <= 1, fresh
        # Sets are collected from distinct pairs, never from the log's rows.
        assert not re.search(r"partial_collect[^\n]*\n[^\n]*(Project|Filter|FileScan)", "\n".join(lines))


def test_calendar_gaps_window_is_split_by_range(spark, root):
    text = plan(a.session_calendar_gaps_job(spark, root))
    assert re.search(r"windowspecdefinition\(_range#\d+, mentor_id#\d+L, _place", text)
    assert not re.search(r"windowspecdefinition\(mentor_id#\d+L, session_date_time", text)


def test_cancellation_streak_window_is_split_by_bucket(spark, root):
    text = plan(cohorts.mentee_cancellation_streaks_job(spark, root))
    assert "BroadcastExchange" in text
    assert re.search(r"windowspecdefinition\(mentee_id#\d+L, bucket#\d+L, session_date_time", text)
    assert not re.search(r"windowspecdefinition\(mentee_id#\d+L, session_date_time", text)
