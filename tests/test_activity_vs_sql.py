"""Session analytics against their DuckDB restatements on the sample tables."""

import pytest

from quire.plans import activity as a
from tests.compare import assert_same

CASES = [
    ("monthly_growth", a.monthly_growth_job, a.MONTHLY_GROWTH_SQL, True),
    ("inactive_users", a.inactive_users_job, a.INACTIVE_USERS_SQL, False),
    ("inactive_user_list", a.inactive_user_list_job, a.INACTIVE_USER_LIST_SQL, False),
    ("weekly_load", a.weekly_load_job, a.WEEKLY_LOAD_SQL, True),
    ("weekly_load_by_month", a.weekly_load_by_month_job, a.WEEKLY_LOAD_BY_MONTH_SQL, True),
    ("top_mentors", a.top_mentors_job, a.TOP_MENTORS_SQL, True),
    ("mentor_gap", a.mentor_gap_job, a.MENTOR_GAP_SQL, False),
    ("mentee_gap", a.mentee_gap_job, a.MENTEE_GAP_SQL, False),
    ("mentor_gap_elapsed", a.mentor_gap_elapsed_job, a.MENTOR_GAP_ELAPSED_SQL, False),
    ("session_calendar_gaps", a.session_calendar_gaps_job, a.SESSION_CALENDAR_GAPS_SQL, False),
    ("avg_monthly_cancellations", a.avg_monthly_cancellations_job, a.AVG_MONTHLY_CANCELLATIONS_SQL, False),
    ("cancellation_ratio", a.cancellation_ratio_job, a.CANCELLATION_RATIO_SQL, True),
    ("weekday_load", a.weekday_load_job, a.WEEKDAY_LOAD_SQL, True),
    ("peak_weekday", a.peak_weekday_job, a.PEAK_WEEKDAY_SQL, False),
    ("weekday_hour_load", a.weekday_hour_load_job, a.WEEKDAY_HOUR_LOAD_SQL, True),
    ("top_regions", a.top_regions_job, a.TOP_REGIONS_SQL, True),
    ("region_activity", a.region_activity_job, a.REGION_ACTIVITY_SQL, True),
    ("mentors_per_domain", a.mentors_per_domain_job, a.MENTORS_PER_DOMAIN_SQL, True),
    ("domain_breadth", a.domain_breadth_job, a.DOMAIN_BREADTH_SQL, True),
    ("domain_breadth_canceled", a.domain_breadth_canceled_job, a.DOMAIN_BREADTH_CANCELED_SQL, True),
    ("cancellations_per_domain", a.cancellations_per_domain_job, a.CANCELLATIONS_PER_DOMAIN_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


def test_calendar_gaps_over_many_ranges_match_sql(spark, root, duck):
    from quire.sources import tables

    split = a.session_calendar_gaps(tables.sessions(spark, root), ranges=50)
    assert_same(split, duck, a.SESSION_CALENDAR_GAPS_SQL)


def test_session_report_lands_every_statement(spark, root, duck):
    from tests.compare import duck_rows

    report = a.session_report_job(spark, root).collect()
    assert [r.statement for r in report] == list(a.REPORT_STATEMENTS)
    for r in report:
        landed = spark.read.parquet(r.table_path)
        sql = getattr(a, f"{r.statement.upper()}_SQL")
        assert r.n_rows == len(duck_rows(duck, sql))
        assert_same(landed, duck, sql)
