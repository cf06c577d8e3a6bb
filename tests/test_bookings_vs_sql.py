"""Booking preparation, lead times, regions and weekly load against their DuckDB restatements."""

import pytest

from quire.plans import bookings as b
from tests.compare import assert_same, rows_of

CASES = [
    ("sessions_prepare", b.sessions_prepare_job, b.SESSIONS_PREPARE_SQL),
    ("cancellation_lead_time", b.cancellation_lead_time_job, b.CANCELLATION_LEAD_TIME_SQL),
    ("region_pairs", b.region_pairs_job, b.REGION_PAIRS_SQL),
    ("sessions_by_week_of_month", b.sessions_by_week_of_month_job, b.SESSIONS_BY_WEEK_OF_MONTH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_prepared_sessions_by_hand(spark, tmp_path):
    sessions = spark.createDataFrame(
        [(1, "2022-01-03 10:00:00", 7, 8, " Cancelled\r", 1), (1, "2022-01-03 10:00:00", 7, 8, " Cancelled\r", 1),
         (2, "1970-01-01 00:00:00", 9, None, "not cancelled", 5), (3, None, 7, 8, None, None)],
        "session_id long, t string, mentor_id long, mentee_id long, session_status string, mentor_domain_id long")
    sessions = sessions.selectExpr("session_id", "cast(t as timestamp_ntz) session_date_time", "mentor_id", "mentee_id",
                                   "session_status", "mentor_domain_id")
    users = spark.createDataFrame([(7, "mentor", 1), (8, "mentee", 1)], "user_id long, role string, region_id long")
    areas = spark.createDataFrame([(1, "Design")], "id long, name string")
    out = {r[0]: r for r in rows_of(b.sessions_prepare(sessions, users, areas, str(tmp_path / "out")))}
    assert len(out) == 3 and out[1][4:] == ("canceled", 1, "Design", [])
    assert out[2][7] == ["session_date_time", "mentor_id", "mentee_id", "session_status", "mentor_domain_id"]
    assert out[3][7] == ["session_date_time", "session_status", "mentor_domain_id"]
    assert spark.read.parquet(str(tmp_path / "out" / "outcome=clean")).count() == 1
