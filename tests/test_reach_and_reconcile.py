import datetime as dt
import re

import pytest

from quire.plans import reach, reconcile
from tests.compare import assert_same

SESSIONS = ("session_id long, session_date_time timestamp_ntz, mentor_id long, mentee_id long, session_status string, "
            "mentor_domain_id long")


@pytest.mark.parametrize("job, sql", [(reach.active_people_job, reach.ACTIVE_PEOPLE_SQL),
                                      (reconcile.booking_reconciliation_job, reconcile.BOOKING_RECONCILIATION_SQL)])
def test_matches_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_people_count_once_in_a_span(spark):
    def at(year, month):
        return dt.datetime(year, month, 3)

    rows = [(1, at(2021, 1), 7, None, "finished", 1), (2, at(2021, 3), 7, 9, "finished", 1), (3, at(2021, 3), 70_000, 9, None, 1),
            (4, at(2021, 12), 8, 9, "finished", 1), (5, at(2022, 1), 8, 5_000_000_000, "finished", 1), (6, None, 1, 1, None, 1),
            (7, dt.datetime(1970, 1, 1), 1, 1, None, 1)]
    found = {(r.month_start.isoformat()[:7], r.role): tuple(r)[2:] for r in
             reach.active_people(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert found == {("2021-01", "mentor"): (1, 1, 1), ("2021-01", "mentee"): (0, 0, 0), ("2021-03", "mentor"): (2, 2, 2),
                     ("2021-03", "mentee"): (1, 1, 1), ("2021-12", "mentor"): (1, 1, 3), ("2021-12", "mentee"): (1, 1, 1),
                     ("2022-01", "mentor"): (1, 1, 3), ("2022-01", "mentee"): (1, 2, 2)}
    assert reach.active_people(spark.createDataFrame([], SESSIONS)).collect() == []


def test_longer_spans_read_only_the_monthly_bitmaps(spark, root):
    from quire.sources import tables
    from quire.sources.landing import land

    monthly = land(reach.monthly_people(tables.sessions(spark, root)), "people")
    plan = reach.people_over_spans(monthly, {"n_6_months": 6})._jdf.queryExecution().executedPlan().toString()
    assert "mentor_sessions" not in plan and re.search("bitmap_or_agg", plan)


def test_findings(spark):
    def t(hour):
        return dt.datetime(2022, 7, 1, hour)

    sessions = spark.createDataFrame([(k, t(9), 1, 1, status, 1) for k, status in enumerate(
        ["canceled", "CANCELLED ", "finished", None, "canceled", "finished"])], SESSIONS)
    changes = spark.createDataFrame(
        [(1, 0, t(1), "booked"), (2, 0, t(2), "canceled"), (3, 1, t(2), "canceled"), (4, 1, t(2), "booked"), (4, 1, t(2), "booked"),
         (5, 2, t(3), "canceled"), (6, 3, t(3), "canceled"), (7, 4, None, "booked"), (8, 99, t(1), None)],
        "change_id long, session_id long, changed_at timestamp_ntz, change string")
    found = {r.session_id: (r.n_booked, r.n_canceled, r.last_change, r.finding)
             for r in reconcile.reconcile_bookings(sessions, changes).collect()}
    assert found == {0: (1, 1, "canceled", None), 1: (1, 1, "booked", "cancellation not logged"),
                     2: (0, 1, "canceled", "canceled only in log"), 3: (0, 1, "canceled", "canceled only in log"),
                     4: (1, 0, None, None), 5: (0, 0, None, None), 99: (0, 0, None, "unknown session")}
