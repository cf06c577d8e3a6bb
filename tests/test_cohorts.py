"""Mentee cohorts against their DuckDB restatement and on small hand-made rows (all values made up)."""

import datetime as dt

import pytest

from quire.plans import cohorts
from tests.compare import assert_same

SESSIONS = ("session_id bigint, session_date_time timestamp_ntz, mentor_id bigint, mentee_id bigint, "
            "session_status string, mentor_domain_id bigint")


def test_matches_sql(spark, root, duck):
    assert_same(cohorts.mentee_retention_job(spark, root), duck, cohorts.MENTEE_RETENTION_SQL, ordered=True)


def test_cohorts_on_hand_made_rows(spark):
    t = dt.datetime.fromisoformat
    rows = [
        (1, t("2021-01-05 10:00:00"), 9, 100, "finished", 1),
        (1, t("2021-01-05 10:00:00"), 9, 100, "finished", 1),    # exact copy: still one mentee
        (2, t("2021-03-07 10:00:00"), 9, 100, "canceled", 1),    # cancelled bookings count as activity
        (3, t("2021-01-31 23:59:59"), 9, 200, None, 1),
        (4, t("2021-02-01 00:00:00"), 9, 200, "finished", 1),
        (5, t("2021-02-10 09:00:00"), 9, 300, "finished", 1),
        (6, t("1970-01-01 00:00:00"), 9, 300, "finished", 1),    # placeholder time opens no cohort
        (7, None, 9, 400, "finished", 1),                        # no time: left out
        (8, t("2021-02-11 09:00:00"), 9, None, "finished", 1),   # no mentee: left out
    ]
    df = spark.createDataFrame(rows, SESSIONS)
    got = [(str(r.cohort_month), r.cohort_yy_mm, r.months_since, r.n_mentees, r.cohort_size, r.retention)
           for r in cohorts.mentee_retention(df).collect()]
    assert got == [("2021-01-01", "21-01", 0, 2, 2, 1.0),
                   ("2021-01-01", "21-01", 1, 1, 2, 0.5),
                   ("2021-01-01", "21-01", 2, 1, 2, 0.5),
                   ("2021-02-01", "21-02", 0, 1, 1, 1.0)]
    kept = [(str(r.cohort_month), r.months_since, r.n_mentees)
            for r in cohorts.mentee_retention(df, skip_placeholder=False).collect()]
    assert kept[0] == ("1970-01-01", 0, 1) and ("1970-01-01", 613, 1) in kept


def test_churn_matches_sql(spark, root, duck):
    assert_same(cohorts.mentor_churn_job(spark, root), duck, cohorts.MENTOR_CHURN_SQL, ordered=True)


def test_churn_on_hand_made_rows(spark):
    t = dt.datetime.fromisoformat
    rows = [
        (1, t("2021-01-10 10:00:00"), 1, 100, "finished", 1),   # mentor 1: Jan, Mar -> churns in Feb, returns
        (2, t("2021-03-10 10:00:00"), 1, 100, "canceled", 1),
        (3, t("2021-01-11 10:00:00"), 2, 100, "finished", 1),   # mentor 2: Jan, Feb -> churns in Mar, never returns
        (4, t("2021-02-11 10:00:00"), 2, 100, "finished", 1),
        (4, t("2021-02-11 10:00:00"), 2, 100, "finished", 1),   # exact copy
        (5, t("2021-01-12 10:00:00"), 3, 100, None, 1),         # mentor 3: Jan, Feb, Mar -> never churns
        (6, t("2021-02-12 10:00:00"), 3, 100, "finished", 1),
        (7, t("2021-03-12 10:00:00"), 3, 100, "finished", 1),
        (8, t("1970-01-01 00:00:00"), 4, 100, "finished", 1),   # placeholder only: never active
        (9, None, 5, 100, "finished", 1),                       # no time: never active
    ]
    df = spark.createDataFrame(rows, SESSIONS)
    got = [(str(r.month_start), r.yy_mm, r.n_active_prev, r.n_churned, r.n_returned, r.churn_rate)
           for r in cohorts.mentor_churn(df).collect()]
    assert got == [("2021-02-01", "21-02", 3, 1, 1, 0.333),
                   ("2021-03-01", "21-03", 2, 1, 0, 0.5)]


def test_first_domain_switch_matches_sql(spark, root, duck):
    assert_same(cohorts.mentee_first_domain_switch_job(spark, root), duck,
                cohorts.MENTEE_FIRST_DOMAIN_SWITCH_SQL, ordered=True)


def test_first_domain_switch_on_hand_made_rows(spark):
    t = dt.datetime.fromisoformat
    rows = [
        (1, t("2021-01-01 10:00:00"), 9, 1, "finished", 5),     # mentee 1: 5, 5, 7, 9 -> next area 7
        (2, t("2021-01-02 10:00:00"), 9, 1, "finished", 5),
        (3, t("2021-01-03 10:00:00"), 9, 1, "canceled", 7),
        (4, t("2021-01-04 10:00:00"), 9, 1, "finished", 9),
        (10, t("2021-01-01 10:00:00"), 9, 2, "finished", 7),    # mentee 2: same time, lower id first -> 9 then 7
        (9, t("2021-01-01 10:00:00"), 9, 2, "finished", 9),
        (20, t("2021-01-01 10:00:00"), 9, 3, "finished", 5),    # mentee 3: one area, copied -> no switch
        (20, t("2021-01-01 10:00:00"), 9, 3, "finished", 5),
        (30, t("2021-01-01 10:00:00"), 9, 4, "finished", None),  # mentee 4: null area left out -> 99 only
        (31, t("2021-01-02 10:00:00"), 9, 4, "finished", 99),
        (40, t("1970-01-01 00:00:00"), 9, 5, "finished", 7),    # mentee 5: placeholder left out -> 5 only
        (41, t("2021-01-02 10:00:00"), 9, 5, "finished", 5),
    ]
    areas = spark.createDataFrame([(5, "QA"), (7, "UX"), (9, "Data")], "id bigint, name string")
    got = [(r.first_domain_id, r.first_domain, r.next_domain_id, r.next_domain, r.n_mentees, r.share)
           for r in cohorts.mentee_first_domain_switch(spark.createDataFrame(rows, SESSIONS), areas).collect()]
    assert got == [(5, "QA", None, None, 2, 0.667), (5, "QA", 7, "UX", 1, 0.333),
                   (9, "Data", 7, "UX", 1, 1.0), (99, None, None, None, 1, 1.0)]


def test_cancellation_streaks_match_sql(spark, root, duck):
    from quire.sources import tables

    assert_same(cohorts.mentee_cancellation_streaks_job(spark, root), duck,
                cohorts.MENTEE_CANCELLATION_STREAKS_SQL)
    split = cohorts.mentee_cancellation_streaks(tables.sessions(spark, root), hot_rows=20)
    assert_same(split, duck, cohorts.MENTEE_CANCELLATION_STREAKS_SQL)


@pytest.mark.parametrize("hot_rows", [None, 20, 0], ids=["none_hot", "one_hot", "all_hot"])
def test_cancellation_streaks_match_brute_force_across_buckets(spark, hot_rows):
    import random

    rng = random.Random(11)
    start = dt.datetime(2022, 3, 1, 8, 0, 0)
    rows = []
    for i in range(300):
        mentee = 1 if i % 4 else rng.randint(2, 5)     # mentee 1 holds three quarters of the rows
        t = start + dt.timedelta(minutes=rng.randint(0, 60 * 30))
        status = rng.choice(["canceled", "canceled", "canceled", "finished", None, "Canceled"])
        rows.append((i, t, 9, mentee, status, 1))
    rows += [rows[3]] * 5                                # copies count once
    rows.append((999, rows[10][1], 9, rows[10][3], "canceled", 1))   # a tie in time, ordered by id
    split = {} if hot_rows is None else {"hot_rows": hot_rows}
    got = {r.mentee_id: (r.n_sessions, r.n_canceled, r.longest_cancel_streak)
           for r in cohorts.mentee_cancellation_streaks(spark.createDataFrame(rows, SESSIONS), **split).collect()}

    want = {}
    for mentee in {r[3] for r in rows}:
        mine = sorted({(r[1], r[0], r[4] == "canceled") for r in rows if r[3] == mentee})
        best = run = 0
        for _, _, c in mine:
            run = run + 1 if c else 0
            best = max(best, run)
        want[mentee] = (len(mine), sum(c for _, _, c in mine), best)
    assert got == want
