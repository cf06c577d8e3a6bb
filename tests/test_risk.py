import datetime as dt
import math
import random

import pytest

from quire.plans import risk
from quire.sources import tables

SESSIONS = ("session_id long, session_date_time timestamp_ntz, mentor_id long, mentee_id long, session_status string, "
            "mentor_domain_id long")


def estimates(spark, rows):
    return {r.session_id: r for r in risk.cancellation_risk(spark.createDataFrame(rows, SESSIONS)).collect()}


def test_keys_that_cancel_more_get_a_higher_risk(spark):
    draw = random.Random(1)
    rows = []
    for k in range(6000):
        mentor, hour = draw.randrange(20), draw.randrange(8, 16)
        odds = (0.6 if mentor < 5 else 0.1) * (1.5 if hour < 10 else 1)
        rows.append((k, dt.datetime(2022, draw.randint(1, 6), draw.randint(1, 28), hour), mentor, draw.randrange(500),
                     "Cancelled " if draw.random() < odds else "finished", draw.randrange(3)))
    found = estimates(spark, rows + rows[:50])
    target = {row[0]: row for row in rows if row[1].month == 6}
    assert set(found) == set(target)

    def mean(which):
        chosen = [found[k].risk for k, row in target.items() if which(row)]
        return sum(chosen) / len(chosen)

    assert mean(lambda row: row[2] < 5) == pytest.approx(0.67, abs=0.08)
    assert mean(lambda row: row[2] >= 5) == pytest.approx(0.11, abs=0.04)
    assert mean(lambda row: row[1].hour < 10) > mean(lambda row: row[1].hour >= 10) + 0.03
    early = [row for row in rows if row[1].month < 6]
    assert found[next(iter(found))].base_rate == sum(row[4] != "finished" for row in early) / len(early)


def test_without_earlier_or_timed_sessions(spark):
    only = [(1, dt.datetime(2022, 6, 3), 1, 1, "canceled", 1), (2, dt.datetime(1970, 1, 1), 1, 1, "canceled", 1), (3, None, 1, 1, None, 1)]
    assert [tuple(r)[3:] for r in estimates(spark, only).values()] == [(None, None)]
    assert estimates(spark, []) == {}


def test_odd_rows_and_one_outcome(spark):
    early = [(k, dt.datetime(2022, 5, 3), None, k, "finished", None) for k in range(9)]
    found = estimates(spark, early + [(99, dt.datetime(2022, 6, 3), None, None, None, None)])
    assert found[99].base_rate == 0 and 0 < found[99].risk < 0.2


def test_no_worse_than_the_base_rate(spark, root):
    sessions = tables.sessions(spark, root)
    found = (risk.cancellation_risk(sessions).join(sessions.select("session_id", "session_status").distinct(), "session_id")
             .where("session_status in ('canceled', 'finished')").collect())

    def loss(column):
        return -sum(math.log(r[column] if r.session_status == "canceled" else 1 - r[column]) for r in found) / len(found)

    assert loss("risk") <= 1.01 * loss("base_rate")


def test_sessions_are_stored_once(spark, monkeypatch):
    stored, land = [], risk.land
    monkeypatch.setattr(risk, "land", lambda frame, name: stored.append(name) or land(frame, name))
    rows = [(k, dt.datetime(2022, 5 + k % 2, 3, k % 24), k % 5, k % 7, ("canceled", "finished")[k % 3 > 0], 1) for k in range(60)]
    assert len(estimates(spark, rows)) == 30
    assert stored.count("risk-sessions") == 1
