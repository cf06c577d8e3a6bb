"""Edge cases on small rows built here (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quire.functions.scores import score_full, score_repaired, score_strict
from quire.functions.text import STRATEGY_SPELLING_RULES, ordered_replace, scrub_utf8
from quire.operators import ratings, stats
from quire.operators.tokens import token_counts
from quire.plans import activity as a

SESSIONS = ("session_id bigint, session_date_time timestamp_ntz, mentor_id bigint, mentee_id bigint, "
            "session_status string, mentor_domain_id bigint")


def ts(text):
    return dt.datetime.fromisoformat(text)


def sessions(spark, rows):
    return spark.createDataFrame(rows, SESSIONS)


def areas(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def test_monthly_growth_rounds_ratio_first_and_skips_empty_months(spark):
    rows = ([(i, ts("1999-12-05 10:00:00"), 1, 1, "finished", 1) for i in range(8)]
            + [(10 + i, ts("2000-01-05 10:00:00"), 1, 1, "finished", 1) for i in range(7)]
            + [(20 + i, ts("2000-03-05 10:00:00"), 1, 1, None, 1) for i in range(7)])
    out = a.monthly_growth(sessions(spark, rows)).collect()
    assert [r.session_yy_mm for r in out] == ["99-12", "00-01", "00-03"]
    assert [r.n_session_growth for r in out] == [None, -1, 0]
    assert [r.pct_session_growth for r in out] == [None, pytest.approx(-0.12), 0.0]


def test_inactive_users_always_two_rows_and_cancelled_counts_as_activity(spark):
    users = spark.createDataFrame([(1, "mentee", 1), (2, "mentee", 1), (9, "mentor", 1), (5, "Mentee", 1)],
                                  "user_id bigint, role string, region_id bigint")
    s = sessions(spark, [(1, ts("2022-08-01 10:00:00"), 9, 1, "canceled", 1)])
    got = {r.user_role: r.n_users for r in a.inactive_users(users, s).collect()}
    assert got == {"mentee": 1, "mentor": 0}


def test_weekly_load_divides_by_four_whatever_the_month(spark):
    rows = [(d, ts(f"2022-08-{d:02d} 10:00:00"), 7, 1, "finished", 1) for d in (1, 8, 15, 22, 29)]
    rows.append((99, ts("2022-08-02 10:00:00"), 7, 1, "Finished", 1))
    out = a.weekly_load(sessions(spark, rows)).collect()
    assert [(r.mentor_id, r.avg_sessions) for r in out] == [(7, 1.25)]


def test_month_filter_bounds(spark):
    times = ["2022-07-31 23:59:59", "2022-08-01 00:00:00", "2022-08-31 23:59:59", "2022-09-01 00:00:00"]
    s = sessions(spark, [(i, ts(t), 3, 1, "finished", 1) for i, t in enumerate(times)])
    assert [(r.mentor_id, r.n_sessions, r.rank_no) for r in a.top_mentors(s).collect()] == [(3, 2, 1)]
    assert sum(r.n_sessions for r in a.weekday_load(s).collect()) == 2


def test_calendar_gap_borrows_the_earlier_month(spark):
    s = sessions(spark, [(1, ts("2022-01-31 00:00:00"), 1, 1, "finished", 1),
                         (2, ts("2022-03-01 00:00:00"), 1, 1, "canceled", 1),
                         (3, ts("2022-05-05 00:00:00"), 2, 1, "finished", 1)])
    got = {r.mentor_id: r.avg_gap_seconds for r in a.mentor_gap(s).collect()}
    assert got == {1: 2_678_400.0, 2: None}
    elapsed = {r.mentor_id: r.avg_gap_seconds for r in a.mentor_gap_elapsed(s).collect()}
    assert elapsed == {1: 2_505_600.0, 2: None}


@pytest.mark.parametrize("ranges", [None, 3, 60])
def test_calendar_gaps_match_brute_force_across_ranges_and_hot_mentor(spark, ranges):
    import random

    rng = random.Random(7)
    start = ts("2021-12-30 20:00:00")
    rows = []
    for i in range(400):
        mentor = 1 if i % 3 else rng.randint(2, 6)  # mentor 1 holds two thirds of the rows
        t = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 70))
        rows.append((i, t, mentor, 1, "finished", 1))
    rows.append((1000, rows[5][1], rows[5][2], 1, "finished", 1))   # a tie with another session
    rows.append((5, rows[5][1], rows[5][2], 1, "finished", 1))      # an exact copy
    rows += [(7, rows[7][1], rows[7][2], 1, "finished", 1)] * 40       # a large group of copies
    s = sessions(spark, rows)
    got = sorted((r.session_id, r.prev_date_time, r.gap_seconds)
                 for r in a.session_calendar_gaps(s, ranges).collect())

    def months(t):
        return t.year * 12 + t.month

    def offset(t):
        return (t - t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)).total_seconds()

    def gap(p, c):
        m, r = months(c) - months(p), offset(c) - offset(p)
        if r < 0:
            nxt = (p.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            m, r = m - 1, r + (nxt - p.replace(day=1)).days * 86400
        return int(m * 30 * 86400 + r)

    expected = []
    for mentor in {r[2] for r in rows}:
        mine = sorted((r for r in rows if r[2] == mentor), key=lambda r: (r[1], r[0]))
        prev = None
        for r in mine:
            expected.append((r[0], prev, None if prev is None else gap(prev, r[1])))
            prev = r[1]
    assert got == sorted(expected, key=lambda x: (x[0], x[1] or dt.datetime.min, x[2] or 0))

    means = {r.mentor_id: r.avg_gap_seconds for r in a.mentor_gap(s).collect()}
    for mentor in {r[2] for r in rows}:
        gaps = [g for sid, p, g in expected if p is not None and any(r[0] == sid and r[2] == mentor for r in rows)]
        if gaps:
            assert means[mentor] == pytest.approx(sum(gaps) / len(gaps))


def test_avg_monthly_cancellations_uses_only_months_with_one(spark):
    rows = ([(i, ts("2022-01-10 10:00:00"), 1, 1, "canceled", 5) for i in range(3)]
            + [(9, ts("2022-02-10 10:00:00"), 1, 1, "finished", 5)]
            + [(10, ts("2022-03-10 10:00:00"), 1, 1, "canceled", 5)])
    out = a.avg_monthly_cancellations(sessions(spark, rows), areas(spark, [(5, "QA")])).collect()
    assert [(r.name, r.sessions_canceled_avg) for r in out] == [("QA", 2.0)]


def test_cancellation_ratio_null_count_and_zero_ratio(spark):
    rows = [(1, ts("2022-01-10 10:00:00"), 1, 1, "finished", 1),
            (2, ts("2022-02-10 10:00:00"), 1, 1, "canceled", 1),
            (3, ts("2022-02-11 10:00:00"), 1, 1, "CANCELLED", 1),
            (4, ts("2022-02-12 10:00:00"), 1, 1, "finished", 1)]
    out = a.cancellation_ratio(sessions(spark, rows)).collect()
    assert [(r.n_canceled, r.n_sessions, r.canceled_ratio) for r in out] == [(None, 1, 0.0), (1, 3, 0.333)]


def test_peak_weekday_ties_go_to_monday_and_idle_areas_stay(spark):
    rows = [(1, ts("2022-08-01 10:00:00"), 1, 1, "finished", 1),   # Monday
            (2, ts("2022-08-05 10:00:00"), 1, 1, "finished", 1)]   # Friday
    out = a.peak_weekday(sessions(spark, rows), areas(spark, [(1, "QA"), (2, "Idle")])).collect()
    assert sorted((r.id, r.weekday, r.n_sessions) for r in out) == [(1, "monday", 1), (2, None, None)]


def test_top_regions_share_counts_users_without_region(spark):
    users = spark.createDataFrame([(1, "mentee", 1), (2, "mentee", 1), (3, "mentor", 1), (4, "mentee", None)],
                                  "user_id bigint, role string, region_id bigint")
    out = a.top_regions(users, areas(spark, [(1, "North")])).collect()
    assert [(r.id, r.n_users, r.pct_users) for r in out] == [(1, 3, 0.75)]


def test_idle_areas_have_null_counts_listed_first(spark):
    s = sessions(spark, [(1, ts("2022-08-01 10:00:00"), 1, 1, "canceled", 1)])
    dims = areas(spark, [(1, "QA"), (2, "Idle")])
    assert [r.n_mentors for r in a.mentors_per_domain(s, dims).collect()] == [None, 1]
    assert [r.n_sessions_canceled for r in a.cancellations_per_domain(s, dims).collect()] == [None, 1]


def test_domain_breadth_keeps_mentees_without_a_known_area(spark):
    rows = [(1, ts("2022-01-01 10:00:00"), 9, 1, "finished", None),
            (2, ts("2022-01-02 10:00:00"), 9, 1, "finished", None),
            (3, ts("2022-01-03 10:00:00"), 9, 2, "finished", 99),
            (3, ts("2022-01-03 10:00:00"), 9, 2, "finished", 99),
            (4, None, 9, 2, "canceled", 5),
            (5, ts("2022-01-04 10:00:00"), 9, None, "finished", 7)]
    got = [(r.n_domains, r.n_sessions) for r in a.domain_breadth(sessions(spark, rows)).collect()]
    assert got == [(0, 1), (2, 1)]


def test_domain_breadth_counts_mentees(spark):
    rows = [(i, ts("2022-08-01 10:00:00"), 1, 42, "finished", 1 + i % 2) for i in range(5)]
    assert [(r.n_domains, r.n_sessions) for r in a.domain_breadth(sessions(spark, rows)).collect()] == [(2, 1)]


@pytest.mark.parametrize("raw,s0,s1,s2", [
    ("80", 80.0, 80.0, 80.0), ("90+", None, 95.0, 95.0), ("100", None, None, 100.0),
    ("Below 30", None, None, 25.0), ("Ниже 30", None, None, 25.0), ("???? 30", None, None, 50.0),
    ("70, 75", None, None, 72.5), ("90+, 60, 80", None, None, 80.0), ("40, Below 30", None, None, 32.5),
    ("70, oops", None, None, None), ("ok", None, None, None), (None, None, None, None),
])
def test_score_strategies(spark, raw, s0, s1, s2):
    row = spark.createDataFrame([(raw,)], "s string").select(
        score_strict("s").alias("a"), score_repaired("s").alias("b"), score_full("s").alias("c")).first()
    assert (row.a, row.b, row.c) == (s0, s1, s2)


def test_token_conventions(spark):
    df = spark.createDataFrame([("RPG, rpg",), ("RPG,Racing",), (None,)], "g string")
    default = {r.token: r.n for r in token_counts(df, "g").collect()}
    assert default == {"rpg": 2, "rpg,racing": 1}
    raw = {r.token: r.n for r in token_counts(df, "g", sep=",", lower=False, scrub=False,
                                              unicode_strip=True, null_label="_NA").collect()}
    assert raw == {"RPG": 2, "rpg": 1, "Racing": 1, "_NA": 1}


def test_spelling_rules_in_order_and_first_only(spark):
    df = spark.createDataFrame([("Strategies",), ("strategy, strategy",)], "g string")
    every = [r[0] for r in df.select(ordered_replace("g", STRATEGY_SPELLING_RULES)).collect()]
    first = [r[0] for r in df.select(ordered_replace("g", STRATEGY_SPELLING_RULES, first_only=True)).collect()]
    assert every == ["Strategy", "Strategy, Strategy"]
    assert first[1] == "Strategy, strategy"


def test_rating_matrix_keeps_every_rating_or_anchors(spark):
    df = spark.createDataFrame([(1, 1), (1, 2)], "a int, b int")
    full = [tuple(r) for r in ratings.rating_matrix(df, ["a", "b"]).collect()]
    assert full == [(1, 2, 1), (2, None, 1)]
    anchored = [tuple(r) for r in ratings.rating_matrix(df, ["a", "b"], anchor_first=True).collect()]
    assert anchored == [(1, 2, 1)]


def test_quartiles_interpolate_and_histogram_edges(spark):
    df = spark.createDataFrame([(0, float(x)) for x in (1, 2, 3, 4)], "g int, v double")
    d = stats.describe_basic(df, "g", "v").first()
    assert (d.q25, d.q50, d.q75) == (1.75, 2.5, 3.25)
    assert d.sd == pytest.approx(1.2909944)
    h = spark.createDataFrame([(0, 0.0), (0, 50.0), (0, 100.0)], "g int, v double")
    assert [r.n for r in stats.histogram(h, "g", "v", bins=2).collect()] == [1, 2]
    flat = spark.createDataFrame([(0, 5.0), (0, 5.0)], "g int, v double")
    rows = stats.histogram(flat, "g", "v", bins=3).collect()
    assert [(r.n, r.lo, r.hi) for r in rows] == [(2, 5.0, 5.0), (0, 5.0, 5.0), (0, 5.0, 5.0)]


def test_invalid_utf8_bytes_are_dropped(spark):
    df = spark.createDataFrame([(bytearray(b"a\xffb"),)], "b binary")
    assert df.select(scrub_utf8(F.col("b").cast("string"))).first()[0] == "ab"


def test_hot_keys_are_bounded_by_max_keys(spark):
    from quire.operators.skew import hot_keys

    # key k holds k + 1 rows; a null key is never reported
    df = spark.createDataFrame([(k,) for k in range(10) for _ in range(k + 1)] + [(None,)] * 30, "k bigint")
    assert sorted(r.k for r in hot_keys(df, "k", min_rows=7).collect()) == [7, 8, 9]
    # 55 keyed rows / 2 keys = 27.5: no key holds more, so no key is hot
    assert hot_keys(df, "k", min_rows=0, max_keys=2).count() == 0
    assert sorted(r.k for r in hot_keys(df, "k", min_rows=0, max_keys=11).collect()) == [5, 6, 7, 8, 9]


def test_score_strategy_agreement_counts_each_pair(spark):
    from quire.plans.scores import score_strategy_agreement

    texts = ["80", "90+", "100", "70, 75", "8", None, "0+", "???? 30", "ok"]
    df = spark.createDataFrame([(t,) for t in texts], "overall_score string")
    got = {(r.strategy_a, r.strategy_b): (r.n_both, r.n_only_a, r.n_only_b, r.n_differ, r.pct_differ,
                                          r.max_abs_diff)
           for r in score_strategy_agreement(df).collect()}
    assert got == {(0, 1): (2, 0, 2, 0, 0.0, 0.0),
                   (0, 2): (2, 0, 5, 0, 0.0, 0.0),
                   (1, 2): (4, 0, 3, 0, 0.0, 0.0)}


def test_score_strategy_agreement_with_no_common_answer(spark):
    from quire.plans.scores import score_strategy_agreement

    df = spark.createDataFrame([("100",), (None,)], "overall_score string")
    row = [r for r in score_strategy_agreement(df).collect() if (r.strategy_a, r.strategy_b) == (0, 2)][0]
    assert (row.n_both, row.n_only_b, row.n_differ, row.pct_differ, row.max_abs_diff) == (0, 1, 0, None, None)


def test_expand_counts_numbers_every_copy_once(spark):
    from quire.operators.skew import expand_counts

    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 7), ("d", 10), ("e", 0), ("f", None)],
                               "k string, n bigint")
    got = sorted((r.k, r.copy_no) for r in expand_counts(df, "n", chunk_rows=3).collect())
    want = sorted((k, i) for k, n in [("a", 1), ("b", 2), ("c", 7), ("d", 10)] for i in range(n))
    assert got == want


def test_summaries_keep_all_null_and_null_key_groups(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, None), (None, 2.0), (None, 2.0)], "g int, v double")
    basic = {r.g: (r.n, r.mean, r.q50) for r in stats.describe_basic(df, "g", "v").collect()}
    assert basic == {0: (2, 2.0, 2.0), 1: (0, None, None), None: (2, 2.0, 2.0)}
    ext = {r.g: (r.n, r.median, r.trimmed, r.mad) for r in stats.describe_extended(df, "g", "v").collect()}
    assert ext[0] == (2, 2.0, 2.0, pytest.approx(1.4826)) and ext[1][0] == 0 and ext[None][:3] == (2, 2.0, 2.0)


def test_weekday_hour_load_cells_and_shares(spark):
    times = ["2022-08-01 09:15:00", "2022-08-01 09:45:00", "2022-08-08 09:00:00",   # Mondays, 9 h
             "2022-08-07 23:59:59",                                                # Sunday, 23 h
             "2022-07-31 10:00:00", "2022-09-01 00:00:00"]                         # outside August
    s = sessions(spark, [(i, ts(t), 3, 1, None, 1) for i, t in enumerate(times)])
    got = [(r.weekday_no, r.weekday, r.hour, r.n_sessions, r.share) for r in a.weekday_hour_load(s).collect()]
    assert got == [(1, "monday", 9, 3, 0.75), (7, "sunday", 23, 1, 0.25)]


def test_mentor_area_consistency_ties_nulls_and_unknown_ids(spark):
    from quire.plans.audits import mentor_area_consistency

    rows = ([(1, ts("2022-01-01 10:00:00"), 1, 1, "finished", 7)] * 2           # copies count twice
            + [(2, ts("2022-01-02 10:00:00"), 1, 1, "finished", 5),
               (3, ts("2022-01-03 10:00:00"), 1, 1, "finished", 5),
               (4, None, 1, 1, "finished", None),
               (5, ts("2022-01-05 10:00:00"), 2, 1, "finished", None),          # mentor 2: no area at all
               (6, ts("2022-01-06 10:00:00"), 3, 1, "canceled", 99)])           # mentor 3: unknown area
    got = {r.mentor_id: tuple(r)[1:] for r in
           mentor_area_consistency(sessions(spark, rows), areas(spark, [(5, "QA"), (7, "UX")])).collect()}
    assert got == {1: (5, "QA", 5, 2, 2, 1, 2, 0.4),
                   2: (None, None, 1, 0, 0, 1, 0, 0.0),
                   3: (99, None, 1, 1, 0, 0, 1, 1.0)}


def test_region_activity_counts_roles_and_known_regions(spark):
    users = spark.createDataFrame([(1, "mentee", 10), (2, "mentee", 10), (3, "mentor", 10), (4, "admin", 10),
                                   (5, "mentee", None), (6, "mentee", 99)],
                                  "user_id bigint, role string, region_id bigint")
    regions = spark.createDataFrame([(10, "North"), (11, "South")], "id bigint, name string")
    rows = [(1, ts("2022-01-01 10:00:00"), 3, 1, "finished", 1),
            (1, ts("2022-01-01 10:00:00"), 3, 1, "finished", 1),   # repeated row counts twice
            (2, None, 3, 5, "canceled", 1),
            (3, ts("2022-01-03 10:00:00"), 1, 6, "finished", 1)]     # user 1 as mentor: not their role
    got = [tuple(r) for r in a.region_activity(users, sessions(spark, rows), regions).collect()]
    assert got == [(10, "North", 4, 1, 1, 5, 2.5)]


def test_time_then_id_key_orders_like_the_pair_in_any_time_zone(spark):
    import random

    from quire.functions.calendar import local_micros, time_then_id_key

    rng = random.Random(5)
    base = dt.datetime(1970, 1, 1)
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59),
             dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30)]     # a US daylight-saving gap
    times += [base + dt.timedelta(microseconds=rng.randint(-10**15, 10**15)) for _ in range(200)]
    ids = [-(2 ** 63), 2 ** 63 - 1, 0, -1] + [rng.randint(-(2 ** 63), 2 ** 63 - 1) for _ in range(200)]
    rows = [(rng.choice(times), rng.choice(ids)) for _ in range(400)]
    df = spark.createDataFrame(rows, "t timestamp_ntz, i bigint")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select("t", "i", local_micros("t").alias("m"), time_then_id_key("t", "i").alias("k")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for r in got:
        assert r.m == (r.t - base) // dt.timedelta(microseconds=1)
    by_key = [(r.t, r.i) for r in sorted(got, key=lambda r: r.k)]
    assert by_key == sorted((r.t, r.i) for r in got)


def test_gaps_keep_sessions_without_an_id(spark):
    s = sessions(spark, [(1, ts("2022-01-01 10:00:00"), 1, 1, "finished", 1), (None, ts("2022-01-01 11:00:00"), 1, 1, "finished", 1),
                         (2, ts("2022-01-01 12:00:00"), 1, 1, "finished", 1)])
    found = {r.session_id: r.prev_date_time for r in a.session_calendar_gaps(s).collect()}
    assert found == {1: None, None: ts("2022-01-01 10:00:00"), 2: ts("2022-01-01 11:00:00")}


def test_known_area_without_a_name_is_sound(spark):
    from quire.plans import bookings

    s = sessions(spark, [(1, ts("2022-01-01 10:00:00"), 1, 2, "finished", 5), (2, ts("2022-01-01 10:00:00"), 1, 2, "finished", 6)])
    people = spark.createDataFrame([(1, "mentor", 1), (2, "mentee", 1)], "user_id long, role string, region_id long")
    areas = spark.createDataFrame([(5, None)], "id long, name string")
    found = {r.session_id: r.problems for r in bookings.prepare_sessions(s, people, areas).collect()}
    assert found == {1: [], 2: ["mentor_domain_id"]}
