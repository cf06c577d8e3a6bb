"""Hand-written expectations at the edges of rounding, time parsing, counting and text exchange."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.functions.numeric import round_ratio, scaled_ratio
from quire.functions.times import parse_submission_time
from quire.operators import stats
from quire.operators.ranking import rank_by_count
from quire.operators.tokens import approx_distinct_tokens
from quire.plans import survey
from quire.sources import csv


@pytest.mark.parametrize("num,den,want", [(50_000, 10_000_001, 0.0), (715_000_005, 1_000_000_007, 0.71),
                                          (1, 200, 0.01), (-1, 200, -0.01), (1, 0, None), (5, None, None), (201, 200, 1.01)])
def test_ratio_is_rounded_on_its_exact_value(spark, num, den, want):
    row = spark.createDataFrame([(num, den)], "a long, b long").select(round_ratio("a", "b", 2), scaled_ratio("a", "b", 2, 100)).first()
    assert row[0] == want and row[1] == (None if want is None else round(want * 100))


def test_submission_times(spark):
    want = {"2019-12-13 10:00:05.12": dt.datetime(2019, 12, 13, 10, 0, 5, 120_000), "2 29 2020 7:05:59": dt.datetime(2020, 2, 29, 7, 5, 59),
            "2019-12-13 10:00:05\n": None, "2019-12-13 10:00:60": None, "2 29 2020 7:05:60": None, "2 30 2020 7:05:00": None,
            "2019-12-13 10:00": None, "#VALUE!": None, "": None, None: None}
    rows = spark.createDataFrame([(text,) for text in want], "t string").select("t", parse_submission_time("t")).collect()
    assert {r[0]: r[1] for r in rows} == want


def test_empty_token_counts_as_distinct(spark):
    df = spark.createDataFrame([("rpg, ",), ("Action",), (None,)], "g string")
    assert approx_distinct_tokens(df, "g").first()[0] == 3


def test_extended_statistics_match_numpy(spark):
    values = {"a": [0.1] * 3, "b": [1.0, 2.0, 2.0, 9.0, 70.0, 71.5] * 4, "c": [5.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("d", None)], "g string, v double")
    found = {r.g: r for r in stats.describe_extended(df, "g", "v").collect()}
    assert found["a"].skew is None and found["a"].kurtosis is None and found["c"].sd is None and found["d"].n == 0
    x = np.sort(values["b"])
    n, off = len(x), x - x.mean()
    r = found["b"]
    assert np.allclose([r.mean, r.sd, r.median, r.min, r.max, r.range, r.se],
                       [x.mean(), x.std(ddof=1), np.median(x), x[0], x[-1], np.ptp(x), x.std(ddof=1) / n ** 0.5])
    assert np.isclose(r.trimmed, x[n // 10:n - n // 10].mean())
    assert np.isclose(r.mad, 1.4826 * np.median(np.abs(x - np.median(x))))
    assert np.isclose(r.skew, (off ** 3).mean() / (off ** 2).mean() ** 1.5 * ((n - 1) / n) ** 1.5)
    assert np.isclose(r.kurtosis, (off ** 4).mean() / (off ** 2).mean() ** 2 * (1 - 1 / n) ** 2 - 3)


def test_ranking_numbers_all_rows(spark):
    rows = [("b", 5), ("a", 5), ("z", 9), ("c", 1), ("é", 1), ("d", 1)]
    out = rank_by_count(spark.createDataFrame(rows, "token string, n long"), "n", "token", "position").collect()
    assert {r.token: r.position for r in out} == {"z": 1, "a": 2, "b": 3, "c": 4, "d": 5, "é": 6}


def test_header_with_comma_and_quote_survives(spark, tmp_path):
    df = spark.createDataFrame([("x,\n\"y\"", 1), (None, None)], 'a string, b long').toDF('Sound, or "music"?', "b")
    csv.write_quoted_csv(df, str(tmp_path / "out"), single_file=True)
    back = csv.read_quoted_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text.startswith('"Sound, or ""music""?","b"\n')


def test_survey_counts_by_hand(spark):
    rows = [("No", "Dec 16", 5, 5), ("Yes", "22-27", 4, 9), ("No", None, 2, 3), (None, " ", 5, None)]
    df = spark.createDataFrame(rows, "teaser_finished string, age string, visuals int, animations int")
    assert survey.age_filter_impact(df).first().asDict() == {"n_removed": 2, "n_total": 4, "pct_removed": 50.0}
    assert tuple(survey.teaser_no_share(df).first()) == (2, 4, 50.0)
