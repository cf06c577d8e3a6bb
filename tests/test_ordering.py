import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators import ordering


@pytest.mark.parametrize("ranges", [None, 9])
def test_rows_are_numbered_in_order(spark, ranges, monkeypatch):
    draw = np.random.default_rng(1)
    rows = [(int(x), k) for k, x in enumerate(draw.integers(0, 50, 500))]
    df = spark.createDataFrame(rows, "score long, id long").repartition(7)
    if ranges:
        monkeypatch.setattr(ordering, "sort_into_ranges", lambda df, order, sort=ordering.sort_into_ranges: sort(df, order, ranges))
    found = ordering.number_rows(df, [F.desc("score"), F.asc("id")], "position").collect()
    assert [(r.score, r.id) for r in sorted(found, key=lambda r: r.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r.position for r in found) == list(range(1, 501))


@pytest.mark.parametrize("ranges", [None, 20])
def test_quantiles_match_numpy(spark, ranges):
    draw = np.random.default_rng(2)
    groups = {"wide": draw.normal(size=20_000), "few": draw.integers(0, 3, 900), None: draw.random(7), "one": np.array([4.5]),
              "same": np.full(5000, 2.0)}
    rows = [(name, float(x)) for name, values in groups.items() for x in values] + [("none", None), ("few", None)]
    shares = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    df = spark.createDataFrame(rows, "name string, value double")
    found = {r.name: r.q for r in ordering.quantiles(df, "name", "value", shares, ranges).collect()}
    assert found.keys() == groups.keys()
    for name, values in groups.items():
        assert np.allclose(found[name], np.quantile(values, shares), rtol=1e-12, atol=1e-12), name


def test_a_large_group_is_searched_in_one_range_only(spark):
    df = spark.range(100_000).select(F.lit("g").alias("name"), F.xxhash64("id").cast("double").alias("value"))
    ordering.quantiles(df, "name", "value", [0.5], ranges=50).collect()
    ranged = ordering.sort_into_ranges(df, [F.asc("name"), F.asc("value")], ranges=50)
    assert ranged.groupBy("_range").count().agg(F.max("count")).first()[0] < 10_000


@pytest.mark.parametrize("ranges", [None, 25])
def test_previous_value_crosses_ranges(spark, ranges):
    draw = np.random.default_rng(3)
    rows = [(int(k % 7 and 1), int(t), "kept") for k, t in enumerate(draw.permutation(600))] + [(None, 5, "kept"), (None, 9, "kept")]
    df = spark.createDataFrame(rows, "key long, t long, other string")
    found = {(r.key, r.t): r.before for r in ordering.with_previous(df, "key", [F.asc("t")], "t", "before", ranges).collect()}
    for key in (0, 1, None):
        times = sorted(t for own, t, _ in rows if own == key)
        assert [found[key, t] for t in times] == [None, *times[:-1]]


def test_empty_input(spark):
    df = spark.createDataFrame([], "key long, value double")
    assert ordering.number_rows(df, [F.asc("value")], "n").collect() == []
    assert ordering.quantiles(df, "key", "value", [0.5]).collect() == []
    assert ordering.with_previous(df, "key", [F.asc("value")], "value", "before").collect() == []
