import datetime as dt
import os

from pyspark.sql import functions as F

from quire.sources import monthly

SCHEMA = "id long, t timestamp_ntz, state_of string"


def day(month, number=1):
    return dt.datetime(2022, month, number, 9)


def states(path):
    return set(os.listdir(os.path.join(path, "data")))


def test_merge_writes_only_touched_months_and_once(spark, tmp_path):
    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, day(1), "a"), (2, day(2), "a"), (3, day(3), "a"), (4, None, "a"), (5, day(5), "a")], SCHEMA)
    monthly.create_by_month(first, path, "t")
    before = states(path)
    # 2 moves and leaves February empty, 3 changes, 5 is unchanged, 6 is new, and a copy counts once.
    rows = [(2, day(4), "a"), (3, day(3), "b"), (3, day(3), "b"), (5, day(5), "a"), (6, None, "c")]
    export = spark.createDataFrame(rows, SCHEMA)
    assert set(monthly.merge_by_month(export, path, "id", "t")) == {
        dt.date(2022, 2, 1), dt.date(2022, 3, 1), dt.date(2022, 4, 1), None}
    (added,) = states(path) - before
    written = set(os.listdir(os.path.join(path, "data", added)))
    assert {name for name in written if name.startswith("month")} == {
        "month_start=2022-03-01", "month_start=2022-04-01", "month_start=__HIVE_DEFAULT_PARTITION__"}
    now = monthly.read_by_month(spark, path, first.schema)
    want = {(1, day(1), "a"), (2, day(4), "a"), (3, day(3), "b"), (4, None, "a"), (5, day(5), "a"), (6, None, "c")}
    assert sorted(map(tuple, now.drop("month_start").collect())) == sorted(want)
    assert monthly.merge_by_month(export, path, "id", "t") == [] and len(states(path)) == len(before) + 1


def test_month_filter_prunes_the_scan(spark, tmp_path):
    path = str(tmp_path / "table")
    monthly.create_by_month(spark.createDataFrame([(k, day(k), "a") for k in range(1, 9)], SCHEMA), path, "t")
    march = monthly.read_by_month(spark, path, spark.createDataFrame([], SCHEMA).schema).where(F.col("month_start") == dt.date(2022, 3, 1))
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month_start" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.id for r in march.collect()] == [3]


def test_empty_table_takes_its_first_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    monthly.create_by_month(spark.createDataFrame([], SCHEMA), path, "t")
    monthly.merge_by_month(spark.createDataFrame([(1, day(1), "a")], SCHEMA), path, "id", "t")
    assert monthly.read_by_month(spark, path, spark.createDataFrame([], SCHEMA).schema).count() == 1
