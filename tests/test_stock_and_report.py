"""Stock classes against SQL, and the landed survey report against its single results."""

import pytest

from quire.plans import stock, survey_report
from quire.sources import tables
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_stock_classes_match_sql(spark, scale):
    import duckdb

    from tests.conftest import data_root

    con = duckdb.connect()
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{data_root(scale)}/lineitem.parquet')")
    assert_same(stock.abc_xyz_analysis_job(spark, data_root(scale)), con, stock.ABC_XYZ_ANALYSIS_SQL)


def test_stock_classes_by_hand(spark):
    sales = [(1, 10, 80.0, "2020-01-05"), (2, 5, 10.0, "2020-01-05"), (2, 5, 5.0, "2020-04-01"), (3, 1, 2.5, "2020-12-31"),
             (4, 1, 2.5, "2020-02-01"), (5, 0, 9.0, "2020-02-01"), (6, 1, None, "2020-02-01"), (None, 1, 1.0, "2020-02-01")]
    lines = spark.createDataFrame(sales, "l_partkey long, l_quantity int, l_extendedprice double, d string")
    out = stock.abc_xyz_analysis(lines.selectExpr("l_partkey", "l_quantity", "l_extendedprice", "cast(d as date) l_shipdate"))
    found = {r.l_partkey: (r.abc, r.xyz, r.revenue, r.mean_quantity) for r in out.collect()}
    assert found == {1: ("A", "Z", 80.0, 2.5), 2: ("B", "Y", 15.0, 2.5), 3: ("C", "Z", 2.5, 0.25), 4: ("C", "Z", 2.5, 0.25)}


def test_report_lists_every_result(spark, root, tmp_path):
    raw = tables.responses(spark, root)
    found = {r.table_name: r.n_rows for r in survey_report.survey_report(raw, str(tmp_path / "report")).collect()}
    assert found.keys() == survey_report.RESULTS.keys()
    for name in ("null_profile", "peak_days", "survey_prepare"):
        assert found[name] == survey_report.RESULTS[name](raw).count()
        assert spark.read.parquet(str(tmp_path / "report" / name)).count() == found[name]
