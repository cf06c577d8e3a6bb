"""Preparation and CSV exchange against their DuckDB restatements."""

import pytest

from quire.plans import prepare as p
from quire.session import fresh_path
from quire.sources import tables
from tests.compare import assert_same


def test_prepare_matches_sql(spark, root, duck):
    out = p.survey_prepare(spark, tables.responses(spark, root), fresh_path(spark, "prep"))
    assert_same(out, duck, p.SURVEY_PREPARE_SQL)


def test_sample_export_matches_sql(spark, root, duck):
    out = p.survey_sample_export(spark, tables.responses(spark, root), fresh_path(spark, "sample"))
    assert_same(out, duck, p.SURVEY_SAMPLE_EXPORT_SQL)


def test_csv_roundtrip_matches_sql(spark, root, duck):
    out = p.survey_csv_roundtrip(spark, tables.responses(spark, root), fresh_path(spark, "csv"))
    assert_same(out, duck, p.SURVEY_CSV_ROUNDTRIP_SQL)


@pytest.mark.parametrize("text", ['a "quoted", value\nnext line', "Ниже 30", "", "NA"])
def test_csv_dialect_keeps_awkward_text(spark, text):
    from quire.sources import csv

    # Made-up cells that stress quoting, line breaks and the missing marker.
    df = spark.createDataFrame([(1, text, None), (2, None, 7)], "id bigint, t string, n int")
    path = fresh_path(spark, "dialect")
    csv.write_quoted_csv(df, path, single_file=True)
    back = sorted(csv.read_quoted_csv(spark, path, df.schema).collect())
    expected_text = None if text == "NA" else text
    assert back[0]["t"] == expected_text and back[0]["n"] is None
    assert back[1]["t"] is None and back[1]["n"] == 7
