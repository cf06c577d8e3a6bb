"""Segments, game pairs, dropped answers and score drivers."""

import numpy as np
import pytest

from quire.plans import respondents as r
from quire.plans.prepare import survey_prepare_job
from quire.sources import tables
from tests.compare import assert_same

CASES = [
    ("score_by_segment", r.score_by_segment_job, r.SCORE_BY_SEGMENT_SQL),
    ("game_pairs", r.game_pairs_job, r.GAME_PAIRS_SQL),
    ("survey_incomplete_answers", r.survey_incomplete_answers_job, r.SURVEY_INCOMPLETE_ANSWERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_every_answer_is_prepared_or_explained(spark, root):
    kept = survey_prepare_job(spark, root).count()
    assert kept + r.survey_incomplete_answers_job(spark, root).count() == tables.responses(spark, root).count()


def test_score_drivers_match_numpy(spark, root):
    rows = survey_prepare_job(spark, root).toPandas()
    rows = rows[(rows[r.RATINGS] <= 5).all(axis=1) & rows[r.YES_NO].isin(["Yes", "No"]).all(axis=1)]
    items = np.column_stack([*(rows[c] for c in r.RATINGS), *(rows[c] == "Yes" for c in r.YES_NO)]).astype(float)
    found = r.score_drivers_job(spark, root).collect()
    assert [f.item for f in found] == r.RATINGS + r.YES_NO and {f.n for f in found} == {len(rows)}
    joint = np.column_stack([items, np.ones(len(rows))])
    slopes = np.linalg.lstsq(joint, rows["overall_score"], rcond=None)[0]
    for k, f in enumerate(found):
        assert np.isclose(f.correlation, np.corrcoef(items[:, k], rows["overall_score"])[0, 1])
        assert np.isclose(f.coefficient, slopes[k], atol=1e-8)


def test_score_drivers_without_a_unique_fit(spark, root):
    few = tables.responses(spark, root).limit(0)
    assert [(f.n, f.correlation, f.coefficient) for f in r.score_drivers(few).collect()] == [(0, None, None)] * 10
