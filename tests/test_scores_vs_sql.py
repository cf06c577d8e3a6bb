"""Score cleaning and score statistics against their DuckDB restatements."""

import pytest

from quire.plans import scores as s
from tests.compare import assert_same

CASES = [
    ("score_raw_counts", s.score_raw_counts_job, s.SCORE_RAW_COUNTS_SQL, False),
    ("score_strict", s.score_strict_job, s.SCORE_STRICT_SQL, False),
    ("score_repaired", s.score_repaired_job, s.SCORE_REPAIRED_SQL, False),
    ("score_full", s.score_full_job, s.SCORE_FULL_SQL, False),
    ("cleaning_loss", s.cleaning_loss_job, s.CLEANING_LOSS_SQL, True),
    ("score_describe", s.score_describe_job, s.SCORE_DESCRIBE_SQL, True),
    ("score_describe_extended", s.score_describe_extended_job, s.SCORE_DESCRIBE_EXTENDED_SQL, True),
    ("score_histograms", s.score_histograms_job, s.SCORE_HISTOGRAMS_SQL, True),
    ("score_stats_side_by_side", s.score_stats_side_by_side_job, s.SCORE_STATS_SIDE_BY_SIDE_SQL, True),
    ("score_value_counts", s.score_value_counts_job, s.SCORE_VALUE_COUNTS_SQL, False),
    ("score_strategy_agreement", s.score_strategy_agreement_job, s.SCORE_STRATEGY_AGREEMENT_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered, rel=1e-7)
