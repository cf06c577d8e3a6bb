"""Booking-log audits against their DuckDB restatements."""

import pytest

from quire.plans import audits as au
from tests.compare import assert_same

CASES = [
    ("session_status_audit", au.session_status_audit_job, au.SESSION_STATUS_AUDIT_SQL),
    ("placeholder_time_audit", au.placeholder_time_audit_job, au.PLACEHOLDER_TIME_AUDIT_SQL),
    ("mentor_load_concentration", au.mentor_load_concentration_job, au.MENTOR_LOAD_CONCENTRATION_SQL),
    ("mentor_area_consistency", au.mentor_area_consistency_job, au.MENTOR_AREA_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql):
    assert_same(job(spark, root), duck, sql)
