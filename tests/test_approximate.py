"""Approximate summaries checked against exact brute-force results on the sample tables."""

from pyspark.sql import functions as F

from quire.functions.scores import score_full
from quire.plans import scores, survey
from quire.sources import tables


def test_deciles_are_within_the_rank_tolerance(spark, root):
    raw = tables.responses(spark, root)
    got = sorted((r.q, r.value) for r in scores.score_quantiles_approx(raw).collect())
    values = sorted(r[0] for r in raw.select(score_full("overall_score")).collect() if r[0] is not None)
    n = len(values)
    assert [q for q, _ in got] == scores.DECILES
    previous = None
    for q, v in got:
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert v in values
        assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
        assert previous is None or v >= previous
        previous = v


def test_distinct_token_estimates_are_close(spark, root):
    raw = tables.responses(spark, root)
    got = {r.column_name: r.n_distinct_approx for r in survey.token_cardinality_approx(raw).collect()}
    exact = {
        "fav_genres": survey.genre_mentions_canonical(raw).count(),
        "games_played": survey.games_played_mentions(raw).count(),
    }
    for column, n in exact.items():
        if n < 100:
            assert got[column] == n
        else:
            assert abs(got[column] - n) <= 0.05 * n


def test_empty_input_gives_null_deciles(spark, root):
    raw = tables.responses(spark, root).where(F.lit(False))
    rows = scores.score_quantiles_approx(raw).collect()
    assert [r.q for r in rows] == scores.DECILES and all(r.value is None for r in rows)
