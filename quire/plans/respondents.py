"""What moves the overall score, which games go together, and why answers are dropped."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.scores import score_full
from quire.functions.text import multiselect_tokens
from quire.functions.times import parse_submission_time
from quire.plans import survey
from quire.plans.prepare import DROPPED_COLUMNS, prepare_responses
from quire.plans.scores import SCORES_SQL
from quire.plans.survey import PARSED_AT_SQL
from quire.sources import tables

JUNK_AGES = ("", "Dec 16", "Dont want to answer")
RATINGS = ["visuals", "animations", "sound", "music", "controls", "combat_system", "voice_over", "ui"]
YES_NO = ["teaser_finished", "diehard_fan"]


def score_by_segment(df: DataFrame) -> DataFrame:
    """The fully cleaned overall score by age band and, beside it, by teaser device.

    Answers are counted by segment, value and score first, so quartiles come from
    a frequency table and no group's rows are gathered.
    """
    age = F.when(~F.col("age").isin(*JUNK_AGES), F.col("age"))
    segments = F.array(*[F.struct(F.lit(name).alias("segment"), value.alias("value"))
                         for name, value in (("age", age), ("teaser_device", F.col("teaser_device")))])
    counts = (df.select(F.inline(segments), score_full("overall_score").alias("score")).where("value is not null")
              .groupBy("segment", "value", "score").agg(F.count(F.lit(1)).alias("f")))
    x, f = F.col("score"), F.when(F.col("score").isNotNull(), F.col("f"))
    totals = counts.groupBy("segment", "value").agg(
        F.sum("f").alias("n_answers"), F.coalesce(F.sum(f), F.lit(0)).alias("n"), (F.sum(f * x) / F.sum(f)).alias("mean"))
    spread = (counts.join(totals, ["segment", "value"]).groupBy("segment", "value", "n_answers", "n", "mean")
              .agg(F.sum(f * F.pow(x - F.col("mean"), 2)).alias("squares"), F.min(x).alias("min"), F.max(x).alias("max"),
                   F.percentile(x, [0.25, 0.5, 0.75], F.col("f")).alias("q")))
    sd = F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1)))
    return spread.select("segment", "value", "n_answers", "n", "mean", sd.alias("sd"), "min",
                         *[F.col("q")[k].alias(f"q{p}") for k, p in enumerate((25, 50, 75))], "max")


SCORE_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT age, teaser_device, s2 FROM ({SCORES_SQL})),
l AS (
  SELECT 'age' AS segment, age AS value, s2 FROM s WHERE age NOT IN ('', 'Dec 16', 'Dont want to answer')
  UNION ALL SELECT 'teaser_device', teaser_device, s2 FROM s WHERE teaser_device IS NOT NULL)
SELECT segment, value, count(*) AS n_answers, count(s2) AS n, avg(s2) AS mean, stddev_samp(s2) AS sd, min(s2) AS min,
       quantile_cont(s2, 0.25) AS q25, quantile_cont(s2, 0.5) AS q50, quantile_cont(s2, 0.75) AS q75, max(s2) AS max
FROM l GROUP BY ALL
"""


def game_pairs(df: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Other games named together, with how much more often than chance.

    Games named in at least ``min_share`` of the answers take part.  Their number
    is bounded by the mean length of an answer's list divided by that share, so
    pairs are formed within answers of known games only.
    """
    named = F.array_distinct(F.filter(multiselect_tokens("games_played"), lambda game: game != ""))
    answers = df.where("games_played is not null").select(F.array_sort(named).alias("games"))
    total = answers.select(F.count(F.lit(1))).scalar()
    frequent = (answers.select(F.explode("games").alias("game")).groupBy("game").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= F.lit(min_share) * total))
    known = frequent.select(F.collect_list("game")).scalar()
    kept = answers.select(F.array_intersect("games", known).alias("games"))
    pairs = (kept.where(F.size("games") > 1).groupBy("games").agg(F.count(F.lit(1)).alias("answers"))
             .select("games", "answers", F.posexplode("games").alias("at", "game_a"))
             .select("answers", "game_a", F.explode(F.expr("slice(games, at + 2, size(games))")).alias("game_b"))
             .groupBy("game_a", "game_b").agg(F.sum("answers").alias("n_both")))
    return (pairs.join(frequent.toDF("game_a", "n_a"), "game_a").join(frequent.toDF("game_b", "n_b"), "game_b")
            .select("game_a", "game_b", "n_a", "n_b", "n_both",
                    (F.col("n_both") * total.cast("double") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


GAME_PAIRS_SQL = """
WITH a AS (
  SELECT row_number() OVER () AS k, string_split(lower(replace(games_played, chr(65533), '')), ', ') AS t
  FROM survey_responses WHERE games_played IS NOT NULL),
g AS (SELECT DISTINCT k, trim(x, ' ' || chr(9) || chr(10) || chr(13)) AS game FROM (SELECT k, unnest(t) AS x FROM a)),
f AS (
  SELECT game, count(*) AS n FROM g WHERE game <> '' GROUP BY 1
  HAVING count(*) >= 0.02::DOUBLE * (SELECT count(*) FROM a))
SELECT fa.game AS game_a, fb.game AS game_b, fa.n AS n_a, fb.n AS n_b, count(*) AS n_both,
       count(*)::DOUBLE * (SELECT count(*) FROM a) / (fa.n::DOUBLE * fb.n) AS lift
FROM g x JOIN g y ON x.k = y.k AND x.game < y.game JOIN f fa ON fa.game = x.game JOIN f fb ON fb.game = y.game
GROUP BY 1, 2, 3, 4
"""


def survey_incomplete_answers(df: DataFrame) -> DataFrame:
    """The answers that preparation drops, with their missing and their unreadable questions."""
    asked = [c for c in df.columns if c not in DROPPED_COLUMNS]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in asked]))
    parsed = {"submitted_at": parse_submission_time("submitted_at"), "overall_score": score_full("overall_score")}
    unreadable = F.array_compact(F.array(*[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c))
                                           for c, value in parsed.items()]))
    return (df.select("row_id", "source_file", missing.alias("missing"), unreadable.alias("unreadable"))
            .where((F.size("missing") > 0) | (F.size("unreadable") > 0)))


_ASKED = [c for c in tables.RESPONSES_COLUMNS if c not in DROPPED_COLUMNS]
SURVEY_INCOMPLETE_ANSWERS_SQL = f"""
SELECT * FROM (
  SELECT row_id, source_file,
         list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _ASKED)}], lambda x: x IS NOT NULL) AS missing,
         list_filter([CASE WHEN submitted_at IS NOT NULL AND {PARSED_AT_SQL} IS NULL THEN 'submitted_at' END,
                      CASE WHEN overall_score IS NOT NULL AND s2 IS NULL THEN 'overall_score' END],
                     lambda x: x IS NOT NULL) AS unreadable
  FROM ({SCORES_SQL}))
WHERE len(missing) > 0 OR len(unreadable) > 0
"""


def score_drivers(df: DataFrame) -> DataFrame:
    """How each rating and yes/no answer goes with the overall score, alone and in a joint linear fit.

    One aggregate gathers the means and a second one the products of deviations
    from them; the fit then solves ten equations.
    """
    items = [*RATINGS, *YES_NO]
    rows = prepare_responses(df).where(F.greatest(*RATINGS) <= 5)
    for name in YES_NO:
        rows = rows.where(F.col(name).isin("Yes", "No")).withColumn(name, (F.col(name) == "Yes").cast("int"))
    columns = [*items, "overall_score"]
    n, *means = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns]).first()
    pairs = [(a, b) for a in range(len(columns)) for b in range(a, len(columns))]
    off = [F.col(c) - F.lit(mean) for c, mean in zip(columns, means)]
    products = np.zeros((len(columns), len(columns)))
    if n:
        for (a, b), value in zip(pairs, rows.agg(*[F.sum(off[a] * off[b]) for a, b in pairs]).first()):
            products[a, b] = products[b, a] = value
    spans = rows.agg(*[(F.min(c) < F.max(c)) for c in columns]).first()
    varied = np.array([bool(span) for span in spans])
    size = np.sqrt(np.diag(products))
    scaled = products / np.outer(np.where(varied, size, 1), np.where(varied, size, 1))
    correlation = [float(scaled[k, -1]) if varied[k] and varied[-1] else None for k in range(len(items))]
    coefficient: list[float | None] = [None] * len(items)
    if varied[:-1].all() and n > len(items) and np.linalg.matrix_rank(scaled[:-1, :-1], tol=1e-9) == len(items):
        coefficient = (np.linalg.solve(scaled[:-1, :-1], products[:-1, -1] / size[:-1]) / size[:-1]).tolist()
    return df.sparkSession.createDataFrame(
        [(item, n, r, b) for item, r, b in zip(items, correlation, coefficient)],
        "item string, n long, correlation double, coefficient double")


score_by_segment_job = survey.over_responses(score_by_segment)
game_pairs_job = survey.over_responses(game_pairs)
survey_incomplete_answers_job = survey.over_responses(survey_incomplete_answers)
score_drivers_job = survey.over_responses(score_drivers)
