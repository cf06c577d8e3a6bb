"""Repairs for misspelled answers, suggested by the frequent spellings of the same question."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import multiselect_tokens
from quire.plans.survey import over_responses
from quire.sources.landing import land

QUESTIONS = ("fav_genres", "games_played")


def answer_spelling_repairs(df: DataFrame, questions: Sequence[str] = QUESTIONS, min_share: float = 0.05) -> DataFrame:
    """``question, token, n, repair, repair_n, edits`` for each token that looks like a misspelling.

    Tokens named in at least ``min_share`` of a question's answers are taken as known.  Any
    other is repaired to the known token that takes the fewest edits, at most one for every
    three of its characters; the more frequent one wins a tie, then the first in code-point order.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(q).alias("question"), F.col(q).alias("cell")) for q in questions])))
    # A null beside each answer's tokens counts the answers in the same pass.
    tokens = F.array_append(F.filter(multiselect_tokens("cell", sep=","), lambda token: token != ""), F.lit(None).cast("string"))
    counts = land(cells.where("cell is not null").select("question", F.explode(tokens).alias("token"))
                  .groupBy("question", "token").agg(F.count(F.lit(1)).alias("n")), "token-counts")
    answers = counts.where("token is null").select("question", F.col("n").alias("n_answers"))
    shared = counts.where("token is not null").join(answers, "question").withColumn("known", F.col("n") / F.col("n_answers") >= min_share)
    # Each known token takes up a share of the answers, so a question has few of them.
    known = shared.where("known").groupBy("question").agg(F.collect_list(F.struct("token", "n")).alias("spellings"))
    most = F.floor(F.length("token") / 3)
    near = F.filter("spellings", lambda to: F.abs(F.length(to["token"]) - F.length("token")) <= most)
    repairs = F.transform(near, lambda to: F.struct(F.levenshtein(F.col("token"), to["token"]).alias("edits"),
                                                    (-to["n"]).alias("rank"), to["token"].alias("repair")))
    return (shared.where(~F.col("known")).join(known, "question").withColumn("best", F.array_min(repairs))
            .where(F.col("best.edits") <= most)
            .select("question", "token", "n", "best.repair", (-F.col("best.rank")).alias("repair_n"), "best.edits"))


answer_spelling_repairs_job = over_responses(answer_spelling_repairs)
