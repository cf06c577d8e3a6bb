"""Hard negatives for contrastive training, found by coordinate pruning.

For every anchor, the positives are the nearest rows of its own label.  The hard
negatives of a positive are the nearest rows of other labels that score between two
shares of the positive's own score: close enough to be instructive, and not so close
that their label is in doubt.  Nearness is the inner product.

Rows are dealt into blocks in order of their length, and a block into length buckets.
The best scores found so far set a threshold for each anchor.  A bucket whose longest
row cannot reach it is skipped.  In the others, the anchor's largest coordinates are its
focus.  For each, the threshold leaves a range of values that a row may have there, which
is cut from the sorted list of that coordinate.  Only rows in all ranges are multiplied
out.  Anchors whose shortest list still holds most of a bucket are multiplied with all of
it at once.  Nothing that could be a result is left out.

Components enter as whole steps of 1/256, so scores are whole numbers, exact below 2 ** 53,
and reruns agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordering import number_rows
from quire.sources.landing import land

STEPS = 256
BLOCK_VALUES = 1 << 19
BUCKET_ROWS = 512
FOCUS = 4
NARROW = 0.25


class LengthBuckets:
    """Rows in buckets of similar length, with a sorted list of each coordinate's values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: int = BUCKET_ROWS):
        lengths = np.sqrt((vectors ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.parts = []
        for low in range(0, len(order), size):
            rows = order[low:low + size]
            sorted_rows = np.argsort(vectors[rows], axis=0, kind="stable")
            self.parts.append((ids[rows], labels[rows], vectors[rows], lengths[rows[0]], sorted_rows,
                               np.take_along_axis(vectors[rows], sorted_rows, 0)))
        self.multiplied = 0

    def scores(self, part: int, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products of anchors and a bucket's rows; minus infinity where ``least`` is out of reach."""
        _, _, vectors, longest, sorted_rows, values = self.parts[part]
        lengths = np.sqrt((anchors ** 2).sum(1))
        found = np.full((len(anchors), len(vectors)), -np.inf)
        reach = lengths * longest
        possible = np.flatnonzero(reach * (1 + 1e-9) >= least)
        if not len(possible):
            return found
        # A row within the longest length reaches the threshold only at angles near the anchor's own.
        focus = np.argsort(-np.abs(anchors[possible]), axis=1)[:, :FOCUS]
        with np.errstate(invalid="ignore", divide="ignore"):
            own = np.arccos(np.clip(np.nan_to_num(np.take_along_axis(anchors[possible], focus, 1)
                                                  / lengths[possible, None]), -1, 1))
            away = np.arccos(np.clip(np.nan_to_num(least[possible] / reach[possible], nan=-1.0), -1, 1))[:, None]
        slack = 1e-6 * longest + 1e-6
        lows = longest * np.cos(np.minimum(own + away, np.pi)) - slack
        highs = longest * np.cos(np.maximum(own - away, 0)) + slack
        starts, ends = np.empty_like(focus), np.empty_like(focus)
        for coordinate in np.unique(focus):
            at = focus == coordinate
            starts[at] = np.searchsorted(values[:, coordinate], lows[at], "left")
            ends[at] = np.searchsorted(values[:, coordinate], highs[at], "right")
        listed = ends - starts
        narrow = listed.min(1) < NARROW * len(vectors)

        def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            self.multiplied += left.size // left.shape[-1] * len(right)
            return left @ right.T

        wide = possible[~narrow]
        if len(wide):
            found[wide] = multiply(anchors[wide], vectors)
        for k in np.flatnonzero(narrow):
            shortest = listed[k].argmin()
            rows = sorted_rows[starts[k, shortest]:ends[k, shortest], focus[k, shortest]]
            seen = vectors[np.ix_(rows, focus[k])]
            rows = rows[((seen >= lows[k]) & (seen <= highs[k])).all(1)]
            found[possible[k], rows] = multiply(anchors[possible[k]], vectors[rows])
        return found

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, owner: np.ndarray, low: np.ndarray,
             high: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each question the ``k`` highest scores from ``low`` to ``high``: question, row id and score.

        Question q is about anchor ``owner[q]``.  Ties go to the smaller row id.
        """
        floor = low.astype(float)
        question, row_ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for part, (part_ids, part_labels, *_) in enumerate(self.parts):
            least = np.full(len(anchors), np.inf)
            np.minimum.at(least, owner, floor)
            found = self.scores(part, anchors, least)
            usable = ((part_labels == labels[:, None]) == same_label) & (part_ids != ids[:, None])
            found[~usable] = -np.inf
            asked = found[owner]
            more, row = np.nonzero((asked >= floor[:, None]) & (asked <= high[:, None]) & (asked > -np.inf))
            question = np.append(question, more)
            row_ids = np.append(row_ids, part_ids[row])
            scores = np.append(scores, asked[more, row])
            order = np.lexsort((row_ids, -scores, question))
            starts = np.searchsorted(question[order], np.arange(len(owner)))
            nth = np.arange(len(order)) - starts[question[order]]
            kept = order[nth < k]
            last = order[nth == k - 1]
            floor[question[last]] = np.maximum(floor[question[last]], scores[last])
            question, row_ids, scores = question[kept], row_ids[kept], scores[kept]
        return question, row_ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _search(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best rows of ``blocks`` for each question of ``anchors``: ``anchor_id, asked, vec_id, score``.

    ``anchors`` holds ``vec_id, label, vector`` and the arrays ``asked``, ``low`` and
    ``high`` with one entry for each question.
    """
    schema = "anchor_id long, asked long, vec_id long, score long"

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        if not (len(rows) and len(asking)):
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "asked", "vec_id", "score")})
        buckets = LengthBuckets(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))
        ids = asking["vec_id"].to_numpy()
        asked, low, high = (asking[name].combine_chunks() for name in ("asked", "low", "high"))
        owner = np.repeat(np.arange(len(ids)), asked.value_lengths().to_numpy())
        question, row_ids, scores = buckets.best(
            ids, asking["label"].to_numpy(), _matrix(asking["vector"]), owner, low.flatten().to_numpy(),
            high.flatten().to_numpy(), same_label, k)
        return pa.table({"anchor_id": ids[owner[question]], "asked": asked.flatten().to_numpy()[question],
                         "vec_id": row_ids, "score": scores.astype(np.int64)})

    # Each block of rows meets each part of the anchors in a group of its own.
    n_blocks = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    anchors = land(anchors, "anchors")
    size = blocks.groupBy("block").count().agg(F.max("count")).first()[0] or 1
    n_parts = -(-anchors.count() // size) or 1
    asking = (anchors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)))
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))))
    asked = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))))
    found = asked.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInArrow(search, schema)
    nearest = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can take part, with components in whole steps.

    Rows that lack a key, a label, a vector or a finite component take no part, nor do
    vectors of another length than most.  Of a repeated key the smallest row counts.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fine = (vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(~bad)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform("embedding", lambda x: F.floor(STEPS * x.cast("double")).cast("double")).alias("vector")))
    width = fine.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return (fine.where(F.size("vector") == (width.width if width else 0)).groupBy("vec_id")
            .agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for each positive of each anchor among ``vectors`` (``vec_id, label, embedding``).

    ``is_anchor`` picks the anchors by ``vec_id`` and ``label``.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores.  For each, the
    result lists the ``negatives`` rows of other labels that score highest from ``least`` to
    ``most`` percent of the positive's score: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.  Ties go to the smaller key.  Positives without such a
    row are not listed.
    """
    rows = land(usable_vectors(vectors), "vectors")
    first = rows.select(F.size("vector")).first()
    block_rows = max(BUCKET_ROWS, BLOCK_VALUES // first[0]) if first else BUCKET_ROWS
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    blocks = land(number_rows(rows.withColumn("length", length), [F.desc("length"), F.asc("vec_id")], "position")
                  .withColumn("block", F.floor((F.col("position") - 1) / block_rows)).drop("length", "position"), "blocks")
    anchors = rows.where(is_anchor)
    any_score = [F.array(F.lit(value).cast("long")).alias(name)
                 for name, value in (("asked", 0), ("low", -(1 << 62)), ("high", 1 << 62))]
    pairs = (_search(blocks, anchors.select("*", *any_score), True, positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("found")))
    share = F.col("found.score")
    bounds = {"asked": F.col("found.vec_id"),
              "low": F.transform(share, lambda s: F.ceil(s * least / F.lit(100).cast("decimal(20,0)")).cast("long")),
              "high": F.transform(share, lambda s: F.floor(s * most / F.lit(100).cast("decimal(20,0)")).cast("long"))}
    asking = land(anchors.join(pairs, anchors["vec_id"] == pairs["anchor_id"]).drop("anchor_id").withColumns(bounds), "positives")
    found = _search(blocks, asking.drop("found"), False, negatives)
    scored = asking.select(F.col("vec_id").alias("anchor_id"), F.explode("found").alias("pair")).select(
        "anchor_id", F.col("pair.vec_id").alias("asked"), F.col("pair.score").alias("positive_score"))
    return found.join(scored, ["anchor_id", "asked"]).select(
        "anchor_id", F.col("asked").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
