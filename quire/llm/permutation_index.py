"""Approximate nearest neighbours from the order of pivots.

A few hundred vectors serve as pivots.  Near vectors see the pivots in nearly the
same order, so each vector is represented by its ``INDEXED`` nearest pivots in
order.  The index consists of blocks of up to ``BLOCK`` vectors.  In a block, each
pivot has an inverted file of the vectors that name it and the place at which they
do.  A query adds up the files of its ``SEARCHED`` nearest pivots to the Spearman
footrule distance of every vector of the block, and those that come first, a share
of ``RERANKED``, are compared with the query itself.  In dense clusters many vectors
see the pivots in nearly the same order.  So the others are compared too, except those
that their distances to ``BOUNDING`` pivots prove to be farther than the ``k`` found.

All rows are indexed; only the pivots are chosen from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.sources.tables import scan_table

PIVOTS = 192
PIVOT_SAMPLE = 2000
INDEXED = 64
SEARCHED = 64
BLOCK = 4096
QUERY_BLOCK = 512
RERANKED = 0.15
LEAST_RERANKED = 200
BOUNDING = 16
LANES = 64


def usable_rows(ids: pa.Array, vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of the vectors that have ``width`` finite components, not all zero."""
    fits = pc.fill_null(pc.and_(pc.equal(pc.list_value_length(vectors), width), pc.is_valid(ids)), False)
    ids, vectors = ids.filter(fits).to_numpy(zero_copy_only=False), vectors.filter(fits)
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    fine = np.isfinite(matrix).all(1) & matrix.any(1)
    return ids[fine].astype(np.int64), matrix[fine]


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Spread-out rows of ``sample``: each next one is farthest from those before it."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def pivot_order(matrix: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` nearest pivots of each row, nearest first."""
    distance = (pivots ** 2).sum(1) - 2 * matrix @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


class IndexBlock:
    """Inverted files over the pivot orders of some vectors, given in ascending id order."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, pivots: np.ndarray):
        self.ids, self.matrix, self.pivots = ids, matrix, pivots
        squares = (matrix ** 2).sum(1)
        self.away = np.sqrt(np.maximum(squares[:, None] + (pivots ** 2).sum(1) - 2 * matrix @ pivots.T, 0))
        self.slack = 1e-6 * np.sqrt(max(squares.max(initial=0), (pivots ** 2).sum(1).max()))
        orders = pivot_order(matrix, pivots, INDEXED)
        self.depth = orders.shape[1]
        posted = np.argsort(orders.ravel(), kind="stable")
        self.rows, self.places = np.divmod(posted, self.depth)
        self.cuts = np.searchsorted(orders.ravel()[posted], np.arange(len(pivots) + 1))

    def nearest(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, ties to the smaller id."""
        footrule = np.full(len(self.ids), len(order) * self.depth)
        for place, pivot in enumerate(order):
            file = slice(self.cuts[pivot], self.cuts[pivot + 1])
            footrule[self.rows[file]] -= self.depth - np.abs(self.places[file] - place)
        count = max(LEAST_RERANKED, k + 1, int(RERANKED * len(self.ids)))
        rows = np.arange(len(self.ids))
        if count < len(rows):
            early = np.argpartition(footrule * len(rows) + rows, count)[:count]
            near = np.sqrt(((self.matrix[early[self.ids[early] != query_id]] - query) ** 2).sum(1))
            farthest = np.partition(near, k - 1)[k - 1] if len(near) >= k else np.inf
            bounding = order[:BOUNDING]
            away = np.sqrt(((self.pivots[bounding] - query) ** 2).sum(1))
            possible = np.abs(self.away[:, bounding] - away).max(1) <= farthest + self.slack
            possible[early] = True
            rows = np.flatnonzero(possible)
        rows = rows[self.ids[rows] != query_id]
        distance = np.sqrt(((self.matrix[rows] - query) ** 2).sum(1))
        first = np.argsort(distance, kind="stable")[:k]
        return self.ids[rows[first]], distance[first]


def _packed(frame: DataFrame, width: int, size: int, prefix: str) -> DataFrame:
    """Blocks of usable vectors, one row each, in ascending id order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = usable_rows(*batch.columns, width)
            order = np.argsort(ids, kind="stable")
            for low in range(0, len(ids), size):
                rows = order[low:low + size]
                yield pa.RecordBatch.from_arrays([pa.array([ids[rows].tobytes()]), pa.array([matrix[rows].tobytes()])],
                                                 [f"{prefix}_ids", f"{prefix}_vectors"])

    return frame.mapInArrow(pack, f"{prefix}_ids binary, {prefix}_vectors binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id`` and ``embedding``.  Returns ``query_id, rank, vec_id,
    score``, the score being the Euclidean distance, nearest first and ties to the
    smaller id; a row never finds its own id.  Null and zero vectors, vectors with
    null or non-finite components and those of another length than most take no
    part.  Repeated ids count as rows of their own.
    """
    columns = ["vec_id", "embedding"]
    vectors, queries = vectors.select(columns), queries.select(columns)
    schema = "query_id long, vec_id long, score double"
    found = vectors.sparkSession.createDataFrame([], schema)
    widths = (vectors.groupBy(F.size("embedding").alias("width")).count().where("width > 0")
              .orderBy(F.desc("count"), "width").first())
    sample = (vectors.where(F.size("embedding") == widths.width).orderBy(F.xxhash64("vec_id"), "vec_id")
              .limit(PIVOT_SAMPLE).toArrow().combine_chunks() if widths else None)
    usable = usable_rows(*(column.combine_chunks() for column in sample.columns), widths.width)[1] if sample else []
    if len(usable):
        width, pivots = widths.width, choose_pivots(usable)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = IndexBlock(np.frombuffer(row["ids"], np.int64),
                                       np.frombuffer(row["vectors"]).reshape(-1, width), pivots)
                    asked = np.frombuffer(row["query_vectors"]).reshape(-1, width)
                    orders = pivot_order(asked, pivots, SEARCHED)
                    for number, query, order in zip(np.frombuffer(row["query_ids"], np.int64), asked, orders):
                        ids, distance = block.nearest(number, query, order, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(distance)],
                            ["query_id", "vec_id", "score"])

        # Every block of queries visits every lane, and each index block lies in one lane.
        index = (_packed(vectors, width, BLOCK, "block").toDF("ids", "vectors")
                 .withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(LANES))))
        asked = (_packed(queries.repartition(max(1, -(-queries.count() // QUERY_BLOCK)), "vec_id"), width, QUERY_BLOCK,
                         "query").withColumn("lane", F.explode(F.expr(f"sequence(0L, {LANES - 1}L)"))))
        found = index.join(asked, "lane").drop("lane").mapInArrow(search, schema)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest rows for every hundredth embedding."""
    vectors = scan_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
