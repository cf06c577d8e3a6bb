"""Draws documents that resemble a target collection, by importance resampling.

A text's features are its words and pairs of neighbouring words, dealt by CRC-32 into
``BUCKETS``.  A bucket's gain is the logarithm of how much more frequent it is in the
target than in the corpus, and a document weighs as much as its features gain on
average.  Adding Gumbel noise to the weights and taking the highest draws without
replacement, with chances in proportion to the exponentials of the weights.

*Lines.*  A line break separates words, so no word and few pairs reach across one.
Web text repeats its lines a lot.  So the corpus is counted by distinct lines: each
line's features are found once and count as often as the line occurs.  Pairs of words
from two lines are counted separately.  Weights come from the same two parts, with each
distinct line of a slice of documents weighed once.

Gains and scores are whole thousandths, rounded down, so reruns agree exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.texts import slices
from quire.operators.ordering import number_rows
from quire.sources.landing import land
from quire.sources.tables import scan_table

BUCKETS = 10_000
SEED = 7
LEAST_WORDS = 20
DRAWN = 25  # percent

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# The last word of a line and the first word after it, however many empty lines lie between.
_ACROSS = re.compile(rb"(?<![0-9a-z\x80-\xff])([0-9a-z\x80-\xff]++)[^\n0-9a-z\x80-\xff]*+\n[^0-9a-z\x80-\xff]*+"
                     rb"(?=([0-9a-z\x80-\xff]++))")


def _buckets_of_pairs(words: list[bytes], following: list[bytes]) -> np.ndarray:
    opened = map(crc32, repeat(b" "), map(crc32, words))
    return np.fromiter(map(crc32, following, opened), np.int64, len(following)) % BUCKETS


def line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature of lower-case lines, the number of its line, and each line's words."""
    words = [_WORD.findall(line) for line in lines]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = list(chain.from_iterable(words))
    line = np.repeat(np.arange(len(lines)), sizes)
    single = np.fromiter(map(crc32, flat), np.int64, len(flat)) % BUCKETS
    together = line[1:] == line[:-1]
    pairs = _buckets_of_pairs(flat[:-1], flat[1:])[together]
    return np.concatenate([single, pairs]), np.concatenate([line, line[1:][together]]), sizes


def crossing_features(text: bytes) -> np.ndarray:
    """The bucket of each pair of words that a line break of a lower-case text parts."""
    found = _ACROSS.findall(text)
    return _buckets_of_pairs([last for last, _ in found], [first for _, first in found])


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return [(text or b"").lower() for text in batch.column(column).cast(pa.binary()).to_pylist()]


def _tally(count: Callable[[pa.RecordBatch], np.ndarray], column: str):
    """A task that adds up the bucket counts of its batches and returns those above 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches, column):
            total += count(batch)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def _count_lines(batch: pa.RecordBatch) -> np.ndarray:
    buckets, line, _ = line_features(_texts(batch, "line"))
    occurrences = batch.column("occurrences").to_numpy()
    total = np.zeros(BUCKETS, np.int64)
    np.add.at(total, buckets, occurrences[line])
    return total


def _count_crossings(batch: pa.RecordBatch) -> np.ndarray:
    return sum((np.bincount(crossing_features(text), minlength=BUCKETS) for text in _texts(batch, "text")),
               np.zeros(BUCKETS, np.int64))


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often the features of each bucket occur in all of ``texts`` (``text``); null texts hold none."""
    texts = texts.select("text").where("text is not null")
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("line").agg(F.count("*").alias("occurrences")))
    counted = (lines.mapInArrow(_tally(_count_lines, "line"), "bucket long, n long")
               .unionByName(texts.mapInArrow(_tally(_count_crossings, "text"), "bucket long, n long"))
               .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    total = np.zeros(BUCKETS, np.int64)
    for row in counted:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from corpus to target in thousandths; every bucket counts once more than it occurs."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain of the text's features.

    Null texts and texts without words have no features and weight 0.  Columns of
    ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = _texts(batch, "text")
            lines = [text.split(b"\n") for text in texts]
            distinct = list(set(chain.from_iterable(lines)))
            buckets, line, sizes = line_features(distinct)
            gained = np.zeros(len(distinct), np.int64)
            np.add.at(gained, line, gains[buckets])
            numbers = dict(zip(distinct, range(len(distinct))))
            place = [np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) for own in lines]
            n_words = np.array([sizes[own].sum() for own in place], np.int64)
            total = np.array([gained[own].sum() + gains[crossing_features(text)].sum()
                              for own, text in zip(place, texts)], np.int64)
            n_features = np.maximum(2 * n_words - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                [*batch.schema.names, "n_words", "n_features", "weight"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(weigh, f"{schema}, n_words long, n_features long, weight long")


def draw_documents(weighed: DataFrame, percent: int = DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``, from 1 for the first document drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are
    drawn, highest scores first and ties to the smaller ``doc_id``; the others have no
    rank.  The noise in a score depends only on ``seed`` and ``doc_id``, so it is the same
    for repeated keys; missing keys count as an empty one.  Columns of ``weighed`` named
    ``score`` or ``rank`` are replaced.
    """
    weighed = land(weighed.drop("score", "rank"), "weighed")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    eligible = F.col("n_words") >= least_words
    drawn = weighed.where(eligible).count() * percent // 100
    ordered = number_rows(scored, [eligible.desc(), F.desc("score"), F.asc("doc_id")], "rank")
    return ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def document_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Weight and score of every document against the benchmark texts, and the rank of those drawn."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    gains = bucket_gains(feature_counts(docs), feature_counts(scan_table(spark, root, "benchmark", ["text"])))
    weighed = weigh_documents(docs, gains).select("doc_id", "n_words", "n_features", "weight")
    return draw_documents(weighed).select("doc_id", "n_features", "weight", "score", "rank")
