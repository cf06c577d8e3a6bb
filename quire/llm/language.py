"""Language identification with a string kernel.

Two texts are as alike as the byte n-grams of up to three bytes that both hold,
each counted once however often it occurs (a blended-spectrum presence kernel).
Comparing a text with every training text would not scale, so it is compared with
a fixed number of landmark texts, and the Nystroem approximation turns these
similarities into features.  One ridge regression for each language scores them.
A batch of texts is scored by two matrix products.

The model is fitted on a bounded sample, about ``PER_LANGUAGE`` documents of each
language and at most ``TRAIN_CHARS`` characters of each.  Predictions read whole
texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.texts import slices, text_bytes
from quire.sources.tables import scan_table

PER_LANGUAGE = 400
LANDMARKS = 240
TRAIN_CHARS = 20_000
RIDGE = 1e-2
LONGEST = 3
MOST_GRAMS = 60_000
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_FOLD = np.where(_LETTERS | (np.arange(256) > 127), np.arange(256), 32)
_FOLD[65:91] += 32
_FOLD = _FOLD.astype(np.uint32)


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the text number and code of every n-gram."""
    data, bounds = text_bytes(column)
    folded = _FOLD[data]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes = np.zeros(len(data), np.uint32)
    for length in range(1, LONGEST + 1):
        size = max(0, len(data) - length + 1)
        codes = (codes[:size] << np.uint32(8)) | folded[length - 1:]
        whole = text[:size] == text[length - 1:]
        yield text[:size][whole], codes[whole]


class KernelClassifier:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE):
        """Landmarks are taken evenly from the given order of ``texts``."""
        column = pa.array(texts, pa.string())
        picked = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
        self.codes = []
        for _, codes in _grams(column.take(pa.array(picked))):
            found, counts = np.unique(codes, return_counts=True)
            self.codes.append(found[np.sort(np.argsort(-counts, kind="stable")[:MOST_GRAMS // LONGEST])])
        self.languages = sorted(set(labels))
        presence = self.presence(column)
        self.landmarks = presence[picked].T.copy()
        values, vectors = np.linalg.eigh(self.landmarks.T @ self.landmarks)
        kept = values > 1e-6 * values.max()
        whitening = vectors[:, kept] / np.sqrt(values[kept])
        features = presence @ self.landmarks @ whitening
        wanted = np.where(np.array(labels)[:, None] == np.array(self.languages), 1.0, -1.0)
        weight = 1 / np.array([labels.count(label) for label in labels])[:, None]
        gram = (features * weight).T @ features + ridge * np.eye(features.shape[1])
        self.dual = (whitening @ np.linalg.solve(gram, (features * weight).T @ wanted)).astype(np.float32)

    def presence(self, column: pa.Array) -> np.ndarray:
        """Unit-length rows that mark which known n-grams each text holds."""
        width = sum(map(len, self.codes)) + 1
        marks = np.zeros((len(column), width), np.float32)
        first = 1
        for codes, (text, found) in zip(self.codes, _grams(column)):
            place = np.zeros(int(codes[-1]) + 2 if len(codes) else 1, np.int32)
            place[codes] = np.arange(first, first + len(codes))
            marks[text, place[np.minimum(found, len(place) - 1)]] = 1
            first += len(codes)
        marks[:, 0] = 0
        return marks / np.maximum(np.sqrt(marks.sum(1, keepdims=True)), 1)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The best language's number and its score from 0 to 1 for each text."""
        margins = self.presence(column) @ self.landmarks @ self.dual
        best = margins.argmax(1)
        return best, np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1).astype(float)


def _has_letters(column: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(column)
    ascii_letters = np.append(0, np.cumsum(_LETTERS[data]))
    found = ascii_letters[bounds[1:]] > ascii_letters[bounds[:-1]]
    for k in np.flatnonzero(~found):
        found[k] = any(map(str.isalpha, column[int(k)].as_py() or ""))
    return found


def predict_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (``doc_id``, ``text``, ...).

    ``training`` holds ``doc_id``, ``text`` and ``lang``; rows without a text or
    language are left out.  Texts that are null or hold no letter get ``und`` with
    score 0, and so does every text when there is nothing to learn from.
    """
    known = training.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    rates = known.groupBy("lang").agg((F.lit(float(PER_LANGUAGE)) / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) / F.lit(1 << 30)
    # One row a language, fewer than the sample below brings to the driver: texts need no shuffle to meet it.
    sample = (known.join(F.broadcast(rates), "lang").where(draw < F.col("rate"))
              .select("lang", F.substring("text", 1, TRAIN_CHARS).alias("text"), "doc_id"))
    rows = sorted(map(tuple, sample.collect()), key=lambda row: (row[0], row[2], row[1]))
    model = KernelClassifier([r[1] for r in rows], [r[0] for r in rows]) if rows else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows=500):
            text = batch.column("text")
            readable = _has_letters(text)
            if model is None:
                readable[:] = False
            best, scores = model.predict(text) if model else (np.zeros(len(text), int), np.zeros(len(text)))
            names = [model.languages[k] if fine else UNKNOWN for k, fine in zip(best, readable)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(readable, scores, 0.0))],
                [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, lang_pred string, score double")


def document_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter by key is held out of training."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = predict_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
