"""Toxicity scores from a bidirectional gated recurrent network, in numpy.

A text is read in overlapping windows of ``WINDOW`` words that start every
``STRIDE`` words, so every word is seen and each phrase of up to
``WINDOW - STRIDE`` words lies whole in some window.  A word enters as the sum of
learned vectors for the word itself and for its characters: its beginnings and the
character sequences in it, which also describe words never seen in training.  A
gated recurrent layer reads each window in both directions, attention weights its
states, and the pooled state gives the window's score.  A text scores as its worst
window does.

Labels say which texts are toxic, not where.  Training therefore alternates: the
model points out each text's worst window and then learns from those.  It starts
from the windows whose words are most typical of toxic texts.  The sample holds whole
texts of every length, drawn by key: for each label at most ``TRAIN_TEXTS``, and no more
than ``TRAIN_CHARS`` characters in all, save that the first text always counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.texts import SubstringHashes, mix, slices, text_bytes, word_spans
from quire.sources.landing import land
from quire.sources.tables import scan_table

WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 15
INPUT = 16
HIDDEN = 12
TRAIN_TEXTS = 1500
TRAIN_CHARS = 2_500_000
ROUNDS = 4
BATCH = 128
LEARNING_RATE = 0.05
SLICE = 1 << 19
WORDS_AT_ONCE = 1 << 14
TEXTS_AT_ONCE = 256
BEGINNINGS = (2, 3, 4, 5)
SEQUENCE = 4


class Words:
    """The distinct words of a column of texts and the input features of each."""

    def __init__(self, column: pa.Array):
        data, byte_bounds = text_bytes(column)
        starts, ends, self.bounds = word_spans(data, byte_bounds)
        hashes = SubstringHashes(data, fold=True)
        _, first, self.of_place = np.unique(hashes.of(starts, ends), return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        number = np.arange(len(starts))
        owners, features = [number], [hashes.of(starts, ends)]
        for size in BEGINNINGS:
            long = ends - starts >= size
            owners.append(number[long])
            features.append(mix(hashes.of(starts[long], starts[long] + size) + np.uint64(1)))
        inner = np.maximum(ends - starts - SEQUENCE + 1, 0)
        owner = np.repeat(number, inner)
        at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(inner) - inner, inner)
        owners.append(owner)
        features.append(hashes.of(at, at + SEQUENCE))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.features = (np.concatenate(features)[order] % np.uint64(BUCKETS)).astype(np.int64)
        self.feature_bounds = np.searchsorted(owner[order], np.arange(len(starts) + 1))

    def features_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features of the given words one after another, and where each word's begin."""
        counts = self.feature_bounds[numbers + 1] - self.feature_bounds[numbers]
        begins = np.cumsum(counts) - counts
        return self.features[np.repeat(self.feature_bounds[numbers] - begins, counts) + np.arange(counts.sum())], begins

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of each window, padded with the number of words, and each window's text."""
        sizes = np.diff(self.bounds)
        counts = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + (sizes > 0)
        text = np.repeat(np.arange(len(sizes)), counts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        places = (self.bounds[:-1][text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        padded = np.append(self.of_place, len(self.feature_bounds) - 1)
        return np.where(places < self.bounds[1:][text][:, None], padded[np.minimum(places, len(self.of_place))],
                        len(self.feature_bounds) - 1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentScorer:
    """The network: parameters, scores and gradients.

    Arrays lead with the reading direction, forward and backward.
    """

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)

        def start(*shape: int, scale: float) -> np.ndarray:
            return draw.normal(0, scale, shape).astype(np.float32)

        self.parameters = {
            "inputs": start(BUCKETS, INPUT, scale=0.1), "enter": start(2, INPUT, 3 * HIDDEN, scale=0.3),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32), "recur": start(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "attend": start(2 * HIDDEN, scale=0.3), "judge": start(2 * HIDDEN, scale=0.3),
            "offset": np.zeros(1, np.float32)}
        self.squares = {name: np.full_like(value, 1e-4) for name, value in self.parameters.items()}
        self.scale = np.array([1.0, 0.0])

    def word_inputs(self, features: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's vector and what it feeds to the gates; the last row is padding."""
        p = self.parameters
        vectors = np.zeros((len(begins) + 1, INPUT), np.float32)
        ends = np.append(begins[1:], len(features))
        for low in range(0, len(begins), WORDS_AT_ONCE):
            part = slice(low, min(low + WORDS_AT_ONCE, len(begins)))
            first, last = begins[part.start], ends[part.stop - 1]
            vectors[part] = np.add.reduceat(p["inputs"][features[first:last]], begins[part] - first)
        return vectors, vectors @ p["enter"] + p["bias"]

    def forward(self, gates: np.ndarray, windows: np.ndarray, keep: bool = False):
        """The score of each window before the sigmoid, and what the gradients need."""
        p, size = self.parameters, len(windows)
        state = np.zeros((2, size, HIDDEN), np.float32)
        states = np.empty((WINDOW, size, 2 * HIDDEN), np.float32)
        steps = []
        for t in range(WINDOW):
            entered = np.stack([gates[0][windows[:, t]], gates[1][windows[:, WINDOW - 1 - t]]])
            recurred = state @ p["recur"]
            both = _sigmoid(entered[..., :2 * HIDDEN] + recurred[..., :2 * HIDDEN])
            hold, reset = both[..., :HIDDEN], both[..., HIDDEN:]
            fresh = np.tanh(entered[..., 2 * HIDDEN:] + reset * recurred[..., 2 * HIDDEN:])
            if keep:
                steps.append((state, hold, reset, fresh, recurred[..., 2 * HIDDEN:]))
            state = fresh + hold * (state - fresh)
            states[t, :, :HIDDEN], states[WINDOW - 1 - t, :, HIDDEN:] = state
        weight = states @ p["attend"] + np.where(windows.T < gates.shape[1] - 1, 0, -1e9).astype(np.float32)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        judged = states @ p["judge"]
        return (weight * judged).sum(0) + p["offset"], (states, weight, judged, steps)

    def train(self, words: Words, windows: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> None:
        """One gradient step on a batch of windows."""
        p, padding = self.parameters, len(words.feature_bounds) - 1
        used = np.unique(windows)
        used = used[used < padding]
        windows = np.where(windows < padding, np.searchsorted(used, windows), len(used))
        features, begins = words.features_of(used)
        vectors, gates = self.word_inputs(features, begins)
        logits, (states, weight, judged, steps) = self.forward(gates, windows, keep=True)
        error = (importance * (_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        d_judged = weight * error
        d_weight = weight * (judged - (weight * judged).sum(0)) * error
        slopes = {"offset": error.sum(keepdims=True), "judge": np.tensordot(d_judged, states, 2),
                  "attend": np.tensordot(d_weight, states, 2)}
        d_states = d_judged[..., None] * p["judge"] + d_weight[..., None] * p["attend"]
        d_state = np.zeros((2, len(windows), HIDDEN), np.float32)
        d_gates = np.zeros_like(gates)
        slopes["recur"] = np.zeros_like(p["recur"])
        for t in range(WINDOW - 1, -1, -1):
            before, hold, reset, fresh, recurred = steps[t]
            d_state = d_state + np.stack([d_states[t, :, :HIDDEN], d_states[WINDOW - 1 - t, :, HIDDEN:]])
            d_fresh = d_state * (1 - hold) * (1 - fresh ** 2)
            d_hold = d_state * (before - fresh) * hold * (1 - hold)
            d_reset = d_fresh * recurred * reset * (1 - reset)
            d_recurred = np.concatenate([d_hold, d_reset, d_fresh * reset], -1)
            slopes["recur"] += before.transpose(0, 2, 1) @ d_recurred
            d_state = d_state * hold + d_recurred @ p["recur"].transpose(0, 2, 1)
            entered = np.concatenate([d_hold, d_reset, d_fresh], -1)
            np.add.at(d_gates[0], windows[:, t], entered[0])
            np.add.at(d_gates[1], windows[:, WINDOW - 1 - t], entered[1])
        slopes["bias"] = d_gates.sum(1, keepdims=True)
        slopes["enter"] = vectors.T @ d_gates
        d_vectors = (d_gates[:, :-1] @ p["enter"].transpose(0, 2, 1)).sum(0)
        for name, slope in slopes.items():
            self._step(name, slice(None), slope)
        rows, place = np.unique(features, return_inverse=True)
        slope = np.zeros((len(rows), INPUT), np.float32)
        np.add.at(slope, place, np.repeat(d_vectors, np.diff(begins, append=len(features)), axis=0))
        self._step("inputs", rows, slope)

    def _step(self, name: str, rows, slope: np.ndarray) -> None:
        self.squares[name][rows] += slope ** 2
        self.parameters[name][rows] -= LEARNING_RATE * slope / np.sqrt(self.squares[name][rows])

    def window_scores(self, words: Words, windows: np.ndarray) -> np.ndarray:
        """The score of each window before the sigmoid."""
        gates = self.word_inputs(words.features, words.feature_bounds[:-1])[1]
        parts = [self.forward(gates, windows[low:low + 2048])[0] for low in range(0, len(windows), 2048)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def worst_windows(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text before the sigmoid; texts without words get the lowest."""
        words = Words(column)
        windows, text = words.windows()
        worst = np.full(len(column), -30.0)
        np.maximum.at(worst, text, self.window_scores(words, windows))
        return worst

    def score(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(np.clip(self.worst_windows(column) * self.scale[0] + self.scale[1], -30, 30))


def _typical(words: Words, windows: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How typical the most telling word of each window is of toxic texts."""
    place_text = np.repeat(np.arange(len(labels)), np.diff(words.bounds))
    texts, word = np.divmod(np.unique(place_text * np.int64(len(words.feature_bounds)) + words.of_place),
                            len(words.feature_bounds))
    holds = np.zeros((2, BUCKETS))  # texts of each label that hold each feature
    for low in range(0, len(labels), TEXTS_AT_ONCE):
        part = slice(*np.searchsorted(texts, [low, low + TEXTS_AT_ONCE]))
        features, begins = words.features_of(word[part])
        seen = np.unique(np.repeat(texts[part], np.diff(begins, append=len(features))) * np.int64(BUCKETS) + features)
        np.add.at(holds, (labels[seen // BUCKETS], seen % BUCKETS), 1)
    share = [holds[label] / max(1, (labels == label).sum()) for label in (1, 0)]
    telling = share[0] * np.log((share[0] + 1e-3) / (share[1] + 1e-3))
    of_word = np.full(len(words.feature_bounds), -np.inf)
    of_word[:-1] = np.maximum.reduceat(telling[words.features], words.feature_bounds[:-1])
    return of_word[windows].max(1)


def _first_by_text(text: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """The place of the highest score of each text."""
    order = np.lexsort((-scores, text))
    return order[np.append(True, text[order[1:]] != text[order[:-1]])] if len(order) else order


def fit(texts: list[str], labels: list[int], rounds: int = ROUNDS, seed: int = 0) -> RecurrentScorer:
    """Train on labelled texts; without both labels the scores stay uninformed."""
    model, labels = RecurrentScorer(seed), np.array(labels)
    words = Words(pa.array(texts, pa.string()))
    windows, text = words.windows()
    if len(np.unique(labels[np.unique(text)])) < 2:
        model.scale = np.array([0.0, -3.0])
        return model
    draw = np.random.default_rng(seed)
    scores = _typical(words, windows, text, labels)
    for _ in range(rounds):
        worst = _first_by_text(text, scores)
        clean = np.flatnonzero(labels[text] == 0)
        picked = np.concatenate([worst, draw.choice(clean, min(len(clean), len(worst)), replace=False)])
        picked = draw.permutation(picked)
        toxic = labels[text[picked]] == 1
        importance = np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
        for low in range(0, len(picked), BATCH):
            part = slice(low, low + BATCH)
            model.train(words, windows[picked[part]], toxic[part].astype(np.float32), importance[part])
        scores = model.window_scores(words, windows)
    worst = _first_by_text(text, scores)
    model.scale = _calibrate(scores[worst].astype(float), labels[text[worst]])
    return model


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve from scores to labels, lightly bounded."""
    slope, offset = 1.0, 0.0
    for _ in range(200):
        error = _sigmoid(slope * scores + offset) - labels
        slope = float(np.clip(slope - 0.05 * (error * scores).mean(), 0.2, 5))
        offset -= 0.5 * float(error.mean())
    return np.array([slope, offset])


def training_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[int, str, int]]:
    """Keys, texts and labels to learn from, in a fixed order.

    Keys are drawn first, and only their texts are read and moved.
    """
    draw = F.xxhash64("doc_id", F.lit(8))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi")
    keys = [known.where(F.col("toxic") == label).orderBy(draw, "doc_id").limit(TRAIN_TEXTS) for label in (0, 1)]
    drawn = (docs.where("text != ''").select("doc_id", "text").join(F.broadcast(keys[0].unionByName(keys[1])), "doc_id")
             .distinct())
    before = Window.partitionBy("toxic").orderBy(draw, "doc_id", "text").rowsBetween(Window.unboundedPreceding, -1)
    sized = land(drawn, "labelled").withColumn("before", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
    fits = (F.col("before") == 0) | (F.col("before") + F.length("text") <= TRAIN_CHARS)
    return sorted(map(tuple, sized.where(fits).select("doc_id", "text", "toxic").collect()))


def learn(spark: SparkSession, rows: list[tuple[int, str, int]]) -> RecurrentScorer:
    """Train on a sample in a task, as what training needs would stay in the driver's memory."""
    sample = [row[1] for row in rows], [int(row[2]) for row in rows]
    return spark.sparkContext.parallelize([sample], 1).map(lambda part: fit(*part)).first()


def score_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 to ``docs``, by default as ``toxicity``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1) for some of them to learn from.
    Labels without a text are left out, and of a repeated key every text is learnt.  Null
    and empty texts score near 0.  A column of ``docs`` that is named as the score is
    replaced.
    """
    model = learn(docs.sparkSession, training_sample(docs, labels))
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            scores = pa.array(model.score(batch.column("text")).astype(float))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, `{column}` double")


def document_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels by key is held out of training."""
    docs = scan_table(spark, root, "documents", ["doc_id", "text"])
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = scan_table(spark, root, "labels", ["doc_id", "toxic"]).where(~held_out)
    scored = score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
