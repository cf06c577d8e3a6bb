import random
import zlib

import numpy as np

from quire.llm import toxicity as tox

# Made-up mild insults and filler syllables.
BAD = ["numpty", "nincom", "wazzock"]
PARTS = ["ta", "ri", "mo", "len", "qui", "sor"]


def invented(draw, toxic, size):
    words = ["".join(draw.choices(PARTS, k=draw.randint(1, 4))) for _ in range(size)]
    if toxic:
        for _ in range(1 + size // 60):
            words[draw.randrange(size)] = draw.choice(BAD) + draw.choice(PARTS)
    return " ".join(words)


def test_held_out_accuracy(spark, tmp_path):
    draw = random.Random(1)
    labels = [(k, int(draw.random() < 0.3)) for k in range(900)]
    rows = [(k, invented(draw, toxic, draw.choice([20, 60, 120]))) for k, toxic in labels]
    long = [invented(draw, False, 20000), invented(draw, False, 19000) + " numptyta " + invented(draw, False, 999)]
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, long[0]), (2004, long[1]), (2005, "ta")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels + [(2000, 1), (3000, None), (3001, 1)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    found = {r.doc_id: r for r in tox.document_toxicity_job(spark, str(tmp_path)).collect()}
    assert found.keys() == {k for k, _ in rows}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5)
               for k, r in found.items())
    held = [(found[k].predicted, toxic) for k, toxic in labels if found[k].held_out]
    assert np.mean([a == b for a, b in held]) >= 0.95
    assert [found[k].predicted for k in (2000, 2001, 2002, 2004)] == [0, 0, 0, 1]


def test_gradients_match_differences(monkeypatch):
    import pyarrow as pa

    words = tox.Words(pa.array(["numpty ta ri mo", "len qui"]))
    windows, _ = words.windows()
    labels = np.array([1.0, 0.0])

    def loss(model):
        scores = model.window_scores(words, windows).astype(float)
        return np.mean(np.log1p(np.exp(scores)) - labels * scores)

    slopes = {}
    monkeypatch.setattr(tox.RecurrentScorer, "_step", lambda self, name, rows, slope: slopes.update({name: slope}))
    model = tox.RecurrentScorer(3)
    model.parameters = {name: value.astype(np.float64) for name, value in model.parameters.items()}
    model.train(words, windows, labels, np.ones(2))
    for name in ("recur", "enter", "bias", "attend", "judge", "offset"):
        value = model.parameters[name]
        place = np.unravel_index(value.size // 3, value.shape)
        step = 1e-2
        value[place] += step
        above = loss(model)
        value[place] -= 2 * step
        below = loss(model)
        value[place] += step
        assert abs((above - below) / (2 * step) - slopes[name][place]) < 1e-4


def test_every_word_lies_in_a_window():
    import pyarrow as pa

    texts = [" ".join(f"w{k}" for k in range(size)) for size in (0, 1, 31, 32, 33, 48, 49, 200)]
    words = tox.Words(pa.array(texts))
    windows, text = words.windows()
    for number, size in enumerate((0, 1, 31, 32, 33, 48, 49, 200)):
        seen = np.unique(windows[text == number])
        assert (seen < len(words.feature_bounds) - 1).sum() == size


def test_one_label_only_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", "x")], "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    (row,) = tox.score_toxicity(docs, labels).collect()
    assert row.toxicity < 0.5
    (row,) = tox.score_toxicity(docs, labels, "harm").collect()
    assert row.toxicity == "x" and row.harm < 0.5
    assert tox.score_toxicity(docs.limit(0), labels).collect() == []


def test_toxic_labels_on_long_texts_only(spark):
    draw = random.Random(2)
    labels = [(k, int(k % 4 == 0)) for k in range(500)]
    texts = [(k, invented(draw, toxic, 1500 if toxic or k % 3 == 0 else 60)) for k, toxic in labels]
    assert min(len(text) for k, text in texts if k % 4 == 0) > 5000
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    known = spark.createDataFrame([row for row in labels if row[0] < 400], "doc_id long, toxic int")
    found = {r.doc_id: r.toxicity >= 0.5 for r in tox.score_toxicity(docs, known).collect()}
    assert np.mean([found[k] == bool(toxic) for k, toxic in labels if k >= 400]) >= 0.95


def test_sample_is_bounded_and_drawn_by_key(spark, monkeypatch):
    monkeypatch.setattr(tox, "TRAIN_TEXTS", 10)
    monkeypatch.setattr(tox, "TRAIN_CHARS", 60)
    docs = spark.createDataFrame([(k, "x" * 9) for k in range(50)] + [(1, "x" * 9), (None, "y"), (60, None), (70, "z" * 99)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k > 30)) for k in range(60)] + [(70, 2), (None, 1), (3, 0)], "doc_id long, toxic int")
    rows = tox.training_sample(docs, labels)
    assert len(rows) == 12 and {row[2] for row in rows} == {0, 1} and all(row[1] == "x" * 9 for row in rows)
    assert rows == tox.training_sample(docs.repartition(3), labels)


def test_training_spares_the_driver(spark, monkeypatch):
    monkeypatch.setattr(tox, "Words", None)  # in this process only
    docs = spark.createDataFrame([(1, "numpty ta"), (2, "ri mo")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert tox.score_toxicity(docs, labels).count() == 2
