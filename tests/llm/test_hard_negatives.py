import numpy as np
from pyspark.sql import functions as F

from quire.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, asked string"


def brute_force(rows, anchors):
    kept = {}
    for key, label, v in rows:
        if key is not None and label is not None and v and None not in v and np.isfinite(v).all() and len(v) == 16:
            row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in v])
            kept[key] = min(kept.get(key, row), row)
    found = []
    for anchor in anchors:
        if anchor not in kept:
            continue
        label, own = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), key, other) for key, (other, v) in kept.items() if key != anchor)
        for ps, positive, _ in [row for row in scored if row[2] == label][:5]:
            fits = [row for row in scored if row[2] != label and 30 * -ps <= 100 * -row[0] <= 90 * -ps]
            found += [(anchor, positive, k + 1, key, -ps, -ns) for k, (ns, key, _) in enumerate(fits[:10])]
    return sorted(found)


def mine(spark, rows):
    vectors = spark.createDataFrame([(*row, "kept apart") for row in rows], SCHEMA)
    return sorted(map(tuple, hn.mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()))


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_VALUES", 16 * 64)
    monkeypatch.setattr(hn, "BUCKET_ROWS", 64)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 16))
    rows = [(k, k % 5, (centres[k % 6] + 0.6 * draw.normal(size=16)).tolist()) for k in range(500)]
    rows += [(k + 500, 1, centres[0].tolist()) for k in range(60)]  # ties
    rows += [(560, None, centres[0].tolist()), (580, 1, None), (600, 2, [float("nan")] * 16), (601, 2, [None] * 16),
             (602, 2, [1.0]), (620, 2, []), (640, 3, [0.0] * 16), (None, 1, centres[0].tolist()), (0, 4, centres[1].tolist())]
    assert mine(spark, rows) == brute_force(rows, range(0, 660, 20))


def test_few_rows_and_none(spark):
    draw = np.random.default_rng(4)
    rows = [(k, k % 2, np.abs(draw.normal(size=16)).tolist()) for k in range(4)]
    assert mine(spark, rows) == brute_force(rows, [0])
    assert mine(spark, []) == []
    assert mine(spark, [(0, 1, None)]) == []
    assert mine(spark, [(0, 1, [1.0] * 16)]) == []


def test_pruning_spares_most_products_of_clustered_rows():
    draw = np.random.default_rng(5)
    centres = 200 * np.eye(32)[:20]
    vectors = np.floor(centres[np.arange(8000) % 20] + 8 * draw.normal(size=(8000, 32)))
    labels = np.arange(8000) % 2
    buckets = hn.LengthBuckets(np.arange(8000), labels, vectors)
    asked = np.arange(0, 8000, 97)
    low, high = np.full(len(asked), -(1 << 62)), np.full(len(asked), 1 << 62)
    question, rows, scores = buckets.best(asked, labels[asked], vectors[asked], np.arange(len(asked)), low, high, True, 5)
    for k, anchor in enumerate(asked):
        all_scores = vectors @ vectors[anchor]
        all_scores[(labels != labels[anchor]) | (np.arange(8000) == anchor)] = -np.inf
        assert rows[question == k].tolist() == np.lexsort((np.arange(8000), -all_scores))[:5].tolist()
        assert scores[question == k].tolist() == sorted(all_scores)[:-6:-1]
    assert buckets.multiplied < 0.2 * len(asked) * len(vectors)
