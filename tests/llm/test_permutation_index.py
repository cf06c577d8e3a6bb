import numpy as np

from quire.llm import permutation_index as index

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, asked, k=10):
    kept = {key: np.array(v, np.float32).astype(float) for key, v in rows
            if v is not None and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for query in asked:
        if query in kept:
            near = sorted((float(np.sqrt(((kept[query] - v) ** 2).sum())), key) for key, v in kept.items() if key != query)
            found[query] = near[:k]
    return found


def search(spark, rows, asked):
    vectors = spark.createDataFrame([(key, v, "kept apart") for key, v in rows], SCHEMA)
    found = {}
    for r in sorted(index.nearest_neighbours(vectors, vectors.where(vectors.vec_id.isin(asked))).collect(),
                    key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_many_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(5000, 24)))]
    asked = list(range(0, 5000, 100))
    found, truth = search(spark, rows, asked), brute_force(rows, asked)
    hits = sum(len({key for _, key in found[q]} & {key for _, key in truth[q]}) for q in asked)
    assert hits >= 0.9 * 10 * len(asked)


def test_dense_cluster_in_many_dimensions():
    draw = np.random.default_rng(3)
    matrix = draw.normal(size=(4096, 128))
    matrix[::3] = matrix[0] + 0.05 * matrix[::3]
    pivots = index.choose_pivots(matrix[:2000])
    block = index.IndexBlock(np.arange(4096), matrix, pivots)
    for query in range(0, 4096, 97):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        distance[query] = np.inf
        order = index.pivot_order(matrix[query:query + 1], pivots, index.SEARCHED)[0]
        assert block.nearest(query, matrix[query], order, 10)[0].tolist() == np.argsort(distance, kind="stable")[:10].tolist()


def test_ties_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    same = [1.0] * 24
    rows = [(k, same) for k in range(700)] + [(1000 + k, v.tolist()) for k, v in enumerate(draw.normal(size=(40, 24)))]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0]),
             (2005, [float("inf")] * 24), (2006, [])]
    asked = [0, 5, 699, 1000, 2000, 2001, 2002, 2003, 2004, 2005, 2006]
    found, truth = search(spark, rows, asked), brute_force(rows, asked)
    assert found.keys() == truth.keys()
    for query in (0, 5, 699):
        assert found[query] == truth[query]


def test_few_rows_and_none(spark):
    rows = [(k, [float(k + 1)] * 24) for k in range(4)]
    found, truth = search(spark, rows, [0, 3]), brute_force(rows, [0, 3])
    assert {q: [key for _, key in v] for q, v in found.items()} == {q: [key for _, key in v] for q, v in truth.items()}
    assert search(spark, [], [1]) == {}
    assert search(spark, [(1, None)], [1]) == {}
