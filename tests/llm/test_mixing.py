import random

from quire.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    open_, left, target = set(names), 1.5 * sum(sizes.values()), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        open_ -= above
    return target


def test_words_taken_meet_the_targets(spark, documents, tmp_path):
    draw = random.Random(4)
    rows = [(k, "w " * int(draw.lognormvariate(4, 1)), draw.choice(["a"] * 9 + ["b", "c", "dé", None]))
            for k in range(1500)]
    rows += [(5000 + k, "same text here", "a") for k in range(700)] + [(9000, None, "b"), (9001, "", "void")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.mixed_words_job(spark, str(tmp_path)).collect()
    again = mixing.mixed_words_job(spark, str(tmp_path)).collect()
    assert sorted(found) == sorted(again) and len(found) == len(rows)

    source = {k: s for k, _, s in rows}
    sizes, taken = {}, {}
    for r in found:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r.size, taken.get(s, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = plain_targets(sizes)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and abs(r.target - targets[s]) < 1e-6 * (1 + targets[s])
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)


def test_targets_match_repeated_sharing(spark):
    draw = random.Random(6)
    for count in (1, 2, 3, 7, 20, 20, 20):
        sizes = {f"s{k}": draw.choice([0, draw.randint(1, 50), draw.randint(900, 1100)]) for k in range(count)}
        rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
        found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
        want = plain_targets(sizes)
        assert found.keys() == want.keys() and all(abs(found[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_empty_table(documents):
    assert mixing.mixed_copies(documents([])).collect() == []
