import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from quire.llm import importance as imp

TEXTS = ["The cat sat\n\n on the mat!\r\nEnd", "", None, "\n\n", "one", "one\ntwo\nthree", "ÄÖ naïve Ä\n日本 語 x1",
         "the cat sat\n\n on the mat!\r\nEnd", "word " * 3000, "a\tb,c\n" * 40, "_", "\nlead\n"] + [
             f"shared line of words\nnumber {k} of many more words that make it long enough to be drawn from all\n"
             f"shared line of words and {k % 3}" for k in range(60)]
TARGET = ["the cat sat on", "shared line", None, ""]


def features(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [crc32(f.encode()) % 10_000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def brute_force(rows, target):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    S, T = corpus.total(), wanted.total()
    found = []
    for key, text in rows:
        words, own = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        found.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)])
    able = sorted((row for row in found if row[4] >= 20), key=lambda row: (-row[3], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(able[:25 * len(able) // 100])}
    return {row[0]: (*row[1:4], ranks.get(row[0])) for row in found}


def test_job_matches_brute_force(spark, documents, tmp_path):
    rows = [(3 * k, text) for k, text in enumerate(TEXTS)]
    documents(rows).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, text) for k, text in enumerate(TARGET)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in imp.document_importance_job(spark, str(tmp_path)).collect()}
    assert found == brute_force(rows, TARGET)


def test_repeated_and_missing_keys_extra_columns(documents):
    docs = documents([(1, "few words", "kept"), (1, "few words", "kept"), (None, None, "kept"), (2, "w " * 30, "kept"),
                      (3, "w " * 30, "kept")]).withColumnRenamed("source", "weight").selectExpr("*", "'x' as rank")
    rows = imp.draw_documents(imp.weigh_documents(docs, np.full(imp.BUCKETS, -3)), percent=50).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.weight) for r in rows) == [(0, 0, 0), (1, 2, -3), (1, 2, -3), (2, 30, -3), (3, 30, -3)]
    best = max((r for r in rows if r.n_words >= 20), key=lambda r: (r.score, -r.doc_id))
    assert [(r.doc_id, r.rank) for r in rows if r.rank] == [(best.doc_id, 1)]


def test_empty_tables(spark, documents):
    assert imp.feature_counts(documents([])).sum() == 0
    assert imp.draw_documents(imp.weigh_documents(documents([]), np.zeros(imp.BUCKETS, np.int64))).collect() == []


def test_long_words_do_not_slow_the_search_for_line_ends():
    assert imp.crossing_features(b"x" * 1_000_000 + b" y\n" + b"z" * 1_000_000).tolist() == [
        crc32(b"y " + b"z" * 1_000_000) % imp.BUCKETS]
