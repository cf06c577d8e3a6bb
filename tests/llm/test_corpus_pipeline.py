import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(1)
    fresh = [f"{a}{b}" for a in ("ta", "ri", "mo", "len") for b in ("qui", "sor", "da", "fi", "gu")]

    def text(extra=""):
        return " ".join(draw.choices(fresh, k=60)) + extra

    rows = [(k, text(" numptyta wazzockri" if k % 4 == 0 else ""), "xx", f"s{k % 3}", 1) for k in range(400)]
    labels = [(k, int(k % 4 == 0)) for k in range(400)]
    rows += [(1000 + k, rows[1][1], "xx", "s1", 1) for k in range(30)]
    rows += [(3000, rows[2][1], "xx", "s1", 1), (3000, rows[2][1], "xx", "s1", 1), (None, rows[3][1], "xx", "s1", 1)]
    rows += [(2000, "call 212-555-0100 " + text(), "xx", "s0", None), (2001, None, None, None, None), (2002, "", "xx", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.land(stage(spark, docs, str(tmp_path)), name)
        left[name] = docs.collect()
        assert docs.columns == columns
    kept = {r.doc_id for r in left["toxicity"]}
    assert sum(k in kept for k in range(0, 400, 4)) <= 5 and sum(k % 4 > 0 for k in kept if k is not None and k < 400) >= 290
    assert {r.doc_id for r in left["near_duplicates"]} == {k for k in kept if k is not None and not 1000 <= k < 1030 and k != 3000}
    assert len(left["near_duplicates"]) == len({r.doc_id for r in left["near_duplicates"]})
    assert not any("212-555-0100" in (r.text or "") for r in left["personal_data"])
    assert len(left["personal_data"]) == len(left["near_duplicates"])
    assert len(left["source_mix"]) > len(left["personal_data"])
    encoded = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert len(encoded) == len(left["source_mix"]) and all(len(r.token_ids) == r.n_tokens for r in encoded)
