import random
import zlib

from quire.llm import language

# Made-up words of three invented languages.
PARTS = {"aa": ["th", "ing", "on", "er", "ed"], "bb": ["ción", "os", "que", "ado", "ll"], "cc": ["sch", "ung", "keit", "ö", "ge"]}


def invented(draw, name, words=40):
    return " ".join("".join(draw.choices(PARTS[name], k=draw.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_unreadable_texts(spark, tmp_path):
    draw = random.Random(1)
    rows = [(k, invented(draw, name), name) for k, name in enumerate(draw.choices(list(PARTS), [8, 1, 1], k=600))]
    truth = {k: name for k, _, name in rows}
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 34 !?", "bb"), (1003, invented(draw, "bb", 30000), None),
             (1004, "日本", None), (1005, "x", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in language.document_languages_job(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 4 == 2) and 0 <= r.score <= 1 for k, r in found.items())
    held = [k for k in truth if found[k].held_out]
    assert sum(found[k].lang_pred == truth[k] for k in held) >= 0.97 * len(held)
    assert [found[k].lang_pred for k in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert found[1004].lang_pred in PARTS and found[1005].lang_pred in PARTS


def test_nothing_to_learn_from_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some text", 0.5)], "doc_id long, text string, score double")
    training = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.predict_language(docs, training).collect()] == [(1, "some text", "und", 0.0)]
    assert language.predict_language(docs.limit(0), training).collect() == []
