import os

import pytest

from quire.llm import token_counts as tc

TEXTS = ["Hello world", "", None, " ", "   ", "a ", " a  b \n c\t　d", "▁already ▁▁ marked▁", "<s>in</s> <unk> <0x41>",
         "été ﬁ Å\x00\x1c日本語🙂", "x" * 5000, "antidisestablishmentarianism   " * 300, "line\n\nline\r\n", "Hello world"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def test_counts_match_the_library(documents, path, library):
    docs = documents([(k, text, "kept") for k, text in enumerate(TEXTS)]).withColumnRenamed("source", "n_tokens")
    rows = tc.count_tokens(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.n_tokens == len(library.encode(TEXTS[row.doc_id] or "")), repr(TEXTS[row.doc_id])


def test_long_texts_are_cut_only_where_nothing_merges(path, library, monkeypatch):
    monkeypatch.setattr(tc, "PART", 7)
    counter = tc.TokenCounter(path)
    for text in filter(None, TEXTS):
        parts = list(tc._parts(text))
        assert "".join(parts) == " " + text.replace(tc.MARK, " ")
        assert sum(counter.count(parts)) == len(library.encode(text))


def test_only_proved_pieces_count_without_merging(path, library):
    counter = tc.TokenCounter(path)
    assert len(counter.whole) > 10_000
    for piece in [" the", " a", "  "]:
        assert counter.whole[piece] == len(library.encode(piece[1:])) == 1
    assert " xylophonist" not in counter.whole


def test_limit_empty_table_and_missing_keys(spark, documents, tmp_path):
    documents([(1, "word " * 5), (None, "two words"), (1, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {(r.doc_id, r.n_bytes): r for r in tc.document_token_counts_job(spark, str(tmp_path), limit=5).collect()}
    assert [(rows[key].n_tokens, rows[key].over_limit) for key in [(1, 25), (None, 9), (1, 0)]] == [
        (6, True), (2, False), (0, False)]
    documents([]).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert tc.document_token_counts_job(spark, str(tmp_path / "none")).collect() == []
