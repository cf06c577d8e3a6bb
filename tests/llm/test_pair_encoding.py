import hashlib
import os

import pytest

from quire.llm import pair_encoding as pe

TEXTS = ["The cat sat, didn't it?", "", None, "a  b\tc\n\nd ", "aaaa aaaaa aaaaaaaaaaa!!!!", "ΑΣ ΣΑΣ. İstanbul ﬁ",
         "été 12345 ½ x²", "one\x1ctwo\x85three", "<|startoftext|>in<|endoftext|> <|ENDOFTEXT|>", "日本語 🙂🙂",
         "antidisestablishmentarianism " * 2000, "The cat sat, didn't it?"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_library(documents, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    docs = documents([(k, text, "s") for k, text in enumerate(TEXTS)]).withColumnRenamed("source", "decoded")
    rows = pe.encode_documents(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_digests(spark, documents, path, tmp_path):
    documents([(1, "The cat"), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in pe.document_token_digests_job(spark, str(tmp_path)).collect()}
    assert found[2].n_tokens == 0 and found[2].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[1].n_tokens == 2 and found[1].decoded_sha256 == hashlib.sha256(b"the</w> cat</w>").hexdigest()


def test_empty_table(documents, path):
    assert pe.encode_documents(documents([]), path).collect() == []


def test_repeated_symbol_merges_from_the_left():
    merger = pe.PairMerger([(0, 0, 1), (1, 1, 2)], 3)
    import numpy as np

    symbols, bounds = merger.merge(np.zeros(12, int), np.array([0, 3, 7, 12]))
    assert symbols.tolist() == [1, 0, 2, 2, 0] and bounds.tolist() == [0, 2, 3, 5]
