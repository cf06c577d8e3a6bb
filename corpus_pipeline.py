"""Turns raw documents into token ids for training a language model.

The stages drop toxic documents, keep one of each group of near duplicates, put
personal data under pseudonyms, mix the sources to their target weights and encode
the texts.  Each takes the documents that its predecessor left and the folder of
tables; each result is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.mixing import mix_documents
from quire.llm.pair_encoding import encode_documents
from quire.llm.prefix_join import near_duplicates
from quire.llm.pseudonyms import pseudonym_key, pseudonymize_documents
from quire.llm.toxicity import score_toxicity
from quire.sources.landing import land
from quire.sources.tables import scan_table


BATCH_BYTES = 8 << 20


def _send_small_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of about ``BATCH_BYTES``.

    Spark's own bound is 64 MB, and an executor holds several batches for each core: in
    Arrow's buffers, in the socket and in the worker.  The setting stays for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half, learned from the table of labels."""
    _send_small_batches(spark)
    labels = scan_table(spark, root, "labels", ["doc_id", "toxic"])
    return score_toxicity(docs, labels, "_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, and all others.

    Documents are told apart by their place in the files, so copies go even where they
    share a key or have none.  Documents without words are no copies of each other.
    """
    _send_small_batches(spark)
    placed = docs.withColumn("_place", F.monotonically_increasing_id())
    repeats = (near_duplicates(placed.select(F.col("_place").alias("doc_id"), "text")).where("doc_id != component_id")
               .select(F.col("doc_id").alias("_place")))
    return placed.join(repeats, "_place", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The key comes from the setting ``spark.quire.pseudonym.key``; without it, a random one
    serves for this run.
    """
    return pseudonymize_documents(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    _send_small_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (encode_documents(docs, tokenizer)
            .select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = scan_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, root), name)
    return docs
