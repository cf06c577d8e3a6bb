"""Token counts of texts without encoding most of them.

A piece tokenizer marks every space, and no entry of its vocabulary holds a mark
behind another character.  So nothing merges across the start of a run of spaces,
and texts are cut there.  Which vocabulary strings encode to one token when they
stand alone is proved before any text is read, by encoding the vocabulary itself.
A piece that is such a string counts as one token without further work; only the
others go through the tokenizer's merges, each distinct one once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.texts import slices
from quire.sources.tables import scan_table

MARK = "▁"
CACHED_PIECES = 500_000
CACHED_LENGTH = 64
PART = 1 << 20

_PIECE = re.compile(" +[^ ]*")
_RUN_START = re.compile("(?<! ) ")
_PROBE = "Ab  ﬁ Å\t① "


def whole_tokens(processor) -> dict[str, int]:
    """The pieces that the tokenizer keeps whole, each with its one token."""
    entries = [processor.id_to_piece(k) for k in range(processor.get_piece_size())
               if not (processor.is_control(k) or processor.is_unknown(k) or processor.is_byte(k))]
    if any(MARK in entry.lstrip(MARK) for entry in entries) or processor.normalize(_PROBE) != MARK + _PROBE.replace(" ", MARK):
        raise ValueError("texts can be cut at spaces only for tokenizers that keep texts as they are "
                         "and have no entry with a space behind another character")
    opening = [entry.replace(MARK, " ") for entry in entries if entry.startswith(MARK) and entry != MARK]
    alone = processor.encode([piece[1:] for piece in opening], num_threads=1)
    return {piece: 1 for piece, ids in zip(opening, alone) if len(ids) == 1}


class TokenCounter:
    """Counts tokens as the sentencepiece model at ``path`` gives them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        self.whole = whole_tokens(self.processor)
        self.whole[" "] = len(self.processor.encode("\n ")) - len(self.processor.encode("\n"))
        self.known = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, which may not be longer than one slice each."""
        if len(self.known) > CACHED_PIECES:
            self.known = dict(self.whole)
        cut = [_PIECE.findall(text) for text in texts]
        fresh = list(set().union(*cut).difference(self.known))
        # The tokenizer puts the first space there itself.
        counts = dict(zip(fresh, map(len, self.processor.encode([piece[1:] for piece in fresh], num_threads=1))))
        self.known.update(counts)
        totals = [sum(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in fresh:
            if len(piece) > CACHED_LENGTH:
                del self.known[piece]
        return totals


def _parts(text: str) -> Iterator[str]:
    """The text as the tokenizer sees it, cut into bounded parts where a run of spaces starts."""
    text = " " + text.replace(MARK, " ") if text else ""
    low = 0
    while low < len(text):
        end = _RUN_START.search(text, low + PART)
        high = end.start() if end else len(text)
        yield text[low:high]
        low = high


_counters: dict[str, TokenCounter] = {}


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    if path not in _counters:
        _counters[path] = TokenCounter(path)
    for batch in slices(batches):
        totals = np.zeros(batch.num_rows, np.int64)
        short: list[tuple[int, str]] = []
        for row, text in enumerate(batch.column("text").to_pylist()):
            parts = _parts(text or "")
            if len(text or "") <= PART:
                short.extend((row, part) for part in parts)
            else:
                totals[row] = sum(_counters[path].count([part])[0] for part in parts)
        totals[[row for row, _ in short]] = _counters[path].count([part for _, part in short])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals)], [*batch.schema.names, "n_tokens"])


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text under the sentencepiece file ``model``.

    No begin or end tokens are counted, and names of special tokens in a text are
    ordinary text.  A null text counts as empty, with no tokens.  A column of
    ``docs`` named ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _count(batches, model), f"{schema}, n_tokens long")


def document_token_counts_job(spark: SparkSession, root: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(scan_table(spark, root, "documents", ["doc_id", "text"]), model)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
