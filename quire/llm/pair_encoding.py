"""Byte-pair encoding of whole partitions through an index of pair occurrences.

Instead of merging word by word, all distinct words of a batch lie in one array
of symbols, and an index maps each mergeable pair to every position where it
occurs.  Merge ranks are then applied in ascending order, each to all of its
positions at once; the pairs that arise beside a merge are entered under their
own ranks.  A word always sees its lowest-ranked pair merged first, so the ids
are those of the usual word-by-word procedure.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.texts import byte_letters, slices
from quire.sources.tables import scan_table

BATCH_BYTES = 12 << 20
CACHED_PIECES = 400_000
ENTERED_AT_ONCE = 1 << 18

_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECES = re.compile(r"[^ \t\n\r]+")


class PairMerger:
    """Merge rules as arrays: sorted pair keys with their ranks and results."""

    def __init__(self, rules: list[tuple[int, int, int]], n_symbols: int):
        """``rules`` are (left, right, merged) ids, best rank first."""
        left, right, self.merged = np.array(rules, np.int64).reshape(-1, 3).T
        self.left, self.right, self.n_symbols, self.none = left, right, n_symbols, len(rules)
        keys = left * n_symbols + right
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.rank_of], np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``none`` where no rule merges it."""
        keys = left.astype(np.int64) * self.n_symbols + right
        at = np.searchsorted(self.keys, keys)
        hit = self.keys[at] == keys
        return np.where(hit, np.append(self.rank_of, self.none)[np.where(hit, at, -1)], self.none)

    def merge(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words ``symbols[bounds[k]:bounds[k + 1]]``; the new symbols and bounds."""
        size = len(symbols)
        symbols = np.append(symbols.astype(np.int32), np.int32(-1))
        after = np.arange(1, size + 2, dtype=np.int32)
        before = np.arange(-1, size, dtype=np.int32)
        after[bounds[1:] - 1] = size
        before[bounds[:-1]] = size
        occurrences: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(positions: np.ndarray) -> None:
            ranks = self.ranks(symbols[positions], symbols[after[positions]])
            kept = ranks < self.none
            positions, ranks = positions[kept], ranks[kept]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, low, high in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in occurrences:
                    occurrences[rank] = []
                    heapq.heappush(active, rank)
                occurrences[rank].append(positions[low:high])

        first = np.flatnonzero(after[:size] < size).astype(np.int32)
        for low in range(0, len(first), ENTERED_AT_ONCE):
            enter(first[low:low + ENTERED_AT_ONCE])
        while active:
            rank = heapq.heappop(active)
            at = np.unique(np.concatenate(occurrences.pop(rank)))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                at = _every_other(at, after)
            gone = after[at]
            behind = after[gone]
            symbols[at], symbols[gone] = self.merged[rank], -1
            after[at] = behind
            before[behind] = at
            ahead = before[at]
            enter(np.concatenate([ahead[ahead < size], at[behind < size]]))
        left_over = symbols[:size] >= 0
        return symbols[:size][left_over], np.append(0, np.cumsum(left_over))[bounds]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of a symbol repeated in a row, the pairs that do not overlap, from the left."""
    fresh = np.append(True, after[at[:-1]] != at[1:])
    number = np.arange(len(at))
    return at[(number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0]


class PairEncoding:
    """A word-level byte-pair tokenizer read from its JSON file.

    Supports what such a file states here: a normaliser, a split pattern whose
    matches are the words, byte-level symbols, an end-of-word suffix and special
    tokens.  Distinct white-space separated pieces are encoded once and kept.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        split = stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.normalize, self.words = tokenizer.normalizer.normalize_str, regex.compile(split)
        vocabulary, suffix = stated["model"]["vocab"], stated["model"]["end_of_word_suffix"] or ""
        specials = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.specials = specials
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        pairs = [rule if isinstance(rule, list) else rule.split(" ") for rule in stated["model"]["merges"]]
        self.merger = PairMerger([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
                                 max([*vocabulary.values(), *specials.values()]) + 1)
        letters = byte_letters()
        self.inner = np.array([vocabulary[letter] for letter in letters])
        self.final = np.array([vocabulary[letter + suffix] for letter in letters])
        self.token = {number: f" {text}" for text, number in (vocabulary | specials).items()}
        self.ids: dict[str, bytes] = {"": b""}
        self.text: dict[str, str] = {"": ""}

    def learn(self, pieces: set[str]) -> None:
        """Encode ``pieces`` that are not known yet, all in one pair index."""
        if len(self.ids) > CACHED_PIECES:
            self.ids, self.text = {"": b""}, {"": ""}
        parts: dict[str, tuple[str | int, ...]] = {}
        words: dict[str, str] = {}  # each word once, however many pieces hold it
        for piece in pieces - self.ids.keys():
            found: list[str | int] = []
            for part in self.special.split(piece) if self.special and "<" in piece else [piece]:
                found += ([self.specials[part]] if part in self.specials else
                          [words.setdefault(word, word) for word in self.words.findall(self.normalize(part))])
            parts[piece] = tuple(found)
        encoded = dict(zip(words, self._encode_words(list(words))))
        while parts:
            piece, found = parts.popitem()
            ids = b"".join([encoded[x] if isinstance(x, str) else np.int32(x).tobytes() for x in found])
            self.ids[piece] = ids
            self.text[piece] = "".join(map(self.token.__getitem__, np.frombuffer(ids, np.int32).tolist()))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        raw = [word.encode() for word in words]
        bounds = np.append(0, np.cumsum([len(x) for x in raw]))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[bounds[1:] - 1] = self.final[data[bounds[1:] - 1]]
        symbols, bounds = self.merger.merge(symbols, bounds)
        packed, cuts = symbols.astype(np.int32).tobytes(), (4 * bounds).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]


_encodings: dict[str, PairEncoding] = {}


def _pieces(text: str) -> list[str]:
    return _PIECES.findall(text) if _SEPARATORS.search(text) else text.split()


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoding = _encodings.get(path) or _encodings.setdefault(path, PairEncoding(path))
    for batch in slices(batches, limit=BATCH_BYTES):
        found: set[str] = set()
        for text in batch.column("text"):
            found.update(_pieces(text.as_py() or ""))
        encoding.learn(found)
        for part in slices([batch]):
            ids, decoded = [], []
            for text in part.column("text").to_pylist():
                pieces = _pieces(text or "")
                ids.append(b"".join(map(encoding.ids.__getitem__, pieces)))
                decoded.append("".join(map(encoding.text.__getitem__, pieces))[1:])
            bounds = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(pa.array(bounds), values), pa.array(decoded, pa.string())],
                [*part.schema.names, "token_ids", "decoded"])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the tokens of these ids as text.

    ``tokenizer`` is a word-level byte-pair JSON file.  A null text counts as
    empty; both have no ids and an empty decoded text.  Columns of ``docs`` that
    already have these names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(lambda batches: _encode(batches, tokenizer),
                           f"{schema}, token_ids array<int>, decoded string")


def document_token_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_documents(scan_table(spark, root, "documents", ["doc_id", "text"]), tokenizer)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
