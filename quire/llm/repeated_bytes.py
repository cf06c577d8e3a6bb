"""Remove passages that stood somewhere before, to the byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier in
the corpus.  Equal strings are told by their hashes, first of half the length and then
of the whole, and positions whose shorter string is unique leave before the longer one.

Hashing every position would send many times the corpus, so the first length looks at
anchors only.  The anchor of a string is the place in its first half where the hash
of the next few bytes is lowest.  It depends on nothing but the string, so equal
strings have equal anchors, and neighbouring strings share one: a run.

1. Anchors are ranked by the ``HALF`` bytes that follow.  Where these are unique, so
   is every string of the run.
2. Runs are ranked by all their bytes.  A run that stood before is settled as a whole,
   which covers the inside of copied passages.
3. What is left lies at the edges of copies.  There every string is ranked by itself,
   and only the first of each rank stays.

Ranks are 64-bit hashes of the bytes, so they need no numbering.  The first two steps
work on packed arrays, dealt by hash; what is frequent within a slice of texts goes
straight to the third step, so that no frequent passage makes a bucket large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.landing import land
from quire.llm.texts import SubstringHashes, mix, slices, text_bytes
from quire.sources.tables import scan_table

LENGTH = 100
HALF = 50
GRAM = 8
SLICE = 8 << 20
FREQUENT = 32
BUCKET_BYTES = 4 << 20

SETTLED, OPEN, FIRST = 0, 1, 2
_MARKS = "doc_id long, start int, stop int, kind int"


def runs(data: np.ndarray, bounds: np.ndarray, hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor and the first and last start of each run of ``LENGTH``-byte strings."""
    span, size = LENGTH - HALF + 1, len(data)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.arange(max(0, size - LENGTH + 1))
    starts = starts[owner[starts] == owner[starts + LENGTH - 1]] if len(starts) else starts
    if not len(starts):
        return starts, starts, starts
    low = np.uint64((1 << max(1, size.bit_length())) - 1)
    grams = np.full(-(-size // span) * span, np.iinfo(np.uint64).max)
    at = np.arange(size - GRAM + 1)
    grams[at] = (hashes.of(at, at + GRAM) & ~low) | at.astype(np.uint64)
    blocks = grams.reshape(-1, span)  # the lowest of any ``span`` in a row from two running minima
    onward = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    anchor = (np.minimum(back[starts], onward[starts + span - 1]) & low).astype(np.int64)
    fresh = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return anchor[fresh], starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1]


def _classes(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by ``keys``, first key first, and where the first two change in it."""
    order = np.lexsort(keys[::-1])
    change = np.ones(len(order), bool)
    change[1:] = (keys[0][order[1:]] != keys[0][order[:-1]]) | (keys[1][order[1:]] != keys[1][order[:-1]])
    return order, change


def _ranked(half: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray):
    """Which runs come first with their bytes, which stood before, and how many kinds share an anchor's rank."""
    order, change = _classes(half, whole, doc, start)
    leader = np.maximum.accumulate(np.where(change, np.arange(len(order)), 0))
    first, before = np.zeros(len(order), bool), np.zeros(len(order), bool)
    first[order] = change
    # Rows that repeat a key stand at the same place, not before each other.
    before[order] = (doc[order] != doc[order[leader]]) | (start[order] != start[order[leader]])
    _, place = np.unique(half, return_inverse=True)
    return first, before, np.bincount(place, first)[place] if len(half) else half


_FIELDS = {"half": "<u8", "whole": "<u8", "doc": "<i8", "start": "<i4", "stop": "<i4"}
_SENT = ", ".join(["bucket int", *(f"{name} binary" for name in _FIELDS), "frequent binary",
                   "known_doc binary", "known_start binary", "known_stop binary", "known_kind binary"])


def _send(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """For each slice and bucket the runs to rank there, and those whose kind is known already."""
    for batch in slices(batches, limit=SLICE):
        parts = []
        for part in slices([batch]):
            data, bounds = text_bytes(part.column("text"))
            hashes = SubstringHashes(data)
            anchor, start, stop = runs(data, bounds, hashes)
            number = np.searchsorted(bounds, start, side="right") - 1
            whole = mix(hashes.of(start, stop + LENGTH) + ((anchor - start) * 128 + stop - anchor).astype(np.uint64))
            doc = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            parts.append((hashes.of(anchor, anchor + HALF), whole, doc[number], (start - bounds[number]).astype(np.int32),
                          (stop - bounds[number]).astype(np.int32)))
        half, whole, doc, start, stop = columns = [np.concatenate(column) for column in zip(*parts)]
        first, before, kinds = _ranked(half, whole, doc, start)
        frequent = first & (kinds >= FREQUENT)
        known = before | frequent
        sent = np.flatnonzero(first & ~frequent)
        sent = sent[np.argsort(half[sent], kind="stable")]
        marked = np.unique(half[frequent])
        edges = (np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        cuts = [0, *np.searchsorted(half[sent], edges).tolist(), len(sent)]
        marks = [0, *np.searchsorted(marked, edges).tolist(), len(marked)]
        # Known runs only pass through, so they are dealt evenly.
        shares = np.linspace(0, known.sum(), (1 << bits) + 1).astype(int)
        known = np.flatnonzero(known)
        rows = []
        for bucket in range(1 << bits):
            own = sent[cuts[bucket]:cuts[bucket + 1]]
            passing = known[shares[bucket]:shares[bucket + 1]]
            rows.append([bucket, *(column[own].tobytes() for column in columns),
                         marked[marks[bucket]:marks[bucket + 1]].tobytes(), doc[passing].tobytes(), start[passing].tobytes(),
                         stop[passing].tobytes(), np.where(before[passing], SETTLED, OPEN).astype(np.int32).tobytes()])
        names = [part.split()[0] for part in _SENT.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary() if k else pa.int32())
                                          for k, values in enumerate(zip(*rows))], names)


def _rank(table: pa.Table) -> pa.Table:
    """Settle the runs of a bucket that stood before, and drop those that are unique."""
    def joined(name: str, kind: str) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)

    half, whole, doc, start, stop = (joined(name, kind) for name, kind in _FIELDS.items())
    first, before, kinds = _ranked(half, whole, doc, start)
    open_ = first & ((kinds > 1) | np.isin(half, joined("frequent", "<u8")))
    kept = before | open_
    return pa.table({
        "doc_id": np.append(joined("known_doc", "<i8"), doc[kept]),
        "start": np.append(joined("known_start", "<i4"), start[kept]),
        "stop": np.append(joined("known_stop", "<i4"), stop[kept]),
        "kind": np.append(joined("known_kind", "<i4"), np.where(before[kept], SETTLED, OPEN).astype(np.int32))})


def _by_document(marks: DataFrame) -> DataFrame:
    """Each document's marks, packed into one number each: start, starts that follow it (below 128) and kind."""
    packed = (F.col("start").cast("long") * 128 + F.col("stop") - F.col("start")) * 4 + F.col("kind")
    return marks.groupBy("doc_id").agg(F.collect_list(packed).alias("marks"))


def _marked_starts(column: pa.Array, bounds: np.ndarray, kind: int) -> np.ndarray:
    """The places in a slice's bytes of all string starts marked with ``kind``."""
    number = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False))
    marks = column.flatten().to_numpy()
    own = marks & 3 == kind
    marks = marks[own] >> 2
    start, size = bounds[number[own]] + (marks >> 7), (marks & 127) + 1
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank and place of every string of the open runs."""
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        at = _marked_starts(batch.column("marks"), bounds, OPEN)
        number = np.searchsorted(bounds, at, side="right") - 1
        hashes = SubstringHashes(data)
        ranks = mix(hashes.of(at, at + HALF) + mix(hashes.of(at + HALF, at + LENGTH)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ranks.view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[number]),
             pa.array((at - bounds[number]).astype(np.int32))], ["rank", "doc_id", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked strings from each text."""
    for batch in slices(batches):
        data, bounds = text_bytes(batch.column("text"))
        repeated = np.zeros(len(data) + 1, np.int64)
        for kind, value in ((OPEN, 1), (FIRST, 0), (SETTLED, 1)):
            repeated[_marked_starts(batch.column("marks"), bounds, kind)] = value
        total = np.append(np.zeros(LENGTH, np.int64), np.cumsum(repeated[:-1]))
        gone = total[LENGTH:] > total[:-LENGTH]
        removed = np.append(0, np.cumsum(gone))
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
        spans = np.append(0, np.cumsum(opens))
        kept, left = data[~gone].tobytes(), bounds - removed[bounds]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(removed[bounds])),
             pa.array(np.diff(spans[bounds])), pa.array([kept[a:b] for a, b in zip(left, left[1:])], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` with a key.

    ``kept`` holds the remaining bytes, which may begin or end within a character.
    Null texts count as empty.  Order is by key, then by place; rows that repeat a
    key count as one and the same place.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, max(6, int(size // BUCKET_BYTES).bit_length()))
    marks = land(docs.mapInArrow(lambda batches: _send(batches, bits), _SENT)
                 .groupBy("bucket").applyInArrow(_rank, _MARKS), "runs")
    strings = (docs.join(_by_document(marks.where(F.col("kind") == OPEN)), "doc_id").select("doc_id", "text", "marks")
               .mapInArrow(_strings, "rank long, doc_id long, start int"))
    firsts = (strings.groupBy("rank").agg(F.min(F.struct("doc_id", "start")).alias("at"))
              .select("at.doc_id", "at.start", F.col("at.start").alias("stop"), F.lit(FIRST).alias("kind")))
    return (docs.join(_by_document(marks.unionByName(firsts)), "doc_id", "left").select("doc_id", "text", "marks")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that stood before."""
    found = without_repeated_bytes(scan_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
