"""Quality rules on text that repeats itself, found with suffix arrays.

The words of a text are sorted by the text that follows them.  Neighbours in that
order share the longest common prefixes, so the longest passage that starts at a
word and occurs elsewhere in the text too is the larger of its two neighbouring
prefixes.  Where the word before does not start a longer one, the passage is
maximal.  A text is rejected when maximal repeats of ``MIN_REPEAT`` words or more
cover too much of it, or when one of them is too long.

A batch of texts is one array with texts kept apart by their bounds.  The order is
found by prefix doubling: sort by one word, then by two, four and so on; words
whose order is settled leave the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.texts import SubstringHashes, mix, slices, text_bytes, word_spans
from quire.sources.tables import scan_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
MIN_REPEAT = 20
MAX_COVERED = 0.2
MAX_REPEAT = 50

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive bounds."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]


def _owners(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one span."""
    edges = np.bincount(starts, minlength=size + 1)[:size + 1]
    return np.cumsum(edges - np.bincount(starts + lengths, minlength=size + 1)[:size + 1])[:size] > 0


def _window_starts(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Starts of the ``window``-word passages that occur twice or more in their text."""
    owner = _owners(bounds)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= bounds[1:][owner]) if len(hashes) else owner
    passages = mix(owner[starts].astype(np.uint64))
    for step in range(window):
        passages = mix(passages ^ hashes[starts + step])
    order = np.argsort(passages)
    equal = passages[order[1:]] == passages[order[:-1]]
    return starts[order[np.append(equal, False) | np.append(False, equal)[:len(order)]]] if len(order) else starts


def longest_repeats(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each word, the longest passage from there that also occurs elsewhere in its text.

    Any numbers may stand for the words, as long as equal words have equal ones.
    """
    size, owner = len(words), _owners(bounds)
    if not size:
        return np.zeros(0, np.int64)
    end = bounds[1:][owner]
    order = np.lexsort((words, owner))
    fresh = np.append(True, (words[order[1:]] != words[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]]))
    rank = np.empty(size, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tables, length = [], 1
    while True:
        tables.append(rank)
        places = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
        if not len(places):
            break
        # Only words that still share a rank are sorted again, each within its rank.
        open_, before = order[places], rank[order[places]]
        onward = np.where(open_ + length < end[open_], rank[np.minimum(open_ + length, size - 1)], -1)
        within = np.lexsort((onward, before))
        order[places] = open_[within]
        onward, before = onward[within], before[within]
        fresh[places[1:]] |= onward[1:] != onward[:-1]
        rank = rank.copy()
        starts = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
        rank[order[places]] = starts[places]
        length *= 2
    first, second = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for step in range(len(tables) - 1, -1, -1):
        a, b = first + common, second + common
        inside = (a < end[first]) & (b < end[second])
        table = tables[step]
        common += (inside & (table[np.minimum(a, size - 1)] == table[np.minimum(b, size - 1)])) << step
    longest = np.zeros(size, np.int64)
    longest[first] = common
    longest[second] = np.maximum(longest[second], common)
    return longest


def repeated_spans(hashes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every maximal repeat of at least ``least`` words."""
    found = np.unique(_owners(bounds)[_window_starts(hashes, bounds, least)])  # other texts have none
    sizes = np.diff(bounds)[found]
    inner = np.append(0, np.cumsum(sizes))
    places = np.repeat(bounds[found] - inner[:-1], sizes) + np.arange(inner[-1])
    longest = longest_repeats(hashes[places], inner)
    maximal = longest >= least
    maximal[1:] &= longest[:-1] != longest[1:] + 1
    return places[maximal], longest[maximal]


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def measure(column: pa.Array, least: int = MIN_REPEAT) -> dict[str, np.ndarray]:
    """The measures of every text of a column; null counts as empty."""
    data, bytes_of = text_bytes(column)
    starts, ends, bounds = word_spans(data, bytes_of)
    substrings = SubstringHashes(data)
    hashes = substrings.of(starts, ends)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bytes_of[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(data) else line_ends
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = np.searchsorted(bytes_of, line_starts, side="right") - 1
    lines = mix(substrings.of(line_starts, line_ends) ^ mix(line_owner.astype(np.uint64)))
    _, once = np.unique(lines, return_index=True)
    again = np.ones(len(lines), np.int64)
    again[once] = 0

    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    window_starts = _window_starts(hashes, bounds, WINDOW)
    repeats, lengths = repeated_spans(hashes, bounds, least)
    longest = np.zeros(len(column), np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, repeats, side="right") - 1, lengths)
    return dict(zip(MEASURES, [
        np.diff(bounds), _sums(letters[ends] - letters[starts], bounds), _sums(_SYMBOL[data], bytes_of),
        np.bincount(line_owner, again, len(column)).astype(np.int64),
        _sums(_covered(window_starts, np.full(len(window_starts), WINDOW), len(starts)), bounds),
        _sums(_covered(repeats, lengths, len(starts)), bounds), longest]))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = measure(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed`` marks texts of under ``MIN_WORDS`` words and those where
    three-word windows that occur twice or more hold over
    ``MAX_REPEATED_PERCENT`` percent of the words.  ``kept`` also needs maximal
    repeats of ``MIN_REPEAT`` words or more to cover at most ``MAX_COVERED`` of
    the words, none of them longer than ``MAX_REPEAT``; a repeated line or phrase
    is no fault, repeated paragraphs are.  Null and empty texts have no words and
    fail.
    """
    columns = ", ".join(f"{name} long" for name in MEASURES)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    verdict = (F.col("n_covered_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_REPEAT)
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, f"doc_id long, {columns}")
            .select("doc_id", *MEASURES[:5], base_failed.alias("base_failed"), (~base_failed & verdict).alias("kept"),
                    *MEASURES[5:]))


def repetition_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdicts for every document."""
    return repetition_report(scan_table(spark, root, "documents", ["doc_id", "text"]))
