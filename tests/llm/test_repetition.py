import random
import re
from collections import Counter

import numpy as np

from quire.llm import repetition as rep

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text):
    """The base measures, counted word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + step for k, w in enumerate(windows) if often[w] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_a_plain_count(documents):
    draw = random.Random(2)
    texts = [None, "", " ", "\n\n", "a", "é" * 9, "a b\n\na b\n a b\r\n#*|", "x y z x y z x y z"]
    texts += ["".join(draw.choices(["ab", "é", "%", " ", " ", "\n", "\t"], k=draw.randint(1, 300))) for _ in range(150)]
    texts += ["word " * 40000]
    found = {r.doc_id: tuple(r)[1:7] for r in rep.repetition_report(documents(list(enumerate(texts)))).collect()}
    assert found == {k: plain(text) for k, text in enumerate(texts)}


def test_verdict(documents):
    draw = random.Random(5)
    fresh = [f"w{draw.random()}" for _ in range(2000)]
    passage, line = " ".join(fresh[:60]), " ".join(fresh[100:112])
    texts = {1: " ".join(fresh), 2: f"{passage} {' '.join(fresh[100:900])} {passage}",
             3: f"{line} {' '.join(fresh[200:300])} {line}",
             4: " ".join([*fresh[:30], "x", *fresh[:30], *fresh[500:580]])}
    rows = {r.doc_id: r for r in rep.repetition_report(documents(list(texts.items()))).collect()}
    assert {k: r.kept for k, r in rows.items()} == {1: True, 2: False, 3: True, 4: False}
    assert not any(r.base_failed for r in rows.values())
    assert (rows[2].longest_repeat, rows[2].n_covered_words, rows[4].n_covered_words) == (60, 120, 60)


def test_longest_repeats_match_brute_force():
    draw = random.Random(3)

    def common(words, a, b):
        size = 0
        while max(a, b) + size < len(words) and words[a + size] == words[b + size]:
            size += 1
        return size

    for _ in range(60):
        texts = [[draw.choice("abc") for _ in range(draw.randint(0, 25))] for _ in range(4)]
        flat = np.array([ord(c) for text in texts for c in text], np.int64)
        found = rep.longest_repeats(flat, np.append(0, np.cumsum([len(text) for text in texts])))
        assert found.tolist() == [max((common(text, a, b) for b in range(len(text)) if a != b), default=0)
                                  for text in texts for a in range(len(text))]


def test_empty_table(documents):
    assert rep.repetition_report(documents([])).collect() == []
