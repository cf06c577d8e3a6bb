from collections import Counter

from quire.plans import spelling
from quire.sources import tables

ANSWERS = "fav_genres string, games_played string"


def edits(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def brute_force(rows, min_share=0.05):
    found = set()
    for k, question in enumerate(spelling.QUESTIONS):
        cells = [row[k] for row in rows if row[k] is not None]
        pieces = [piece.strip(" \t\r\n") for cell in cells for piece in cell.replace("�", "").lower().split(",")]
        counts = Counter(piece for piece in pieces if piece)
        known = {token: n for token, n in counts.items() if n / len(cells) >= min_share}
        for token, n in counts.items():
            near = [(edits(token, to), -m, to) for to, m in known.items()]
            if token not in known and near and min(near)[0] <= len(token) // 3:
                best = min(near)
                found.add((question, token, n, best[2], -best[1], best[0]))
    return found


def test_matches_brute_force(spark, root):
    df = tables.responses(spark, root).select(*spelling.QUESTIONS)
    found = [tuple(r) for r in spelling.answer_spelling_repairs(df).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force([tuple(r) for r in df.collect()])


def test_ties_limits_and_odd_answers(spark):
    rows = [("Strategy, RPG", "Gothic")] * 10 + [("rpg,action", "Ölpest")] * 5 + [("aktion, Strategies,, rpo", "gothik�"), (None, None),
            ("", " , "), ("rp", "olpesd, zzzzzz"), ("bacd, aacd", None)] + [("aacc,bbcd", None)] * 4
    df = spark.createDataFrame(rows, ANSWERS)
    found = {(r.question, r.token): (r.repair, r.edits) for r in spelling.answer_spelling_repairs(df, min_share=0.12).collect()}
    assert found == {("fav_genres", "aktion"): ("action", 1), ("fav_genres", "strategies"): ("strategy", 3),
                     ("fav_genres", "rpo"): ("rpg", 1), ("fav_genres", "aacd"): ("aacc", 1), ("fav_genres", "bacd"): ("bbcd", 1),
                     ("games_played", "gothik"): ("gothic", 1), ("games_played", "olpesd"): ("ölpest", 2)}
    assert {tuple(r) for r in spelling.answer_spelling_repairs(df, min_share=0.12).collect()} == brute_force(rows, 0.12)
    assert spelling.answer_spelling_repairs(spark.createDataFrame([], ANSWERS)).collect() == []
