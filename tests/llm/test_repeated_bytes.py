import random

from quire.llm import repeated_bytes as rb


def brute_force(rows):
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for start in range(len(data) - 99):
            string = data[start:start + 100]
            if string in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(string)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[key] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def found(docs):
    rows = rb.without_repeated_bytes(docs).collect()
    assert len(rows) == len({r.doc_id for r in rows})
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}


def test_matches_brute_force(documents):
    draw = random.Random(3)

    def fresh(size):
        return "".join(draw.choices("abcdefgh é", k=size))

    passages = [fresh(draw.choice([60, 99, 100, 101, 130, 400])) for _ in range(12)]
    texts = [None, "", "x", "a" * 99, "a" * 100, "a" * 101, "ab" * 400, "a" * 5000, fresh(100), fresh(60000)]
    for _ in range(150):
        texts.append("".join(draw.choice([fresh(draw.randint(0, 200)), draw.choice(passages)]) for _ in range(draw.randint(1, 6))))
    texts += [texts[-1], texts[-2][5:-5], texts[9][1000:3000]] + [passages[0] + passages[5]] * 50
    draw.shuffle(texts)
    rows = [(2 * k - 40, text) for k, text in enumerate(texts)]
    assert found(documents(rows)) == brute_force(rows)


def test_frequent_line_in_many_contexts(documents):
    draw = random.Random(4)
    line = "".join(draw.choices("abcdefgh ", k=98))
    rows = [(k, "".join(draw.choices("abcd", k=80)) + draw.choice("xy") + line + draw.choice("xy")
             + "".join(draw.choices("abcd", k=80))) for k in range(300)]
    assert found(documents(rows)) == brute_force(rows)


def test_repeated_rows_and_no_rows(documents):
    text = "".join(random.Random(5).choices("abcdefgh ", k=300))
    rows = rb.without_repeated_bytes(documents([(1, text), (1, text), (2, text), (None, text)])).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 0), (1, 0), (2, 300)]
    assert found(documents([])) == {}
