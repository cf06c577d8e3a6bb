import random
import re

from quire.llm import prefix_join as pj


def brute_force(rows):
    sets = {}
    for key, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets[key] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    name = {key: key for key in sets}

    def root(key):
        while name[key] != key:
            key = name[key]
        return key

    keys = sorted(sets)
    for k, a in enumerate(keys):
        for b in keys[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def found(docs):
    rows = pj.near_duplicates(docs).collect()
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(out) == len(rows)
    return out


def test_components_match_brute_force(documents):
    draw = random.Random(7)
    words = [f"w{k}" for k in range(3000)]
    passage = draw.choices(words, k=60)
    texts = [None, "", " \n", "a", "A", "a b c d", "a B c d", "a b c d e", "é É x y z", "É É x y z"]
    for _ in range(40):
        base = draw.choices(words, k=draw.choice([8, 30, 120, 300]))
        base += passage if draw.random() < 0.4 else []
        for _ in range(draw.choice([1, 1, 2, 5, 25])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4, 8])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy[draw.choice([0, 0, 3, 20]):]))
    texts.append(" ".join(draw.choices(words, k=50000)))
    draw.shuffle(texts)
    rows = [(3 * k + 5, text) for k, text in enumerate(texts)]
    assert found(documents(rows)) == brute_force(rows)


def test_chain_of_links_and_many_near_copies(documents):
    draw = random.Random(8)
    base = [f"b{k}" for k in range(200)]
    rows = []
    for k in range(400):
        copy = list(base)
        copy[draw.randrange(200)] = f"x{k}"
        rows.append((1000 + k, " ".join(copy)))
    chain = [f"c{k}" for k in range(400)]
    rows += [(k, " ".join(chain[10 * k:10 * k + 150])) for k in range(20)]
    assert found(documents(rows)) == brute_force(rows)


def test_texts_that_share_the_same_shingles_but_too_few(documents):
    def text(word, new):
        return " ".join(new if k in (20, 50, 80) else f"{word}{k}" for k in range(104))

    # The pair has a similarity of 0.739; the trio's third text, without the three words, is linked to both others.
    rows = [(1, text("a", "x")), (2, text("a", "y")), (11, text("b", "x")), (12, text("b", "y")), (13, text("b", ""))]
    components = found(documents(rows))
    assert components == brute_force(rows)
    assert components == {1: (100, 1), 2: (100, 2), 11: (100, 11), 12: (100, 11), 13: (97, 11)}


def test_no_rows_and_no_words(documents):
    assert found(documents([])) == {}
    assert found(documents([(4, None), (2, "")])) == {4: (0, 4), 2: (0, 2)}
