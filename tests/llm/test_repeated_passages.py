import random
import re

from trailwatch.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    words = {i: WORD.findall(t or "") for i, t in rows}
    out = {}
    for i, own in words.items():
        earlier = {tuple(w[k: k + size]) for j, w in words.items() if j < i for k in range(len(w) - size + 1)}
        gone = {p for k in range(len(own) - size + 1) if tuple(own[k: k + size]) in earlier for p in range(k, k + size)}
        out[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return out


def test_equals_brute_force(table):
    rng = random.Random(5)
    passages = [" ".join(rng.choice(["über", "b", "c d", "e", "f"]) for _ in range(9)) for _ in range(4)]
    texts = [rng.choice(["\n", " ", "\t "]).join(rng.choice(passages + ["x y", "z", " q"]) for _ in range(rng.randrange(9)))
             for _ in range(60)]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (902, " \n "), (903, texts[20]), (904, "w " * 9000)]
    got = remove_repeated_passages(table("doc_id long, text string, removed int", [(*r, 1) for r in rows]), window_words=4).collect()
    want = brute_force(rows, 4)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, sum(x.end - x.start for x in r.removed), r.kept_text) == want[r.doc_id]
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_rows_without_an_id_and_empty_tables(table):
    text = "one two three four five"
    got = remove_repeated_passages(table("doc_id long, text string", [(None, text), (4, text), (4, text), (9, text)]), window_words=3)
    assert sorted((r.doc_id or 0, r.kept_text) for r in got.collect()) == [(0, text), (4, text), (4, text), (9, "")]
    assert remove_repeated_passages(table("doc_id long, text string", [])).count() == 0
