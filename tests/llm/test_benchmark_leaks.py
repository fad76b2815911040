import random
import re

from trailwatch.llm.benchmark_leaks import find_contamination, find_passages

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def brute_force(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k: k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at: at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_equals_brute_force(table):
    rng = random.Random(4)
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choice(["a", "B", "é", "É", "c1", "D"]) for _ in range(n))
    items = [(k, text(rng.choice([1, 2, 3, 8, 15]) if k > 3 else 9)) for k in range(14)] + [(20, None), (21, "?!"), (22, "Zürich a b c")]
    docs = [(k, text(rng.randrange(40)), 1) for k in range(150)] + [(500, None, 1), (501, "", 1), (502, items[5][1], 1), (503, "a b, zürich A b c! a", 1)]
    got = find_contamination(table("doc_id long, text string, items int", docs), table("item_id long, text string", items), window_words=4).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {k: brute_force(t, items, 4) for k, t, _ in docs}


def test_words_near_each_other(table):
    docs = table("id long, text string", [(1, "x one y two three z"), (2, "one far far far far far two three"), (3, "one two three")])
    items = table("item string, text string", [("i", "one two three")])
    found = lambda **how: sorted(r.id for r in find_passages(docs, items, 3, **how).select("id").distinct().collect())
    assert found() == [3] and found(near=2) == [1, 3]


def test_rows_without_an_id_and_empty_tables(table):
    items = table("item_id long, text string", [(1, "a b")])
    got = find_contamination(table("doc_id long, text string", [(None, "a b"), (2, "a b"), (2, "a b c")]), items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == [(0, 2, 0), (2, 2, 2), (2, 3, 2)]
    assert find_contamination(table("doc_id long, text string", []), items).count() == 0
    assert find_contamination(table("doc_id long, text string", [(2, "a b")]), table("item_id long, text string", [])).first().n_hit == 0
