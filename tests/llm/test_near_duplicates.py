import random
import re

from trailwatch.llm import components, near_duplicates
from trailwatch.llm.components import connected_components
from trailwatch.llm.near_duplicates import near_duplicate_groups
from trailwatch.operators.lineage import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    sets = {}
    for i, t in rows:
        w = tuple(WORD.findall((t or "").translate(FOLD)))
        sets[i] = {w[k: k + 5] for k in range(len(w) - 4)} if len(w) > 4 else {w} if w else set()
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_equals_brute_force(table):
    rng = random.Random(3)
    licence = " ".join(f"l{k}" for k in range(30))
    rows = []
    for base in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 6, 12, 40, 150, 400]))]
        for copy in range(rng.choice([1, 2, 5, 9])):
            text = list(words)
            for _ in range(rng.randrange(max(1, len(words) // 25 + 2))):
                text[rng.randrange(len(text))] = f"x{rng.randrange(9999)}"
            rows.append((len(rows) * 7 % 1000 - 300, " ".join(text).upper() if copy == 2 else " ".join(text) + (licence if base % 3 == 0 else "")))
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, rows[0][1]), (2004, "É é"), (2005, "é É")]
    got = near_duplicate_groups(table("doc_id long, text string, n long", [(*r, 1) for r in rows])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_a_large_group_of_varied_copies(table, monkeypatch):
    """Copies that differ in up to four words each are often too far from one another."""
    rng = random.Random(1)
    rows = []
    for k in range(200):
        text = [f"w{n}" for n in range(120)]
        for _ in range(rng.randrange(5)):
            text[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(text)))
    compared, linked = [], near_duplicates._linked
    monkeypatch.setattr(near_duplicates, "_linked", lambda pairs, *rest: (compared.append(pairs.count()), linked(pairs, *rest))[1])
    got = near_duplicate_groups(table("doc_id long, text string", rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert sum(compared) < 6 * len(rows)


def test_rows_without_an_id_and_empty_tables(table):
    got = near_duplicate_groups(table("doc_id long, text string", [(None, "a b"), (3, "a b"), (3, "a b"), (5, "A b")]))
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect() if r.doc_id) == [(3, 3), (3, 3), (5, 3)]
    assert near_duplicate_groups(table("doc_id long, text string", [])).count() == 0


def test_components_of_a_long_chain(table):
    chain = [(k, k + 1) for k in range(40)] + [(100, 90), (95, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(table("a long, b long", chain)).collect()}
    assert got == {**{k: 0 for k in range(41)}, 90: 90, 95: 90, 100: 90}


def test_unlike_sets_are_dropped_where_they_meet_the_central_one(table):
    keys = table("key long, id long", [(key, i) for key in range(3) for i in (1, 2, 3)])
    sets = table("id long, n long, sketch array<long>", [(1, 100, [-1] * 16), (2, 100, [0] * 16), (3, 100, [0] * 16)])
    pairs = near_duplicates._with_centres(keys, sets, table("node long, component long", []), 75)
    joins = [line for line in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line and "NOT (component" in line]
    assert joins and all("bit_count" in line for line in joins)
    assert [tuple(r) for r in pairs.collect()] == [(3, 2)]


def test_small_tables_are_stored_in_few_files(spark):
    """However many partitions a shuffle has, its few rows don't get a file each."""
    scattered = spark.range(1000).repartition(100)
    stored = materialize(scattered, "few_files", rows=1000)
    assert stored.count() == 1000 and len(stored.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_links_are_stored_in_few_files(spark, table, monkeypatch):
    stored = []
    monkeypatch.setattr(components, "materialize", lambda *rest: (stored.append(materialize(*rest)), stored[-1])[1])
    chain = table("a long, b long", [(k, k + 1) for k in range(300)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = components.connected_components(chain, 300).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 301 and {r.component for r in got} == {0}
    assert max(len(s.inputFiles()) for s in stored) <= spark.sparkContext.defaultParallelism
