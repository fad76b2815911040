import hashlib
import os
import random
import zlib

import pytest

from trailwatch.llm.dataset_manifest import add_proofs, folded, proof_digest, row_digest, verified_documents
from trailwatch.tables import load


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_text(values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(level, run):
    """Root of a list of digests, and each leaf's siblings, (before, after) from the leaf up."""
    proofs, nodes_of = [[] for _ in level], [[k] for k in range(len(level))]
    while len(level) > 1:
        above, above_of = [], []
        for at in range(0, len(level), run):
            part = level[at: at + run]
            for k in range(len(part)):
                for leaf in nodes_of[at + k]:
                    proofs[leaf].append(("".join(part[:k]), "".join(part[k + 1:])))
            above.append(sha("".join(part)))
            above_of.append([leaf for own in nodes_of[at: at + run] for leaf in own])
        level, nodes_of = above, above_of
    return level[0], proofs


def brute_force(rows, run=2):
    """(id, group, leaf) -> (leaf, subroot, root, siblings from the leaf up), in the order of the leaves."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups]
    found = [climb([leaf for _, _, leaf in tree], run) for tree in trees]
    root, tops = climb([subroot for subroot, _ in found], run)
    return [(i, leaf, subroot, root, proof + top) for tree, (subroot, proofs), top in zip(trees, found, tops) for (i, _, leaf), proof in zip(tree, proofs)]


@pytest.mark.parametrize("run", [2, 3])
def test_proofs_equal_plain_trees(table, run):
    rng = random.Random(run)
    sizes = {None: 1, "": 2, "de": 3, "en": 150, "fr": 33, "Zz": 64, "é": 5}
    rows = [(rng.choice([None, *range(400)]), g, sha(str(rng.randrange(300)))) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:40]
    got = add_proofs(table("doc_id long, lang string, leaf string, root int", [(*r, 1) for r in rows]), run=run)
    assert got.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    got = got.withColumn("back", folded(got.leaf, got.proof)).collect()
    plain = lambda proof: tuple((bytes(r.before).hex(), bytes(r.after).hex()) for r in proof)
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r))
    assert order((r.doc_id, r.leaf, r.subroot, r.root, plain(r.proof)) for r in got) == order((*r[:4], tuple(r[4])) for r in brute_force(rows, run))
    assert all(r.back == r.root for r in got)


def test_one_row_and_none(table):
    one = add_proofs(table("doc_id long, lang string, leaf string", [(5, None, sha("x"))]))
    row = one.withColumn("siblings", proof_digest(one.proof)).first()
    assert (row.subroot, row.root, row.proof, row.siblings) == (sha("x"), sha("x"), [], sha(""))
    assert add_proofs(table("doc_id long, lang string, leaf string", [])).count() == 0


def test_rows_are_never_written_alike(table):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "é"), (None, None)]
    df = table("a string, b string", rows)
    got = {(r.a, r.b): r.h for r in df.select("a", "b", row_digest(df.a, df.b).alias("h")).collect()}
    assert got == {r: sha(row_text(r)) for r in rows} and len(set(got.values())) == len(rows)


def test_sample_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = load(spark, folder, "documents").collect()
    leaf = {r.doc_id: sha(row_text([r.doc_id, r.source, r.lang, r.n_chars, r.text])) for r in docs}
    want = {i: (leaf, subroot, root, sha("".join(b + a for b, a in proof))) for i, leaf, subroot, root, proof in brute_force([(r.doc_id, r.lang, leaf[r.doc_id]) for r in docs])}
    changed = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None}
    got = verified_documents(spark, folder).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want and changed
    assert all(r.verified == (r.folded_root == r.root) == (r.doc_id not in changed) for r in got)
