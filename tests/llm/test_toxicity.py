import os
import random

from trailwatch.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from trailwatch.tables import load


def test_learns_from_positives_and_unlabelled(table):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    text = lambda bad: " ".join([rng.choice(words) for _ in range(40)] + ["Vile,"] * bad)
    docs = [(k, text(k % 5 == 0), 1) for k in range(1500)] + [(9000, None, 1), (None, "vile", 1)]
    # Made-up labels: half of the documents have one.
    labels = [(k, int(k % 5 == 0)) for k in range(0, 1500, 2)] + [(9000, 1), (None, 1), (3, None)]
    model = fit_toxicity(table("doc_id long, text string, score int", docs), table("doc_id long, toxic int", labels))
    rows = [(1, "such a vile text", 1), (2, "such a text", 1), (3, None, 1), (4, "", 1), (5, "fine " * 50_000 + "VILE", 1)]
    got = {r.doc_id: r.score for r in score_toxicity(table("doc_id long, text string, score int", rows), model).collect()}
    assert got[1] > 0.5 and got[5] > 0.5 and max(got[2], got[3], got[4]) < 0.2


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = document_toxicity(spark, folder).where("held_out").join(load(spark, folder, "labels"), "doc_id").collect()
    flagged = [r for r in got if r.predicted]
    assert len(flagged) > 0.01 * len(got) and sum(r.toxic for r in flagged) > 0.75 * len(flagged)


def test_empty_tables(table):
    model = fit_toxicity(table("doc_id long, text string", []), table("doc_id long, toxic int", []))
    assert score_toxicity(table("doc_id long, text string", [(1, "x")]), model).first().score < 0.5
