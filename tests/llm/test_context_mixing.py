import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from trailwatch.llm.context_mixing import MixingModel, _tokens_by_part, document_likelihood, score_texts
from trailwatch.llm.running_text import END_HASH, RunningTextModel, Tokens, count_bits, numbered, table_slots
from trailwatch.llm.tasks import mean_weights, unpacked
from trailwatch.llm.word_arrays import words_by_slice
from trailwatch.tables import load

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_base_score_equals_brute_force(table):
    rng = random.Random(2)
    docs = [(k, " ".join(rng.choice(["The", "the", "É", "é", "cat\n", f"w{rng.randrange(90)}"]) for _ in range(rng.randrange(30))), rng.random() < 0.7, 1) for k in range(300)]
    docs += [(900, None, True, 1), (901, "", False, 1), (902, "new words " * 9000, False, 1), (None, "the", None, 1), (5, docs[5][1], docs[5][2], 1)]
    tokens = lambda t: WORD.findall((t or "").translate(FOLD)) + [""]
    counts = Counter(w for _, t, learned, _ in docs if learned for w in tokens(t))
    n = sum(counts.values())
    got = score_texts(table("doc_id long, text string, learned boolean, score int", docs), "learned").collect()
    assert len(got) == len(docs)
    want = {i: tokens(t) for i, t, _, _ in docs}
    for r in got:
        own = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
        assert math.isclose(r.bits_per_byte, -math.log2(10) * r.score / sum(len(w.encode()) + 1 for w in own))


def test_equal_partitions_keep_all_their_rows(spark):
    rows = [(k, "some words", True) for k in range(5)] + [(None, "the same", True)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows + rows, 2), "doc_id long, text string, learned boolean")
    got = score_texts(docs, "learned").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == {(k, 3): 2 for k in [*range(5), None]}


def test_probabilities_of_words_add_up_to_less_than_one():
    model = MixingModel({})
    every = pa.array([b""] + [bytes([a]) for a in range(256) if a not in (32, *range(9, 14))], pa.binary())
    assert 0 < (10 ** model.log10_probability(every)).sum() < 1


def test_unseen_texts_take_few_bits_a_byte(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = document_likelihood(spark, folder).where("held_out").join(load(spark, folder, "documents"), "doc_id").collect()
    # A fixed code for the letters alone would take over four.
    assert len(rows) > 50 and -sum(r.score for r in rows) / math.log10(2) / sum(len(r.text.encode()) for r in rows) < 2.4


def test_a_word_of_many_megabytes(table):
    """Made-up text without white space, as encoded files have it; it is coded in pieces."""
    rng = random.Random(3)
    word = "".join(rng.choices("abcdefgh", k=1 << 20)) * 4
    got = {r.doc_id: r for r in score_texts(table("doc_id long, text string, learned boolean", [(1, word, True), (2, "some words", True)]), "learned").collect()}
    # Eight letters at random take three bits each.
    assert got[1].n_tokens == 2 and 2.5 < got[1].bits_per_byte < 3.5


def test_empty_table(table):
    assert score_texts(table("doc_id long, text string, learned boolean", []), "learned").count() == 0


def test_order_of_words_counts(table):
    """Made-up texts that repeat a few phrases: the same words in another order are less likely."""
    rng = random.Random(4)
    phrases = [[f"w{rng.randrange(300)}" for _ in range(6)] for _ in range(60)]
    texts = [[w for _ in range(20) for w in rng.choice(phrases)] for _ in range(400)]
    docs = [(k, " ".join(t), True) for k, t in enumerate(texts[:300])]
    docs += [(1000 + k, " ".join(t), False) for k, t in enumerate(texts[300:])]
    docs += [(2000 + k, " ".join(rng.sample(t, len(t))), False) for k, t in enumerate(texts[300:])]
    got = {r.doc_id: r for r in score_texts(table("doc_id long, text string, learned boolean", docs), "learned").collect()}
    assert all(got[1000 + k].bits_per_byte < 0.7 * got[2000 + k].bits_per_byte for k in range(100))
    assert all(math.isclose(got[1000 + k].base_score, got[2000 + k].base_score) for k in range(100))


def _running_model(texts, ready=True):
    column = pa.array(texts)
    hashes = np.concatenate([np.append(w.hashes, np.full(high - low, END_HASH, np.uint64)) for low, high, w in words_by_slice(column, fold_case=True)])
    words, counts = np.unique(hashes, return_counts=True)
    numbers, slots = numbered(words[np.argsort(-counts, kind="stable")]), table_slots(len(hashes))
    batch = pa.RecordBatch.from_pydict({"text": column})
    sums = {b["key"][0].as_py(): unpacked(b["sums"][0].as_py()) for b in count_bits(numbers, slots)(iter([batch]))}
    model = RunningTextModel(numbers, slots, sums)
    if ready:
        model.learn(column)
    return model


def _log10(model, texts):
    return np.concatenate([model.log10_probability(w) for _, _, w in words_by_slice(pa.array(texts), fold_case=True)])


def test_running_text_probabilities_add_up_to_one():
    """After any words, all that can follow (a known word, the end, or a word without a number)."""
    model = _running_model(["a b c a b d", "b c a b", "d a b c c"] * 5)
    # A text of one word is that word, then an end; the chance of an end after it is divided out below.
    chances = {w: _log10(model, [w])[0] for w in ["a", "b", "c", "d", "unknown"]}
    assert 0 < 10 ** _log10(model, [""])[0] + sum(10 ** c for c in chances.values()) < 1
    # The same by brute force over the numbers themselves: every number's bits, from one context.
    tokens = Tokens(next(words_by_slice(pa.array([""])))[2], model.numbers)
    total = 0.0
    for number in range(1, 1 << 16):
        tokens.number[:] = number
        total += 10 ** model._mix(tokens, model.weights.copy(), np.zeros(1, np.int64))[0]
    assert math.isclose(total, 1, rel_tol=1e-3)


def test_texts_scored_together_or_alone():
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(rng.choice([0, 1, 63, 64, 700]))) for _ in range(50)]
    model = _running_model(texts)
    assert np.allclose(_log10(model, texts), [_log10(model, [t])[0] for t in texts], rtol=1e-4)


def test_every_learned_text_shapes_the_first_weights():
    """Made-up texts: far more than one task holds. Each task learns from all of its own, long ones too."""
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(50)}" for _ in range(rng.choice([5, 40, 9000]))) for _ in range(130)]
    model = _running_model(texts, ready=False)
    tokens = sum(len(t.split()) + 1 for t in texts)
    rows = [r for half in (texts[:70], texts[70:]) for b in model.refine(iter([pa.RecordBatch.from_pydict({"text": half})])) for r in b.to_pylist()]
    assert sum(r["size"] for r in rows) == tokens and len(rows) == 2
    one, two = (np.frombuffer(r["weights"]).reshape(model.weights.shape) for r in rows)
    assert np.allclose(mean_weights(rows, model.weights), (one * rows[0]["size"] + two * rows[1]["size"]) / tokens)
    words = pa.array([b"", b"some", b"words", b"x" * 30_000], pa.binary())
    spelled = [r for b in MixingModel({}).refine(iter([pa.RecordBatch.from_pydict({"word": words})])) for r in b.to_pylist()]
    # Eight bits for each letter and end; the long word is coded in three pieces.
    assert spelled[0]["size"] == 8 * (1 + 5 + 6 + 30_000 + 3)


def test_words_whose_hashes_start_alike_keep_their_numbers():
    hashes = np.array([5, 5 + (1 << 50), (7 << 44) + 1, (7 << 44) + 2, 0], np.uint64)
    words = next(words_by_slice(pa.array(["a b c d e f"])))[2]
    words.hashes[:] = np.append(hashes, np.uint64((7 << 44) + 3))
    assert Tokens(words, numbered(hashes)).number.tolist() == [2, 3, 4, 5, 6, 1, 1]
    assert set(Tokens(words, numbered(hashes[:0])).number.tolist()) == {1}


def test_tables_are_read_for_many_steps_at_once(monkeypatch):
    """A made-up text of 9,000 words: its weights change every 32 words, what the tables say does not."""
    text = " ".join(f"w{k % 70}" for k in range(9000))
    model, calls, bits = _running_model([text]), [], Tokens.bits
    monkeypatch.setattr(Tokens, "bits", lambda self, *rest: (calls.append(1), bits(self, *rest))[1])
    _log10(model, [text])
    assert len(calls) < 10


def test_more_parts_take_no_more_passes_over_the_words():
    """Made-up texts of 300,000 words, dealt to a few parts and to thousands, as a large corpus has."""
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(3000)) for _ in range(100)]
    model = _running_model(texts[:2])
    model.log10_probability = lambda words: np.zeros(len(words.first) - 1)
    batch = pa.RecordBatch.from_pydict({"row": range(100), "place": range(100), "text": texts})
    seconds = []
    for parts in (16, 4000):
        start = time.process_time()
        rows = [r for b in _tokens_by_part(parts, model)(iter([batch])) for r in b.to_pylist()]
        seconds.append(time.process_time() - start)
        hashes = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
        assert sum(np.frombuffer(r["runs"], np.uint32).sum() for r in rows) == 300_100
        assert all(((h >> np.uint64(32)) % np.uint64(parts) == r["part"]).all() for h, r in zip(hashes, rows))
        assert len(np.unique(np.concatenate(hashes))) == sum(map(len, hashes)) == 5001
    assert seconds[1] < 8 * seconds[0], seconds
