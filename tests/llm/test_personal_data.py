import random
import re
import time

import numpy as np

from trailwatch.llm.boosted_trees import BoostedTrees
from trailwatch.llm.personal_data import SpanModel, _threshold, find_personal_data, fit_span_model, strict_spans


def plain(text):
    """The strict formats as single patterns."""
    def ok(kind, s):
        digits = re.sub("[^0-9]", "", s)
        if kind == "ip":
            return all(int(p) <= 255 for p in s.split("."))
        if kind == "phone":
            return 8 <= len(digits) <= 15
        if kind == "card":
            total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return True

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return {k: [m.span() for m in re.finditer(p, text) if ok(k, m[0])] for k, p in patterns.items()}


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(8)
    # Made-up fragments for this test; no address or number belongs to anyone.
    parts = ["a.b@c.de", "@", "x", "@y.z", ".", "1.2.3.4", "300", "4111 1111 1111 1111", "4111-1111", "+1 (555) 555-0100", "+", "(", " ", "-", "12", "é", "\n", "5", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert strict_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "a@" * 100_000, "+1 " * 100_000, "1." * 100_000):
        strict_spans(text)


def test_zeros_before_an_address():
    text = "0" * 5000 + ".1.1.1 and " + "0" * 5000 + "300.1.1.1"
    assert strict_spans(text)["ip"] == [(0, 5006)]


def test_many_spans_in_one_text():
    # A made-up server log with 100,000 addresses and as many numbers that only look like phone numbers.
    text = "\n".join(f"10.{k % 256}.{k // 256 % 256}.7 id 555 {k:07d}" for k in range(100_000))
    model = SpanModel(BoostedTrees(), {kind: 0.0 for kind in ("phone", "ip")})
    model.trees.predict = lambda x: np.full(len(x), 0.5)
    start = time.monotonic()
    strict = strict_spans(text)
    assert len(strict["ip"]) == 100_000 and len(model.chosen(text, strict)) == 100_000
    assert time.monotonic() - start < 60


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    trees = BoostedTrees(depth=3).fit(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_model_adds_spans_that_miss_the_format_by_a_detail(table):
    rng = random.Random(6)
    number = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    # Made-up numbers: most have the plus that makes them phone numbers, order numbers never do.
    rows = [(k, f"Call +1 {number()} today", 1) for k in range(600)] + [(k, f"Order {rng.randrange(10**8, 10**9)} shipped", 1) for k in range(600, 1200)]
    docs = table("doc_id long, text string, personal_data int", rows)
    model = fit_span_model(docs)
    odd = [(1, "Call 1 (321) 555-0123 today", 1), (2, "Order 123456789 shipped", 1), (3, None, 1), (4, "", 1), (5, "Mail a.b@c.de or a.b@c.de", 1)]
    got = {r.doc_id: r for r in find_personal_data(table("doc_id long, text string, personal_data int", odd), model, redact=True).collect()}
    assert [(s.kind, s.strict) for s in got[1].personal_data] == [("phone", False)] and got[1].text == "Call [PHONE] today"
    assert got[2].personal_data == [] and got[2].text == odd[1][1]
    assert (got[3].text, got[4].text, got[5].text) == (None, "", "Mail [EMAIL] or [EMAIL]")


def phone_rows(plus_every):
    """Made-up phone numbers, of which one in ``plus_every`` has the plus (with 1, nearly all), and parcel numbers."""
    rng = random.Random(7)
    number = lambda: f"({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}"
    filler = lambda: " ".join(rng.choice("some plain words that stand in any text at all".split()) for _ in range(12))
    plus = lambda k: "" if (k % 99 == 0 if plus_every == 1 else k % plus_every) else "+"
    return [(k, f"{filler()} call {plus(k)}1 {number()} {filler()}") for k in range(800)] + [(k, f"{filler()} parcel {k}00{k} {filler()}") for k in range(800, 900)]


def test_rare_kinds_get_their_own_sample(table):
    rows = phone_rows(1)
    # Made-up addresses crowd out all else.
    crowd = [(k, " ".join(f"mail u{k}x{n}@example.org" for n in range(200))) for k in range(1000, 2000)]
    model = fit_span_model(table("doc_id long, text string", rows + crowd))
    assert [s[0] for s in model.chosen(rows[0][1], strict_spans(rows[0][1]))] == ["phone"]


def test_finds_what_often_misses_the_format(table):
    rows = phone_rows(2)
    model = fit_span_model(table("doc_id long, text string", rows))
    assert [s[0] for s in model.chosen(rows[1][1], strict_spans(rows[1][1]))] == ["phone"]
    assert model.chosen(rows[-1][1], strict_spans(rows[-1][1])) == []


def test_unconfirmed_spans_without_cues_count_as_wrong():
    # step, confirmed, others, confirmed with a cue, others with a cue, cues elsewhere
    assert _threshold([(5, 500, 500, 450, 450, 10)], 0.98) is not None
    assert _threshold([(5, 500, 500, 450, 5, 10)], 0.98) is None
    assert _threshold([(5, 500, 500, 10, 10, 10)], 0.98) is None


def test_nothing_to_learn_from(table):
    model = fit_span_model(table("doc_id long, text string", []))
    assert isinstance(model, SpanModel) and model.thresholds == {}
    assert find_personal_data(table("doc_id long, text string", []), model).count() == 0
