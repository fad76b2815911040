"""Finding and redacting email addresses, IP addresses, card numbers and phone numbers.

Strict formats are always found. To find what misses a strict format by a detail, broad
patterns propose spans, and boosted trees score them by shape and surroundings. The trees
learn from the proposals themselves: those that a strict format confirms count as personal.
What makes a format strict (the plus sign, the check digit) is kept from them, so a span
that looks and stands like a confirmed one scores high without it. Each kind has its own
threshold, set on all proposals held back from fitting so that nearly all above it are right.

A span that no strict format confirms may still be right. The word before it tells, which the
trees don't see: some words stand before confirmed spans far more often than elsewhere. How
often they stand before the unconfirmed spans shows how many of those are right."""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.boosted_trees import BoostedTrees
from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

KINDS = ("email", "ip", "card", "phone")
# At most so many proposals, an equal share of each kind, fit the trees.
FIT_PROPOSALS = 20_000
CONFIRMED_SHARE = 0.98
_LEAST_ABOVE = 50
# A cue word stands before so many confirmed spans at least, and so many times as often as elsewhere.
_CUE_SPANS, _CUE_LIFT = 5, 5
# Cues say nothing of a kind if they are not so much more frequent before its confirmed spans than elsewhere.
_CUE_MARGIN = 0.2
# Scores are counted in steps of log-odds.
_STEP = 0.05

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
#: Broad patterns that propose spans.
_PROPOSE = {
    "email": re.compile(r"(?<=@) ?[^\s@<>(),;:\"]{3,255}"),
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:[.,:] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ ./-]{0,2}[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9])"),
}
_NAME_BEFORE = re.compile(r"(?:[^\s@<>(),;:\"]{1,64} ?)?\Z")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of local@domain.domain, found from each @ outwards."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            spans.append((start, end))
        at = text.find("@", max(at + 1, end))
    return spans


def strict_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) of each kind's strict format, in characters."""
    found = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = _emails(text)
    if _DIGIT.search(text):
        parts = lambda address: [p.lstrip("0") or "0" for p in address.split(".")]
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p) < 4 and int(p) < 256 for p in parts(m[0]))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(m.span())
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def _overlaps(span: tuple[int, int], others: list[tuple[int, int]]) -> bool:
    """Whether a span touches one of ``others``, which are in order and apart from each other."""
    after = bisect_right(others, span[0], key=lambda other: other[1])
    return after < len(others) and others[after][0] < span[1]


def _features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Shape and surroundings of a proposed span, without what makes a format strict."""
    span, before, after = text[start:end], text[max(0, start - 24): start].rstrip("+( "), text[end: end + 24]
    groups = [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    word = before.split()[-1] if before.split() else ""
    return [KINDS.index(kind), end - start, sum(groups), len(groups), max(groups), groups[0], groups[-1],
            sum(c.isalpha() for c in span), span.count("."), span.count("-"), span.count(" "), span.count("("), span.count("/") + span.count(","),
            len(_DIGIT.findall(before)), len(_DIGIT.findall(after)), word[-1:] in (":", "=", "#"), word[-1:] in ("$", "€", "£"),
            after[:1].isalnum(), len(word), before.count("\n") + after.count("\n")]


def _proposals(text: str, strict: dict) -> list[tuple[str, int, int, bool]]:
    """Proposed spans (kind, start, end, confirmed); spans of different kinds may overlap."""
    out = []
    for kind, pattern in _PROPOSE.items():
        if "@" in text if kind == "email" else _DIGIT.search(text):
            spans = [m.span() for m in pattern.finditer(text)]
            if kind == "email":
                spans = [(start - 1 - len(_NAME_BEFORE.search(text[max(0, start - 66): start - 1])[0]), end) for start, end in spans]
            out += [(kind, *span, _overlaps(span, strict[kind])) for span in spans]
    return out


def _word_before(text: str, at: int) -> str:
    """The last word that ends before a place, in lower case and without punctuation."""
    words = _WORD.findall(text[max(0, at - 40): at])
    return words[-1].lower() if words else ""


_PROPOSED = "id long, kind int, start long, features array<double>, confirmed boolean, cue string, elsewhere string, around long"


def _propose(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        for id_, text in zip(batch["id"].to_pylist(), batch["text"]):
            text = text.as_py()
            for kind, start, end, known in _proposals(text, strict_spans(text)):
                around = zlib.crc32(text[max(0, start - 99): end + 99].encode())
                # A word from anywhere in the text, to compare the word before the span with.
                elsewhere = _word_before(text, (around + start * 7919) % (len(text) + 1))
                rows.append((id_, KINDS.index(kind), start, _features(text, kind, start, end), known, _word_before(text, start), elsewhere, around))
        types = (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.bool_(), pa.string(), pa.string(), pa.int64())
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in _PROPOSED.split(", ")])


class SpanModel:
    """Scores proposed spans and says which to redact."""

    def __init__(self, trees: BoostedTrees | None, thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def chosen(self, text: str, strict: dict) -> list[tuple[str, int, int]]:
        open_ = [(k, a, b) for k, a, b, known in _proposals(text, strict)
                 if not known and self.thresholds.get(k, 2) <= 1 and not any(_overlaps((a, b), s) for s in strict.values())]
        if not open_:
            return []
        scores = self.trees.predict(np.array([_features(text, *s) for s in open_], float))
        taken, places = [], []
        for score, (kind, start, end) in sorted(zip(scores.tolist(), open_), key=lambda s: (-s[0], s[1])):
            if score >= self.thresholds[kind] and not _overlaps((start, end), places):
                taken.append((kind, start, end))
                insort(places, (start, end))
        return taken


def _cue_words(cues: list[str], elsewhere: list[str]) -> list[str]:
    """Words that stand before confirmed spans far more often than elsewhere."""
    before, other = Counter(cues), Counter(elsewhere)
    return sorted(w for w, n in before.items() if w and n >= _CUE_SPANS and n / len(cues) >= _CUE_LIFT * other[w] / len(elsewhere))


def _count_scores(trees: BoostedTrees):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                p = np.clip(trees.predict(np.array(batch["features"].to_pylist(), float)), 1e-12, 1 - 1e-12)
                steps = np.floor(np.log(p / (1 - p)) / _STEP).astype(np.int64)
                yield batch.drop_columns(["features"]).append_column("step", pa.array(steps))

    return run


def _threshold(steps: list, confirmed_share: float) -> float | None:
    """The lowest score above which ``confirmed_share`` of the spans are right, from one kind's
    counts by falling score: step, confirmed and other spans, those of each with a cue, and cues elsewhere."""
    step, known, others, known_cued, others_cued, cued_elsewhere = np.array(steps, float).T
    usual, elsewhere = known_cued.sum() / max(known.sum(), 1), cued_elsewhere.sum() / (known + others).sum()
    known, others, others_cued = np.cumsum(known), np.cumsum(others), np.cumsum(others_cued)
    right = np.zeros(len(step))
    if usual - elsewhere >= _CUE_MARGIN:
        # Two standard errors are allowed for, so that chance shuts no kind out.
        error = 2 * np.sqrt(usual * (1 - usual) / np.maximum(others, 1))
        right = np.clip((others_cued / np.maximum(others, 1) - elsewhere + error) / (usual - elsewhere), 0, 1)
    good = np.flatnonzero(((known + right * others) / (known + others) >= confirmed_share) & (known + others > _LEAST_ABOVE))
    return float(1 / (1 + np.exp(-step[good[-1]] * _STEP))) if len(good) else None


def fit_span_model(docs: DataFrame, text_column: str = "text", fit_proposals: int = FIT_PROPOSALS,
                   confirmed_share: float = CONFIRMED_SHARE, id_column: str = "doc_id") -> SpanModel:
    """Fit the trees on at most ``fit_proposals`` of one half of the proposals, drawn from each
    kind apart, and set each kind's threshold on the whole other half: the lowest score above
    which ``confirmed_share`` of them are right. A kind with too few proposals adds no spans."""
    texts = docs.where(F.col(text_column).rlike("[0-9@]")).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = over_batches(texts, _propose, _PROPOSED)
    # Copies of a text are drawn apart from each other, those without an id by their row.
    draw = F.xxhash64(F.coalesce("id", F.monotonically_increasing_id()), "kind", "start", "around")
    rows = materialize(rows.withColumn("draw", draw).drop("id", "start", "around"), "span_proposals")
    fitting, held = rows.where("draw >= 0"), rows.where("draw < 0")
    each, sample = fit_proposals // len(KINDS), []
    for kind, n in sorted(tuple(r) for r in fitting.groupBy("kind").count().collect()):
        # Twice as many as wanted pass the first test, so few rows are sorted.
        own = fitting.where(F.col("kind") == kind)
        likely = own.where(F.col("draw") < (each << 64) // n) if n > 2 * each else own
        sample += likely.orderBy("draw").limit(each).collect()
    x, y = np.array([r.features for r in sample], float), np.array([r.confirmed for r in sample], float)
    if len(set(y.tolist())) < 2:
        return SpanModel(None, {})
    trees, thresholds = BoostedTrees().fit(x, y), {}
    cued = {k: _cue_words([r.cue for r in sample if r.kind == k and r.confirmed], [r.elsewhere for r in sample if r.kind == k]) for k in range(len(KINDS))}
    is_cue = lambda word: F.coalesce(reduce(lambda a, b: a | b, [(F.col("kind") == k) & F.col(word).isin(words) for k, words in cued.items()]), F.lit(False))
    scored = over_batches(held.select("kind", "confirmed", is_cue("cue").alias("cued"), is_cue("elsewhere").alias("elsewhere"), "features"),
                          _count_scores(trees), "kind int, confirmed boolean, cued boolean, elsewhere boolean, step long")
    counts = scored.groupBy("kind", "step").agg(*[F.count_if(F.expr(c)) for c in ("confirmed", "not confirmed", "confirmed and cued", "not confirmed and cued", "elsewhere")]).collect()
    for k, kind in enumerate(KINDS):
        own = sorted((tuple(r)[1:] for r in counts if r.kind == k), reverse=True)
        threshold = _threshold(own, confirmed_share) if own else None
        if threshold is not None:
            thresholds[kind] = threshold
    return SpanModel(trees, thresholds)


def _redacted(text: str, spans: list[tuple]) -> str:
    """The text with each span, or run of overlapping spans, replaced by [KIND]."""
    out, at = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))


def _find(model: SpanModel, text_column: str, redact: bool):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            all_spans, texts = [], []
            for text in batch[text_column]:
                text = text.as_py()
                strict = strict_spans(text or "")
                spans = [(k, a, b, True) for k in KINDS for a, b in strict[k]] + [(*s, False) for s in model.chosen(text or "", strict)]
                spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                all_spans.append([dict(zip(("kind", "start", "end", "strict"), s)) for s in spans])
                if redact:
                    texts.append(_redacted(text, spans) if spans else text)
            if redact:
                batch = batch.set_column(batch.schema.get_field_index(text_column), text_column, pa.array(texts, pa.string()))
            else:
                batch = batch.drop_columns([text_column])
            yield batch.append_column("personal_data", pa.array(all_spans, _SPANS))

    return run


def find_personal_data(docs: DataFrame, model: SpanModel, text_column: str = "text", redact: bool = False) -> DataFrame:
    """Find personal data in every text. Returns the other columns and ``personal_data``: spans
    (kind, start, end, strict) in characters, ordered by kind and start; an input column of
    that name is replaced. With ``redact`` the text stays, each span replaced by [KIND].
    Null and empty texts have no spans; rows are judged one by one, so repeats don't matter."""
    docs = docs.drop("personal_data").withColumn(text_column, F.col(text_column).cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if redact or f.name != text_column)
    spans = "personal_data array<struct<kind:string,start:long,end:long,strict:boolean>>"
    return over_batches(docs, _find(model, text_column, redact), f"{fields}, {spans}" if fields else spans)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_span_model(docs))
    strict = F.filter("personal_data", lambda s: s["strict"])
    of_kind = lambda kind: F.filter(strict, lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS],
                        F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"), joined(F.col("personal_data")).alias("spans"))
