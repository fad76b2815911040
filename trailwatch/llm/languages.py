"""The mixture of languages in each document.

Training counts hashed byte 4-grams for each language. A document is cut into stretches of 64
bytes, and expectation-maximisation finds the language proportions under which its stretches
are likeliest. Starting from all languages, the rarest one is dropped again and again; the set
whose log-likelihood less a penalty per language is highest wins."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import Batches, crc32_remainder, over_batches, summed
from trailwatch.llm.word_arrays import column_bytes, slices
from trailwatch.tables import load

UNDETERMINED = "und"
_GRAM_BYTES, _BUCKETS = 4, 1 << 16
_STRETCH_BYTES = 64
_STEPS = 12
# Penalty in nats for each language of a mixture, times the logarithm of its stretches.
_PENALTY = 2.0
_LETTERS = re.compile(r"[^\W\d_]")


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the 4-gram at each byte; -1 where it would run into the next text."""
    if len(data) < _GRAM_BYTES:
        return np.full(len(data), -1)
    folded = data.copy()
    folded[(data >= 65) & (data <= 90)] += 32
    padded = np.append(folded, np.zeros(_GRAM_BYTES - 1, np.uint8)).astype(np.uint32)
    n = len(data)
    value = padded[:n] | padded[1: n + 1] << np.uint32(8) | padded[2: n + 2] << np.uint32(16) | padded[3: n + 3] << np.uint32(24)
    grams = ((value * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    for back in range(1, _GRAM_BYTES):
        at = offsets[1:] - back
        grams[at[at >= offsets[:-1]]] = -1
    return grams


def _count(batches: Batches) -> Batches:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch["lang"].to_pylist(), object)
        for lang in set(languages):
            data, offsets = column_bytes(batch["text"].filter(pa.array(languages == lang)))
            for low, high in slices(offsets):
                part = offsets[low: high + 1]
                grams = _grams(data[part[0]: part[-1]], part - part[0])
                counts = np.bincount(grams + 1, minlength=_BUCKETS + 1)[1:]
                totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        yield pa.RecordBatch.from_pydict({"key": [lang], "sums": [counts.astype(np.int64).tobytes()]})


class LanguageModel:
    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.array([counts[lang] for lang in self.languages], float).reshape(-1, _BUCKETS) + 0.5
        # Overlapping grams repeat each other's evidence; -1 is the neutral last bucket.
        self.log_share = np.append(np.log(table / table.sum(1, keepdims=True)) / _GRAM_BYTES, np.zeros((len(table), 1)), 1).astype(np.float32)

    def _fit(self, likelihood, active, doc, starts, sizes):
        """Proportions and log-likelihood of each document under its active languages."""
        share = active / active.sum(1, keepdims=True)
        for _ in range(_STEPS):
            parts = likelihood * share[doc]
            share = np.add.reduceat(parts / parts.sum(1, keepdims=True), starts) / sizes[:, None]
        return share, np.add.reduceat(np.log((likelihood * share[doc]).sum(1) + 1e-300), starts)

    def proportions(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per text with each language's share; empty texts have equal shares."""
        n, k = len(offsets) - 1, len(self.languages)
        result = np.full((n, k), 1 / max(k, 1))
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled) or not k:
            return result
        sizes = -(-np.diff(offsets)[filled] // _STRETCH_BYTES)
        starts = np.cumsum(sizes) - sizes
        doc = np.repeat(np.arange(len(filled)), sizes)
        stretch = offsets[filled][doc] + (np.arange(len(doc)) - starts[doc]) * _STRETCH_BYTES
        grams = _grams(data, offsets)
        scores = np.stack([np.add.reduceat(row[grams], stretch) for row in self.log_share], 1).astype(float)
        likelihood = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -600))
        active, best, chosen = np.ones((len(filled), k)), np.full(len(filled), -np.inf), result[filled]
        for count in range(k, 0, -1):
            share, fit = self._fit(likelihood, active, doc, starts, sizes)
            fit -= _PENALTY * count * np.log(sizes + 1)
            better = fit > best
            best[better], chosen[better] = fit[better], share[better]
            active[np.arange(len(filled)), np.where(active > 0, share, np.inf).argmin(1)] = 0
        result[filled] = chosen
        return result


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count the n-grams of every text by its language; rows without either are left out."""
    rows = docs.select(F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()
    return LanguageModel(summed(over_batches(rows, _count, "key string, sums binary")))


_MIXTURE = pa.map_(pa.string(), pa.float64())


def _has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTERS.finditer(text or ""))


def _identify(model: LanguageModel, text_column: str):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            data, offsets = column_bytes(batch[text_column])
            shares = [np.empty((0, len(model.languages)))]
            for low, high in slices(offsets):
                part = offsets[low: high + 1]
                shares.append(model.proportions(data[part[0]: part[-1]], part - part[0]))
            langs, scores, mixtures = [], [], []
            for text, share in zip(batch[text_column], np.concatenate(shares)):
                known = len(share) > 0 and _has_letter(text.as_py())
                langs.append(model.languages[int(share.argmax())] if known else UNDETERMINED)
                scores.append(min(1.0, float(share.max())) if known else 0.0)
                mixtures.append([(lang, float(s)) for lang, s in zip(model.languages, share) if s > 0.005] if known else [])
            yield (batch.append_column("lang_pred", pa.array(langs, pa.string())).append_column("score", pa.array(scores, pa.float64()))
                   .append_column("lang_mixture", pa.array(mixtures, _MIXTURE)))

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` (the language with the largest share), ``score`` (its share) and
    ``lang_mixture`` (language to share) to every row; input columns of these names are
    replaced. Null texts and texts without a letter get 'und', 0 and no mixture; so does
    everything if the model has no language. Rows are judged one by one."""
    docs = docs.drop("lang_pred", "score", "lang_mixture").withColumn(text_column, F.col(text_column).cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return over_batches(docs, _identify(model, text_column), fields + ", lang_pred string, score double, lang_mixture map<string,double>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of them."""
    docs = load(spark, tables_dir, "documents")
    held_out = crc32_remainder("doc_id", 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_mixture")
