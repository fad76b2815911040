"""A toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Non-negative positive-unlabelled learning: unlabelled texts count as clean, corrected by the
known share of toxic ones among them, and the corrected risk is kept from going below zero,
where it would reward memorising. The model is a logistic one over the presence of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import Batches, bounded_sample, crc32_remainder, over_batches
from trailwatch.llm.word_arrays import PUNCTUATION, words_by_slice
from trailwatch.tables import load

# About so many texts of each sort, drawn by hash, fit the classifier.
FIT_TOXIC, FIT_UNLABELLED = 8_000, 16_000
# Standard errors by which a word's frequency must differ between the two to be a feature.
_SIGNIFICANT = 5.0
_STEPS, _RATE, _SHRINK = 400, 0.1, 1e-4


def _word_sets(batches: Batches) -> Batches:
    """Distinct word hashes of each text, as bytes of 64-bit values."""
    for batch in batches:
        sets = []
        for _, _, words in words_by_slice(batch["text"], PUNCTUATION, fold_case=True):
            sets += [np.unique(words.hashes[a:b]).tobytes() for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary())], ["words"])


class ToxicityModel:
    """Sorted word hashes with a weight each, and the intercept."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, intercept: float):
        self.words, self.weights, self.intercept = words, weights, intercept
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[words & np.uint64(0xFFFF)] = True

    def scores(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability for each text; text i has the words first[i] to first[i + 1]."""
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        word = np.minimum(np.searchsorted(self.words, hashes[at]), max(0, len(self.words) - 1))
        known = self.words[word] == hashes[at] if len(at) else np.zeros(0, bool)
        text = np.searchsorted(first, at[known], "right") - 1
        pairs = np.unique(text * max(1, len(self.words)) + word[known])
        text, word = pairs // max(1, len(self.words)), pairs % max(1, len(self.words))
        return _logistic(self.intercept + np.bincount(text, self.weights[word], len(first) - 1))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def learn_from_positives(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Fit on sets of word hashes. ``prior`` is the share of toxic texts among all."""
    sizes = len(toxic), len(unlabelled)
    if not all(sizes) or not 0 < prior < 1:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -40.0 if prior <= 0 else float(np.log(min(prior, 0.999) / (1 - min(prior, 0.999)))))
    sets = toxic + unlabelled
    words, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    counts = [np.bincount(column[(row < sizes[0]) == side], minlength=len(words)) for side in (True, False)]
    pooled = (counts[0] + counts[1] + 1) / (sum(sizes) + 2)
    distance = np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) / np.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]))
    chosen = distance > _SIGNIFICANT
    keep = chosen[column]
    row, column, words = row[keep], (np.cumsum(chosen) - 1)[column[keep]], words[chosen]

    is_toxic = np.arange(len(sets)) < sizes[0]
    weights, mean, square = np.zeros(len(words) + 1), 0.0, 0.0
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, _STEPS + 1):
        p = _logistic(weights[-1] + np.bincount(row, weights[column], len(sets)))
        loss_as_clean = -np.log1p(-np.minimum(p, 1 - 1e-9))
        clean_risk = loss_as_clean[~is_toxic].mean() - prior * loss_as_clean[is_toxic].mean()
        # Slopes of the losses by each text's margin; below zero the clean risk is pushed back up.
        as_clean = np.where(is_toxic, -prior * p / sizes[0], p / sizes[1])
        slope = np.where(is_toxic, prior * (p - 1) / sizes[0], 0) + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(column, slope[row], len(words)), slope.sum()) + _SHRINK * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(words, weights[:-1], float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                 fit_toxic: int = FIT_TOXIC, fit_unlabelled: int = FIT_UNLABELLED) -> ToxicityModel:
    """Fit on texts labelled 1 and on texts taken as they come, bounded samples of both. The
    toxic share comes from all labels. Null texts, ids and labels are left out."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).dropna()
    labels = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    prior = labels.agg(F.avg((F.col("label") == 1).cast("double"))).first()[0] or 0.0
    # About ``fit_toxic`` ids, so they go to the texts and no text is shuffled.
    toxic = F.broadcast(bounded_sample(labels.where("label = 1").select("id").distinct(), fit_toxic, "id"))
    sets = lambda rows: [np.frombuffer(r.words, np.uint64) for r in over_batches(rows.select("text"), _word_sets, "words binary").collect()]
    return learn_from_positives(sets(texts.join(toxic, "id", "left_semi")), sets(bounded_sample(texts, fit_unlabelled, "id")), prior)


def _score(model: ToxicityModel, text_column: str):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            scores = [model.scores(words.hashes, words.first) for _, _, words in words_by_slice(batch[text_column], PUNCTUATION, fold_case=True)]
            yield batch.drop_columns([text_column]).append_column("score", pa.array(np.concatenate([np.empty(0), *scores])))

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Replace the text of every row by ``score``, the probability that it is toxic (an input
    column of that name is dropped). Null and empty texts get the score of a text without
    any telling word. Rows are judged one by one."""
    docs = docs.drop("score").withColumn(text_column, F.col(text_column).cast("string"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != text_column)
    return over_batches(docs, _score(model, text_column), fields + "score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = crc32_remainder("doc_id", 5) == 0
    model = fit_toxicity(docs.where(~held_out), load(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
