"""A language model that mixes several bit predictors, and log-probabilities of texts.

Running text is coded as bits of word numbers, predicted from the words before (see
``running_text``). This module spells the words too rare for a number, from the bits of their
letters. Each predictor has seen the corpus through one context (the last one, two or three
bytes, or the whole word so far), hashed into a table of how often a zero or a one followed. A
logistic mixer adds up their log-odds with weights that a gate picks by how much the longest
context has seen. The weights are learned online from all learned words, from counts that leave out the
occurrence at hand, so that a context seen once can't predict itself. Tasks learn apart from each
other, and the mean of their weights is used.

Each distinct word counts once here, however frequent it is, because new words resemble rare ones.

A word's spelling has the same probability wherever it stands. So each distinct word is spelled
once; the tables of distinct words and of texts are joined by word hash over the whole corpus."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.running_text import END_HASH, NUMBERED_WORDS, TEXT_BYTES, RunningTextModel, count_bits, distinct_counts, numbered, table_slots
from trailwatch.llm.tasks import Batches, CompactTables, crc32_remainder, mean_weights, over_batches, packed, summed
from trailwatch.llm.word_arrays import column_bytes, mixed, words_by_slice
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

CONTEXTS = ("one byte", "two bytes", "three bytes", "word so far")
_SLOTS = 1 << 20
_PIECE_BYTES = 10_000
# Tables travel in so many pieces, which are added up apart from each other.
_PIECES = 16
# A piece is added up in so many groups of tasks before the groups are.
_WAYS = 2
_GATES = np.array([1, 3, 10, 100])
_RATE, _PASSES = 0.3, 3
# The weights change after so many bits.
_STEP_BITS = 1 << 13
# For each byte: the bits before each of its own (after a leading one), spread, and the bits themselves.
_NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
_VALUES = np.arange(256)[:, None] >> np.arange(7, -1, -1) & 1
_WORD_END, _TEXT_END = 32, 10
# Bytes of text that a task should count at least, as each sends whole tables.
_COUNTED_BYTES, _LEAST_COUNTING_TASKS = 64 << 20, 6
_BATCH_WORDS = 1_000_000
_PART_BYTES, _LEAST_PARTS = 48 << 20, 16


def _bits(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of every word: its slots (a row per context), its value, its word."""
    data, offsets = column_bytes(words)
    n = len(offsets) - 1
    ends = offsets[1:] + np.arange(n)
    symbols = np.zeros(len(data) + n, np.uint8)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = data
    symbols[ends] = np.where(np.diff(offsets) > 0, _WORD_END, _TEXT_END)
    word = np.repeat(np.arange(n), np.diff(offsets) + 1)
    place = np.arange(len(symbols)) - (offsets[:-1] + np.arange(n))[word]
    wide = symbols.astype(np.uint64) + np.uint64(1)
    back = [np.where(place >= k, np.roll(wide, k), 0).astype(np.uint64) for k in (1, 2, 3)]
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(wide) * powers[place])])
    so_far = before[:-1] - before[np.append(0, ends[:-1] + 1)][word] if n else before[:-1]
    two = back[0] | back[1] << np.uint64(9)
    contexts = [back[0], two, two | back[2] << np.uint64(18), so_far + place.astype(np.uint64)]
    node, slots = _NODES.take(symbols, 0), np.empty((len(CONTEXTS), len(symbols), 8), np.uint64)
    for k, (found, context) in enumerate(zip(slots, contexts)):
        np.add(mixed(context + np.uint64(k << 60))[:, None], node, out=found)
        found >>= np.uint64(17)
        found &= np.uint64(_SLOTS - 1)
    return slots.view(np.int64).reshape(len(CONTEXTS), -1), _VALUES.take(symbols, 0).ravel(), np.repeat(word, 8)


def _parts(words: pa.Array):
    """Words in groups of about ``_PIECE_BYTES``, with the row of each. A longer word is cut into
    pieces of that size, each coded as a word of its own, so memory doesn't depend on its length."""
    sizes = pc.fill_null(pc.binary_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, low = np.cumsum(sizes + 1), 0
    while low < len(words):
        if sizes[low] >= _PIECE_BYTES:
            word, high = words[low].as_py(), low + 1
            for at in range(0, len(word), _PIECE_BYTES):
                yield pa.array([word[at: at + _PIECE_BYTES]], pa.binary()), np.array([low])
        else:
            high = int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _PIECE_BYTES, "right"))
            yield words.slice(low, high - low), np.arange(low, high)
        low = high


def _count_bits(batches: Batches) -> Batches:
    counts = np.zeros((len(CONTEXTS), 2 * _SLOTS), np.int32)
    for batch in batches:
        for words, _ in _parts(batch["word"]):
            slots, bit, _ = _bits(words)
            for row, slot in zip(counts, slots):
                np.add.at(row, 2 * slot + bit, np.int32(1))
    if counts.any():
        for name, row in zip(CONTEXTS, counts):
            for k, piece in enumerate(np.split(row, _PIECES)):
                yield pa.RecordBatch.from_pydict({"key": [f"{name} {k}"], "sums": [packed(piece)]})


class MixingModel(CompactTables):
    def __init__(self, counts: dict[str, np.ndarray]):
        empty = np.zeros(2 * _SLOTS // _PIECES, np.int64)
        found = [distinct_counts(np.concatenate([counts.get(f"{name} {k}", empty) for k in range(_PIECES)])) for name in CONTEXTS]
        self.tables, self.pairs = (list(part) for part in zip(*found))
        self.weights = np.full((len(_GATES) + 1, len(CONTEXTS)), 1 / len(CONTEXTS))

    def _said(self, left_out: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
        """Log-odds of a one, and the gate, for each pair of counts; or for each pair and the value
        (a zero, a one) of which an occurrence is left out."""
        said = []
        for pairs in self.pairs:
            if left_out:
                pairs = np.maximum(pairs[:, None].astype(np.float64) - np.eye(2), 0).reshape(-1, 2)
            said.append((np.log((pairs[:, 1] + 0.3) / (pairs[:, 0] + 0.3)), np.searchsorted(_GATES, pairs.sum(1), "right")))
        return said

    @cached_property
    def said(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return self._said()

    def _odds(self, slots, said, bit=None):
        """Each context's log-odds of a one, and the gate, for every bit; ``bit`` if it is left out."""
        found = [places.take(slot, mode="clip").astype(np.int64) for places, slot in zip(self.tables, slots)]
        if bit is not None:
            for place in found:
                place *= 2
                place += bit
        return [odds.take(place, mode="clip") for (odds, _), place in zip(said, found)], said[-1][1].take(found[-1], mode="clip")

    def refine(self, batches: Batches) -> Batches:
        """A task over learned words: the weights it ends with and the number of bits behind them."""
        weights, size, said = self.weights.copy(), 0, self._said(left_out=True)
        for batch in batches:
            for words, _ in _parts(batch["word"]):
                slots, bit, _ = _bits(words)
                odds, gate = self._odds(slots, said, bit)
                # A step's bits of one gate lie together: one product mixes them and one gives their slope.
                group = (np.arange(len(bit)) // _STEP_BITS * len(weights) + gate).astype(np.uint16)
                order, ends = np.argsort(group, kind="stable"), np.cumsum(np.bincount(group)).tolist()
                odds, value = np.stack([o.take(order) for o in odds]), bit.take(order).astype(np.float64)
                for k, (low, high) in [*enumerate(zip([0, *ends], ends))] * _PASSES:
                    if low < high:
                        own, w = odds[:, low:high], weights[k % len(weights)]
                        w += _RATE * (own @ (value[low:high] - 1 / (1 + np.exp(-(w @ own))))) / (high - low + 20)
                size += len(bit)
        if size:
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "size": [size]})

    def log10_probability(self, words: pa.Array) -> np.ndarray:
        slots, bit, word = _bits(words)
        odds, gate = self._odds(slots, self.said)
        margin = sum(w[gate] * o for w, o in zip(self.weights.astype(np.float32).T.copy(), odds)) * (2 * bit - 1).astype(np.float32)
        return np.bincount(word, -np.log1p(np.exp(-np.clip(margin, -30, 30))), len(words)) / np.log(10)


def _distinct_words(batches: Batches) -> Batches:
    """Distinct words of many texts at once, with their counts in training texts."""
    held: list[tuple] = []

    def merged():
        hashes, counts = (np.concatenate(c) for c in list(zip(*held))[:2])
        words = pa.concat_arrays([h[2] for h in held])
        hashes, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        counts = np.bincount(group, counts, len(hashes)).astype(np.int64)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), words.take(pa.array(first)), pa.array(counts)], ["hash", "word", "count"])

    total = 0
    for batch in batches:
        learned = batch["learned"].to_numpy(zero_copy_only=False)
        held.append((np.array([END_HASH], np.uint64), np.array([learned.sum()]), pa.array([b""], pa.binary())))
        for low, high, words in words_by_slice(batch["text"], fold_case=True, limit=TEXT_BYTES):
            order = np.argsort(words.hashes)
            hashes = words.hashes[order]
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
            hashes, first = hashes[new], order[new]
            counts = np.add.reduceat(learned[low:high].astype(np.int64)[words.text_of_word()][order], new) if len(new) else new
            data = words.data.copy()
            data[(data >= 65) & (data <= 90)] += 32
            data = data.tobytes()
            spelled = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            held.append((hashes, counts, pa.array(spelled, pa.binary())))
            total += len(hashes)
            if total >= _BATCH_WORDS // 2:
                yield merged()
                total = 0
    if held:
        yield merged()


def _tokens_by_part(parts: int, model: RunningTextModel):
    """Which texts have which words, for many texts at once, split by word hash. The first part
    also carries each text's log-probability without the spelling of rare words."""

    def rows(held, name):
        ids, hashes, text, running = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(hashes)
        part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)[order]
        # Each part's words lie together, so more parts take no more passes.
        order = order[np.argsort(part, kind="stable")]
        hashes, text = hashes[order], text[order].astype(np.uint32)
        ends = np.cumsum(np.bincount(part, minlength=parts)).tolist()
        for k, (low, high) in enumerate(zip([0, *ends], ends)):
            at = slice(low, high)
            own = hashes[at]
            new = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
            runs = np.diff(np.append(new, len(own))).astype(np.uint32)
            texts = text[at] if len(ids) > 1 << 16 else text[at].astype(np.uint16)
            if len(own) or k == 0:
                yield k, name, ids.tobytes(), own[new].tobytes(), runs.tobytes(), texts.tobytes(), b"" if k else running.tobytes()

    def table(held, name):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows(held, name)), [pa.int32(), pa.int64()] + 5 * [pa.binary()])],
                                          ["part", "texts", "ids", "hashes", "runs", "members", "running"])

    def run(batches: Batches) -> Batches:
        held, count, size, name = [], 0, 0, 0
        for batch in batches:
            ids, places = batch["row"].to_numpy(), batch["place"]
            for low, high, words in words_by_slice(batch["text"], fold_case=True, limit=TEXT_BYTES):
                n = high - low
                if not held:
                    # The stored place of its first row names a batch: no other has it, and it is the same when a task runs again.
                    name = places[low].as_py()
                held.append((ids[low:high], np.append(words.hashes, np.full(n, END_HASH, np.uint64)),
                             count + np.append(words.text_of_word(), np.arange(n)), model.log10_probability(words)))
                count += n
                size += len(words.hashes) + n
                if size >= _BATCH_WORDS:
                    yield table(held, name)
                    held, count, size = [], 0, 0
        if held:
            yield table(held, name)

    return run


def _add_scores(tokens: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Sums over the words of one part, for each batch of texts: number of tokens, known
    tokens, log10(count + 1), bytes and the model's log10 probability."""
    hashes = vocabulary["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts, sizes, scores = (vocabulary[c].to_numpy()[order] for c in ("count", "size", "score"))
    values = np.stack([np.ones(len(counts)), counts > 0, np.log10(counts + 1.0), sizes, scores])
    hashes, sums = hashes[order], []
    for ids, own, runs, members, running in zip(*(tokens[c] for c in ("ids", "hashes", "runs", "members", "running"))):
        n = len(ids.as_buffer()) // 8
        runs = np.frombuffer(runs.as_buffer(), np.uint32)
        members = np.frombuffer(members.as_buffer(), np.uint16 if n <= 1 << 16 else np.uint32)
        at = np.repeat(np.searchsorted(hashes, np.frombuffer(own.as_buffer(), np.uint64)), runs)
        own_sums = np.stack([np.bincount(members, v[at], n) for v in values]) if len(at) else np.zeros((5, n))
        if len(running.as_buffer()):
            own_sums[4] += np.frombuffer(running.as_buffer(), np.float64)
        sums.append(own_sums.tobytes())
    return pa.table({"texts": tokens["texts"], "ids": tokens["ids"], "sums": pa.array(sums, pa.binary())})


def _by_text(batches: Batches) -> Batches:
    """Add up the parts of each batch of texts, then give each text its row."""
    totals: dict[int, list] = {}
    for batch in batches:
        for texts, ids, sums in zip(batch["texts"].to_pylist(), batch["ids"], batch["sums"]):
            sums = np.frombuffer(sums.as_buffer(), np.float64)
            if texts in totals:
                totals[texts][1] += sums
            else:
                totals[texts] = [ids.as_py(), sums.copy()]
    for ids, sums in totals.values():
        tokens, known, base, size, score = sums.reshape(5, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(ids, np.int64)), pa.array(np.rint(tokens).astype(np.int64)),
                                          pa.array(np.rint(known).astype(np.int64)), pa.array(base), pa.array(size), pa.array(score)],
                                         ["row", "n_tokens", "n_known", "log_counts", "size", "score"])


def score_texts(docs: DataFrame, learned_column: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learn from the rows marked true in ``learned_column`` and score all rows.

    Returns per row the id, ``n_tokens`` (words and one end), ``n_known`` (tokens that a learned
    text has), ``train_tokens`` (all learned tokens), ``base_score`` (log10 probability when each
    token stands for itself, with one added to every count), ``score`` (the mixing model's, which
    depends on the order of the words; A-Z count as a-z) and ``bits_per_byte`` (the same in bits,
    for each byte of the words and one after each). Null and empty texts are an end alone. Texts of
    any length are scored whole, a megabyte's words or one text at a time. Ids must be whole numbers; rows without one are scored too, repeated ones each. Other columns are ignored."""
    rows = docs.select(F.col(id_column).cast("long").alias("row"), F.col(text_column).cast("string").alias("text"),
                       F.coalesce(F.col(learned_column), F.lit(False)).alias("learned"))
    none = -(1 << 63)
    rows = materialize(rows.withColumn("row", F.coalesce("row", F.lit(none))).withColumn("place", F.monotonically_increasing_id()), "texts_to_score")
    words = over_batches(rows.select("text", "learned"), _distinct_words, "hash long, word binary, count long")
    words = materialize(words.groupBy("hash", "word").agg(F.sum("count").alias("count")), "corpus_words")
    train_tokens, distinct, total = words.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum((F.length("word") + 1) * F.col("count"))).first()

    model = MixingModel(summed(over_batches(words.where("count > 0").select("word"), _count_bits, "key string, sums binary"), ways=_WAYS, is_packed=True))
    weights = "weights binary, size long"
    model.weights = mean_weights(over_batches(words.where("count > 0").select("word", "hash").sortWithinPartitions("hash"), model.refine, weights).collect(), model.weights)

    # Words seen once get no number: they teach the model how often new words come.
    frequent = words.where("count > 1").orderBy(F.desc("count"), "hash").limit(NUMBERED_WORDS).select("hash").toArrow()
    numbers = numbered(frequent["hash"].to_numpy().view(np.uint64))
    slots = table_slots(train_tokens or 0)
    learned = rows.where("learned and text is not null")
    tasks = max(_LEAST_COUNTING_TASKS, (total or 0) // _COUNTED_BYTES)
    running = RunningTextModel(numbers, slots, summed(over_batches(learned.select("text").coalesce(tasks), count_bits(numbers, slots), "key string, sums binary"),
                                                       ways=_WAYS, is_packed=True))
    running.start_from(mean_weights(over_batches(learned.select("text"), running.refine, weights).collect(), running.weights))

    def score(batches: Batches) -> Batches:
        for batch in batches:
            scores = np.zeros(len(batch))
            rare = np.flatnonzero(~np.isin(batch["hash"].to_numpy().view(np.uint64), numbers[0]))
            for words, at in _parts(batch["word"].take(pa.array(rare))):
                np.add.at(scores, rare[at], model.log10_probability(words))
            sizes = pc.add(pc.binary_length(batch["word"]).cast(pa.int64()), 1)
            yield batch.select(["hash", "count"]).append_column("size", sizes).append_column("score", pa.array(scores))

    parts = max(_LEAST_PARTS, (total or 0) // _PART_BYTES)
    scored = over_batches(words, score, "hash long, count long, size long, score double")
    scored = scored.withColumn("part", F.expr(f"cast(shiftrightunsigned(hash, 32) % {parts} as int)"))
    tokens = over_batches(rows.select("row", "place", "text"), _tokens_by_part(parts, running),
                          "part int, texts long, ids binary, hashes binary, runs binary, members binary, running binary")
    sums = tokens.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(_add_scores, "texts long, ids binary, sums binary")
    by_text = over_batches(sums.repartition("texts"), _by_text, "row long, n_tokens long, n_known long, log_counts double, size double, score double")
    smoothed = float(np.log10((train_tokens or 0) + (distinct or 0) + 1))
    return by_text.select(F.when(F.col("row") != none, F.col("row")).alias(id_column), "n_tokens", "n_known", F.lit(train_tokens or 0).cast("long").alias("train_tokens"),
                          (F.col("log_counts") - F.col("n_tokens") * smoothed).alias("base_score"), "score",
                          (-F.col("score") / float(np.log10(2)) / F.col("size")).alias("bits_per_byte"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    held_out = F.coalesce(crc32_remainder("doc_id", 7) == 2, F.lit(False))
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("learned"))
    return score_texts(docs, "learned").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
