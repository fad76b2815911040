"""Probabilities of running text under a logistic mixture of bit predictors.

Frequent words have a number each, and a text is coded as the bits of its words' numbers. Three
predictors have seen the corpus: one knows only the bits before in the same number, the others
also the word before, or the two words before, hashed into tables of how often a zero or a one
followed. A mixer adds up their log-odds with weights that a gate picks by how much the contexts
have seen. The weights start from what all learned texts taught and are refined along each text,
so a text that keeps to known phrases soon trusts the longer contexts more.

Number 1 stands for any word without one; such words are spelled by another model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailwatch.llm.tasks import Batches, CompactTables, mean_weights, packed
from trailwatch.llm.word_arrays import Words, mixed, words_by_slice

#: Hash of the token that ends each text.
END_HASH = 0x6A09E667F3BCC909
# Numbers have up to 16 bits, written as their length (4 bits) and the bits after the first.
NUMBERED_WORDS = (1 << 16) - 2
CONTEXTS = ("number", "word before", "two words before")
_NODES = 1 << 19
_LEAST_SLOTS, _MOST_SLOTS = 1 << 20, 1 << 21
# Tables travel in pieces, which are added up apart from each other.
_PIECES = 16
# Bytes of texts taken at once: enough for many of them to be coded side by side.
TEXT_BYTES = 1 << 20
# A text's weights change after so many words.
_STEP = 32
# Words whose bits are counted at once: few enough for a processor's cache.
_COUNTED_AT_ONCE = 1 << 13
# Words whose bits are looked up at once, or all of one step.
_LOOKED_UP_AT_ONCE = 1 << 11
# Texts of like length that are scored side by side.
_SCORED_AT_ONCE = 64
# Gates: whether each longer context was seen at least so often.
_SEEN = (1, 4, 20)
_GATES = (len(_SEEN) + 1) ** 2
_PRIOR, _RATE, _STEADINESS = 0.3, 0.5, 300
# Odds against a bit's value, as a logarithm, go no higher.
_MOST_ODDS = np.float32(30)
# So many texts refine the first weights side by side.
_LEARNED_AT_ONCE = 64


def table_slots(learned_words: int) -> int:
    """Slots of a context's table: they grow with the corpus, up to what a task can hold."""
    return min(max(1 << (learned_words // 16).bit_length(), _LEAST_SLOTS), _MOST_SLOTS)


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for words given by falling frequency: their sorted hashes and the number of each.
    To find most of them at once, also one number for each start of a hash, and the hash of each number."""
    order = np.argsort(hashes)
    by_number = np.concatenate([np.zeros(2, np.uint64), hashes.astype(np.uint64)])
    by_start = np.ones(1 << 20, np.uint16)
    # The most frequent word of each start is written last.
    by_start[hashes[::-1] >> np.uint64(44)] = np.arange(len(hashes) + 1, 1, -1)
    return hashes[order], (order + 2).astype(np.int64), by_start, by_number


# How many bits each number has, and these: a leading one, the length, then the number without its first bit.
_SIZES = np.frexp(np.arange(1 << 16).astype(np.float64))[1].astype(np.int64) + 3
_SIZES[0] = 0
_CODES = np.arange(1 << 16)
_CODES[1:] += (15 + _SIZES[1:] - 4) << (_SIZES[1:] - 4)
_CODES = _CODES.astype(np.int32)


def _number_bits(number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every bit of the numbers: the bits before it (after a leading one) and its value; and how
    many bits each number has."""
    size = _SIZES.take(number)
    ends = np.cumsum(size, dtype=np.int32)
    after = np.repeat(ends - np.int32(1), size)
    after -= np.arange(len(after), dtype=np.int32)
    node = np.repeat(_CODES.take(number), size)
    node >>= after
    value = node & np.int32(1)
    node >>= 1
    return node, value, size


class Tokens:
    """The words of consecutive texts and an end for each, with numbers and contexts."""

    def __init__(self, words: Words, numbers: tuple[np.ndarray, ...]):
        sizes = words.counts() + 1
        ends = np.cumsum(sizes) - 1
        self.texts = len(sizes)
        self.text = np.repeat(np.arange(self.texts), sizes)
        hashes = np.full(len(self.text), END_HASH, np.uint64)
        inside = np.ones(len(hashes), bool)
        inside[ends] = False
        hashes[inside] = words.hashes
        self.place = np.arange(len(hashes)) - (ends - sizes + 1)[self.text]
        before = [np.where(self.place >= k, np.roll(hashes, k), 0).astype(np.uint64) for k in (1, 2)]
        self.contexts = np.stack([mixed(before[0] + np.uint64(1)), mixed(before[0] * np.uint64(3) + mixed(before[1] + np.uint64(2)))]).astype(np.uint32)
        known, number, by_start, by_number = numbers
        self.number = by_start[hashes >> np.uint64(44)].astype(np.int64)
        others = np.flatnonzero(by_number[self.number] != hashes)
        self.number[others] = 1
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes[others]), len(known) - 1)
            self.number[others] = np.where(known[at] == hashes[others], number[at], 1)

    def bits(self, chosen: np.ndarray, slots: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """For every bit of the chosen words' numbers: its slot in each table and its value; and how many bits each word has."""
        node, value, size = _number_bits(self.number[chosen])
        spread = node.view(np.uint32) * np.uint32(0x9E3779B9)
        shift = np.uint32(33 - slots.bit_length())
        found = [node.astype(np.int64)]
        for context in self.contexts:
            hashed = np.repeat(context[chosen], size)
            hashed ^= spread
            hashed *= np.uint32(0x85EBCA6B)
            hashed >>= shift
            found.append(hashed.astype(np.int64))
        return found, value, size


def count_bits(numbers: tuple[np.ndarray, ...], slots: int):
    """Tasks over texts: how often a zero or a one followed in each slot of each table."""

    def run(batches: Batches) -> Batches:
        counts, occurs = [np.zeros(2 * n, np.int32) for n in (_NODES, slots, slots)], np.zeros(1 << 16, np.int64)
        for batch in batches:
            for _, _, words in words_by_slice(batch["text"], fold_case=True, limit=TEXT_BYTES):
                tokens = Tokens(words, numbers)
                occurs += np.bincount(tokens.number, minlength=len(occurs))
                for low in range(0, len(tokens.text), _COUNTED_AT_ONCE):
                    found, value, _ = tokens.bits(np.arange(low, min(low + _COUNTED_AT_ONCE, len(tokens.text))), slots)
                    for table, slot in zip(counts[1:], found[1:]):
                        np.add.at(table, 2 * slot + value, np.int32(1))
        if occurs.any():
            # Without a context, a number's bits are the same wherever it stands.
            node, value, size = _number_bits(np.arange(1, len(occurs)))
            np.add.at(counts[0], 2 * node.astype(np.int64) + value, np.repeat(occurs[1:], size).astype(np.int32))
            for name, table in zip(CONTEXTS, counts):
                for k, piece in enumerate(np.split(table, _PIECES)):
                    yield pa.RecordBatch.from_pydict({"key": [f"{name} {k}"], "sums": [packed(piece)]})

    return run


def distinct_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a zero's and a one's counts in turn, slot by slot: the place of each slot's two counts
    among the distinct pairs, and these. Most slots have the same few small counts, so places take a
    quarter of the memory and what follows from the counts is worked out once for each pair."""
    zeros, ones = counts.reshape(-1, 2).T
    pairs, places = np.unique(zeros << 32 | ones, return_inverse=True)
    return places.astype(np.uint16 if len(pairs) <= 1 << 16 else np.uint32), np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype(np.float32)


def _odds_and_level(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prior = np.float32(_PRIOR)
    return np.log((ones + prior) / (zeros + prior)), sum((zeros + ones >= least).astype(np.uint8) for least in _SEEN)


def _without_one(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds and level of each pair of counts without one of its zeros, then without one of its ones."""
    left = [_odds_and_level(*np.maximum(pairs - np.eye(2, dtype=np.float32)[value], 0).T) for value in (0, 1)]
    return tuple(np.stack(both, 1).ravel() for both in zip(*left))


class RunningTextModel(CompactTables):
    """``start_from`` must run before texts are scored: it also turns the counts into log-odds."""

    def __init__(self, numbers: tuple[np.ndarray, ...], slots: int, counts: dict[str, np.ndarray]):
        self.numbers, self.slots = numbers, slots
        self.tables, self.pairs = [], []
        for name, n in zip(CONTEXTS, (_NODES, slots, slots)):
            empty = np.zeros(2 * n // _PIECES, np.int64)
            places, pairs = distinct_counts(np.concatenate([counts.get(f"{name} {k}", empty) for k in range(_PIECES)]))
            self.tables.append(places)
            self.pairs.append(pairs)
        self.weights = np.tile(np.array([0.6, 0.3, 0.3], np.float32), (_GATES, 1))

    def refine(self, batches: Batches) -> Batches:
        """A task over learned texts: the weights it ends with and the number of words behind them.
        Their own occurrences are left out of the counts, so that a context seen once can't predict itself."""
        weights, size, without_one = self.weights.copy(), 0, [_without_one(pairs) for pairs in self.pairs]
        for batch in batches:
            for low in range(0, len(batch), _LEARNED_AT_ONCE):
                for _, _, words in words_by_slice(batch["text"].slice(low, _LEARNED_AT_ONCE), fold_case=True, limit=TEXT_BYTES):
                    tokens = Tokens(words, self.numbers)
                    self._mix(tokens, weights, without_one=without_one)
                    size += len(tokens.text)
        if size:
            yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float64).tobytes()], "size": [size]})

    def start_from(self, weights: np.ndarray) -> None:
        """Score with these first weights."""
        self.weights = weights.astype(np.float32)
        self.said = [_odds_and_level(*pairs.T) for pairs in self.pairs]

    def learn(self, texts: pa.Array) -> None:
        """Learn the first weights from texts at hand."""
        learned = self.refine(iter([pa.RecordBatch.from_pydict({"text": texts})]))
        self.start_from(mean_weights([row for batch in learned for row in batch.to_pylist()], self.weights))

    def log10_probability(self, words: Words) -> np.ndarray:
        """Of each text, without the spelling of words that have no number."""
        tokens = Tokens(words, self.numbers)
        # Texts of like length are coded side by side, so that they end together.
        rank = np.empty(tokens.texts, np.int64)
        rank[np.argsort(-words.counts(), kind="stable")] = np.arange(tokens.texts)
        return self._mix(tokens, np.tile(self.weights, (tokens.texts, 1)), rank * _GATES, rank // _SCORED_AT_ONCE)

    def _mix(self, tokens: Tokens, weights: np.ndarray, first_weights: np.ndarray | None = None, group: np.ndarray | None = None,
             without_one: list | None = None) -> np.ndarray:
        """Code the texts of a ``group`` (or all) side by side, some words of each at a time; refines
        ``weights``, where a text's own begin at its place in ``first_weights``. Learned texts share
        their weights and come with log-odds that leave out the bit at hand.

        What the tables say doesn't depend on the weights, so it is looked up for many steps at once."""
        total, columns = np.zeros(tokens.texts), np.ascontiguousarray(weights.T)
        step = tokens.place // _STEP
        if group is not None:
            step += (group * (int(step.max(initial=0)) + 1))[tokens.text]
        # NumPy sorts short integers several times as fast.
        order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(step[order], prepend=-1)), len(order))
        first, said = 0, without_one or self.said
        while first < len(edges) - 1:
            last = max(first + 1, int(np.searchsorted(edges, edges[first] + _LOOKED_UP_AT_ONCE, "right")) - 1)
            chosen = order[edges[first]: edges[last]]
            slots, value, size = tokens.bits(chosen, self.slots)
            found = [table.take(slot, mode="clip").astype(np.int64) for table, slot in zip(self.tables, slots)]
            if without_one:
                for place in found:
                    place *= 2
                    place += value
            every_odds = [odds.take(place, mode="clip") for (odds, _), place in zip(said, found)]
            gate = said[1][1].take(found[1], mode="clip") * np.uint8(len(_SEEN) + 1) + said[2][1].take(found[2], mode="clip")
            starts = edges[first:last] - edges[first]
            if without_one:
                every_own, bases = gate.astype(np.int64), [0] * len(starts)
            else:
                # Places of weights count from the first that a step uses.
                text = tokens.text[chosen]
                own = first_weights[text]
                bases = np.minimum.reduceat(own, starts)
                every_own = np.repeat(own - np.repeat(bases, np.diff(edges[first: last + 1])), size)
                every_own += gate
            against = (1 - 2 * value).astype(np.float32)
            every_right = np.empty(len(value), np.float32)
            ends = np.cumsum(size)
            cuts = [*(ends - size)[starts].tolist(), len(value)]
            for base, low, high in zip(bases, cuts[:-1], cuts[1:]):
                own, sign, odds, used = every_own[low:high], against[low:high], [o[low:high] for o in every_odds], columns[:, base:]
                margin = used[0].take(own, mode="clip") * odds[0]
                for w, o in zip(used[1:], odds[1:]):
                    margin += w.take(own, mode="clip") * o
                # The logistic function, in place.
                margin *= sign
                np.exp(np.minimum(margin, _MOST_ODDS, out=margin), out=margin)
                margin += 1
                right = np.reciprocal(margin, out=every_right[low:high])
                slope = np.subtract(right, 1, out=margin)
                slope *= sign
                steadiness = np.bincount(own) + _STEADINESS
                for w, o in zip(used, odds):
                    w[:len(steadiness)] += _RATE * np.bincount(own, slope * o) / steadiness
            if not without_one:
                total += np.bincount(text, np.add.reduceat(np.log(every_right), ends - size, dtype=np.float64), tokens.texts)
            first = last
        weights[:] = columns.T
        return total / np.log(10)
