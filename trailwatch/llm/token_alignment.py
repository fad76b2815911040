"""Where the tokens of two tokenizers meet in the same text.

Both tokenizers cut the same bytes, so each text has two ascending lists of token ends. Merging
the lists gives every overlap of a token of one with a token of the other (a link), and the
places where both end cut the text into groups of tokens that cover the same bytes.

The lists of many texts are merged at once, in pieces of equal work. Where a piece starts is
found by binary search along a diagonal of the merge (merge path), so pieces need nothing of
each other, and one very long text is merged in as small steps as many short ones. An end that
both lists have can be parted by a border between pieces; such ends are joined again."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.packing import Encoder, vocabulary_file
from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.llm.word_arrays import column_bytes, slices
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

# Token ends merged at once.
PIECE_ENDS = 1 << 16
# Bytes of text whose distinct links are counted together; a longer text is taken alone.
BATCH_BYTES = 4 << 20


def piece_borders(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many values of each ascending list lie before every ``work``-th value of their merge
    (those of ``a`` first among equals). All diagonals are searched together."""
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        more = np.zeros(len(low), bool)
        more[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, diagonal - low


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two cuts of the same bytes, given as ascending token ends: positions in
    ``a``, positions in ``b``, and whether both tokens end where the link does."""
    of_a, of_b = piece_borders(a, b, work)
    found, last = [], -1
    for a0, a1, b0, b1 in zip(of_a[:-1], of_a[1:], of_b[:-1], of_b[1:]):
        ends = np.union1d(a[a0:a1], b[b0:b1])
        if ends[0] == last:
            ends = ends[1:]
        last = ends[-1] if len(ends) else last
        found.append((a0 + np.searchsorted(a[a0:a1], ends), b0 + np.searchsorted(b[b0:b1], ends)))
    in_a, in_b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    return in_a, in_b, a[in_a] == b[in_b]


class Tokenizers:
    """A byte-level vocabulary (tiktoken's rank format) and a SentencePiece model with byte
    fallback, with the number of bytes that each id stands for."""

    def __init__(self, ranks_file: str, pieces_file: str):
        import sentencepiece

        self.encoder = Encoder(ranks_file)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        encoding = self.encoder.encoding
        self.a_lengths = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and the text under both, or none if the pieces don't spell it.
        SentencePiece adds that space itself; a byte-level vocabulary always spells its text."""
        b = self.pieces.encode([text], num_threads=1)[0] if text else []
        if not text or b"".join(map(self.b_bytes.__getitem__, b)) != b" " + text.encode():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return self.encoder.ids(" " + text).astype(np.int64), np.array(b, np.int64)


def _written(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of decimal ids, each followed by its separator, and where each one ends."""
    digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 10))
    width = int(digits.max(initial=1))
    cells = np.empty((len(ids), width + 1), np.uint8)
    for place in range(width):
        cells[:, place] = 48 + ids // 10 ** np.maximum(digits - 1 - place, 0) % 10
    cells[np.arange(len(ids)), digits] = separators
    return cells[np.arange(width + 1) <= digits[:, None]], np.cumsum(digits + 1)


def _group_texts(a_ids, b_ids, a_group, b_group, a_first, b_first) -> list[bytes]:
    """Each text's groups, written as ``a1,a2|b1;a3|b2,b3``. ``a_group`` and ``b_group`` number the
    groups of all tokens; text i has the tokens a_first[i] to a_first[i + 1] (``b_first`` too)."""
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    a_until, b_until = (np.searchsorted(g, np.arange(groups), "right") for g in (a_group, b_group))
    at_a = np.arange(len(a_ids)) + np.append(0, b_until)[a_group]
    at_b = np.arange(len(b_ids)) + a_until[b_group]
    ids, separators = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a_ids, b_ids
    separators[at_a[a_until - 1]], separators[at_b[b_until - 1]] = ord("|"), ord(";")
    data, ends = _written(ids, separators)
    cuts = np.append(0, ends)[a_first + b_first]
    return [data[x: max(x, y - 1)].tobytes() for x, y in zip(cuts[:-1], cuts[1:])]


def _align(ranks_file: str, pieces_file: str, hashed: bool):
    """Tasks over ids and texts. Links are counted by distinct pair of ids: each row refers to
    the pairs of its batch, which the first row of the batch carries."""

    def run(batches: Batches) -> Batches:
        tokenizers, number = Tokenizers(ranks_file, pieces_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            _, offsets = column_bytes(batch["text"])
            for low, high in slices(offsets, BATCH_BYTES):
                tokens = [tokenizers.encode(t or "") for t in batch["text"].slice(low, high - low).to_pylist()]
                a_first, b_first = (np.cumsum([0, *(len(t[side]) for t in tokens)]) for side in (0, 1))
                a, b = (np.concatenate([t[side] for t in tokens]) for side in (0, 1))
                a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])
                in_a, in_b, closes = merge_ends(a_ends, b_ends)
                group_ends = a_ends[in_a[closes]]
                a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
                texts = _group_texts(a, b, a_group, b_group, a_first, b_first)
                pairs, pair, times = np.unique(a[in_a] << 32 | b[in_b], return_inverse=True, return_counts=True)

                # Each text's distinct pairs and how often it has them.
                text = np.searchsorted(a_first, in_a, "right") - 1
                own, own_times = np.unique(text * max(1, len(pairs)) + pair, return_counts=True)
                own_text, own_pair = own // max(1, len(pairs)), own % max(1, len(pairs))
                cuts = np.searchsorted(own_text, np.arange(high - low + 1))
                lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values, kind))
                carried = lambda values: pa.array([values] + [None] * (high - low - 1), pa.list_(pa.int64()))
                groups = [hashlib.sha256(t).hexdigest() if t and hashed else t.decode() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(low, high - low), pa.array(np.diff(a_first)), pa.array(np.diff(b_first)),
                     pa.array(np.bincount(text[closes], minlength=high - low)), pa.array(np.bincount(text, minlength=high - low)), pa.array(groups, pa.string()),
                     pa.array(np.full(high - low, number)), lists(own_pair, pa.int32()), lists(own_times, pa.int32()), carried(pairs), carried(times)],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "batch", "pair", "times", "pairs", "pair_times"])
                number += 1

    return run


def _add_counts(aligned: pa.Table, rated: pa.Table) -> pa.Table:
    """The rows of one batch with the corpus-wide counts of their links summed."""
    count, best = np.zeros(rated.num_rows, np.int64), np.zeros(rated.num_rows, bool)
    place = rated["place"].to_numpy()
    count[place], best[place] = rated["count"].to_numpy(), rated["is_best"].to_numpy()
    pair, times = aligned["pair"].combine_chunks(), aligned["times"].combine_chunks()
    text = np.repeat(np.arange(len(pair)), pair.value_lengths().to_numpy())
    pair, times = pair.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = np.zeros((2, aligned.num_rows), np.int64)
    np.add.at(sums[0], text, times * best[pair])
    np.add.at(sums[1], text, times * count[pair])
    kept = aligned.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def align_tokenizers(docs: DataFrame, ranks_file: str, pieces_file: str, id_column: str = "doc_id", text_column: str = "text",
                     hashed: bool = False) -> DataFrame:
    """Align the byte-level tokens (A) and the SentencePiece tokens (B) of every whole text.

    Both files must be readable by every executor. Returns one row per input row: its id,
    ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of
    each group in order; only their SHA-256 if ``hashed``, which large tables need), ``n_best``
    (links that are the most frequent ones of their B id in all texts, ties included) and
    ``count_sum`` (over the text's links, how many links of all texts join the same two ids).

    Null and empty texts, and those that the pieces don't spell exactly, have zeros and empty
    ``groups``. Null and repeated ids are kept as they are; other columns are ignored. A task
    holds one text, or several of together BATCH_BYTES. Links are counted by distinct pair of
    ids in each such batch before anything is shuffled, so frequent pairs cost no more than
    rare ones."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    aligned = materialize(over_batches(
        texts, _align(ranks_file, pieces_file, hashed), "id long, n_a long, n_b long, n_groups long, n_links long, groups string, batch long, "
        "pair array<int>, times array<int>, pairs array<long>, pair_times array<long>"), "aligned_tokens")
    pairs = aligned.where("pairs is not null").select(F.col("batch").alias("of_batch"), F.posexplode(F.arrays_zip("pairs", "pair_times")).alias("place", "link"))
    pairs = pairs.select("of_batch", "place", F.col("link.pairs").alias("pair"), F.col("link.pair_times").alias("times"))
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    # One row per id of a vocabulary, so it is always small.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    rated = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    rated = pairs.join(rated, "pair").select("of_batch", "place", "count", "is_best")
    summed = aligned.drop("pairs", "pair_times").groupBy("batch").cogroup(rated.groupBy("of_batch")).applyInArrow(
        _add_counts, "id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")
    return summed.withColumnRenamed("id", id_column)


def piece_model_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in each document."""
    found = align_tokenizers(load(spark, tables_dir, "documents"), vocabulary_file(), piece_model_file(), hashed=True)
    return found.withColumnRenamed("groups", "groups_sha256")
