"""Packing tokenised documents, in their order, into sequences of one length.

All documents of a task form one stream of tokens. Dynamic programming chooses where to cut
it into sequences: the cost is the padding of each sequence plus a penalty for a cut inside a
document (small at the end of a sentence, larger elsewhere). The best earlier cut for each
position lies in a sliding window, kept as a monotone queue, so the work is linear."""

from __future__ import annotations

import base64
import os
import re
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.tables import load

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
SENTENCE_PENALTY = 4
CUT_PENALTY = 32
# Places where a sentence may be cut, besides its end.
_CUT_EVERY = 128
# Tokens whose cuts are chosen together; the last sequence of each such block may be short.
_BLOCK_TOKENS = 1 << 20
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern can't split longer runs of white space: its search overflows the stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Encoder:
    """Byte-level BPE over a vocabulary file, and which ids end a sentence."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sentence_ends = np.zeros(max(ranks.values()) + 1, bool)
        self.sentence_ends[[rank for token, rank in ranks.items() if token.strip() in (b".", b"!", b"?") or token == b"\n"]] = True

    def ids(self, text: str) -> np.ndarray:
        """The ids of a text. A long run of white space is one part for the pattern, but for its
        last character where more text follows; it is encoded by itself."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))
            parts += [self.encoding.encode_ordinary(text[at: run.start()]), self.encoding._encode_single_piece(text[run.start(): end])]
            at = end
        return np.concatenate([np.array(p, "<u4") for p in [*parts, self.encoding.encode_ordinary(text[at:])]])

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit values."""
        return self.ids(text).tobytes()


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indices of the cheapest cuts. ``positions`` ascend from 0 to the stream's end, in
    steps of ``length`` or less; both ends are always cut."""
    where, penalty = positions.tolist(), penalties.tolist()
    cost, came_from, queue = [0] * len(where), [0] * len(where), deque([0])
    for j in range(1, len(where)):
        at = where[j]
        while where[queue[0]] < at - length:
            queue.popleft()
        best = queue[0]
        cost[j] = total = cost[best] + where[best] + length - at + penalty[j]
        came_from[j] = best
        total += at
        while queue and cost[queue[-1]] + where[queue[-1]] >= total:
            queue.pop()
        queue.append(j)
    cuts = [len(where) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return cuts[::-1]


def _pack_block(docs: list, ids: list[bytes], encoder: Encoder, length: int, first_sequence: int) -> tuple[pa.RecordBatch, int]:
    data = b"".join(ids)
    tokens = np.frombuffer(data, "<u4")
    doc_ends = np.cumsum([len(i) // 4 for i in ids])
    sentences = np.flatnonzero(encoder.sentence_ends[tokens]) + 1
    positions = np.unique(np.concatenate([[0], doc_ends, sentences, np.arange(0, len(tokens), min(length, _CUT_EVERY))]))
    penalties = np.full(len(positions), CUT_PENALTY)
    penalties[np.searchsorted(positions, sentences)] = SENTENCE_PENALTY
    penalties[np.searchsorted(positions, doc_ends)] = 0
    cuts = positions[choose_cuts(positions, penalties, length)]

    starts = np.union1d(cuts, np.append(0, doc_ends))
    starts, ends = starts[:-1], starts[1:]
    doc = np.searchsorted(doc_ends, starts, "right")
    sequence = np.searchsorted(cuts, starts, "right") - 1
    doc_starts = np.append(0, doc_ends[:-1])
    return pa.RecordBatch.from_arrays(
        [pa.array(docs, pa.int64()).take(pa.array(doc)), pa.array(starts - doc_starts[doc]), pa.array(ends - starts),
         pa.array((doc_ends - doc_starts)[doc]), pa.array(first_sequence + sequence), pa.array(starts - cuts[sequence]),
         pa.array([data[4 * a: 4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
        ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first_sequence + len(cuts) - 1


def _pack(ranks_file: str, length: int):
    def run(batches: Batches) -> Batches:
        encoder = Encoder(ranks_file)
        sequence, docs, ids, held = TaskContext.get().partitionId() << 40, [], [], 0
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                docs.append(doc)
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= _BLOCK_TOKENS:
                    out, sequence = _pack_block(docs, ids, encoder, length, sequence)
                    yield out
                    docs, ids, held = [], [], 0
        if ids:
            yield _pack_block(docs, ids, encoder, length, sequence)[0]

    return run


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document, in stored order, into sequences of at most ``sequence_tokens``.

    ``ranks_file`` is a byte-level BPE vocabulary in tiktoken's rank format that every
    executor can read. Each document's ids end with id 0. Returns one row per piece of a
    document: its id, ``start`` (ids of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian 32-bit values).
    Null and empty texts are the end id alone; null and repeated ids are kept as they are.
    Other columns are ignored. Nothing is shuffled: each task packs what it reads."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return over_batches(texts, _pack(ranks_file, sequence_tokens), "id long, start long, length long, doc_tokens long, "
                        "sequence_id long, offset long, ids binary").withColumnRenamed("id", id_column)


def vocabulary_file() -> str:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack_documents(load(spark, tables_dir, "documents"), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
