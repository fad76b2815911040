"""Removal of word passages that an earlier document already holds.

Every window of 13 consecutive words gets a Rabin-Karp hash. Equal windows of different
documents meet in one part of the hash range, where the smallest document id keeps the
window; every other document gets it marked for removal. Marked windows of a document
merge into maximal intervals of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.llm.word_arrays import words_by_slice
from trailwatch.tables import load

WINDOW_WORDS = 13
# Windows gathered in a task before it looks for repeats among them and sends them on.
_BATCH_WINDOWS = 1_000_000
# Bytes of text whose windows one part of the hash range should hold at most.
_PART_BYTES, _LEAST_PARTS = 32 << 20, 16


def _by_document(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """One row per document id: its hashes as bytes. ``ids`` must have equal ids together."""
    cuts = np.flatnonzero(np.diff(ids)) + 1
    edges = np.concatenate([[0], cuts, [len(ids)]])
    return ids[edges[:-1]], [hashes[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]


def _first_and_later(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks the entries whose hash also occurs with a smaller id."""
    later = np.zeros(len(ids), dtype=bool)
    if len(ids):
        order = np.argsort(hashes)
        ordered = hashes[order]
        group_starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        smallest = np.minimum.reduceat(ids[order], group_starts)
        later[order] = ids[order] > np.repeat(smallest, np.diff(np.append(group_starts, len(ids))))
    return later


def _hash_windows(size: int, parts: int):
    """Tasks over texts: repeats within a batch of texts are settled at once, so a passage
    that a third of all documents share leaves each batch once and not once a document."""

    def settle(ids, hashes):
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        later = _first_and_later(ids, hashes)
        if later.any():
            for doc, found in zip(*_by_document(ids[later], hashes[later])):
                # Settled entries only pass through: any part will do.
                yield int(doc) % parts, True, np.array([doc]), np.array([len(found) // 8]), found
        ids, hashes = ids[~later], hashes[~later]
        part = (hashes >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part.astype(np.uint16 if parts < 1 << 16 else np.uint32), kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(edges)):
            chosen = order[edges[k]: edges[k + 1]]
            own = ids[chosen]
            cuts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            yield int(k), False, own[cuts], np.diff(np.append(cuts, len(own))), hashes[chosen].tobytes()

    def rows(ids, hashes):
        columns = list(zip(*settle(np.concatenate(ids), np.concatenate(hashes))))
        if columns:
            part, settled, docs, counts, found = columns
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(settled), pa.array([d.astype(np.int64).tobytes() for d in docs]),
                 pa.array([c.astype(np.int32).tobytes() for c in counts]), pa.array(found, pa.binary())],
                ["part", "settled", "docs", "counts", "hashes"])

    def run(batches: Batches) -> Batches:
        ids, hashes, held = [], [], 0
        for batch in batches:
            batch_ids = batch["id"].to_numpy(zero_copy_only=False)
            for low, _, words in words_by_slice(batch["text"]):
                at, found = words.windows(size)
                ids.append(batch_ids[low + words.text_of_word()[at]])
                hashes.append(found)
                held += len(found)
                if held >= _BATCH_WINDOWS:
                    yield from rows(ids, hashes)
                    ids, hashes, held = [], [], 0
        if ids:
            yield from rows(ids, hashes)

    return run


def _match_part(table: pa.Table) -> pa.Table:
    """All windows of one part of the hash range: those to remove, by document."""
    ids, hashes, out_ids, out_hashes = [], [], [], []
    for settled, docs, counts, found in zip(*(table[c].to_pylist() for c in ("settled", "docs", "counts", "hashes"))):
        docs = np.frombuffer(docs, np.int64)
        if settled:
            out_ids.append(docs)
            out_hashes.append(found)
        else:
            ids.append(np.repeat(docs, np.frombuffer(counts, np.int32)))
            hashes.append(np.frombuffer(found, np.uint64))
    if ids:
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        later = _first_and_later(ids, hashes)
        ids, hashes = ids[later], hashes[later]
        if len(ids):
            order = np.argsort(ids, kind="stable")
            docs, found = _by_document(ids[order], hashes[order])
            out_ids.append(docs)
            out_hashes += found
    docs = np.concatenate(out_ids) if out_ids else np.empty(0, np.int64)
    return pa.table({"id": pa.array(docs, pa.int64()), "hashes": pa.array(out_hashes, pa.binary())})


def _cut(size: int):
    """Tasks over texts with their marked windows: the intervals and what is left."""

    def intervals(starts: np.ndarray) -> np.ndarray:
        """Maximal [start, end) intervals covered by windows at these sorted starts."""
        new = np.flatnonzero(np.concatenate([[True], starts[1:] > starts[:-1] + size]))
        return np.stack([starts[new], starts[np.append(new[1:], len(starts)) - 1] + size], 1)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            marked = batch["marked"].to_pylist()
            n_words, removed, kept = [], [], []
            for low, high, words in words_by_slice(batch["text"]):
                data, first = words.data.tobytes(), words.first
                starts, found = words.windows(size) if any(marked[low:high]) else (None, None)
                for k in range(high - low):
                    a, b = int(first[k]), int(first[k + 1])
                    gone = np.empty((0, 2), np.int64)
                    if marked[low + k]:
                        i, j = np.searchsorted(starts, [a, b])
                        wanted = np.frombuffer(b"".join(marked[low + k]), np.uint64)
                        gone = intervals(starts[i:j][np.isin(found[i:j], wanted)] - a)
                    text = data[int(words.starts[a]): int(words.ends[b - 1])].split() if b > a else []
                    edges = [0, *gone.ravel().tolist(), b - a]
                    n_words.append(b - a)
                    removed.append([{"start": s, "end": e} for s, e in gone.tolist()])
                    kept.append(b" ".join([w for s, e in zip(edges[::2], edges[1::2]) for w in text[s:e]]))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["id", "n_words", "removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns one row per input row: the id, ``n_words``, ``removed`` (intervals of word
    positions, end exclusive) and ``kept_text`` (the words left, joined by one space).
    Words are runs of characters other than ASCII white space. A null or empty text has no
    words. Rows without an id neither lose words nor take any from others; rows that repeat
    an id are treated as one document. Other columns are ignored."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(_LEAST_PARTS, total // _PART_BYTES)
    windows = over_batches(texts.where("id is not null and text is not null"), _hash_windows(window_words, parts),
                           "part int, settled boolean, docs binary, counts binary, hashes binary")
    marked = windows.groupBy("part").applyInArrow(_match_part, "id long, hashes binary")
    marked = marked.groupBy("id").agg(F.collect_list("hashes").alias("marked"))
    return over_batches(texts.join(marked, "id", "left").select("id", "text", "marked"), _cut(window_words),
                        "id long, n_words long, removed array<struct<start:long,end:long>>, kept_text string"
                        ).withColumnRenamed("id", id_column)


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages leaves of each document, as counts and a digest."""
    out = remove_repeated_passages(load(spark, tables_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return out.select("doc_id", "n_words", lost.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
