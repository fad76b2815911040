"""Groups of documents whose sets of five-word shingles overlap by three quarters or more.

The join works on parity sketches. A set's shingles are dealt over blocks by their hash, and
each block keeps the XOR of its shingles. Two sets that differ in d shingles differ in at
most d blocks, so with more blocks than the largest difference a similar pair can have, at
least one block agrees (pigeonhole). That difference depends on the sizes, hence one number
of blocks per size band; a set takes part in its own band and the one below.

Large sets would need hundreds of blocks. They join on SIGNATURES of them: a pair at exactly
the threshold agrees in over a third of all blocks, and misses all of the chosen ones with a
probability below one in a million (far below for closer pairs). Small sets, which have fewer
blocks, are dealt anew until they have as many signatures.

Candidates pass a Hamming test on a 1024-bit sketch (one bit flips per differing shingle, so
the distance never exceeds the true difference), then an exact comparison of the texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.components import connected_components
from trailwatch.llm.tasks import Batches, over_batches
from trailwatch.llm.word_arrays import Words, mixed, words_by_slice
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SIGNATURES = 36
SKETCH_BITS = 1024


def _shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a short text is one shingle."""
    at, found = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    sets = []
    for k, n in enumerate(words.counts().tolist()):
        if n >= size:
            sets.append(np.unique(found[cuts[k]: cuts[k + 1]]))
        elif n:
            own = Words(words.data, words.starts, words.ends, np.array([0, n]), words.hashes[words.first[k]: words.first[k + 1]])
            sets.append(own.windows(n)[1] ^ np.uint64(n))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _signatures(shingles: np.ndarray, ratio: float) -> np.ndarray:
    """XOR of each chosen non-empty block, for the set's size band and the one below."""
    band = int(np.floor(np.log(len(shingles)) / np.log(1 / ratio) + 1e-9))
    out = []
    for i in (band, band - 1) if band else (band,):
        blocks = int((1 / ratio) ** (i + 1) * (1 - ratio) / ratio) + 1
        deals = -(-SIGNATURES // blocks)
        seeds = mixed(np.arange(1, deals + 1, dtype=np.uint64) + np.uint64(i << 20))
        dealt = mixed(shingles[None, :] ^ seeds[:, None])
        block = (dealt >> np.uint64(32)) % np.uint64(blocks) + np.arange(deals, dtype=np.uint64)[:, None] * np.uint64(blocks)
        block, dealt = block.ravel(), dealt.ravel()
        chosen = np.flatnonzero(block < SIGNATURES)
        chosen = chosen[np.argsort(block[chosen], kind="stable")]
        if len(chosen):
            block = block[chosen]
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            out.append(mixed(np.bitwise_xor.reduceat(dealt[chosen], starts) + block[starts] + np.uint64(i << 32)))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def _sketch(size: int, ratio: float):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            n, digest, sketch, signatures = [], [], [], []
            for _, _, words in words_by_slice(batch["text"], fold_case=True):
                for shingles in _shingle_sets(words, size):
                    n.append(len(shingles))
                    digest.append(shingles.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mixed(shingles)).tobytes())
                    bits = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=SKETCH_BITS) & 1
                    sketch.append(np.packbits(bits.astype(bool)).view(np.int64))
                    signatures.append(_signatures(shingles, ratio).view(np.int64) if len(shingles) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(sketch, pa.list_(pa.int64())),
                 pa.array(signatures, pa.list_(pa.int64()))], ["id", "n", "digest", "sketch", "signatures"])

    return run


def _compare(size: int, percent: int):
    """Tasks over pairs with both texts: the pairs that are similar enough."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            sides = [[s for _, _, words in words_by_slice(batch[c], fold_case=True) for s in _shingle_sets(words, size)]
                     for c in ("text_a", "text_b")]
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], dtype=np.int64)
            union = np.array([len(a) + len(b) for a, b in zip(*sides)], dtype=np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * union))

    return run


def _distance(a: str, b: str) -> Column:
    """Hamming distance of two sketches (column sketch of ``a`` and ``b``)."""
    return sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_BITS // 64))


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow two sets (columns n and sketch of ``a`` and ``b``) to
    overlap enough."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (_distance(a, b) * (100 + percent) <= (n + m) * (100 - percent))


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int, rows: int | None = None) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose texts are similar enough, stored."""
    pairs = materialize(pairs.distinct(), "candidate_pairs", rows)
    needed = materialize(texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi"), "candidate_texts")
    needed = needed.dropDuplicates(["id"])
    both = (pairs.join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return materialize(over_batches(both.select("a", "b", "text_a", "text_b"), _compare(size, percent), "a long, b long"), "links", rows)


def _open_sets(keys: DataFrame, sets: DataFrame, components: DataFrame, rows: int | None = None) -> DataFrame:
    """``keys`` that sets of several components share, with the component, size and sketch of each set, stored."""
    placed = keys.join(components, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return materialize(placed.join(materialize(apart, "open_keys", rows), "key").join(sets.select("id", "n", "sketch"), "id"), "open_sets", rows)


def _with_centres(keys: DataFrame, sets: DataFrame, components: DataFrame, percent: int, rows: int | None = None) -> DataFrame:
    """A candidate pair for each set that shares a signature with a central one of another component.

    Of the sets with one signature, that is central which shares signatures with most others: near
    copies are closer to the text they vary than to one another. A set that has several central
    ones nearby is paired with the nearest. The join itself compares sketches here too."""
    placed = _open_sets(keys, sets, components, rows)
    shared = placed.join(placed.groupBy("key").agg(F.count("*").alias("size")), "key").groupBy("id").agg(F.sum("size").alias("shared"))
    central = F.max_by(F.struct("id", "component", "n", "sketch"), F.struct("shared", "id"))
    centres = placed.join(shared, "id").groupBy("key").agg(central.alias("centre")).select("key", "centre.*")
    near = placed.alias("l").join(centres.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.component") != F.col("r.component")) & _may_be_similar("l", "r", percent))
    nearest = near.groupBy(F.col("l.id").alias("a")).agg(F.min_by("r.id", F.struct(_distance("l", "r"), F.col("r.id"))).alias("b"))
    return nearest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _across_components(keys: DataFrame, sets: DataFrame, components: DataFrame, percent: int, rows: int | None = None) -> DataFrame:
    """Candidate pairs that share a signature but no component yet. The join itself compares
    their sketches, so pairs that can't be similar are never emitted."""
    placed = _open_sets(keys, sets, components, rows)
    return (placed.alias("l").join(placed.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.component") < F.col("r.component")) & _may_be_similar("l", "r", percent))
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the smallest
    id reachable over links (its own without links). A-Z count as a-z; words are runs of
    characters other than ASCII white space; a text of fewer than ``shingle_words`` words is
    one shingle. A null or empty text has no shingles and no links. Rows without an id keep a
    null component; rows that repeat an id count as one document. Other columns are ignored."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = materialize(over_batches(texts, _sketch(shingle_words, percent / 100),
                                        "id long, n long, digest binary, sketch array<long>, signatures array<long>"), "sketches")
    rows = sketches.count()
    # Equal sets are linked as they are: one of them stands for all.
    classes = materialize(sketches.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first_id")), "equal_sets", rows)
    sets = sketches.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keys = sets.select("id", F.explode("signatures").alias("key"))

    # Compare each set with the first of those that share a signature.
    shared = materialize(keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last").select("key", "b"), "shared_keys", rows)
    keys = materialize(keys.join(shared, "key"), "keys", rows)
    sketched = sets.select("id", "n", "sketch")
    stars = keys.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    stars = (stars.join(sketched.alias("l"), F.col("a") == F.col("l.id")).join(sketched.alias("r"), F.col("b") == F.col("r.id"))
             .where(_may_be_similar("l", "r", percent)).select("a", "b"))
    links = _linked(stars, texts, shingle_words, percent, rows)
    components = connected_components(links, rows)
    # Near copies may be too far from that one and still be linked through others. Comparing each
    # with one central set joins most, at a cost in step with their number.
    while not (more := _linked(_with_centres(keys.select("key", "id"), sketched, components, percent, rows), texts, shingle_words, percent, rows)).isEmpty():
        links = links.union(more)
        components = connected_components(links, rows)
    # Then compare all that share a signature and are still apart.
    more = _linked(_across_components(keys.select("key", "id"), sketched, components, percent, rows), texts, shingle_words, percent, rows)
    if not more.isEmpty():
        components = connected_components(links.union(more), rows)

    placed = materialize(classes.join(components, F.col("first_id") == F.col("node"), "left")
                         .select("digest", F.coalesce("component", "first_id").alias("component")), "placed_sets", rows)
    return (sketches.select("id", "n", "digest").join(placed, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(load(spark, tables_dir, "documents"))
