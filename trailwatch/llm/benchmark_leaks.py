"""Passages of benchmark items in documents, found around their rarest words.

An item is split into windows of ten consecutive words. Counting the items' words over all
documents shows which word of each window is rarest, and only those words are looked for: a
posting holds the document, the position and the words around it. A window occurs where the
posting of its rarest word, moved by the word's place in the window, has the other words at
theirs. Postings are compared as they are made, and none is stored. Common words are never
looked up, however often they occur."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.native_text import fold_ascii, words_between
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

WINDOW_WORDS = 10
# Windows and words that are sent to every task at once, some tens of MB at most. More windows
# are searched for in several passes.
_SENT_WINDOWS, _SENT_WORDS = 200_000, 1_000_000


def _words(text: str) -> Column:
    """Runs of ASCII letters, digits and other than ASCII characters, A-Z as a-z."""
    return words_between(fold_ascii(F.col(text).cast("string")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every window of every item: (item, window). A shorter item is one window."""
    words = items.withColumn("_words", _words("text")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - size + 1, F.lit(1)))
    return words.select("item", F.explode(F.transform(starts, lambda k: F.slice("_words", k, size))).alias("window")).distinct()


def with_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each window's rarest ``term`` in the documents and its ``place`` in the window.
    Windows with a word that no document has are left out."""
    vocabulary = materialize(windows.select(F.explode("window").alias("term")).distinct(), "item_words")
    sent = F.broadcast(vocabulary) if vocabulary.count() <= _SENT_WORDS else vocabulary
    found = docs.select(F.explode(_words("text")).alias("term")).join(sent, "term").groupBy("term").count()
    terms = windows.select("item", "window", F.posexplode("window").alias("place", "term")).join(materialize(found, "term_counts"), "term", "left")
    rarest = terms.groupBy("item", "window").agg(F.min_by(F.struct("term", "place"), F.struct(F.coalesce("count", F.lit(0)), "term", "place")).alias("rarest"),
                                                 F.min(F.coalesce("count", F.lit(0))).alias("least"))
    return materialize(rarest.where("least > 0").select("item", "window", "rarest.*"), "rarest_words")


def index_terms(docs: DataFrame, terms: DataFrame, around: int) -> DataFrame:
    """Postings of ``terms`` in all documents: (term, id, position, before, context), where
    ``context`` holds up to ``around`` words on each side, ``before`` of them earlier. The
    terms are sent to every task, so that no text moves: the caller bounds their number."""
    words = docs.select("id", _words("text").alias("_words"))
    postings = words.select("id", "_words", F.posexplode("_words").alias("position", "term")).join(F.broadcast(terms.select("term").distinct()), "term")
    before = F.least(F.col("position"), F.lit(around))
    return postings.select("term", "id", "position", before.alias("before"),
                           F.slice("_words", F.col("position") - before + 1, before + 1 + around).alias("context"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, near: int | None = None) -> DataFrame:
    """Occurrences of item windows: (id, item, start, end), in words, end exclusive.

    ``docs`` has the columns id and text, ``items`` item and text. By default the words must
    follow each other as in the item. With ``near``, a window also occurs where all its words
    lie within ``near`` further words around its rarest one, in any order."""
    windows = with_rarest_word(item_windows(items, size), docs)
    passes = max(1, -(-windows.count() // _SENT_WINDOWS))
    found = [_occurrences(docs, windows.where(F.pmod(F.xxhash64("term", "window"), F.lit(passes)) == k), size, near) for k in range(passes)]
    return reduce(DataFrame.union, found)


def _occurrences(docs: DataFrame, windows: DataFrame, size: int, near: int | None) -> DataFrame:
    pairs = index_terms(docs, windows, size - 1 + (near or 0)).join(F.broadcast(windows), "term")
    exact = (F.col("before") >= F.col("place")) & (F.slice("context", F.greatest(F.col("before") - F.col("place") + 1, F.lit(1)), F.size("window")) == F.col("window"))
    start = F.col("position") - F.col("place")
    if near is None:
        return pairs.where(exact).select("id", "item", start.alias("start"), (start + F.size("window")).alias("end"))
    first = F.col("position") - F.col("before")
    return pairs.where(exact | (F.size(F.array_except("window", "context")) == 0)).select(
        "id", "item", F.when(exact, start).otherwise(first).alias("start"),
        F.when(exact, start + F.size("window")).otherwise(first + F.size("context")).alias("end"))


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Report benchmark passages in every document: the id, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window) and ``items`` (those with occurrences, sorted as strings).

    Null and empty texts have no words, on either side. Rows without an id have no hits; rows
    that repeat an id share theirs. Other columns are ignored."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text")).withColumnRenamed("_text", "text")
    items = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("_text")).withColumnRenamed("_text", "text").dropna()
    found = find_passages(texts.where("id is not null"), items, window_words)
    spans = found.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    # Ends grow with starts here or are skipped, so one pass adds up the union of the spans.
    union = F.aggregate("spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
                        lambda s, x: F.struct((s["total"] + F.greatest(x["end"] - F.greatest(x["start"], s["end"]), F.lit(0))).alias("total"),
                                              F.greatest(s["end"], x["end"]).alias("end")), lambda s: s["total"])
    hits = spans.select("id", union.cast("long").alias("n_hit"), "items")
    counted = texts.select("id", F.coalesce(F.size(_words("text")), F.lit(0)).cast("long").alias("n_words")).withColumn("n_words", F.greatest("n_words", F.lit(0)))
    return counted.join(hits, "id", "left").select(F.col("id").alias(id_column), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                                                   F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, as counts and a digest of the items."""
    found = find_contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
