"""Mixing the sources of a corpus to target weights, without repeating any source too often.

Each source should give words in proportion to its weight. A small source with a large weight
would be repeated many times, so it is capped, and what it can't give is shared out among the
others by weight until no source is above its cap (water-filling).

A target of 2.3 times a source takes each of its documents twice and then a seeded sample of 0.3.
For the sample, documents are dealt over slots by a hash; whole slots are taken until the next
one would be too much, and of that slot's documents only the first words, the same share of
each. So a source comes within a few words of its target even if one document is most of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailwatch.operators.joins import attach_per_key, global_row_number
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

MOST_EPOCHS = 3
SLOTS = 1 << 12
SEED = 42
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: int) -> float | None:
    """The words per unit of weight at which ``sources`` (columns weight and cap) give ``total``,
    each its weight's share or its cap if that is less. None if all caps together give no more.

    Sources above their cap at one level stay there as the level rises, so every round can only
    cap more of them. Two sums a round reach the driver, however many sources there are."""
    level = 0.0
    while True:
        capped = F.col("cap") <= F.col("weight") * level
        fixed, free = sources.agg(F.sum(F.when(capped, F.col("cap")).otherwise(0)), F.sum(F.when(~capped, F.col("weight")))).first()
        if not free or fixed >= total:
            return None if not free else level
        higher = (total - fixed) / free
        if higher <= level:
            return level
        level = higher


def mix_sources(docs: DataFrame, weights: DataFrame, source_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
                most_epochs: int = MOST_EPOCHS, total_words: int | None = None, seed: int = SEED) -> DataFrame:
    """How often a mix of ``total_words`` (default: all words of ``docs``) takes each document.

    ``weights`` has a row per source: the source (null is one) and its ``weight``, at least 0.
    Sources without a row have weight 0. Returns one row per input row: id, source, ``size`` in words,
    ``source_size``, ``target`` (words of the source in the mix), ``repeats`` (whole copies) and
    ``part`` (words of one more, cut copy). No source is taken more than ``most_epochs`` times; if that
    leaves too few words, the mix is smaller. Null and empty texts have size 0. The sample
    depends on the seed, ids and texts alone, so equal rows are treated alike and the
    arrangement of the table changes nothing."""
    source, text = F.col(source_column), F.col(text_column).cast("string")
    key = lambda name: F.coalesce(F.concat(F.lit("1"), name.cast("string")), F.lit("0")).alias("_key")
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text), F.lit(SLOTS))
    rows = materialize(docs.select(F.col(id_column), source, key(source), word_count(text).alias("size"), slot.alias("_slot")), "document_sizes")
    slots = materialize(rows.groupBy("_key", "_slot").agg(F.sum("size").alias("_words")), "slot_sizes")
    sources = slots.groupBy("_key").agg(F.sum("_words").alias("source_size"))
    weights = weights.select(key(F.col(source_column)), F.col("weight").cast("double").alias("weight")).dropDuplicates(["_key"])
    sources = sources.join(weights, "_key", "left").fillna(0.0, ["weight"]).withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * most_epochs).otherwise(0))
    sources = materialize(sources, "sources")
    total = total_words if total_words is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources, total)
    target = F.col("cap").cast("double") if level is None else F.least(F.col("cap").cast("double"), F.col("weight") * level)
    sources = sources.select("_key", "source_size", target.alias("target"))

    # Slots of a source are taken in order, as far as the part of an epoch reaches.
    epochs = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0))
    before = F.coalesce(F.sum("_words").over(Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.col("target") - F.col("repeats") * F.col("source_size") - before
    share = F.when(F.col("_words") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), left / F.col("_words")))).otherwise(0.0)
    plan = slots.join(sources, "_key").withColumn("repeats", epochs.cast("int")).withColumn("_share", share)
    found = attach_per_key(rows, plan.drop("_words"), ["_key", "_slot"])
    whole = F.col("_share") >= 1
    return found.select(id_column, source_column, "size", "source_size", "target", (F.col("repeats") + whole.cast("int")).alias("repeats"),
                        F.when(whole, 0).otherwise(F.floor(F.col("size") * F.col("_share"))).cast("long").alias("part"))


def weigh_in_turn(docs: DataFrame, cycle: tuple[float, ...], source_column: str = "source") -> DataFrame:
    """Weights for all sources of ``docs``: those of ``cycle`` over and over, by code point, null last."""
    sources = global_row_number(docs.select(source_column).distinct(), [F.col(source_column).asc_nulls_last()], "number")
    return sources.select(source_column, F.array(*map(F.lit, cycle))[((F.col("number") - 1) % len(cycle)).cast("int")].alias("weight"))


def mixed_texts(docs: DataFrame, mix: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The mix itself: every document as often as ``mix`` says, then its cut copy, whose words are
    joined by single spaces. ``docs`` needs unique ids; documents that are not taken have no rows."""
    taken = docs.join(mix.select(id_column, "repeats", "part"), id_column).where("repeats > 0 or part > 0")
    words = F.array_remove(F.split(F.col(text_column), r"[\x20\x09-\x0D]+"), "")
    cut = F.array_join(F.slice(words, 1, F.col("part").cast("int")), " ")
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats") + (F.col("part") > 0).cast("int"))))
    return copies.withColumn(text_column, F.when(F.col("_copy") <= F.col("repeats"), F.col(text_column)).otherwise(cut)).select(docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of each document, its sources weighed 5, 2, 1
    in turn."""
    docs = load(spark, tables_dir, "documents")
    mix = mix_sources(docs, weigh_in_turn(docs, (5.0, 2.0, 1.0)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats") + F.col("part")).alias("taken"))
