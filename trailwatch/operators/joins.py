"""Joins and rankings that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.operators.lineage import materialize as store

# A per-key table up to this many rows is shipped to every task instead of shuffling.
MAX_BROADCAST_ROWS = 2_000_000
# Number of ways a hot key is split when the per-key table is too large to broadcast.
SALT_WAYS = 64


def attach_per_key(fact: DataFrame, per_key: DataFrame, keys: list[str], how: str = "left",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   salt_ways: int = SALT_WAYS, materialize: bool = True) -> DataFrame:
    """Join a table with one row per key (per user, per file, ...) onto a large table.

    The per-key side is stored in the shared folder (unless ``materialize`` is
    off, for a side that is a plain scan of a small table) and counted. When it is
    small enough it is broadcast, so the large side is not shuffled at all.
    Otherwise both sides are salted: each large-side row gets one of ``salt_ways``
    salts from a hash of its own values and the per-key rows are replicated once per
    salt, so even a key holding a third of all rows spreads over ``salt_ways`` tasks."""
    if materialize:
        per_key = store(per_key)
    if per_key.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(per_key), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salt_ways))
    salted_fact = fact.withColumn("_salt", salt.cast("int"))
    salted_keys = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_ways - 1))))
    return salted_fact.join(salted_keys, keys + ["_salt"], how).drop("_salt")


def global_row_number(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` (which must be a total order) without moving
    every row into one task.

    Rows are range-partitioned on the order and sorted within each partition; a
    row's number is its position in its partition plus the rows of all earlier
    partitions, which come from a small per-partition count that is broadcast. The
    tagged rows are stored once (the range split is sampled afresh by every job that
    recomputes it, so the count and the numbering must read the same stored split)."""
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_pos", F.col("_mid") - F.shiftleft("_pid", 33)))
    tagged = store(tagged)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_pid", "_pos", "_offset"))


def top_k_ranked(counts: DataFrame, order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``counts`` in ``order`` with their rank 1..k. Only ``k``
    rows ever meet in one task (Spark's take-ordered operator merges per-partition tops)."""
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
