"""Aggregates of a stream, kept as sums of its batches.

Every batch is aggregated by itself and stored, and the answer is the sum over all batches. So the
stream has no state in the executors that grows with the log, events count however late they
come, and a batch that runs again replaces its own sums.

To keep reading cheap, a batch also adds up some of those before it: the n-th folder holds the sums of
as many batches as the largest power of two that divides n. Any number of batches is then the
sum of at most log2(n) folders, and each row is rewritten at most so often."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.session import read_parquet_if_exists


def write_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Store one batch's rows under ``batch_id``; a batch that runs again replaces its own."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder))


def _folders(batches: int) -> Iterator[int]:
    """The folders that together hold the first ``batches`` batches."""
    while batches:
        yield batches
        batches &= batches - 1


class Totals:
    """Sums by ``keys`` in ``folder``. ``measures`` maps each column to its aggregate over events and to
    the function that adds up such columns (F.sum, F.min, F.max)."""

    def __init__(self, folder: str, keys: list[str], measures: dict[str, tuple]):
        self.folder, self.keys, self.measures = folder, keys, measures

    def of(self, events: DataFrame) -> DataFrame:
        return events.groupBy(*self.keys).agg(*[of_events.alias(name) for name, (of_events, _) in self.measures.items()])

    def _added(self, parts: list[DataFrame]) -> DataFrame:
        types = dict(parts[0].dtypes)
        merged = lambda name, add: add(name).cast(types[name]).alias(name)
        return reduce(DataFrame.unionByName, parts).groupBy(*self.keys).agg(*[merged(name, add) for name, (_, add) in self.measures.items()])

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store the sums of a batch. Batches are numbered from 0 without gaps."""
        number = batch_id + 1
        inner = [n for n in _folders(number - 1) if n > number & (number - 1)]
        stored = [events.sparkSession.read.parquet(f"{self.folder}/batches={n}") for n in inner]
        self._added([self.of(events), *stored]).write.mode("overwrite").parquet(f"{self.folder}/batches={number}")

    def current(self, spark: SparkSession, batches: int | None = None) -> DataFrame | None:
        """The sums of the first ``batches`` batches, or of all; None if there are none."""
        stored = read_parquet_if_exists(spark, self.folder)
        if stored is None or batches == 0:
            return None
        last = batches or stored.agg(F.max("batches")).first()[0]
        return self._added([stored.where(F.col("batches").isin(list(_folders(last or 0)))).drop("batches")])


def counted(condition: Column | None = None) -> tuple:
    """Rows, or those that meet a condition."""
    return (F.count(F.lit(1)) if condition is None else F.count_if(condition)), F.sum
