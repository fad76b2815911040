"""Running Arrow functions over a table, and sums of arrays that many tasks made."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch.session import ship_package

Batches = Iterator[pa.RecordBatch]


def over_batches(df: DataFrame, function: Callable[[Batches], Batches], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def crc32_remainder(id_column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text, to split rows the same way every
    time. Null ids give null."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(divisor))


def bounded_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """All of ``df``, or about ``rows`` of its rows, drawn by a hash of ``columns``. ``df`` is
    counted first, so it should be stored or cheap."""
    total = df.count()
    return df if total <= rows else df.where(F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def packed(values: np.ndarray) -> bytes:
    """An int64 array, compressed: large tables of mostly small counts shrink to a tenth."""
    return zstandard.compress(values.astype(np.int64).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _add_up(read: Callable, write: Callable) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, values in zip(batch["key"].to_pylist(), batch["sums"]):
                values = read(values.as_buffer())
                if key in sums:
                    sums[key] += values
                else:
                    sums[key] = values.copy()
        for key, values in sums.items():
            yield pa.RecordBatch.from_pydict({"key": [key], "sums": [write(values)]})

    return run


def _plain(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def summed(partial: DataFrame, ways: int = 16, is_packed: bool = False) -> dict[str, np.ndarray]:
    """Add int64 arrays (column ``sums``, as bytes or ``packed``) by ``key``.

    Tasks stream over the arrays and hold one sum per key, first split ``ways`` ways, so a
    key with any number of arrays needs no more memory. Only one array per key reaches the
    driver: callers bound the number of keys and the length of the arrays."""
    read, write = (unpacked, packed) if is_packed else (_plain, np.ndarray.tobytes)
    spread = partial.withColumn("_way", F.spark_partition_id() % ways)
    once = over_batches(spread.repartition("key", "_way").select("key", "sums"), _add_up(read, write), "key string, sums binary")
    twice = over_batches(once.repartition("key"), _add_up(read, write), "key string, sums binary")
    return {row["key"]: read(row["sums"]) for row in twice.collect()}


class CompactTables:
    """A model whose ``tables`` (arrays) are compressed on their way to tasks."""

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": [(zstandard.compress(t.tobytes(), 1), t.dtype, t.shape) for t in self.tables]}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, tables=[np.frombuffer(zstandard.decompress(data), kind).reshape(shape) for data, kind, shape in state["tables"]])


def mean_weights(learned: list, start: np.ndarray) -> np.ndarray:
    """The mean of the weights that tasks learned, by how much each has seen; ``start`` if none has
    seen anything. Each row has a small float64 array (``weights``, as bytes) and a ``size``."""
    total = sum(row["size"] for row in learned)
    return sum(np.frombuffer(row["weights"]).reshape(start.shape) * (row["size"] / total) for row in learned) if total else start
