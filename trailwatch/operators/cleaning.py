"""Normalising raw activity rows into clean, typed, de-duplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.functions.text import fill_unknown, fill_volume, is_missing, null_if_missing, strip_unicode
from trailwatch.functions.time import parse_wall_clock
from trailwatch.operators.lineage import materialize
from trailwatch.schema import TEXT_COLUMNS

_LOWERED = ("action", "status", "location")


def _text_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string"]


def fill_ingest_defaults(raw: DataFrame) -> DataFrame:
    """Ingest-time defaults: a missing text value (null or an exact missing token) becomes
    'unknown', missing or NaN volume becomes 0, status is lowercased. Nothing is trimmed
    and the timestamp is left alone; the row count is unchanged."""
    out = raw.withColumns({c: F.when(is_missing(F.col(c)), F.lit("unknown")).otherwise(F.col(c))
                           for c in TEXT_COLUMNS})
    return out.withColumns({
        "data_volume_mb": fill_volume(F.col("data_volume_mb").cast("double")),
        "status": F.lower(F.col("status")),
    })


def mark_missing(raw: DataFrame) -> DataFrame:
    """Every text cell that equals a missing-value token becomes null."""
    return raw.withColumns({c: null_if_missing(F.col(f"`{c}`")) for c in _text_columns(raw)})


def parse_event_times(raw: DataFrame, keep_failures: bool = False, formats: tuple[str, ...] = ()) -> DataFrame:
    """Replace the text ``timestamp`` with the parsed wall-clock time; rows whose time
    does not parse are dropped (or kept with a null time when ``keep_failures``).
    ``formats`` are further accepted patterns, such as ``dd/MM/yyyy HH:mm``, tried in order."""
    parsed = raw.withColumn("timestamp", parse_wall_clock(F.col("timestamp"), formats))
    return parsed if keep_failures else parsed.filter(F.col("timestamp").isNotNull())


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip white space from the text columns (others than the six required ones too),
    lowercase action, status and location, turn empty or 'nan'/'None' text into 'unknown' and
    missing volume into 0."""
    text = [c for c in _text_columns(df) if c != "timestamp"]
    out = df.withColumns({c: strip_unicode(F.col(f"`{c}`")) for c in text})
    out = out.withColumns({c: F.lower(F.col(c)) for c in _LOWERED})
    out = out.withColumns({c: fill_unknown(F.col(f"`{c}`")) for c in text})
    return out.withColumn("data_volume_mb", fill_volume(F.col("data_volume_mb").cast("double")))


def normalized_rows(raw: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """Cleaning steps before de-duplication, keeping rows whose time fails (null time)."""
    return normalize_text(parse_event_times(mark_missing(raw), True, formats))


def clean_activity(raw: DataFrame, formats: tuple[str, ...] = ()) -> DataFrame:
    """The full cleaning order: missing tokens, time parsing (failures dropped),
    trimming, lowercasing, unknown-filling, volume filling, then exact de-duplication
    over every column. ``formats``: see ``parse_event_times``."""
    return normalized_rows(raw, formats).filter(F.col("timestamp").isNotNull()).dropDuplicates()


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows in, rows with unparsable times, duplicate rows removed and rows out, from a
    single grouping of the normalised rows (so it costs one shuffle, like cleaning)."""
    norm = normalized_rows(raw)
    groups = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("_n"))
    good = F.col("timestamp").isNotNull()
    agg = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(~good, F.col("_n"))), F.lit(0)).cast("bigint").alias("bad_timestamps"),
        F.coalesce(F.sum(F.when(good, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(good).cast("bigint").alias("rows_out"),
    )
    return agg


def clean_with_audit(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows and the cleaning audit from one shared grouping of the normalised
    rows; the grouping is written once to the shared folder so both results
    (and everything built on the cleaned rows) read it instead of re-shuffling."""
    norm = normalized_rows(raw)
    groups = materialize(norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("_n")))
    good = F.col("timestamp").isNotNull()
    audit = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(~good, F.col("_n"))), F.lit(0)).cast("bigint").alias("bad_timestamps"),
        F.coalesce(F.sum(F.when(good, F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
        F.count_if(good).cast("bigint").alias("rows_out"),
    )
    return groups.filter(good).drop("_n"), audit
