"""Stage tables as CSV folders for exchange: written with a header and read back by
header name into an explicit schema, losing nothing.

Options that matter: doubled quotes as the escape on both sides (so quotes inside text
round-trip), no white-space trimming on write, microsecond timestamps, unquoted empty
for null and a quoted empty string for '' (so the two stay distinct), and multi-line
parsing for text holding newlines. Doubles are written with Java's shortest
round-tripping form, so they come back bit-identical, -0.0 included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read-side stand-in for a quoted empty field, so '' is not confused with null.
_EMPTY_MARK = "\u0000empty\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV stage folder at ``path`` with ``df``."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV stage folder by header name (any column order) into ``schema``.
    Values that do not convert become null rather than failing the read."""
    text = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("inferSchema", "false").option("emptyValue", _EMPTY_MARK).csv(path))
    cols = []
    for field in schema.fields:
        if field.name in text.columns:
            raw = F.col(f"`{field.name}`")
            c = F.when(raw == _EMPTY_MARK, F.lit("")).otherwise(raw)
            cols.append((c if isinstance(field.dataType, T.StringType) else c.try_cast(field.dataType))
                        .alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def write_stage(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the stage table at ``path`` (Parquet for storage, CSV for exchange)."""
    if format == "csv":
        write_stage_csv(df, path)
    elif format == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown stage format {format!r}; expected 'parquet' or 'csv'")


def read_stage(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet") -> DataFrame:
    """Reload a stage table into ``schema`` by column name; a value that no longer
    converts (such as a bad timestamp) becomes null and its row stays."""
    if format == "csv":
        return read_stage_csv(spark, path, schema)
    if format != "parquet":
        raise ValueError(f"unknown stage format {format!r}; expected 'parquet' or 'csv'")
    stored = spark.read.parquet(path)
    return stored.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in stored.columns
                            else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
