"""Activity logs stored as files: CSV files with a header, and CloudTrail JSON documents.

These readers take paths (files, folders or globs) and return the raw activity layout,
using the same column rules as the readers of uploaded lines and documents."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.functions.text import is_missing
from trailwatch.schema import COLUMN_GUIDE, RAW_SCHEMA, REQUIRED_COLUMNS
from trailwatch.sources import cloudtrail, csv_uploads

_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class MissingColumnsError(ValueError):
    """A CSV file lacks required columns."""


def describe_schema() -> str:
    """The raw activity layout, for error messages and help text."""
    return "\n".join(f"  {f.name} ({f.dataType.simpleString()}): {COLUMN_GUIDE[f.name]}" for f in RAW_SCHEMA.fields)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path`` in groups that share their first line. Finding the first lines
    reads the files once; only file names and distinct headers reach the driver."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        "value", F.monotonically_increasing_id().alias("place"))
    headers = lines.where((F.col("start") == 0) & (F.trim("value") != "")).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("files").collect()
    return [[unquote(name) for name in row["files"]] for row in groups]


def read_activity_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV files with a header each, columns bound by name in any order, whatever the headers
    of the other files; every cell is read as text, missing-value tokens become null, volume
    becomes a number (null when not numeric), other columns are kept as text. A column that a
    file lacks is null in its rows. No defaults are filled; files without a line give no rows."""
    parts = [_read_same_header(spark, files, multi_line) for files in _files_by_header(spark, path)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else spark.createDataFrame([], RAW_SCHEMA)


def _read_same_header(spark: SparkSession, files: list[str], multi_line: bool = False) -> DataFrame:
    text = (spark.read.option("header", "true").option("escape", '"').option("inferSchema", "false")
            .option("multiLine", str(multi_line).lower()).option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(files))
    cols = []
    for name in text.columns:
        c = F.col(f"`{name}`")
        value = F.when(~is_missing(c), c)
        if name == "data_volume_mb":
            value = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
        cols.append(value.alias(name))
    return text.select(*cols)


def ingest(spark: SparkSession, path: str, format: str = "csv") -> DataFrame:
    """Validated load into the raw activity layout.

    CSV: each file's header must hold every required column (exact, case-sensitive), or a
    ``MissingColumnsError`` names the file and the missing columns and describes the layout;
    ingest defaults are then applied. Other columns follow the required ones as text. CloudTrail: each file is one document whose records are
    mapped onto the layout; a file that is not valid JSON raises ``ValueError``."""
    if format == "csv":
        groups = _files_by_header(spark, path)
        parts = [_read_same_header(spark, files) for files in groups]
        for files, columns in [(f, p.columns) for f, p in zip(groups, parts)] or [([path], [])]:
            missing = [c for c in REQUIRED_COLUMNS if c not in columns]
            if missing:
                raise MissingColumnsError(
                    f"missing required columns: {', '.join(missing)}\nin {files[0]} and {len(files) - 1} more files\n"
                    f"expected layout:\n{describe_schema()}")
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        others = [f"`{c}`" for c in rows.columns if c not in REQUIRED_COLUMNS]
        return csv_uploads.ingest_defaults(rows.select(*REQUIRED_COLUMNS, *others))
    if format == "cloudtrail":
        docs = cloudtrail.parse_documents(read_documents(spark, path))
        bad = cloudtrail.unparsable_files(docs).limit(1).collect()
        if bad:
            raise ValueError(f"not a valid JSON document: {bad[0]['file_id']}")
        return cloudtrail.map_records(cloudtrail.split_records(docs)).select(*REQUIRED_COLUMNS)
    raise ValueError(f"unknown format {format!r}; expected 'csv' or 'cloudtrail'")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``file_id`` (the file's path) and ``body`` (its whole text).
    Each file is read by one task; many files are read in parallel."""
    return (spark.read.text(path, wholetext=True)
            .select(F.input_file_name().alias("file_id"), F.col("value").alias("body")))


def read_cloudtrail(spark: SparkSession, path: str) -> DataFrame:
    """Records of every valid CloudTrail document under ``path``: ``file_id`` (path),
    ``record_index`` and the record as JSON text."""
    return cloudtrail.split_records(cloudtrail.parse_documents(read_documents(spark, path)))
