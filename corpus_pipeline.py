"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is stored before
the next one reads it. All but the last return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.benchmark_leaks import find_contamination
from trailwatch.llm.languages import UNDETERMINED, fit_languages, identify_languages
from trailwatch.llm.near_duplicates import near_duplicate_groups
from trailwatch.llm.packing import pack_documents, vocabulary_file
from trailwatch.llm.personal_data import find_personal_data, fit_span_model
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

# A document stays if one language makes up at least so much of it.
LEAST_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters (null and empty ones too) or without a main language.
    ``lang`` stays as it came."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number for each row, as ids may repeat or be missing."""
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or any
    if none has an id."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that holds a passage of a benchmark item."""
    rows = _numbered(docs)
    leaks = find_contamination(rows, load(spark, tables_dir, "benchmark"), "_row").where("n_hit > 0").select("_row")
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    found = find_personal_data(docs, fit_span_model(docs), redact=True)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("languages", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``; returns the packed pieces."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
