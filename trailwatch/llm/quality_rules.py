"""Quality rules whose cutoffs provably reject few good documents.

Each rule rejects documents whose measure is above a cutoff. For every stratum and rule, the
cutoffs of a fixed ladder are tested on labelled documents: how likely would so few good ones
be rejected if the rule's true rate of false rejection were at its limit? The exact binomial
probability must be under the allowed error divided by the number of tests. The strictest
cutoff that passes is used; where none does, the rule rejects nothing. All of it holds at once
with probability 1 - ERROR: no stratum loses more than FALSE_REJECTION of its good documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailwatch.llm.native_text import words_between
from trailwatch.operators.lineage import materialize
from trailwatch.tables import load

FALSE_REJECTION = 0.03
ERROR = 0.05
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50

#: Measures of badness by rule, from the counts of word_counts().
MEASURES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs to test, strictest first.
LADDER = (0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3, 0.45)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more: equal windows lie side by
    side once their hashes are sorted, so one sort per text finds them."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda k: F.struct(F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)).alias("hash"), k.alias("at")))
    return F.when(F.size(words) >= 3, F.sort_array(windows))


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_lines, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.withColumn("_words", words_between(text, r"[\x20\x09-\x0D]"))
    docs = docs.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumn("_windows", _repeated_words(F.col("_words")))
    same = lambda w, other: F.coalesce(w["hash"] == F.get("_windows", other)["hash"], F.lit(False))
    repeated = F.filter("_windows", lambda w, k: same(w, k + 1) | ((k > 0) & same(w, F.greatest(k - 1, F.lit(0)))))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    covered = F.aggregate(F.transform("_starts", lambda at, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), at - F.get("_starts", F.greatest(k - 1, F.lit(0)))))),
                          F.lit(0), lambda total, n: total + n)
    long = lambda c, name: c.cast("long").alias(name)
    kept = [c for c in docs.columns if not c.startswith("_")]
    return docs.select(*kept, long(F.size("_words"), "n_words"), long(F.length(F.array_join("_words", "")), "word_chars"),
                       long(F.size("_lines"), "n_lines"), long(F.regexp_count(text, F.lit("[#*$%&|<>]")), "n_symbols"),
                       long(F.size("_lines") - F.size(F.array_distinct("_lines")), "n_dup_lines"),
                       long(F.coalesce(covered, F.lit(0)), "n_repeat_words"))


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``successes`` in ``trials`` of the given rate, 1 where
    they are no fewer than expected. Terms follow from each other in logarithms."""
    first = F.struct((trials * F.log1p(F.lit(-rate))).alias("term"), F.exp(trials * F.log1p(F.lit(-rate))).alias("total"))

    def add(state, k):
        term = state["term"] + F.log((trials - k + 1) / k) + F.log(F.lit(rate / (1 - rate)))
        return F.struct(term.alias("term"), (state["total"] + F.exp(term)).alias("total"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<long>"))
    return F.when(successes >= trials * rate, 1.0).otherwise(F.aggregate(steps, first, add, lambda s: s["total"]))


def select_cutoffs(good: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The strictest cutoff of each rule that passes, by stratum: (stratum, cutoffs), a map.

    ``good`` has the columns stratum and one per rule for every document labelled good."""
    rate = false_rejection / len(MEASURES)
    rejected = [F.count_if(F.col(rule) > cutoff).alias(f"{rule}_{k}") for rule in MEASURES for k, cutoff in enumerate(LADDER)]
    counts = materialize(good.groupBy("stratum").agg(F.count("*").alias("n"), *rejected), "rejections")
    allowed = error / (max(1, counts.count()) * len(MEASURES) * len(LADDER))
    tests = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"{rule}_{k}").alias("rejected"))
                      for rule in MEASURES for k, cutoff in enumerate(LADDER)])
    passed = counts.select("stratum", "n", F.explode(tests).alias("test")).where(binomial_tail(F.col("test.rejected"), F.col("n"), rate) <= allowed)
    best = passed.groupBy("stratum", F.col("test.rule").alias("rule")).agg(F.min("test.cutoff").alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang",
                  label_column: str = "quality", false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Count and judge every document. Returns one row per input row: the id, the counts of
    word_counts(), ``base_failed`` (under 50 words, or over half of them in repeated windows),
    ``kept`` and ``failed_rules``.

    Labels of 1 mark good documents; null labels and ids are left out, of repeated ids each row
    counts. A null stratum is a stratum of its own. Null and empty texts have no words and
    fail. Without labels only the base rules reject. Other columns are ignored."""
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"),
                       F.col(text_column).alias("_text")).withColumnsRenamed({"_id": "id", "_text": "text"})
    counts = word_counts(rows).drop("text")
    counts = counts.withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words"))
    counts = materialize(counts.withColumns({rule: F.expr(measure) for rule, measure in MEASURES.items()}), "word_counts")
    good = labels.where(F.col(label_column) == 1).select(F.col(id_column).alias("id"))
    cutoffs = materialize(select_cutoffs(counts.where("not base_failed").join(good, "id"), false_rejection, error), "cutoffs")
    failed = F.filter(F.array(*[F.when(F.col(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in MEASURES]), lambda rule: rule.isNotNull())
    judged = counts.join(cutoffs, "stratum", "left").withColumn("failed_rules", failed)
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and quality verdict of every document, by language."""
    return judge_quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"))
