"""Quality rules for documents and for the hosts they come from.

Every document is measured and tested against fixed rules.  Failures are then
counted by host.  A host with few documents says little about itself, so its
failure rates are drawn towards those of all hosts by a beta prior, fitted to
the spread between hosts.  A host that still fails a rule mostly is rejected
with all its documents.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import materialize

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

LEAST_WORDS = 10
REPEATED_PERCENT = 20
HOST_LIMIT = 0.5  # share of a host's documents that may fail one rule
LEAST_PRIOR = 10.0  # documents that the prior counts for at least

# Share of documents that fail, by rule; the first two also reject the document itself.
RULES = {
    "too_short": f"n_words < {LEAST_WORDS}",
    "repetitive": f"100 * n_repeat_words > {REPEATED_PERCENT} * n_words",
}


def _with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``words``: those in word windows that occur twice or more.

    Only documents with an equal pair of window hashes sort their windows to
    find the places; each step is a column of its own so that it runs once.
    """
    window = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + step) for step in range(1, WINDOW_WORDS))))
    texts = texts.withColumn("hashes", F.slice(window, 1, F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))))
    placed = F.sort_array(F.transform("hashes", lambda value, i: F.struct(value.alias("hash"), i.alias("at"))))
    texts = texts.withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed))
    twin = lambda i, value: F.get("placed", i)["hash"] == value["hash"]
    found = F.filter("placed", lambda value, i: F.coalesce(twin(i - 1, value), F.lit(False)) | F.coalesce(twin(i + 1, value), F.lit(False)))
    texts = texts.withColumn("found", F.sort_array(found["at"]))
    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("reach"))
    add = lambda done, at: F.struct(
        (done["count"] + at + WINDOW_WORDS - F.greatest(at, done["reach"])).alias("count"), (at + WINDOW_WORDS).alias("reach")
    )
    covered = F.aggregate("found", start, add, lambda done: done["count"])
    return texts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """(id, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row; a null text has no words."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    texts = texts.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    texts = texts.select(
        "id", "host", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    return _with_repeated_words(texts).drop("words", "hashes", "placed", "found")


def judge_hosts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """(host, host_kept): false where a rule's failure rate, after shrinking, is over ``limit``."""
    failures = [F.avg(F.expr(rule).cast("double")).alias(name) for name, rule in RULES.items()]
    hosts = measured.groupBy("host").agg(F.count("*").alias("documents"), *failures)
    rates = hosts.unpivot(["host", "documents"], list(RULES), "rule", "rate")
    weight = F.sum("documents")
    mean = F.sum(F.col("documents") * F.col("rate")) / weight
    spread = F.sum(F.col("documents") * F.col("rate") * F.col("rate")) / weight - mean * mean
    spread -= mean * (1 - mean) * F.count("*") / weight  # what chance alone would give
    strength = F.greatest(mean * (1 - mean) / F.greatest(spread, F.lit(1e-6)) - 1, F.lit(LEAST_PRIOR))
    prior = rates.groupBy("rule").agg(mean.alias("mean"), strength.alias("strength"))
    shrunk = (F.col("documents") * F.col("rate") + F.col("strength") * F.col("mean")) / (F.col("documents") + F.col("strength"))
    return rates.join(prior, "rule").groupBy("host").agg((F.max(shrunk) <= limit).alias("host_kept"))


def apply_rules(spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures of every row with ``base_failed`` and ``kept``, under the names ``id`` and ``host``.

    Null and wordless texts fail as too short.  Documents without a host
    share the null host.  Repeated rows are measured and counted each.
    """
    measured = materialize(spark, measure(documents, id_col, text_col, host_col), "measures")
    hosts = judge_hosts(measured).withColumnRenamed("host", "of")
    failed: Column = reduce(Column.__or__, map(F.expr, RULES.values()))
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))


def quality_rule_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its measures and whether it and its source pass the quality rules."""
    judged = apply_rules(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
