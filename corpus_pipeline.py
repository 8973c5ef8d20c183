"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, documents, tables folder).  All but the last return
documents with the columns they came with.  Decisions are per document id: rows
that share an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.decontamination import find_contamination
from tradeflow.llm.quality_rules import apply_rules
from tradeflow.llm.simhash import near_duplicates
from tradeflow.llm.source_mixing import mix_sources
from tradeflow.llm.text import materialize
from tradeflow.llm.token_files import tokenize


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on the id, null equal to null; ``ids`` has one column."""
    ids = ids.toDF("listed_id")
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["listed_id"]), how)


def keep_good_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules themselves or through their source."""
    return _join_ids(documents, apply_rules(spark, documents).where("kept").select("id"), "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group, that with the smallest id.

    Rows are told apart by id and text, so repeated rows and rows without an id count as well.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    kept = near_duplicates(spark, documents.select(row.alias("row"), "text"), "row").select("component").distinct()
    whole = documents.select(row.alias("row"), F.struct("*").alias("document"))
    return whole.join(kept, whole["row"].eqNullSafe(kept["component"]), "left_semi").dropDuplicates(["row"]).select("document.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = find_contamination(documents, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _join_ids(documents, found.where(F.size("spans") > 0).select("doc_id"), "left_anti")


def mix_to_weights(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source mix does: never, once or twice."""
    mix = mix_sources(spark, documents).where("times > 0")
    whole = documents.select(F.struct("*").alias("document"))
    same = F.col("document.doc_id").eqNullSafe(mix["id"]) & F.col("document.source").eqNullSafe(mix["source"])
    turns = F.explode(F.sequence(F.lit(1), mix["times"].cast("int")))
    return whole.join(mix, same).select("document", turns).select("document.*")


def write_token_files(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and report each document's place in them."""
    return tokenize(spark, documents)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(spark, stage(spark, documents, sf_dir), name)
    return documents
