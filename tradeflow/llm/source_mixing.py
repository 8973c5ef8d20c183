"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words.  Its documents are all taken the
same whole number of times, and some of them once more: every document starts
with the same fractional chance, and the chances move along directions that
change neither the expected words nor the expected documents of the source,
until almost all are 0 or 1.  The few left over are settled at once, as near
to the target as they allow.

Documents move in blocks of bounded size, many per source; what a block leaves
open goes on to the next level, so a source with most of the corpus spreads
over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.text import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_TIMES = 2
BLOCK_ROWS = 5000
LEFT_OPEN = 10
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_times: float = MOST_TIMES) -> DataFrame:
    """Add ``target`` to (source, source_size), one row per source.

    The weights repeat over the sources in code-point order, null last.  A
    target stops at ``most_times`` its source's size and the excess is shared
    out again by weight.  So the sources whose limit is lowest for their
    weight stop there, and the rest share what is left at one common level.
    """
    listed = F.array(*(F.lit(float(weight)) for weight in weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.get(listed, place % len(weights))).withColumn("limit", most_times * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    stopped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("level", (share * F.sum("source_size").over(every) - stopped) / sharing)
    # The first source, in this order, that its limit does not stop sets the level.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    totals = totals.withColumn("level", F.max(free).over(every))
    return totals.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit"))).drop("weight", "limit", "level")


def flight(sizes: list[float], chances: list[float], draw: Random, left_open: int = LEFT_OPEN) -> list[int]:
    """Move ``chances`` in place until at most ``left_open`` are fractional; returns those.

    Works on three open documents at a time: with the two totals kept, they
    can move along one line only, and do so to either end of it at random,
    with odds that keep every expected chance.
    """
    waiting = [i for i in range(len(chances)) if 0 < chances[i] < 1][::-1]
    held: list[int] = []
    while len(waiting) + len(held) > max(left_open, 2):
        while len(held) < 3:
            held.append(waiting.pop())
        a, b, c = (sizes[i] for i in held)
        line = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - chances[i]) / m if m > 0 else -chances[i] / m for i, m in zip(held, line) if m)
        down = min(chances[i] / m if m > 0 else (chances[i] - 1) / m for i, m in zip(held, line) if m)
        step = up if draw.random() * (up + down) < down else -down
        for i, m in zip(held, line):
            chance = chances[i] + step * m
            chances[i] = 0.0 if chance < 1e-9 else 1.0 if chance > 1 - 1e-9 else chance
        held = [i for i in held if 0 < chances[i] < 1]
    return held + waiting


def landing(sizes: list[float], chances: list[float], left: list[int], missing: float) -> None:
    """Settle the documents left open so that their words come nearest to ``missing``, then their number."""
    if left:
        choices = np.array(list(product((0, 1), repeat=len(left))))
        words = np.abs(choices @ np.array([sizes[i] for i in left]) - missing)
        count = np.abs(choices.sum(axis=1) - sum(chances[i] for i in left))
        for i, chosen in zip(left, choices[np.lexsort((count, words))[0]]):
            chances[i] = float(chosen)


def mix_sources(
    spark: SparkSession, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_times: float = MOST_TIMES, seed: int = 0,
) -> DataFrame:
    """(id, source, size, source_size, target, times): how often the mix takes each document.

    ``size`` counts words.  Rows with the same id and source are one document
    with all their words; null texts have none; a null source is a source.
    The same table gives the same mix on every run.  Other columns are ignored.
    """
    sizes = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sizes = materialize(spark, sizes.groupBy("id", "source").agg(F.sum("size").alias("size")), "sizes")
    totals = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_times)
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    totals = materialize(spark, totals.withColumn("factor", factor), "targets").withColumnRenamed("source", "of")
    whole = F.floor("factor")
    state = sizes.join(totals, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", whole.alias("times"), (F.col("factor") - whole).alias("chance")
    )
    schema, done = state.schema, []

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "size"], ignore_index=True)
        first = rows.iloc[0]
        draw = Random(f"{seed} {first['level']} {first['block']} {first['source']}")
        sizes, chances = rows["size"].tolist(), rows["chance"].tolist()
        left = flight(sizes, chances, draw)
        if first["blocks"] == 1:
            taken = sum(size for size, chance in zip(sizes, chances) if chance == 1)
            landing(sizes, chances, left, first["open_words"] - taken)
        return rows.assign(chance=chances)[schema.names]

    for level in range(100):
        closed = F.col("chance").isin(0.0, 1.0)
        done.append(state.where(closed).withColumn("times", F.col("times") + F.col("chance").cast("long")))
        state = state.where(~closed)
        open_rows = state.groupBy("source").agg(F.count("*").alias("rows"), F.sum(F.col("size") * F.col("chance")).alias("open_words"))
        open_rows = materialize(spark, open_rows.withColumnRenamed("source", "of"), "open-sources")
        if open_rows.isEmpty():
            break
        order = F.xxhash64(F.lit(seed), "id", "size")
        blocks = state.join(open_rows, F.col("source").eqNullSafe(F.col("of"))).select(
            *schema.names, "open_words", order.alias("order"), F.lit(level).alias("level"),
            F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"),
        )
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64("order"), "blocks"))
        state = materialize(spark, blocks.groupBy("source", "block").applyInPandas(settle, schema), "chances")
    return reduce(DataFrame.union, done).drop("chance")


def source_mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its size, its source's target and the words that the mix takes of it."""
    mix = mix_sources(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    taken = (F.col("size") * F.col("times")).alias("taken")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)
