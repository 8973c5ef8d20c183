"""Live report: average price and total size kept current while topic records stream in.

The state is one subtotal of counts and sums per trade date.  A row key belongs
to one trade date, so a micro-batch changes only the dates of its own puts: it
works these dates' subtotals out anew from their current rows and takes the
others over from the micro-batch before.  Nothing is ever subtracted, so a
very large size that is overwritten leaves no trace in later totals.

NaN and infinities are counted apart from the finite sum.

Replays are safe: puts carry the id of the micro-batch that wrote them and a
batch reads only puts of earlier batches beside its own, so running batch ``b``
again computes the same subtotals, which are stored under ``b``.  Subtotals are
partitioned by batch id, so a batch reads only its predecessor's rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.jsonfields import is_finite
from tradeflow.operators.latest import STORE_ORDER, latest_per_key
from tradeflow.operators.topic import accepted_puts, message_facts, quarantined_records
from tradeflow.plans.ingest import tag_batch
from tradeflow.sources.store import LOG_COLUMNS, TradeStore

INF = float("inf")

STATE_COUNTS = [
    "rows",
    "price_nan",
    "price_pos_inf",
    "price_neg_inf",
    "size_nan",
    "size_pos_inf",
    "size_neg_inf",
]
STATE_SUMS = ["price_sum", "size_sum"]
STATE_COLUMNS = STATE_COUNTS + STATE_SUMS

FIGURES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("trade_date", T.DateType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in STATE_COUNTS]
    + [T.StructField(c, T.DoubleType(), True) for c in STATE_SUMS]
)


def date_subtotals(rows: DataFrame) -> DataFrame:
    """The figure state of current rows, one row per trade date."""

    def parts(name: str) -> list[Column]:
        x = F.col(name)
        return [
            F.count_if(F.isnan(x)).alias(f"{name}_nan"),
            F.count_if(x == F.lit(INF)).alias(f"{name}_pos_inf"),
            F.count_if(x == F.lit(-INF)).alias(f"{name}_neg_inf"),
            F.sum(F.when(is_finite(x), x).otherwise(F.lit(0.0))).alias(f"{name}_sum"),
        ]

    state = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"), *parts("price"), *parts("size"))
    return state.select("trade_date", *STATE_COLUMNS)


def total_state(subtotals: DataFrame) -> DataFrame:
    """One row: the sums of all subtotals (zero when there are none)."""
    zero = {c: F.lit(0) if c in STATE_COUNTS else F.lit(0.0) for c in STATE_COLUMNS}
    return subtotals.agg(*[F.coalesce(F.sum(c), zero[c]).alias(c) for c in STATE_COLUMNS])


def _figure(prefix: str, value: Column) -> Column:
    nan, pos, neg = (F.col(f"{prefix}_{k}") for k in ("nan", "pos_inf", "neg_inf"))
    return (
        F.when(F.col("rows") == 0, F.lit(None).cast("double"))
        .when((nan > 0) | ((pos > 0) & (neg > 0)), F.lit(float("nan")))
        .when(pos > 0, F.lit(INF))
        .when(neg > 0, F.lit(-INF))
        .otherwise(value)
    )


def figures_of(state: DataFrame) -> DataFrame:
    """State with avg_price (plain mean) and total_size; NULL for both with no rows."""
    return state.withColumns(
        {
            "avg_price": _figure("price", F.col("price_sum") / F.col("rows")),
            "total_size": _figure("size", F.col("size_sum")),
        }
    )


def _read_figures(spark: SparkSession, figures_path: str, batch_id: int | None = None) -> DataFrame:
    reader = spark.read.schema(FIGURES_SCHEMA).option("basePath", figures_path)
    if batch_id is None:
        return reader.parquet(figures_path)
    return reader.parquet(f"{figures_path}/batch_id={batch_id}")


def _newest_subtotals(figures: DataFrame) -> DataFrame:
    """Each trade date's subtotal after the newest micro-batch; every batch lists all dates so far."""
    newest = F.max_by(F.struct(*STATE_COLUMNS), "batch_id")
    return figures.groupBy("trade_date").agg(newest.alias("_s")).select("trade_date", "_s.*")


def _previous_subtotals(spark: SparkSession, figures_path: str, batch_id: int) -> DataFrame:
    """Subtotals after the micro-batch before ``batch_id``.

    Batch ids of a query are consecutive, so only that batch's partition is
    read; if it is missing, the newest earlier batch is looked up instead.
    """
    figures = None
    if batch_id > 0:
        try:
            figures = _read_figures(spark, figures_path, batch_id - 1)
        except AnalysisException:
            figures = None
    if figures is None:
        figures = _read_figures(spark, figures_path).where(F.col("batch_id") < batch_id)
    return _newest_subtotals(figures)


def apply_batch(
    spark: SparkSession,
    records: DataFrame,
    batch_id: int,
    store: TradeStore,
    rejects_path: str,
    figures_path: str,
) -> None:
    """Ingest one micro-batch of topic records and store the subtotals after it under ``batch_id``."""
    facts = message_facts(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        puts = tag_batch(accepted_puts(facts), batch_id).select(*LOG_COLUMNS)
        touched = puts.select("trade_date").distinct()
        earlier = store.log().where(F.coalesce(F.col("ingest_batch"), F.lit(-1)) < batch_id)
        log = earlier.join(touched, "trade_date", "left_semi").select(*LOG_COLUMNS).unionByName(puts)
        current = latest_per_key(log, order=STORE_ORDER, columns=["trade_date", "price", "size"])
        untouched = _previous_subtotals(spark, figures_path, batch_id).join(touched, "trade_date", "left_anti")
        figures = date_subtotals(current).unionByName(untouched).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        figures.coalesce(1).write.mode("append").partitionBy("batch_id").parquet(figures_path)
        store.append(puts)
        quarantined_records(facts).write.mode("append").parquet(rejects_path)
    finally:
        facts.unpersist()


def start_live_report(
    records: DataFrame,
    store: TradeStore,
    rejects_path: str,
    figures_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Stream topic records into ``store`` and keep the report figures current after every micro-batch.

    The store must be fed by this query only, since batch ids order its puts.
    """
    spark = records.sparkSession
    store.ensure()
    spark.createDataFrame([], FIGURES_SCHEMA).write.mode("ignore").partitionBy("batch_id").parquet(figures_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, store, rejects_path, figures_path)

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def latest_figures(spark: SparkSession, figures_path: str) -> DataFrame:
    """The figures after the newest completed micro-batch: one row, avg_price and total_size."""
    subtotals = _newest_subtotals(_read_figures(spark, figures_path))
    return figures_of(total_state(subtotals)).select("avg_price", "total_size")
