"""End-to-end batch job: landed frames through the topic into the trade store.

Stage 1 (feed) publishes in-scope, well-formed trades to the topic with the
frame seq as the record offset; stage 2 (ingest) reads the topic, checks the
time text and appends puts to the store, where the greatest arrival order per
row key wins.  Both stages write their rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators.reports import report_figures
from tradeflow.operators.topic import DEFAULT_MESSAGE_KEY
from tradeflow.plans.feed_to_topic import run_feed_to_topic
from tradeflow.plans.ingest import ingest_records
from tradeflow.sources.store import TradeStore
from tradeflow.sources.topic import Topic, read_topic


@dataclass(frozen=True)
class PipelinePaths:
    """Folders of one deployment of the two stages."""

    topic: Topic
    store: str
    feed_rejects: str
    ingest_rejects: str
    checkpoints: str
    figures: str

    @classmethod
    def under(cls, root: str) -> "PipelinePaths":
        """The standard layout below one root folder."""
        root = root.rstrip("/")
        return cls(
            topic=Topic(path=f"{root}/topic"),
            store=f"{root}/store",
            feed_rejects=f"{root}/rejects/feed",
            ingest_rejects=f"{root}/rejects/ingest",
            checkpoints=f"{root}/checkpoints",
            figures=f"{root}/figures",
        )


def feed_to_store(
    spark: SparkSession,
    frames: DataFrame,
    subscriptions: DataFrame,
    paths: PipelinePaths,
    key: str = DEFAULT_MESSAGE_KEY,
) -> DataFrame:
    """Run both stages over ``frames``; return the store's current rows.

    The greatest seq of a row key wins, also across runs on one store.
    """
    run_feed_to_topic(frames, subscriptions, paths.topic, paths.feed_rejects, key)
    store = TradeStore(spark, paths.store).ensure()
    ingest_records(read_topic(spark, paths.topic), store, paths.ingest_rejects, by_offset=True)
    return store.current()


def feed_to_report(
    spark: SparkSession,
    frames: DataFrame,
    subscriptions: DataFrame,
    paths: PipelinePaths,
    key: str = DEFAULT_MESSAGE_KEY,
) -> DataFrame:
    """Both stages, then one row: avg_price and total_size over current rows."""
    return report_figures(feed_to_store(spark, frames, subscriptions, paths, key))
