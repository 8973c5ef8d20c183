"""The trade topic: Kafka when a broker is configured, a folder of records otherwise.

The offline form stores exactly the columns of Spark's Kafka source (key,
value, topic, partition, offset, timestamp, timestampType), so the ingest
stage reads both the same way.  Writing offline plays the broker's part: the
record's offset is the frame's arrival ``seq`` and its timestamp is the append
time, which never decreases from one write to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.topic import DEFAULT_TOPIC
from tradeflow.schemas import TOPIC_RECORD_SCHEMA

# Kafka's code for broker append time in the timestampType column.
LOG_APPEND_TIME = 1


@dataclass(frozen=True)
class Topic:
    """Where the trade topic lives.

    ``bootstrap_servers`` selects Kafka; otherwise ``path`` is a folder of
    Parquet files with the Kafka record columns.

    With ``partitions`` = 1 every message carries the constant key and the
    topic is one ordered partition.  With more, messages are keyed by their
    row key: a row key always maps to the same partition, so its puts keep
    their order while the topic scales out.
    """

    name: str = DEFAULT_TOPIC
    path: str | None = None
    bootstrap_servers: str | None = None
    partitions: int = 1

    @property
    def keyed_by_row(self) -> bool:
        return self.partitions > 1

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def read_topic(
    spark: SparkSession,
    topic: Topic,
    streaming: bool = False,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records with the Kafka record columns.

    ``starting`` is Kafka's ``startingOffsets`` and applies on a first start
    only; a restarted stream resumes from its checkpoint.  A folder stream with
    a new checkpoint reads every file already present, at most
    ``max_files_per_trigger`` files per micro-batch when set.
    """
    if topic.is_kafka:
        reader = spark.readStream if streaming else spark.read
        options = {
            "kafka.bootstrap.servers": topic.bootstrap_servers,
            "subscribe": topic.name,
            "startingOffsets": starting,
        }
        return reader.format("kafka").options(**options).load().select(*TOPIC_RECORD_SCHEMA.names)
    reader = spark.readStream if streaming else spark.read
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(TOPIC_RECORD_SCHEMA).parquet(topic.path).select(*TOPIC_RECORD_SCHEMA.names)


def write_topic(messages: DataFrame, topic: Topic) -> None:
    """Publish messages (seq, row_key, key, value) to the topic.

    To Kafka the key and value go as they are, in ``sending_order``, and the
    broker assigns offsets.  Offline, one append per call: offset = seq,
    timestamp = the append time.
    """
    if topic.is_kafka:
        (
            sending_order(messages)
            .select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .save()
        )
        return
    topic_records(messages, topic).write.mode("append").parquet(topic.path)


def sending_order(messages: DataFrame) -> DataFrame:
    """Bring the messages of each row key to one task in seq order.

    Tasks send at the same time, so this alone decides which message of a row
    key gets the greatest offset and stays in the store, however many
    partitions the topic has.
    """
    return messages.repartition("row_key").sortWithinPartitions("seq")


def topic_partition(key, partitions: int):
    """Partition of a message key among ``partitions`` (0 when there is one)."""
    if partitions <= 1:
        return F.lit(0).cast("int")
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def topic_records(messages: DataFrame, topic: Topic) -> DataFrame:
    """Messages (seq, key, value) laid out as records of an offline topic."""
    return messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        topic_partition(F.col("key"), topic.partitions).alias("partition"),
        F.col("seq").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(LOG_APPEND_TIME).alias("timestampType"),
    )
