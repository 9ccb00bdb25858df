"""The event topic, backed by Kafka or by a directory when no broker is available.

Both implementations produce ``message_id``, ``sent_at``, ``message_key`` and ``payload``. Within each key,
message IDs increase in arrival order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.errors import InputError
from touchline.schemas import MESSAGES_SCHEMA
from touchline.sources.folders import HadoopFolder

StartingOffsets = Literal["earliest", "latest"]
DEFAULT_BATCH_LIMIT = 1000

_OFFSET_BITS = 48
_STORED_BYTES_PER_MESSAGE = 256


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session."""

    name: str
    brokers: str

    def source_options(
        self, starting_offsets: StartingOffsets, batch_limit: int | None
    ) -> dict[str, str]:
        """Return the Kafka source options. Without ``batch_limit``, a micro-batch reads all available messages."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return (
            {**options, "maxOffsetsPerTrigger": str(batch_limit)}
            if batch_limit
            else options
        )

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options: ``acks=all``, plus idempotence to preserve ordering across retries."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets = "latest",
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
    ) -> DataFrame:
        """Stream the topic with at most ``batch_limit`` messages per micro-batch."""
        options = self.source_options(starting_offsets, batch_limit)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish messages in ``send_order``. Delivery is at-least-once, as a retried task resends its messages."""
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.sink_options()
        ).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records_df.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "timestamp AS sent_at",
        "string(key) AS message_key",
        "string(value) AS payload",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, partitioned by key because Kafka preserves order only per producer."""
    sorted_df = messages_df.repartition("message_key").sortWithinPartitions(
        "message_key", "send_order"
    )
    return sorted_df.selectExpr("message_key AS key", "payload AS value")


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        HadoopFolder(spark, self.path).create()
        return spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: StartingOffsets = "earliest",
        batch_limit: int | None = DEFAULT_BATCH_LIMIT,
    ) -> DataFrame:
        """Stream the directory in micro-batches of whole files, totaling roughly ``batch_limit`` messages each."""
        if starting_offsets != "earliest":
            raise InputError(
                "A folder topic can only be read from its earliest message."
            )
        HadoopFolder(spark, self.path).create()
        reader = spark.readStream.schema(MESSAGES_SCHEMA)
        if batch_limit:
            reader = reader.option(
                "maxBytesPerTrigger", batch_limit * _STORED_BYTES_PER_MESSAGE
            )
        return reader.parquet(self.path)

    def send(self, messages_df: DataFrame) -> None:
        """Append messages, assigning IDs above the current maximum that follow ``send_order`` within each key."""
        max_id = (
            self.read(messages_df.sparkSession).agg(F.max("message_id")).first()[0] or 0
        )
        output_df = messages_df.orderBy("message_key", "send_order").selectExpr(
            f"monotonically_increasing_id() + {max_id + 1} AS message_id",
            "current_timestamp() AS sent_at",
            "message_key",
            "payload",
        )
        output_df.write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic
