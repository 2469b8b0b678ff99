"""Publishing to and reading from a topic.

Two transports share one record layout ``(topic, partition, offset,
timestamp, key, value)``:

* ``KafkaTransport`` -- Spark's Kafka source and sink.  The connector jar
  must be on the classpath; sends block at most 5 seconds
  (``kafka.max.block.ms``) and a failed send fails the task, so no record
  is silently lost.
* ``FolderTransport`` -- one Parquet folder per topic in shared storage, for
  clusters without a broker and for tests.  Each publish has a numbered folder
  of its own; the number and the row position give a stable ``offset``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.schemas import MESSAGE_SCHEMA, TOPIC

MAX_BLOCK_MS = 5000


@dataclass
class KafkaTransport:
    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def publish(self, messages: DataFrame, topic: str, batch: str | None = None) -> None:
        """Send messages; ``batch`` is ignored, so one sent again after a failure arrives again."""
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("kafka.max.block.ms", str(MAX_BLOCK_MS))
         .option("kafka.acks", "all")
         .option("topic", topic).options(**self.options).save())

    def read(self, spark: SparkSession, topic: str, streaming: bool = False) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest").options(**self.options).load())
        return df.select(*[f.name for f in MESSAGE_SCHEMA.fields])


@dataclass
class FolderTransport:
    root: str

    def path(self, topic: str) -> str:
        return f"{self.root.rstrip('/')}/{topic}"

    def _batches(self, spark: SparkSession, topic: str) -> dict[str, int]:
        """Numbers of all publishes by name, from the names of their folders alone."""
        try:
            files = self._reader(spark).parquet(self.path(topic)).inputFiles()
        except AnalysisException:  # nothing published yet
            return {}
        names = {f.rsplit("/", 2)[1].partition("-") for f in files}
        return {name or number: int(number) for number, _, name in names if number.isdigit()}

    def publish(self, messages: DataFrame, topic: str, partitions: int | None = None, batch: str | None = None) -> None:
        """Append messages as records of ``topic``.

        Offsets are ``number * 2^33 + position in the Spark partition``, where
        ``number`` is one more than that of the last publish, so they are unique
        and ordered per partition without a global sort. A publish named
        ``batch`` takes the place of an earlier one of that name, so a batch cut
        off by a failure can be sent again. One publisher at a time.
        """
        sent = self._batches(messages.sparkSession, topic)
        number = sent.get(batch, max(sent.values(), default=-1) + 1)
        df = messages.select("key", "value")
        if partitions:
            df = df.repartition(partitions)
        out = df.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().alias("partition"),
            (F.lit(number) * F.lit(1 << 33) + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            "key", "value",
        )
        out.write.mode("overwrite").parquet(f"{self.path(topic)}/{number:010d}" + (f"-{batch}" if batch else ""))

    def _reader(self, spark: SparkSession, streaming: bool = False):
        return (spark.readStream if streaming else spark.read).schema(MESSAGE_SCHEMA).option("recursiveFileLookup", True)

    def read(self, spark: SparkSession, topic: str, streaming: bool = False) -> DataFrame:
        return self._reader(spark, streaming).parquet(self.path(topic))


def publish_messages(messages: DataFrame, transport, topic: str = TOPIC) -> None:
    """Send ``messages`` (columns key, value) to ``topic`` on ``transport``."""
    transport.publish(messages, topic)


def batch_name(checkpoint: str, number: int) -> str:
    """Name of a micro-batch, the same after a restart from its checkpoint."""
    return f"{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}.{number}"


def publish_stream(messages: DataFrame, transport, checkpoint: str, topic: str = TOPIC, **trigger) -> StreamingQuery:
    """Start sending a stream of messages to ``topic`` and return the running query.

    ``trigger`` holds the trigger's arguments; by default all that is there
    is sent and the query ends. A micro-batch cut off by a failure is sent
    again as a whole: a folder then holds every message once, Kafka at least once.
    """
    def send(batch: DataFrame, number: int) -> None:
        transport.publish(batch, topic, batch=batch_name(checkpoint, number))

    return (messages.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"availableNow": True}).start())


def read_messages(spark: SparkSession, transport, topic: str = TOPIC, streaming: bool = False) -> DataFrame:
    """Read ``topic`` as a batch or streaming DataFrame of records."""
    return transport.read(spark, topic, streaming)
