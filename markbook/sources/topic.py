"""The control topic: load metrics out as JSON messages, and back in as a stream.

A message is a ``value`` without a key. Where a message came from stands in its
headers (name and UTF-8 text), as Kafka has them, so the value keeps exactly the
fields that readers of the topic expect.

``markbook.topic.format`` names the Spark source and sink. By default it is a
folder of Parquet files under the served tables; with ``kafka``, options such as
``markbook.topic.option.kafka.bootstrap.servers`` apply to both sides.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.sources.messages import encode_load_metrics
from markbook.sources.sinks import publish_messages, read_table, stored_rows, write_table

FORMAT_CONF, OPTION_CONF = "markbook.topic.format", "markbook.topic.option."
MESSAGE = "value string, headers array<struct<key: string, value: binary>>"


@dataclass(frozen=True)
class Topic:
    """Where messages are written to and read from."""

    fmt: str
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def configured(cls, spark: SparkSession, root: str, name: str) -> Topic:
        """The topic that the session's settings name, or the folder ``name`` under ``root``."""
        settings = spark.sparkContext.getConf().getAll()
        options = {k.removeprefix(OPTION_CONF): v for k, v in settings if k.startswith(OPTION_CONF)}
        fmt = spark.conf.get(FORMAT_CONF, "parquet")
        return cls(fmt, options or {"path": os.path.join(root, name)})

    def publish(self, messages: DataFrame) -> None:
        """Append each row as one message."""
        publish_messages(messages, self.fmt, headers=True, **self.options)

    def stream(self, spark: SparkSession) -> DataFrame:
        """All messages, old ones first, as a stream of value and headers."""
        reader = spark.readStream.format(self.fmt).options(**self.options)
        if self.fmt == "kafka":    # has its own columns; a first run reads the topic from its start
            reader = reader.option("subscribe", self.options["topic"]).option("includeHeaders", "true").option(
                "startingOffsets", "earliest")
        else:
            reader = reader.schema(MESSAGE)
        return reader.load().select(F.col("value").cast("string").alias("value"), "headers")


def traced_messages(metrics: DataFrame, origin: Sequence[str]) -> DataFrame:
    """Load metrics as messages whose headers hold the ``origin`` columns."""
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in origin])
    return encode_load_metrics(metrics.withColumn("headers", headers), key_cols=("headers",)).select("value", "headers")


def header(name: str) -> F.Column:
    """The text of a message's header."""
    return F.map_from_entries("headers")[name].cast("string")


def publish_new(rows: DataFrame, keys: Sequence[str], root: str, table: str, publish) -> DataFrame:
    """Publish the rows whose ``keys`` the stored ``table`` lacks, then store all rows as its newest snapshot.

    A repeated run publishes nothing. If a run stops between the two steps, the
    next one publishes its rows again, so readers of the topic see every row at
    least once and tell repeats by their origin.
    """
    rows = stored_rows(rows, table)
    try:
        sent = read_table(rows.sparkSession, root, table).select(*keys)
    except FileNotFoundError:    # nothing has been published yet
        publish(rows)
    else:
        publish(rows.join(sent, list(keys), "left_anti"))
    return write_table(rows, root, table)
