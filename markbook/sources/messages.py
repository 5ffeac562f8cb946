"""Load-metric messages: decode from and encode to UTF-8 JSON values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

# Wire format of a load-metric message (exact field names).
MESSAGE_SCHEMA = StructType([
    StructField("taskName", StringType(), True),
    StructField("backPressured", BooleanType(), True),
    StructField("backPressurePercentage", DoubleType(), True),
])


def parsed_message(column: str) -> Column:
    """The fields of a message, in :data:`MESSAGE_SCHEMA`; a value that is no JSON object fails the job."""
    value = F.col(column).cast("string")
    parsed = F.from_json(value, MESSAGE_SCHEMA, {"mode": "FAILFAST"})
    return F.when(value.rlike(r"^\s*\{"), parsed).otherwise(
        F.raise_error(F.concat(F.lit("load message is not a JSON object: "), value)))


def decode_load_messages(messages: DataFrame, keep: tuple[str, ...] = ("seq", "event_time")) -> DataFrame:
    """Typed task-load rows from raw messages, with their columns ``keep``.

    ``value`` may be binary (a Kafka source) or text. Unknown fields are
    ignored; a missing flag reads as false and a missing percentage as 0.0.
    A value that is not a JSON object fails the job (``FAILFAST``).
    """
    return (messages
            .withColumn("_m", parsed_message("value"))
            .select(*keep, F.col("_m.taskName").alias("task_name"),
                    F.coalesce(F.col("_m.backPressured"), F.lit(False)).alias("back_pressured"),
                    F.coalesce(F.col("_m.backPressurePercentage"), F.lit(0.0)).alias("pct")))


def encode_load_metrics(metrics: DataFrame, key_cols: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One UTF-8 JSON ``value`` per load metric, with no message key.

    A null task name is written as an explicit ``null``.
    """
    body = F.to_json(F.struct(F.col("task_name").alias("taskName"),
                              F.col("back_pressured").alias("backPressured"),
                              F.col("pct").alias("backPressurePercentage")),
                     {"ignoreNullFields": "false"})
    return metrics.select(*key_cols, body.alias("value"))
