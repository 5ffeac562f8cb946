"""Writers for the served tables, the routed change records and the control topic.

A table is a folder of snapshots. Every run adds a whole snapshot and readers
take the newest complete one, so a repeated run over the same input leaves the
table as it was, a failed run changes nothing, and no stored data is removed.
Upserts need no table format with MERGE: a snapshot is the latest row per key
(:mod:`markbook.operators.upsert`).

The tables live in the folder that ``markbook.tables.dir`` names, or in a fresh
folder under the shared checkpoint folder if it names none.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import scratch_path

TABLES_DIR_CONF = "markbook.tables.dir"
KINDS = ("price", "position", "portfolio")


def tables_root(spark: SparkSession) -> str:
    """The folder of the served tables."""
    return spark.conf.get(TABLES_DIR_CONF, None) or scratch_path(spark, "tables")


def _snapshot_path(root: str, name: str) -> str:
    return os.path.join(root, name, f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Add ``df`` as the newest snapshot of table ``name`` and return the stored rows."""
    path = _snapshot_path(root, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete snapshot of table ``name``; filters on its columns reach the files."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, name, "snapshot-*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"no snapshot of table {name} under {root}")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))


def checked_kind(kind_col: str = "kind") -> Column:
    """The kind column, failing the job on any kind other than the three tables."""
    k = F.col(kind_col)
    return F.when(k.isin(*KINDS), k).otherwise(
        F.raise_error(F.concat(F.lit("unknown change record kind: "), F.coalesce(k, F.lit("null")))))


def route_outputs(records: DataFrame, root: str) -> DataFrame:
    """Write each change record to the folder of its kind; unknown kinds fail.

    Each kind is written on its own, so that the records need no sort by kind. The first kind
    comes last, with whatever is of no known kind, and completes the snapshot.
    """
    path, (first, *others) = _snapshot_path(root, "changes"), KINDS
    for kind in others:
        (records.filter(F.col("kind") == kind).drop("kind").write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(os.path.join(path, f"kind={kind}")))
    rest = records.filter(~F.coalesce(F.col("kind").isin(others), F.lit(False))).withColumn("kind", checked_kind())
    rest.write.mode("append").partitionBy("kind").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, into a fresh folder under the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_messages(values: DataFrame, fmt: str = "text", headers: bool = False, **options: str) -> None:
    """Send the ``value`` column to the control topic, one message a row and without a key.

    With ``headers``, the column of that name goes along. ``fmt`` and ``options`` name the topic: a folder (``path``) of text files, or
    any other sink of Spark, such as ``kafka`` with its servers and ``topic``.
    """
    values.select("value", *(["headers"] if headers else [])).write.format(fmt).options(**options).mode("append").save()
