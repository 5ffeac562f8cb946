"""Reading documents and storing intermediate tables in the shared folder."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import scratch_path

HASHES = 10**12


def documents(spark: SparkSession, path: str) -> DataFrame:
    """The ``documents`` table landed under ``path``."""
    return spark.read.parquet(f"{path}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later plans start from the written files: a lost executor costs a re-read,
    not a re-computation, and Spark knows the table's real size when it picks
    a join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(doc_id: str | F.Column, modulus: int) -> F.Column:
    """``crc32(doc_id as text) mod modulus``: a stable fold number per document."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def bounded_sample(df: DataFrame, key: str, rows: int, label: str) -> tuple[DataFrame, dict[Any, float]]:
    """About ``rows`` rows of ``df``, and the share of each label's rows that was drawn; all rows if it has fewer.

    Every label gets an equal part of ``rows``, and what rare ones leave goes to
    the others. A label with fewer rows than its part is thus drawn whole,
    however large the table. Rows are chosen by a hash of ``key``, so reruns agree.
    """
    counts = sorted(((r["count"], r[label]) for r in df.groupBy(label).count().collect()), key=lambda x: (x[0], str(x[1])))
    left, shares = rows, {}
    for i, (n, value) in enumerate(counts):
        part = min(n, max(1, left // (len(counts) - i)))
        left, shares[value] = left - part, part / n
    thinned = [F.lit(x) for value, share in shares.items() if share < 1 for x in (value, int(HASHES * share))]
    if not thinned:
        return df, shares
    limit = F.coalesce(F.element_at(F.create_map(*thinned), F.col(label)), F.lit(HASHES))
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASHES)) < limit), shares
