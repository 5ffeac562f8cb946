"""A training corpus from landed documents, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents that repeat benchmark items go, sources are mixed to their target
weights, and the token ids are written to files. Every stage works on all that
its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.decontamination import benchmark_leaks
from markbook.llm.near_dedup import near_duplicates
from markbook.llm.source_mixing import mix_sources, repeated_documents
from markbook.llm.storage import stored
from markbook.llm.token_codes import read_token_files, word_tokenizer, write_token_files
from markbook.llm.toxicity import labelled_documents, score_toxicity
from markbook.session import scratch_path


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose doc_id is not among ``rejected``; those without a doc_id stay."""
    out = stored(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), name)
    return docs.join(out, docs["doc_id"] == out["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scores = score_toxicity(docs, labelled_documents(spark, sf_dir, docs))
    return _without(docs, scores.filter("score >= 0.5"), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return _without(docs, near_duplicates(docs).filter("not kept"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "leaks")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out so that every source meets its target weight."""
    return repeated_documents(mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place in them."""
    out = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, out, word_tokenizer())
    return read_token_files(spark, out)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
