"""Mix sources to target weights under a limit on repetition.

Every source gets its weight's share of the wanted size. A source whose share
exceeds ``max_epochs`` times its own size is clamped there, and the excess goes
to the others by weight until no share is too large (capped water-filling).
Documents are then repeated whole as often as every one of them fits the
target. The rest of the target is filled with further whole documents in a
seeded order; the one document on the boundary gives only the words that are
still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.storage import documents

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
ORDER_BUCKETS = 4096


def source_targets(sizes: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size, weight).

    Sources fill up in order of size per weight. All that come before the first
    one which holds its share of what is left are clamped.
    """
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shared = (sizes.withColumn("room", F.col("source_size") * F.lit(max_epochs))
              .withColumn("left", F.sum("source_size").over(everything) * F.lit(total_share)
                          - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(rest))
              .withColumn("fits", F.col("level") * F.col("weight") <= F.col("room"))
              .withColumn("place", F.row_number().over(by_room)))
    level = F.min(F.when(F.col("fits"), F.struct("place", "level"))).over(everything)
    target = F.when(F.col("fits"), level["level"] * F.col("weight")).otherwise(F.col("room"))
    return shared.withColumn("target", target).select("source", "source_size", "target")


def rotating_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def mix_sources(docs: DataFrame, total_share: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
                keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns two structs for every input row, so that no names clash: ``row``, its
    columns ``keep`` (all by default), and ``mix``: size (words), source_size,
    target (its source's), copies (whole repetitions) and extra_words (of one
    more, partial repetition). A null text has no words, a
    null source is a source of its own, and empty documents or sources get
    nothing beyond their whole copies. Repeated rows count one by one. An empty
    table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    given = [F.col(f"`{c}`") for c in keep or docs.columns]
    row = docs.select(F.struct(*given).alias("row"), "doc_id", "source", size.alias("size"))
    sizes = rotating_weights(row.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(sizes, total_share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor(rate).cast("int").alias("copies")
    ).withColumn("missing", F.round(F.col("target") - F.col("copies") * F.col("source_size")).cast("long"))
    turn = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = row.withColumn("turn", turn).withColumn("bucket", F.pmod(F.shiftright("turn", 20), F.lit(ORDER_BUCKETS)))
    # Words before a document in the seeded order: whole buckets before its own, then rows within the bucket.
    buckets = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).select(
        F.col("source").alias("in"), F.col("bucket").alias("nr"),
        (F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")).alias("ahead"))
    near = Window.partitionBy("source", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    slots = placed.select("source", "bucket", "turn", "doc_id", "size", "row").withColumn(
        "near", F.coalesce(F.sum("size").over(near), F.lit(0)))
    found = (slots.join(buckets, F.col("source").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("nr")))
             .join(targets, F.col("source").eqNullSafe(F.col("of"))))
    extra = F.greatest(F.least(F.col("missing") - F.col("ahead") - F.col("near"), F.col("size")), F.lit(0))
    return found.select("row", F.struct("size", "source_size", "target", "copies", extra.alias("extra_words")).alias("mix"))


def repeated_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's row once for every repetition, the partial one with its text cut to size.

    Takes what ``mix_sources`` returns and gives rows with the documents' own columns.
    """
    whole = F.col("mix.copies") + F.when(F.col("mix.extra_words") == F.col("mix.size"), 1).otherwise(0)
    whole = F.when(F.col("mix.size") > 0, whole).otherwise(F.greatest(F.col("mix.copies"), F.lit(1)))
    part = (F.col("mix.extra_words") > 0) & (F.col("mix.extra_words") < F.col("mix.size"))
    turns = F.filter(F.sequence(F.lit(0), whole), lambda i: (i > 0) | part)
    words = F.slice(F.regexp_extract_all("row.text", F.lit(rf"\s*{WORD}"), 0), 1, F.col("mix.extra_words").cast("int"))
    text = F.when(F.col("turn") == 0, F.array_join(words, "")).otherwise(F.col("row.text"))
    return mixed.select("row", "mix", F.explode(turns).alias("turn")).select(
        *[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in mixed.schema["row"].dataType.names])


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of each document enter a mix of 150% of the corpus with each source read at most twice."""
    mixed = mix_sources(documents(spark, path), keep=("doc_id",))
    taken = F.col("mix.copies") * F.col("mix.size") + F.col("mix.extra_words")
    return mixed.select("row.doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"))
