"""Passages that repeat across documents, found by hashes of runs of lines.

A line ends at a line break or at the end of a sentence. From every line on,
and up to every line, the shortest run of lines with at least ``MIN_CHARS``
characters is hashed. A run that an earlier document, or an earlier place of
the same one, holds too is deleted. Every line of a longer shared passage lies
in such a run, so passages are found whole, however long their lines are and
whichever documents hold parts of them. The first copy of every passage stays.

Blanks around a line do not tell copies apart. They count as characters only
where both copies have them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import documents, stored

MIN_CHARS = 150
NEAR = 4           # runs of so many lines are measured without a loop
LINE_ENDS = ("\n", ". ", "! ", "? ")
MARK = "\ufdd0"    # a code point that is reserved and never stands for a character


def _lines(text: Column) -> Column:
    """Cut a text after every line end; the pieces joined give the text again."""
    marked = text
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    slow = F.split(text, r"(?<=\n)|(?<=[.!?] )", -1)
    return F.when(F.contains(text, F.lit(MARK)), slow).otherwise(F.split(marked, MARK, -1))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _reach(i: Column, step: int) -> Column:
    """How many lines from number ``i`` on (back for a ``step`` of -1) hold MIN_CHARS; null if the text ends before.

    Every line but a text's last has a character, so one more line than MIN_CHARS is always enough.
    """
    if step > 0:
        lines = F.slice("sizes", i + 1, MIN_CHARS + 1)
    else:
        lines = F.reverse(F.slice("sizes", F.greatest(i - MIN_CHARS, F.lit(0)) + 1, F.least(i, F.lit(MIN_CHARS)) + 1))
    found = F.aggregate(
        lines, F.struct(F.lit(0).alias("chars"), F.lit(0).alias("lines")),
        lambda run, size: F.when(run["chars"] >= MIN_CHARS, run).otherwise(
            F.struct((run["chars"] + size).alias("chars"), (run["lines"] + 1).alias("lines"))),
        lambda run: F.when(run["chars"] >= MIN_CHARS, run["lines"]))
    sums = list(accumulate(F.get("sizes", i + step * k) for k in range(NEAR)))
    for k in range(NEAR, 0, -1):
        found = F.when(sums[k - 1] >= MIN_CHARS, F.lit(k)).otherwise(found)
    return found


def _runs() -> Column:
    """The shortest runs from each line on and up to each line, as (gram, at, lines); a run that is both comes once."""
    def run(at: Column, lines: Column) -> Column:
        return F.struct(F.xxhash64(F.slice("hashes", at + 1, lines)).alias("gram"), at.alias("at"), lines.alias("lines"))

    onward = F.transform("onward", lambda n, i: F.when(n.isNotNull(), run(i, n)))
    back = F.transform("back", lambda n, i: F.when(F.get("onward", i - n + 1) != n, run(i - n + 1, n)))
    return F.filter(F.concat(onward, back), lambda r: r.isNotNull())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) the numbers of the lines in runs that an earlier place holds: doc_id, repeated."""
    def size(line: Column) -> Column:
        """A line's characters without outer blanks, but with the one after a sentence."""
        return F.length(F.trim(line)) + F.substring(F.trim(line), -1, 1).isin(".", "!", "?").cast("int")

    hashed = docs.select("doc_id", _lines(F.col("text")).alias("lines")).select(
        "doc_id", F.transform("lines", lambda x: F.xxhash64(F.trim(x))).alias("hashes"),
        F.transform("lines", size).alias("bare"),
        F.transform("lines", lambda x: F.greatest(F.length(x), size(x))).alias("full"))
    measures = F.when(F.col("bare") == F.col("full"), F.array("bare")).otherwise(F.array("bare", "full"))
    reaches = hashed.select("doc_id", "hashes", F.explode(measures).alias("sizes")).select(
        "doc_id", "hashes", F.transform("sizes", lambda _, i: _reach(i, 1)).alias("onward"),
        F.transform("sizes", lambda _, i: _reach(i, -1)).alias("back"))
    runs = stored(reaches.select("doc_id", F.explode(_runs()).alias("r")).select("doc_id", "r.*"), "line-runs")
    first = stored(runs.groupBy("gram").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("gram", "first"), "first-runs")
    later = runs.join(first, "gram").filter(F.struct("doc_id", "at") > F.col("first")).select("doc_id", "at", "lines")
    numbers = F.explode(F.sequence(F.col("at"), F.col("at") + F.col("lines") - 1))
    return later.repartition("doc_id").select("doc_id", numbers.alias("number")).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("number")).alias("repeated"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the passages that an earlier document (smaller doc_id) or place already holds.

    Returns doc_id, text (what stays), n_removed and removed (the numbers of the
    lines taken out, from 0). A null text counts as empty, and a text can become
    empty. Rows without a doc_id come back unchanged. Rows repeated with one
    doc_id count as versions of one document: each comes back, and loses the
    lines that an earlier document holds. Other columns are ignored; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    found = stored(repeated_lines(docs.filter("doc_id is not null")), "repeated-lines")
    kept = _with(_lines(F.col("text")), lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated")), lambda i: F.get(lines, i)))
    return docs.join(found, "doc_id", "left").select(
        "doc_id", F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "")).alias("text"),
        F.coalesce(F.size("repeated"), F.lit(0)).alias("n_removed"), F.col("repeated").alias("removed"))


def documents_without_repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its later copies of shared passages taken out."""
    return remove_repeated_lines(documents(spark, path))
