"""Removal of line runs that occur earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equitylens.llm.ranks import with_rank
from equitylens.llm.storage import stored

#: A run of this many lines is removed where it repeats, and so is a single
#: line of LINE_WORDS words.
RUN_LINES, LINE_WORDS = 3, 15


def _identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("version"))


def _suffixes(documents: DataFrame, run: int, line_words: int, key: str, text: str) -> DataFrame:
    """One row a line that isn't blank: its document ``doc``, ``at`` (its place
    among these lines), ``lines`` (this and the next ones' places among all
    lines), ``id`` and whether it is ``long``."""
    said = F.filter(
        F.transform(F.split(text, "\n"), lambda x, i: F.struct(i.alias("line"), F.trim(x).alias("said"))),
        lambda x: x["said"] != "",
    )
    rows = documents.select(_identity(key, text).alias("doc"), said.alias("all")).select(
        "doc", F.col("all.line").alias("lines"), F.posexplode("all").alias("at", "x")
    )
    spaces = F.length("x.said") - F.length(F.replace("x.said", F.lit(" ")))
    return rows.select(
        "doc", "at", F.slice("lines", F.col("at") + 1, run).alias("lines"),
        F.xxhash64("x.said").alias("id"), (spaces + 1 >= line_words).alias("long"),
    )


def _sorted_by(suffixes: DataFrame, parts: list[str]) -> DataFrame:
    """The suffixes whose ``parts`` occur more than once, with ``rank``: the order
    of these parts among all that repeat."""
    repeated = suffixes.groupBy(*parts).agg(F.count("*").alias("held")).where("held > 1").drop("held")
    # Ranges of all parts together, so that a very common first part is cut too.
    ranges = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = repeated.repartitionByRange(ranges, *parts).withColumn("bucket", F.spark_partition_id())
    order = with_rank(stored(cut, "ranges"), [], parts, "order")
    ranks = order.select(*parts, F.col("order").alias("rank_now"))
    ranked = suffixes.join(ranks, parts).select("doc", "at", "lines", "long", F.col("rank_now").alias("rank"))
    return stored(ranked.dropDuplicates(["doc", "at"]), "suffixes")


def repeated_lines(
    documents: DataFrame, run: int = RUN_LINES, line_words: int = LINE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc, line) of every line in a later copy of a run; doc is (key, hash of the text).

    Lines become ids, and documents sequences of ids.  Prefix doubling sorts
    their suffixes: a suffix's rank by 2n lines follows from its rank by n and
    that of the suffix n lines on.  Suffixes that are alone at some depth drop
    out.  Those with equal ranks at depth ``run`` are an interval of the suffix
    array whose longest common prefix has at least ``run`` lines.  Of each
    interval the first suffix, by key and place, stays, and the others lose
    their common lines; longer repeated runs are unions of such pieces.  A line
    of ``line_words`` words is a run by itself.
    """
    suffixes = _sorted_by(_suffixes(documents, run, line_words, key, text), ["id"])
    intervals = [(suffixes.where("long"), 1)]
    depth = 1
    while depth < run:
        step = min(depth, run - depth)
        after = suffixes.select("doc", (F.col("at") - step).alias("at"), F.col("rank").alias("next"))
        suffixes = _sorted_by(suffixes.join(after, ["doc", "at"]), ["rank", "next"])
        depth += step
    intervals.append((suffixes, run))
    found = None
    for members, length in intervals:
        place = F.struct("doc", "at")
        first = stored(members.groupBy("rank").agg(F.min(place).alias("first")), "firsts")
        later = members.join(first, "rank").where(place != F.col("first"))
        lines = later.select("doc", F.explode(F.slice("lines", 1, length)).alias("line"))
        found = lines if found is None else found.union(lines)
    return found.distinct()


def without_repeated_lines(
    documents: DataFrame, run: int = RUN_LINES, line_words: int = LINE_WORDS, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` without the later copies of repeated runs, and ``n_removed`` lines.

    Every distinct line stays at its first place, by key (null first) and line.
    Blank lines never count and stay.  Rows with equal keys and texts are one
    document and keep the same lines.  A null text stays null, an empty one empty.
    """
    gone = repeated_lines(documents, run, line_words, key, text)
    gone = gone.groupBy("doc").agg(F.collect_list("line").alias("gone"))
    rows = documents.select(F.struct("*").alias("row"), _identity(key, text).alias("doc"))
    kept = F.filter(F.split(F.col("row")[text], "\n"), lambda x, i: ~F.array_contains("gone", i))
    left = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.array_join(kept, "\n"))
    return rows.join(gone, "doc", "left").select(
        *(left.alias(x) if x == text else F.col("row")[x].alias(x) for x in documents.columns if x != "n_removed"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
