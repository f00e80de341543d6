"""Near-duplicate texts: an exact Jaccard join on word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.components import components
from equitylens.llm.signature_tree import linked
from equitylens.llm.storage import stored
from equitylens.llm.words import mixed, shingles, slices, words

#: Shingles of more than FEW documents come last, the COMMON most frequent ones at
#: most.  This changes how much is compared, never the result.
FEW, COMMON = 8, 200_000
#: Most texts of a group that meet in one task, twice; texts in one bundle of groups, on average.
BLOCK, BUNDLE = 512, 1000
#: Bytes of text that a task turns into shingles at once, and what its writer buffers of them.
SLICE_BYTES, WRITER = 1 << 18, {"parquet.block.size": str(1 << 24), "parquet.enable.dictionary": "false"}
#: Bits of the bitmap of keys that a join with texts wants.
MARKS = 1 << 26


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    tokens, begin = shingles(words(texts), size)
    return [np.unique(tokens[a:b]) for a, b in zip(begin.tolist(), begin[1:].tolist())]


def _head(size: int, percent: int) -> int:
    """How many first shingles of a set can't all be missing from a similar set."""
    return size + percent * size // -100 + 1 if size else 0


def _extra(size: int, percent: int) -> int:
    """With so many more first shingles, similar sets share one more than that (of the smaller set's)."""
    return _head(size, percent) // 2


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _among(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``tokens`` are in the sorted ``known``, by binary search: ``known`` may be far longer."""
    return np.searchsorted(known, tokens, "right") > np.searchsorted(known, tokens)


def _reached(links: list[tuple[int, int]]) -> set[int]:
    """Places that links join to place 0."""
    beside = {}
    for a, b in links:
        beside.setdefault(a, []).append(b)
        beside.setdefault(b, []).append(a)
    reached, ahead = {0}, [0]
    while ahead:
        new = [x for x in beside.get(ahead.pop(), []) if x not in reached]
        reached.update(new)
        ahead += new
    return reached


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, so that a join with it
    shuffles less.  None that it needs goes.

    A bitmap of MARKS hashed keys goes to each task, however many keys are wanted.
    """
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    bits = F.bit_or(F.expr("shiftleft(1L, cast(mark % 64 as int))")).alias("bits")
    held = wanted.select(mark.alias("mark")).groupBy(F.expr("mark div 64").alias("word")).agg(bits).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[held["word"].to_numpy()] = held["bits"].to_numpy()

    def marked(values: pd.Series) -> pd.Series:
        place = values.to_numpy()
        return pd.Series(marks[place // 64] >> (place % 64) & 1 == 1)

    return rows.where(F.pandas_udf(marked, "boolean")(mark))


def near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for each row of ``documents``.

    A text's set holds the distinct runs of ``size`` words (lower-cased A-Z, parted
    by white space); a shorter text's whole sequence is its one shingle.  Texts are
    linked when their sets have a Jaccard index of at least ``percent`` / 100.
    ``component_id`` is the smallest key that links reach.  No link is missed:

    1. Equal sets are linked at once; one of each goes on.
    2. In any common order of shingles, two similar sets share one among the
       first of each.  Long shingles come first, as few texts share them by
       chance, and those that many texts have come last, so that shared passages
       bring few texts together.
       A somewhat longer start shares several, which leaves out most others.
    3. Texts that share such a shingle form a group, and a signature tree finds
       the links within it.  Groups with the same first member are one.  A large
       group is cut into parts that each meet its first member; only texts that
       aren't joined to it so meet the other parts.

    A text without words, or null, is linked with nothing, nor is a null key.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(part: pa.RecordBatch) -> list:
        sets = shingle_sets(part["text"], size)
        sums = [int(_signed(x.sum(keepdims=True, dtype=np.uint64))[0]) for x in sets]
        scrambled = [int(_signed(mixed(x).sum(keepdims=True, dtype=np.uint64))[0]) for x in sets]
        early = [_signed(x[: 2 * _head(len(x), percent)]) for x in sets]
        return [[len(x) for x in sets], sums, scrambled, early]

    ddl = "n_shingles long, a long, b long, early array<long>"
    described = stored(with_text_columns(rows, "text", ddl, describe, slice_bytes=SLICE_BYTES), "shingle-sets", **WRITER)
    seen = described.select(F.explode("early").alias("token")).groupBy("token").count()
    top = seen.where(F.col("count") > FEW).orderBy(F.desc("count"), "token").limit(COMMON).select("token").toArrow()
    common = np.sort(top["token"].to_numpy().astype(np.int64).view(np.uint64))

    full = described.where("n_shingles > 0 and id is not null").drop("early")
    same = stored(full.groupBy("n_shingles", "a", "b").agg(F.min("id").alias("first")), "distinct-sets")
    copies = full.join(same, ["n_shingles", "a", "b"]).select(F.col("id").alias("a"), F.col("first").alias("b"))

    def head(part: pa.RecordBatch) -> list:
        found, sums, least = [], [], []
        for tokens in shingle_sets(part["text"], size):
            late = _among(tokens, common)
            found.append(_signed(np.concatenate([tokens[~late], tokens[late]])[: _head(len(tokens), percent) + _extra(len(tokens), percent)]))
            least.append(_extra(-(len(tokens) * percent // -100), percent) + 1)
            sums.append(int(_signed(tokens.sum(keepdims=True, dtype=np.uint64))[0]))
        return [found, sums, least]

    heads = with_text_columns(rows, "text", "head array<long>, a long, least int", head, slice_bytes=SLICE_BYTES)
    firsts = same.select(F.col("first").alias("id"), "a")
    heads = stored(heads.join(firsts, ["id", "a"]).select("id", "least", "head"), "heads", **WRITER)

    def shared(rows: DataFrame) -> DataFrame:
        """Rows (id, token) whose token others have too, with the ``leader``, the first of all that have it.

        Counting and joining read the same rows, dealt by token once.
        """
        dealt = rows.repartition("token")
        leaders = dealt.groupBy("token").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
        return dealt.join(leaders.select("token", "leader"), "token")

    # A text that shares fewer shingles with all others than it would with one similar text drops out.
    near = stored(shared(heads.select("id", F.explode("head").alias("token"))).select("id", "token"), "shared")
    likely = near.groupBy("id").agg(F.count_distinct("token").alias("n")).join(heads.select("id", "least"), "id").where("n >= least")
    # A group goes by its first member, so that groups with much the same members become one.
    members = shared(near.join(likely.select("id"), "id")).select("leader", "id").distinct()
    members = stored(members, "groups")
    held = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    members = members.join(held, "leader").withColumn("own", F.pmod(F.xxhash64("id"), "parts"))
    bundles = max(members.count() // BUNDLE, 1)

    def search(bundle: pa.Table) -> pa.Table:
        """Links within each block; without b, a member of a larger group that they don't join to its leader."""
        bundle = bundle.sort_by([("block", "ascending"), ("id", "ascending")])
        ids, block, parted = (bundle[x].to_numpy() for x in ("id", "block", "parted"))
        cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist() + [len(ids)]
        links, apart = [], []
        for a, b in zip(cuts, cuts[1:]):
            sets = []
            for batch in bundle.slice(a, b - a).select(["text"]).to_batches():
                for part in slices(batch, "text", SLICE_BYTES):
                    sets += shingle_sets(part["text"], size)
            places = [k for k, x in enumerate(sets) if len(x)]
            found = linked([sets[k] for k in places], percent) if len(places) > 1 else []
            found = [(places[x], places[y]) for x, y in found]
            links += [(ids[a + x], ids[a + y]) for x, y in found]
            if parted[a]:
                reached = _reached(found)
                apart += [(ids[a], ids[a + k]) for k in range(1, b - a) if k not in reached]
        pairs, left = np.array(links, np.int64).reshape(-1, 2), np.array(apart, np.int64).reshape(-1, 2)
        none = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(left), pa.int64())
        return pa.table({
            "a": np.append(pairs[:, 0], left[:, 1]), "b": pa.chunked_array([pairs[:, 1], none[1]]),
            "leader": pa.chunked_array([none[0], left[:, 0]]),
        })

    def searched(wanted: DataFrame) -> DataFrame:
        """``search`` in blocks of texts, from (id, block, parted)."""
        blocks = wanted.groupBy("id").agg(F.collect_list(F.struct("block", "parted")).alias("blocks"))
        # Texts travel, not their sets: these are larger, and quickly made again.
        texts = likely_rows(rows, wanted, "id").join(blocks, "id").select("id", "text", F.inline("blocks"))
        return texts.groupBy(F.pmod("block", F.lit(bundles)).alias("bundle")).applyInArrow(search, "a long, b long, leader long")

    # First each part of a group meets the group's leader, which goes to all parts.
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    places = F.when(F.col("id") == F.col("leader"), every).otherwise(F.array("own"))
    first = members.select("id", "leader", "parts", F.explode(places).alias("part")).select(
        "id", F.xxhash64("leader", "part").alias("block"), (F.col("parts") > 1).alias("parted")
    )
    found = stored(searched(first), "links")
    # Then members that no links join to the leader meet all other parts; those joined to it needn't meet each other.
    apart = found.where("b is null").select("leader", F.col("a").alias("id"), F.lit(True).alias("apart"))
    left = members.join(apart, ["leader", "id"], "left")
    open_parts = left.where("apart").groupBy("leader").agg(F.collect_set("own").alias("open"))
    others = F.filter(F.when(F.col("apart"), every).otherwise(F.col("open")), lambda x: x != F.col("own"))
    second = left.join(open_parts, "leader").select("id", "leader", "own", F.explode(others).alias("part")).select(
        "id", F.xxhash64("leader", F.least("own", "part"), F.greatest("own", "part")).alias("block"), F.lit(False).alias("parted")
    )
    found = found.where("b is not null").select("a", "b").union(searched(second).select("a", "b"))
    merged = components(copies.union(found)).withColumnRenamed("node", "id")
    return described.join(merged, "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def without_near_duplicates(
    documents: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with the smallest key of each group of near-duplicates, and all
    documents without one.  Of rows that repeat key and text one stays."""
    groups = near_duplicates(documents.select(key, text), size, percent, key, text)
    gone = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("gone")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(text).alias("version"))
    left = rows.join(gone, F.col("key") == F.col("gone"), "left_anti")
    first = F.row_number().over(Window.partitionBy("key", "version").orderBy("version"))
    return left.withColumn("first", first).where("first = 1").select("row.*")
