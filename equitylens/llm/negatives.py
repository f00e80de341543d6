"""Hard negatives: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.llm.storage import stored

#: Anchors and candidates that meet in one task.
ANCHORS, CANDIDATES = 1024, 8192


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree from point 0: the order in which points join, and
    each point's parent and distance to it."""
    n = len(points)
    order, parent, edge = np.zeros(n, int), np.zeros(n, int), np.full(n, np.inf)
    apart = np.ones(n, bool)
    last = 0
    for k in range(n):
        order[k], apart[last] = last, False
        distance = np.sqrt(((points - points[last]) ** 2).sum(1))
        closer = apart & (distance < edge)
        parent[closer], edge[closer] = last, distance[closer]
        last = int(np.where(apart, edge, np.inf).argmin())
    edge[0] = 0
    return order, parent, edge


def tree_scores(anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]):
    """For each anchor its place, the ``rows`` whose scores (inner products) matter, and these scores.

    A row's score at an anchor lies within its score at the parent anchor, plus or minus
    the distance of both anchors times the row's norm.  ``wanted(anchor, low, high)``
    tells from these bounds which rows to score; the others pass their bounds on.
    """
    order, parent, edge = spanning_tree(anchors)
    # Rounding of norms and distances must not narrow the bounds.
    norm = np.sqrt((rows**2).sum(1)) * (1 + 1e-9) + 1e-9
    children = np.bincount(parent[order[1:]], minlength=len(anchors))
    bounds = {}
    for anchor in order.tolist():
        if anchor == order[0]:
            scores = rows @ anchors[anchor]
            low, high = scores, scores
            matter = np.flatnonzero(wanted(anchor, low, high))
        else:
            up = int(parent[anchor])
            reach = edge[anchor] * norm
            low, high = bounds[up][0] - reach, bounds[up][1] + reach
            matter = np.flatnonzero(wanted(anchor, low, high))
            low[matter] = high[matter] = rows[matter] @ anchors[anchor]
            children[up] -= 1
            if not children[up]:
                del bounds[up]
        if children[anchor]:
            bounds[anchor] = low, high
        yield anchor, matter, low[matter]


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return places[np.lexsort((ids[places], -scores[places]))[:k]]
    return np.lexsort((ids, -scores))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _met(anchors: DataFrame, rows: DataFrame, sizes: dict[int, tuple[int, int]]) -> DataFrame:
    """Anchors and rows, dealt so that each block of one meets each block of the other."""
    here = F.create_map(*(F.lit(x) for n, (a, _) in sizes.items() for x in (n, a)))
    there = F.create_map(*(F.lit(x) for n, (_, b) in sizes.items() for x in (n, b)))
    size = F.size("vector")

    def dealt(side: DataFrame, own: Column, others: Column, names: tuple[str, str]) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), others[size] - 1))
        return side.withColumn(names[0], F.pmod(F.xxhash64("id"), own[size]).cast("int")).withColumn(names[1], other)

    left = dealt(anchors.withColumn("anchor", F.lit(True)), here, there, ("a", "b"))
    right = dealt(rows.withColumn("anchor", F.lit(False)), there, here, ("b", "a"))
    return left.unionByName(right, allowMissingColumns=True).groupBy(size.alias("n"), "a", "b")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    column: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A row's score is its inner product with the anchor, after each component x has
    become floor(scale * x), so that scores are whole numbers (exact below 2^53).
    An anchor's positives are the first other rows of its label; a positive's
    negatives are the first rows of other labels that score at least ``percent``
    of the positive's score and no more than it.  Ties go by smaller key.

    Rows that hold for ``anchor``, a condition on columns of ``vectors``, are the
    anchors.  They meet all rows in blocks.  In a block, a minimum spanning tree
    of the anchors bounds most scores by those at the parent anchor; only rows
    whose bounds reach into a window are scored.

    Rows with a null key, label or vector, or a null, NaN or infinite component
    take no part, nor do vectors without components.  Vectors of different length
    don't meet.  A key counts once: of several rows the one with the smallest vector.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    named = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(column).cast("array<double>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("chosen"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound)
    whole = named.groupBy("id").agg(F.min(F.struct("vector", "label", "chosen")).alias("row")).select(
        "id", F.transform("row.vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"),
        F.xxhash64("row.label").alias("label"), "row.chosen",
    )
    rows = stored(whole, "whole-vectors")
    # One row for each length of vectors.
    counted = rows.groupBy(F.size("vector").alias("n")).agg(F.count_if("chosen").alias("anchors"), F.count("*").alias("rows")).collect()
    sizes = {x["n"]: (-(-x["anchors"] // ANCHORS), -(-x["rows"] // CANDIDATES)) for x in counted if x["anchors"]}
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector").isin(*sizes))
    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")

    def near(block: pa.Table) -> pa.Table:
        """Each anchor's first rows of its label within the block."""
        is_anchor, ids, labels, matrix = _columns(block)
        queries, others = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
        found = [[], [], []]
        if len(queries) and len(others):
            query, row_ids, row_labels = ids[queries], ids[others], labels[others]

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (row_labels == labels[queries[k]]) & (row_ids != query[k])
                sure = low[same]
                least = np.partition(sure, -positives)[-positives] if len(sure) > positives else -np.inf
                return same & (high >= least)

            for k, matter, scores in tree_scores(matrix[queries], matrix[others], wanted):
                first = _first(scores, row_ids[matter], positives)
                for column, values in zip(found, (query[k], row_ids[matter[first]], scores[first])):
                    column.extend(np.broadcast_to(values, len(first)).tolist())
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    pairs = _met(anchors, rows, sizes).applyInArrow(near, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = stored(pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")
    # Each anchor with its few positives' scores; only those above or at 0 leave a window.
    windows = pairs.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("tops")
    )

    def below(block: pa.Table) -> pa.Table:
        """For each anchor and positive score, the first rows of other labels in its window."""
        is_anchor, ids, labels, matrix = _columns(block)
        queries, others = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
        tops = [np.array(x, np.float64) for x in block["tops"].take(queries).to_pylist()]
        found = [[], [], [], []]
        if len(queries) and len(others):
            row_ids, row_labels = ids[others], labels[others]

            def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                reached = np.zeros(len(low), bool)
                for top in tops[k]:
                    reached |= (100 * high >= percent * top) & (low <= top)
                return reached & (row_labels != labels[queries[k]])

            for k, matter, scores in tree_scores(matrix[queries], matrix[others], wanted):
                for top in tops[k]:
                    inside = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))
                    first = inside[_first(scores[inside], row_ids[matter[inside]], negatives)]
                    for column, values in zip(found, (ids[queries[k]], top, row_ids[matter[first]], scores[first])):
                        column.extend(np.broadcast_to(values, len(first)).tolist())
        return _table(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    met = _met(anchors.join(windows, "id"), rows, sizes)
    lower = met.applyInArrow(below, "anchor_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    lower = lower.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.join(lower, ["anchor_id", "positive_score"]).select(*(x.split()[0] for x in result.split(", ")))


def _columns(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (
        block["anchor"].to_numpy(), block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], block.num_rows),
    )


def _table(columns: list, names: list[str]) -> pa.Table:
    return pa.table([pa.array(np.asarray(x, np.int64)) for x in columns], names=names)
