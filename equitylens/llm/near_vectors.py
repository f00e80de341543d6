"""Near-duplicate vectors by an inverted multi-index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.components import components
from equitylens.llm.storage import stored

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors that a cell should hold on average, and most that one task compares with as many.
CELL, BLOCK = 200, 4096
#: A vector whose copies are more than one in SHARES of all rows is joined by broadcast.
SHARES = 1000
#: Share of links at the very threshold that one side's traversal finds; a link
#: is found from either side.
RECALL = 0.98


class Index(NamedTuple):
    """A codebook for each half of the vectors; traversal ends where a cell is
    ``radius`` farther than the nearest one (squared distances of both halves)."""

    codebooks: tuple[np.ndarray, np.ndarray]
    radius: float

    def excess(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each half, how much farther than the nearest each codeword is."""
        half = self.codebooks[0].shape[1]
        found = []
        for book, part in zip(self.codebooks, (vectors[:, :half], vectors[:, half:])):
            distance = (book**2).sum(1) - 2 * np.einsum("nd,kd->nk", part, book)
            found.append(distance - distance.min(1, keepdims=True))
        return found

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Each vector's cells, nearest first, up to the radius.

        Both codebooks are walked in order of distance, so a row of the product
        grid ends at its first cell beyond the radius.
        """
        first, second = self.excess(vectors)
        orders = first.argsort(1, kind="stable"), second.argsort(1, kind="stable")
        visited = []
        for a, b, i, j in zip(first, second, *orders):
            near, near_b = a[i], b[j]
            rows = int(np.searchsorted(near, self.radius, "right"))
            ends = np.searchsorted(near_b, self.radius - near[:rows], "right")
            row = np.repeat(np.arange(rows), ends)
            column = np.arange(len(row)) - np.repeat(np.cumsum(ends) - ends, ends)
            order = np.argsort(near[row] + near_b[column], kind="stable")
            visited.append((i[row] * len(b) + j[column])[order])
        return visited


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _codebook(points: np.ndarray, words: int, random: np.random.Generator) -> np.ndarray:
    """Centres of ``words`` clusters, by k-means."""
    book = points[random.choice(len(points), words, replace=False)]
    for _ in range(10):
        nearest = ((book**2).sum(1) - 2 * np.einsum("nd,kd->nk", points, book)).argmin(1)
        held = np.bincount(nearest, minlength=words)
        sums = np.stack([np.bincount(nearest, x, words) for x in points.T], 1)
        book = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], book)
    return book


def fitted_index(sample: np.ndarray, total: int, cosine: float, recall: float = RECALL) -> Index:
    """Codebooks for ``total`` vectors from a sample of unit vectors.

    The radius comes from made neighbours at exactly the threshold: it covers
    the cells of the share ``recall`` of them.
    """
    random = np.random.default_rng(0)
    half = sample.shape[1] // 2
    words = int(np.clip(np.sqrt(total / CELL), 1, max(1, len(sample) // 10)))
    books = _codebook(sample[:, :half], words, random), _codebook(sample[:, half:], words, random)
    index = Index(books, 0.0)
    vectors = sample[random.choice(len(sample), min(len(sample), 5000), replace=False)]
    aside = random.normal(size=vectors.shape)
    aside = unit(aside - (aside * vectors).sum(1, keepdims=True) * vectors)
    neighbours = index.excess(cosine * vectors + np.sqrt(1 - cosine**2) * aside)
    each = np.arange(len(vectors))
    far = sum(own[each, other.argmin(1)] for own, other in zip(index.excess(vectors), neighbours))
    return index._replace(radius=float(np.quantile(far, recall)) + 1e-9)


def _one_cell(length: int) -> Index:
    """An index for vectors of a length that few have: all lie in one cell."""
    half = length // 2
    return Index((np.zeros((1, half)), np.zeros((1, length - half))), 0.0)


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after linking each a with its b; a root is its group's smallest member."""
    while len(a):
        x, y = roots[a], roots[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != (up := roots[roots])).any():
            roots = up
    return roots


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in column.chunks]).reshape(rows, -1)


def near_vectors(
    vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id", column: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` for each row of ``vectors``.

    Vectors with a cosine of at least ``cosine``, in double precision, are linked.
    Each vector lies in one cell of the index and looks into all cells within
    the radius; a pair counts once, from whichever side meets it.  Crowded cells
    are cut into blocks that meet pairwise.  A block returns counts and a
    spanning forest of its links, never the pairs.  Only vectors of one length
    are compared; each length that many vectors have gets an index of its own.

    A vector links with nothing if it is null, zero, holds a null, NaN or
    infinity, or has a null key; it keeps its own key as component.  Rows that
    repeat both key and vector are one vector.  Equal vectors enter the index once
    and count as often as they occur, so that any number of copies costs as
    much as one.
    """
    named = vectors.select(F.col(key).alias("id"), F.xxhash64(column).alias("version"), F.col(column).alias("vector"))
    sound = F.coalesce(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False),
    )
    rows = named.where(sound)
    alone = [F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")]
    if rows.isEmpty():
        return named.select(*alone)
    # Fewer vectors than fill four cells get a single one, whose number is the length below zero.
    common = rows.groupBy(F.size("vector").alias("n")).agg(F.count_distinct("version").alias("count"))
    common = common.where((F.col("count") >= 4 * CELL) & (F.col("n") > 1)).orderBy("n").collect()
    members = stored(rows.select("id", "version").distinct(), "members")
    # A vector goes by its smallest key.
    leaders = stored(members.groupBy("version").agg(F.min("id").alias("leader"), F.count("*").alias("copies")), "leaders")
    rows = rows.select("version", "vector").dropDuplicates(["version"])
    indexes, first, used = {}, {}, 0
    for length, total in common:
        own = rows.where(F.size("vector") == length).orderBy(F.xxhash64("version"))
        sample = own.limit(SAMPLE).select("vector").toArrow()
        indexes[length] = fitted_index(unit(_matrix(sample["vector"], sample.num_rows)), total, cosine, recall)
        first[length] = used
        used += len(indexes[length].codebooks[0]) * len(indexes[length].codebooks[1])

    def cells(values: pd.Series) -> pd.Series:
        found, lengths = np.empty(len(values), object), np.array([len(x) for x in values], int)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            index = indexes.get(length) or _one_cell(length)
            for row, visited in zip(at, index.cells(unit(np.stack(values.iloc[at])))):
                found[row] = visited + first.get(length, -length)
        return pd.Series(found, dtype=object)

    rows = rows.join(leaders, "version").withColumnRenamed("leader", "id")
    placed = stored(rows.withColumn("cells", F.pandas_udf(cells, "array<int>")("vector")), "cells")
    # Each vector looks into all its cells and lies in the first one.
    looks = F.transform("cells", lambda x: F.struct(x.alias("cell"), F.lit(False).alias("lies")))
    lies = F.array(F.struct(F.get("cells", F.lit(0)).alias("cell"), F.lit(True).alias("lies")))
    visits = placed.select("id", "version", "copies", "vector", F.explode(F.concat(lies, looks)).alias("visit")).select("*", "visit.*").drop("visit")
    # One row a cell; both sides of a crowded cell are cut, and each part meets all of the other side.
    crowd = visits.groupBy("cell").agg(
        F.ceil(F.count_if("lies") / BLOCK).alias("lying"), F.ceil(F.count_if(~F.col("lies")) / BLOCK).alias("looking")
    ).where("lying > 0")
    own = F.when(F.col("lies"), F.pmod("version", "lying")).otherwise(F.pmod("version", "looking"))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("lies"), F.col("looking")).otherwise(F.col("lying")) - 1)
    blocks = visits.join(crowd, "cell").withColumn("own", own).withColumn("other", F.explode(others)).select(
        "cell", F.when(F.col("lies"), F.col("own")).otherwise(F.col("other")).alias("row"),
        F.when(F.col("lies"), F.col("other")).otherwise(F.col("own")).alias("column"), "id", "version", "copies", "lies", "vector",
    )

    def compare(block: pa.Table) -> pa.Table:
        ids, version, copies = (block[x].to_numpy() for x in ("id", "version", "copies"))
        vector, lying = unit(_matrix(block["vector"], len(ids))), block["lies"].to_numpy()
        index = indexes.get(vector.shape[1]) or _one_cell(vector.shape[1])
        names, node = np.unique(ids, return_inverse=True)
        roots, links = np.arange(len(names)), np.zeros(len(ids), np.int64)
        there, here = np.flatnonzero(lying), np.flatnonzero(~lying)
        far, home = index.excess(vector), [x.argmin(1) for x in index.excess(vector)]
        for part in (here[k : k + 512] for k in range(0, len(here) if len(there) else 0, 512)):
            a, b = np.nonzero(vector[part] @ vector[there].T >= cosine)
            a, b = part[a], there[b]
            other = version[a] != version[b]
            a, b = a[other], b[other]
            np.add.at(links, a, copies[b])
            # The far side counts the pair itself if it looks into the near side's cell.
            unseen = far[0][b, home[0][a]] + far[1][b, home[1][a]] > index.radius
            np.add.at(links, b[unseen], copies[a[unseen]])
            roots = _joined(roots, node[a], node[b])
        found = np.flatnonzero((links > 0) | (roots[node] != node))
        return pa.table([ids[found], version[found], links[found], names[roots[node[found]]]], names=["id", "version", "links", "root"])

    kind = dict(named.dtypes)["id"]
    found = stored(
        blocks.groupBy("cell", "row", "column").applyInArrow(compare, f"id {kind}, version long, links long, root {kind}"), "links"
    )
    # A key with several vectors joins these vectors' groups.
    several = members.groupBy("id").agg(F.count("*").alias("held")).where("held > 1").select("id")
    several = several.join(members, "id").join(leaders, "version").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).union(several))
    counts = found.groupBy("version").agg(F.sum("links").alias("links"))
    about = stored(
        leaders.join(counts, "version", "left").join(groups.withColumnRenamed("node", "leader"), "leader", "left").select(
            "version", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "leader").alias("component_id"),
        ), "vectors",
    )
    # At most SHARES vectors can each hold so large a share of all rows; the copies
    # of such a vector stay where they are, and all others meet theirs in a shuffle.
    large = F.col("copies") > members.count() / SHARES
    often, seldom = about.where(large).drop("copies"), about.where(~large).drop("copies")
    ids = named.where(sound).select("id", "version")
    few = ids.join(F.broadcast(often.select("version")), "version", "left_anti").join(seldom, "version")
    many = ids.join(F.broadcast(often), "version")
    linked = few.unionByName(many).select(F.col("id").alias(key), "n_links", "component_id")
    return linked.unionByName(named.where(~sound).select(*alone))
