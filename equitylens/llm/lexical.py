"""Ranked lexical search: items against all documents, by blocked matrix products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.storage import stored
from equitylens.llm.words import words

#: Terms are runs of ASCII letters and digits and of any other letters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Items' distinct terms that one pass over the documents looks for, about.
TERMS = 500_000
#: Documents, terms and items of a tile.
ROWS, COLUMNS, ITEMS = 512, 4096, 512
#: An impact is below this; whole numbers are exact in float64 up to EXACT.
IMPACT, EXACT = 1_000_000, 2**53


def _counted(text: str):
    """Number of terms of each text, its distinct terms' hashes and how often each occurs."""

    def count(part: pa.RecordBatch) -> list:
        found = words(part[text], SEPARATORS)
        cuts = np.append(0, np.cumsum(found.counts))
        each = [np.unique(found.hash[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
        return [found.counts, [x.view(np.int64) for x, _ in each], [n for _, n in each]]

    return count


def _known(text: str, vocabulary: np.ndarray):
    """As ``_counted``, with places in the sorted ``vocabulary`` and its terms only."""

    def count(part: pa.RecordBatch) -> list:
        found = words(part[text], SEPARATORS)
        place = np.searchsorted(vocabulary, found.hash)
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == found.hash
        cell = found.document[known] * len(vocabulary) + place[known]
        cells, times = np.unique(cell, return_counts=True)
        offsets = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
        terms = (cells % len(vocabulary)).astype(np.int32)
        return [
            found.counts, pa.ListArray.from_arrays(offsets, terms), pa.ListArray.from_arrays(offsets, times.astype(np.int32)),
        ]

    return count


def column_tiles(weights: np.ndarray) -> list[slice]:
    """Runs of at most ``COLUMNS`` terms whose scores add up to less than ``EXACT``
    whatever the document."""
    cuts, total = [0], 0
    for k, weight in enumerate(weights.tolist()):
        if k - cuts[-1] == COLUMNS or total + weight * IMPACT >= EXACT:
            cuts.append(k)
            total = 0
        total += weight * IMPACT
    return [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(weights)])]


def best(scores: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest ``scores`` of each column and their ``keys`` (one for each
    score), equal scores by ascending key."""
    order = np.lexsort((keys, -scores), axis=0)[:k]
    return np.take_along_axis(scores, order, 0), np.take_along_axis(keys, order, 0)


def ranked_documents(
    documents: DataFrame, items: DataFrame, k: int = 50, item_key: str = "item_id", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``item_key``, ``rank``, ``key`` and ``score`` of the ``k`` best documents of each item.

    A term's weight grows with its rarity, floor(1000 ln((2 N + 2) / (2 df + 1))), and
    its impact in a document with how often it occurs there, tf, measured by the
    document's length against the mean: (10^9 tf) div (1000 tf + 20 m) with
    m = 50 + 50 n N div L.  A score sums weight times impact over an item's
    distinct terms.  N documents have terms, L in all and n in this one.

    The items' terms make up a compact vocabulary.  Tiles of document impacts are
    multiplied with tiles of item weights in float64; a tile has so few terms that
    sums stay exact.  Each task keeps the best documents of each item, ties by key.
    Item sets with very many terms take several passes over the documents.

    Only scores above 0 count.  A null text has no terms.  Rows with a null key
    count in N, L and df but aren't returned; repeated rows are documents of their
    own.  Items with a null key or without terms get no rows.
    """
    wanted = items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where("item is not null")
    terms = stored(with_text_columns(wanted, "text", "n long, terms array<long>, times array<int>", _counted("text")), "item-terms")
    blocks = max(1, math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    found = [_block_best(rows, terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b), k) for b in range(blocks)]
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    return every.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score"
    )


def _block_best(rows: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of each item in ``terms``, ``k`` or more from each task."""
    block = terms.where(F.size("terms") > 0).select("item", "terms").toArrow()
    names = block["item"].combine_chunks()
    held = [np.asarray(x, np.int64).view(np.uint64) for x in block["terms"].to_pylist()]
    result = f"item {dict(terms.dtypes)['item']}, key long, score long"
    if not held:
        return terms.sparkSession.createDataFrame([], result)
    vocabulary = np.unique(np.concatenate(held))
    counted = stored(
        with_text_columns(rows, "text", "n long, terms array<int>, times array<int>", _known("text", vocabulary)), "term-counts"
    )
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most one row a term of the vocabulary.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    columns = column_tiles(weights)
    places = [np.searchsorted(vocabulary, x) for x in held]

    def item_weights(first: int) -> np.ndarray:
        table = np.zeros((len(vocabulary), min(ITEMS, len(held) - first)))
        for j in range(table.shape[1]):
            table[places[first + j], j] = weights[places[first + j]]
        return table

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [item_weights(first) for first in range(0, len(held), ITEMS)]
        tops = [(np.zeros((0, x.shape[1]), np.int64),) * 2 for x in tables]
        for batch in batches:
            for part in (batch.slice(a, ROWS) for a in range(0, batch.num_rows, ROWS)):
                keys, n = part["key"].to_numpy(), part["n"].to_numpy()
                at = np.repeat(np.arange(len(keys)), part["terms"].value_lengths().to_numpy())
                term, times = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy().astype(np.int64)
                m = 50 + 50 * n * total // max(length, 1)
                impact = 1_000_000_000 * times // (1000 * times + 20 * m[at])
                scores = [np.zeros((len(keys), x.shape[1]), np.int64) for x in tables]
                for tile in columns:
                    here = (term >= tile.start) & (term < tile.stop)
                    impacts = np.zeros((len(keys), tile.stop - tile.start))
                    impacts[at[here], term[here] - tile.start] = impact[here]
                    for score, table in zip(scores, tables):
                        score += (impacts @ table[tile]).astype(np.int64)
                for j, score in enumerate(scores):
                    own = np.broadcast_to(keys[:, None], score.shape)
                    tops[j] = best(np.concatenate([tops[j][0], score]), np.concatenate([tops[j][1], own]), k)
        for j, (score, key) in enumerate(tops):
            row, column = np.nonzero(score > 0)
            item = names.take(pa.array(column + j * ITEMS))
            yield pa.RecordBatch.from_arrays([item, pa.array(key[row, column]), pa.array(score[row, column])], names=["item", "key", "score"])

    return counted.where("key is not null and size(terms) > 0").mapInArrow(search, result)
