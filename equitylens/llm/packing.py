"""Documents packed into token sequences of one length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.patterns import cutting_patterns
from equitylens.llm.ranks import with_rank
from equitylens.llm.storage import stored
from equitylens.llm.tokens import encoder

#: Lengths are rounded up to a multiple of this many tokens to make patterns.
UNIT = 16


def token_pieces(
    documents: DataFrame, vocabulary: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text's ids and ``end_id``, cut each ``length`` ids: one row a piece with
    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (over 4-byte little-endian
    ids) and ``doc_tokens``.  A null text is empty."""

    def cut(rows: pa.RecordBatch) -> list:
        ids, begin = encoder(vocabulary)(rows[text])
        checks, total = [], []
        for a, b in zip(begin.tolist(), begin[1:].tolist()):
            own = np.append(ids[a:b], end_id).astype("<u4")
            checks.append([zlib.crc32(own[k : k + length].tobytes()) for k in range(0, len(own), length)])
            total.append(len(own))
        return [checks, total]

    encoded = with_text_columns(documents.select(key, text), text, "checks array<long>, doc_tokens long", cut)
    start = F.col("piece") * length
    return encoded.select(F.col(key).alias("doc_id"), "doc_tokens", F.posexplode("checks").alias("piece", "ids_crc32")).select(
        "doc_id", start.cast("long").alias("start"), F.least(F.col("doc_tokens") - start, F.lit(length)).alias("length"),
        "ids_crc32", "doc_tokens",
    )


def packed(pieces: DataFrame, length: int = 2048, bucket_rows: int = 50_000) -> DataFrame:
    """``pieces`` (doc_id, start, length and more) with ``sequence_id`` and ``offset``.

    The histogram of lengths, at most ``length`` / UNIT rows, goes to a linear
    program over patterns of lengths that fill a sequence.  Pieces are ranked
    within their length class, and a piece's rank says which copy of which
    pattern it belongs to.  Sequence ids have no gaps.
    """
    spark = pieces.sparkSession
    sized = pieces.withColumn("size", F.ceil(F.col("length") / UNIT).cast("int"))
    histogram = sized.groupBy("size").agg(F.count("*").alias("held")).orderBy("size").toPandas()
    if histogram.empty:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    sizes, demand = histogram["size"].to_numpy(), histogram["held"].to_numpy()
    patterns, counts = cutting_patterns(sizes, demand.astype(float), length // UNIT)
    patterns, counts = patterns[counts > 0], counts[counts > 0]
    first = np.cumsum(counts) - counts
    # For each size: the ranks at which its share of each pattern ends.
    ends = np.cumsum(patterns * counts[:, None], 0)

    def sequence(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for size, rank in batches:
            found = np.zeros(len(rank), np.int64)
            for k in np.unique(np.searchsorted(sizes, size)):
                own = (size == sizes[k]).to_numpy()
                ranks = rank.to_numpy()[own]
                row = np.searchsorted(ends[:, k], ranks, "right")
                within = ranks - ends[row, k] + patterns[row, k] * counts[row]
                found[own] = first[row] + within // patterns[row, k]
            yield pd.Series(found)

    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(demand.sum()) // bucket_rows)
    place = F.xxhash64("doc_id", "start", "ids_crc32")
    ranked = with_rank(
        sized.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets))),
        ["size"], ["doc_id", "start", "ids_crc32"], "rank",
    )
    numbered = ranked.withColumn("sequence_id", F.pandas_udf(sequence, "long")("size", "rank"))
    before = (
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    return numbered.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("size", "rank")


def packed_documents(
    documents: DataFrame, vocabulary: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of all texts, encoded once, with their places in sequences."""
    return packed(stored(token_pieces(documents, vocabulary, end_id, length, key, text), "pieces"), length)
