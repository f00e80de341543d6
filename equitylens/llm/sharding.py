"""Shards that each hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.ranks import with_rank
from equitylens.llm.storage import stored

#: Rows that one bucket of the ordering holds at most, on average.
BUCKET_ROWS = 50_000


def interleaved_shards(
    rows: DataFrame, source: str = "source", key: str = "doc_id", shards: int = 40, seed: int = 1
) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (from 0 in it).

    Each source's rows are shuffled by a seeded hash of the key and ranked; the
    fractional rank spreads a source evenly over (0, 1).  Sorted by it, the
    corpus is an even mixture at every point, so equal cuts give every shard the
    same mixture and row counts at most one apart.  A source's ranks start at an
    offset of its own, lest all small sources fall on the same place.

    A null source is a source, a null key is a key; repeated rows each get their
    own slot.  An empty table gives an empty result.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count()
    buckets = max(4 * partitions, total // BUCKET_ROWS)
    wrapped = rows.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), source).alias("source"),
        F.xxhash64(F.lit(seed), key).alias("mixed"),
        F.xxhash64(*rows.columns).alias("tie"),
    )
    sizes = wrapped.groupBy("source").agg(F.count("*").alias("held"))
    ranked = with_rank(
        wrapped.withColumn("bucket", F.pmod(F.shiftrightunsigned("mixed", 20), F.lit(buckets))),
        ["source"], ["mixed", "tie"], "rank",
    )
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    spread = (
        ranked.join(sizes, "source")
        .withColumn("mixed", (F.col("rank") + start) / F.col("held"))
        .withColumn("bucket", F.least(F.floor(F.col("mixed") * buckets), F.lit(buckets - 1)))
        .drop("rank", "held")
    )
    placed = with_rank(stored(spread, "shards"), [], ["mixed", "source", "tie"], "rank")
    shard = F.expr(f"int(rank * {shards} div {max(total, 1)})")
    slot = F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}")
    kept = [F.col("row")[x].alias(x) for x in rows.columns if x not in ("shard", "slot")]
    return placed.withColumn("shard", shard).withColumn("slot", slot).select(*kept, "shard", "slot")
