"""Market-wide ranks without a single-task window.

``rank(x)`` here is ``1 + number of rows of the group with a strictly smaller
x``, NULL smaller than every number and NULLs tied with each other: SQL's
``RANK() OVER (ORDER BY x ASC NULLS FIRST)``.  An unpartitioned window computes
that in one task.

Exact ranks (``ascending_ranks``) materialise the input and spread the work
over the cluster, in the same way at every size:

1. Stack the ranked columns into (metric, value) rows.
2. Count rows per distinct value (hash aggregate, combined map-side): a value
   shared by a third of the market collapses to one row here.
3. Split the distinct values of each metric into ``buckets`` value ranges at
   approximate quantiles.  A bucket is a function of the value, so equal
   values always share a bucket; NULL gets its own lowest bucket.
4. Prefix-sum counts within each bucket (a window over distinct values only,
   balanced by the quantile splits) and over the bucket totals (a table of at
   most ``buckets + 1`` rows per metric).
5. Join every row to its value's rank.  A hot value is one key on the lookup
   side, so adaptive execution can split the skewed side of that join.

Approximate ranks (``approx_ascending_ranks``) skip steps 2-5: one aggregate
builds a quantile sketch per metric, and each row's rank is read off the
sketch by binary search.  The error is at most ``1 / quantiles + 1 / accuracy``
of the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equitylens.settings import checkpointed

_METRIC, _VALUE = "_metric", "_value"


def _stack(df: DataFrame, ids: Sequence[str], groups: Sequence[str],
           values: Sequence[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(v).alias(_METRIC), F.col(v).cast("double").alias(_VALUE))
        for v in values
    ])
    return (df.select(*ids, *groups, F.explode(pairs).alias("_pair"))
            .select(*ids, *groups, f"_pair.{_METRIC}", f"_pair.{_VALUE}"))


def _count_below(sorted_points: Column, value: Column, size: int) -> Column:
    """Number of elements of an ascending array of ``size`` elements that are
    strictly below ``value``, by binary search (``log2`` steps per row)."""
    steps = []
    step = 1
    while step * 2 <= size:
        step *= 2
    while step >= 1:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda acc, s: F.when(
            (acc + s <= F.size(sorted_points))
            & (F.element_at(sorted_points, acc + s) < value), acc + s,
        ).otherwise(acc),
    )


def _unstack(long: DataFrame, ids: Sequence[str], groups: Sequence[str],
             values: Sequence[str], rank_col: str, suffix: str, size_col: str) -> DataFrame:
    return long.groupBy(*ids, *groups).agg(
        *[F.max(F.when(F.col(_METRIC) == v, F.col(rank_col))).alias(f"{v}{suffix}")
          for v in values],
        F.max("_size").alias(size_col),
    )


def ascending_ranks(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                    groups: Sequence[str] = (), buckets: int = 256,
                    suffix: str = "_rank", size_col: str = "group_size",
                    materialize: bool = True) -> DataFrame:
    """Exact ascending ranks of ``values`` within ``groups``.

    Returns ``df``'s columns plus one ``<value><suffix>`` column per value
    (LONG) and ``size_col``, the number of rows of the row's group.
    ``ids + groups`` must identify the rows of ``df``.  The input is
    materialised once (``checkpointed``) because it is read more than once.
    ``materialize=False`` is for inputs the caller has already materialised.
    """
    base = checkpointed(df) if materialize else df
    gkeys = [*groups, _METRIC]
    long = _stack(base, ids, groups, values)
    counts = long.groupBy(*gkeys, _VALUE).agg(F.count(F.lit(1)).alias("_n"))

    probs = [i / buckets for i in range(1, buckets)]
    splits = (counts.where(F.col(_VALUE).isNotNull()).groupBy(*gkeys)
              .agg(F.percentile_approx(_VALUE, probs, 10000).alias("_splits")))
    # One row per (group, metric): bounded by the number of groups asked for.
    bucketed = counts.join(splits, gkeys, "left").select(
        *gkeys, _VALUE, "_n",
        F.when(F.col(_VALUE).isNull(), F.lit(-1))
        .otherwise(_count_below(F.col("_splits"), F.col(_VALUE), buckets - 1))
        .alias("_bucket"),
    )

    totals = bucketed.groupBy(*gkeys, "_bucket").agg(F.sum("_n").alias("_bn"))
    per_group = Window.partitionBy(*gkeys)
    before = per_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most buckets + 1 rows per (group, metric).
    offsets = totals.select(
        *gkeys, "_bucket",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_below"),
        F.sum("_bn").over(per_group).alias("_size"),
    )

    within = Window.partitionBy(*gkeys, "_bucket").orderBy(_VALUE).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = bucketed.join(offsets, [*gkeys, "_bucket"]).select(
        *gkeys, _VALUE, "_size",
        (F.lit(1) + F.col("_below") + F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .cast("long").alias("_rank"),
    )

    lft, rgt = long.alias("l"), ranked.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in gkeys]
    cond.append(F.col(f"l.{_VALUE}").eqNullSafe(F.col(f"r.{_VALUE}")))
    joined = lft.join(rgt, cond, "inner").select(
        *[F.col(f"l.{c}") for c in (*ids, *groups, _METRIC)], F.col("r._rank"),
        F.col("r._size"))
    ranks = _unstack(joined, ids, groups, values, "_rank", suffix, size_col)
    return base.join(ranks, [*ids, *groups], "inner")


def approx_ascending_ranks(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                           groups: Sequence[str] = (), quantiles: int = 1024,
                           accuracy: int = 20000, suffix: str = "_rank",
                           size_col: str = "group_size") -> DataFrame:
    """Approximate ascending ranks from one quantile sketch per metric.

    Equal values get equal ranks, NULL ranks 1 exactly, and every rank lies in
    ``[1, group size]``.  Returns ``df``'s columns plus DOUBLE rank columns and
    ``size_col``.
    """
    base = checkpointed(df)
    gkeys = [*groups, _METRIC]
    long = _stack(base, ids, groups, values)
    probs = [i / quantiles for i in range(1, quantiles)]
    # One row per (group, metric) holding quantiles - 1 doubles.
    sketch = long.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("_size"),
        F.count(_VALUE).alias("_nonnull"),
        F.percentile_approx(_VALUE, probs, accuracy).alias("_q"),
    )
    nulls = F.col("_size") - F.col("_nonnull")
    below = _count_below(F.col("_q"), F.col(_VALUE), quantiles - 1)
    estimate = F.lit(1.0) + nulls + below / F.lit(float(quantiles)) * F.col("_nonnull")
    bounded = F.least(F.greatest(estimate, F.lit(1.0) + nulls), F.col("_size").cast("double"))
    ranked = long.join(sketch, gkeys).select(
        *ids, *groups, _METRIC, "_size",
        F.when(F.col(_VALUE).isNull(), F.lit(1.0)).otherwise(bounded).alias("_rank"),
    )
    ranks = _unstack(ranked, ids, groups, values, "_rank", suffix, size_col)
    return base.join(ranks, [*ids, *groups], "inner")


def peer_ranks(df: DataFrame, by: Sequence[str], values: Sequence[str],
               suffix: str = "_rank") -> DataFrame:
    """Ascending ranks within small peer groups (for example industry levels).

    A plain window per group: use only where every group is bounded by a fixed
    dimension such as the industry tree.
    """
    out = df
    for v in values:
        w = Window.partitionBy(*by).orderBy(F.col(v).asc_nulls_first())
        out = out.withColumn(f"{v}{suffix}", F.rank().over(w).cast("long"))
    return out


def scaled(rank: Column | str, size: Column | str, scale: float) -> Column:
    """``scale * rank / size``."""
    r = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(size) if isinstance(size, str) else size
    return F.try_divide(F.lit(float(scale)) * r.cast("double"), n.cast("double"))
