"""Fingerprints of texts that add up over paragraphs."""

from __future__ import annotations

from functools import reduce
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of a paragraph, each giving two components modulo 2^32.
HASHES = 4
#: Components modulo 2^32 that word pairs add to; the error of a likeness falls with their root.
LANES = 64
#: What a Cauchy variable of scale 1 is multiplied by before it is cut to a whole number.
SCALE = 16
_LOW = (1 << 32) - 1


def fingerprinted(rows: DataFrame, key: list[str], texts: dict[str, str]) -> DataFrame:
    """The columns ``key`` of ``rows`` with a fingerprint (an array of numbers) for
    each of ``texts``, new name: text column.

    A paragraph is a line, and its vector is hashed from it: its own hashes, the
    number of its word pairs, and for each lane the sum of a Cauchy variable that
    each pair's hash gives.  A text's fingerprint is the sum of its paragraphs'
    vectors, modulo 2^32.  So the order of paragraphs doesn't matter, and ``added``
    and ``removed`` give the fingerprint after a paragraph comes or goes.

    ``key`` has to name a row; where rows are already partitioned by some of it,
    nothing is shuffled.  A null text is empty: one paragraph without words.
    """
    variants = F.array(*(F.struct(F.lit(name).alias("name"), F.coalesce(text, F.lit("")).alias("text")) for name, text in texts.items()))
    said = rows.select(*key, F.explode(variants).alias("v")).select(*key, "v.name", F.explode(F.split("v.text", "\n")).alias("paragraph"))
    # A paragraph's own hashes go along with its pairs, not its text, which may be very long.
    own = [F.xxhash64(F.lit(k), "paragraph").alias(f"own{k}") for k in range(HASHES)]
    words = said.select(*key, "name", *own, F.split("paragraph", " ").alias("first"))
    # Pairs are hashed once exploded: a function over the array would keep all steps from being compiled together.
    pairs = F.arrays_zip("first", F.slice("first", 2, 1 << 30).alias("second"))
    spoken = words.select(*key, "name", *(f"own{k}" for k in range(HASHES)), F.posexplode(pairs).alias("at", "words"))
    votes = spoken.withColumn("pair", F.xxhash64("words.first", "words.second"))
    once = [F.when(F.col("at") == 0, F.col(f"own{k}")) for k in range(HASHES)]
    sums = [F.sum(part).alias(f"p{k}{side}") for k, x in enumerate(once) for side, part in enumerate((x.bitwiseAND(_LOW), F.shiftrightunsigned(x, 32)))]
    # Each half of a hash is an angle, whose tangent is a Cauchy variable.
    hashes = [F.xxhash64("pair", F.lit(k)) for k in range(LANES // 2)]
    angles = [(half + 0.5) * (pi / (1 << 32)) for x in hashes for half in (x.bitwiseAND(_LOW), F.shiftrightunsigned(x, 32))]
    lanes = [F.sum((F.tan(x) * SCALE).cast("long")).alias(f"l{k}") for k, x in enumerate(angles)]
    summed = votes.groupBy(*key, "name").agg(*sums, F.count("*").alias("n"), *lanes)
    names = [*(f"p{k}{side}" for k in range(HASHES) for side in (0, 1)), "n", *(f"l{k}" for k in range(LANES))]
    vector = F.array(*(F.col(name).bitwiseAND(_LOW) for name in names))
    found = summed.select(*key, F.struct("name", vector.alias("vector")).alias("made")).groupBy(*key).agg(
        F.map_from_entries(F.collect_list("made")).alias("made")
    )
    return found.select(*key, *(F.col("made")[name].alias(name) for name in texts))


def added(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of all paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(_LOW))


def removed(a: Column | str, b: Column | str) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(_LOW))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of word pairs that two texts have in common, 0 to 1.

    A sum of Cauchy variables, each times a count, is one whose scale is the sum
    of the counts' sizes.  So the median size of the lanes' differences estimates
    how many pairs only one text has, and one that it repeats counts once each time.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    size = 2 * HASHES
    both = a[size] + b[size]
    # The residue nearest to 0: sums differ by less than 2^31 up to about 100 million pairs.
    sizes = F.sort_array(F.zip_with(
        F.slice(a, size + 2, LANES), F.slice(b, size + 2, LANES),
        lambda x, y: F.abs((x - y + (1 << 31)).bitwiseAND(_LOW) - (1 << 31)),
    ))
    apart = (sizes[LANES // 2 - 1] + sizes[LANES // 2]) / (2 * SCALE)
    return F.when(a == b, 1.0).otherwise(F.greatest((both - apart) / (both + apart), F.lit(0.0)))


def written(fingerprint: Column | str) -> Column:
    """A fingerprint as hexadecimal text."""
    column = F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint
    return F.lower(reduce(F.concat, [F.lpad(F.hex(column[k]), 8, "0") for k in range(2 * HASHES + 1 + LANES)]))
