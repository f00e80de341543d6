"""Toxic texts, disguised words included."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.restoring import Reader, fitted_reader
from equitylens.llm.storage import stored
from equitylens.llm.words import mixed, slices, utf8, words

#: Hashed features: each word, and its first 4 to 8 bytes.
BITS, PREFIXES = 20, range(4, 9)
#: Bytes that part words: ASCII but letters and digits.
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: A feature tells something if so many toxic texts have it, so many standard deviations above chance.
SIGHTINGS, DEVIATIONS = 3, 5.0
#: Most labelled texts that the model is fitted on.
SAMPLE = 20_000
#: One in so many labelled texts sets the scale of scores instead of the evidence.
ASIDE = 5


class Model(NamedTuple):
    """P(toxic) = logistic(bias + slope * strength).

    Once ``reader`` has restored a text, each word has the greatest ``evidence`` (log
    odds) of its features.  A text's strength is the logarithm of its words' summed
    odds, measured by the root of their number, as long texts meet more by chance.
    """

    reader: Reader
    evidence: np.ndarray
    bias: float
    slope: float

    def strengths(self, texts: pa.Array) -> np.ndarray:
        found, counts = features(restored(self.reader, texts))
        odds = np.expm1(self.evidence[found].max(1, initial=0.0).astype(np.float64))
        sums = np.bincount(np.repeat(np.arange(len(counts)), counts), odds, len(counts))
        return np.log1p(sums / np.sqrt(np.maximum(counts, 1)))


def restored(reader: Reader, texts: pa.Array) -> pa.Array:
    return pa.array(reader.restored([x or "" for x in texts.to_pylist()]), pa.large_string())


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of hashed features for each word, and the number of words of each text."""
    data, _ = utf8(texts)
    found = words(texts, SEPARATORS)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    columns, start = [found.hash], np.zeros(len(found.start), np.uint64)
    for k in range(PREFIXES.stop - 1):
        there = found.length > k
        byte = data[np.minimum(found.start + k, len(data) - 1)] if len(there) else start
        start = np.where(there, mixed(start + byte + np.uint64(1)), start)
        if k + 1 in PREFIXES:
            columns.append(np.where(there, start + np.uint64(k), found.hash))
    return (mixed(np.stack(columns, 1)) >> np.uint64(64 - BITS)).astype(np.int32), found.counts


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds that each feature speaks for a toxic text, from the number of texts of
    both kinds that have it; 0 where that may be chance."""
    expected = (toxic + clean) * n_toxic / max(n_toxic + n_clean, 1)
    sure = (toxic >= SIGHTINGS) & (toxic - expected > DEVIATIONS * np.sqrt(expected))
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 1.5) / (n_clean + 2))
    return np.where(sure, np.maximum(odds, 0), 0).astype(np.float32)


def fitted_scale(strength: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve through counts of toxic and clean texts by
    strength (Newton's method).  Half a text of each kind at both ends keeps it finite."""
    top = max(strength.max(initial=0), 1.0)
    x = np.stack([np.ones(len(strength) + 2), np.append(strength, [0, top])], 1)
    toxic, clean = np.append(toxic, [0.5, 0.5]), np.append(clean, [0.5, 0.5])
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        pull = x.T @ (toxic - (toxic + clean) * p) - 1e-3 * fit
        curve = (x.T * ((toxic + clean) * p * (1 - p))) @ x + 1e-3 * np.eye(2)
        fit = fit + np.clip(np.linalg.solve(curve, pull), -2, 2)
    return float(fit[0]), max(float(fit[1]), 0.0)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE
) -> Model:
    """A model from ``labels`` (key, ``label`` 1 for toxic texts and 0 for others).

    The character language model counts all ``documents``.  Features are counted over at
    most ``sample`` labelled texts, picked by a hash of the key: few enough labels to send
    to each task, so that no text travels.  What reaches the driver is bounded by the
    number of hashed features.  Null labels and keys are left out; of several labels
    for a key the highest counts.  Without toxic examples no text is told from others.
    """
    reader = fitted_reader(documents, text)
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label)).cast("int").alias("toxic")
    )
    known = F.broadcast(stored(known.orderBy(F.xxhash64("key"), "key").limit(sample), "labels"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(known, "key")
    aside = F.pmod(F.xxhash64("key"), F.lit(ASIDE)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, (1 << BITS) + 1), np.int64)  # the last place counts texts
        for batch in batches:
            for part in slices(batch, "text"):
                found, counts = features(restored(reader, part["text"]))
                cuts = np.append(0, np.cumsum(counts))
                for a, b, side in zip(cuts, cuts[1:], part["toxic"].to_pylist()):
                    held[side, np.unique(found[a:b])] += 1
                    held[side, -1] += 1
        seen = np.flatnonzero(held.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, held[1, seen], held[0, seen])], names=["feature", "toxic", "clean"])

    counted = rows.where(~aside).select("text", "toxic").mapInArrow(count, "feature long, toxic long, clean long")
    sums = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    sums = sums.where((F.col("toxic") >= SIGHTINGS) | (F.col("feature") == 1 << BITS)).toArrow()
    held = np.zeros((2, (1 << BITS) + 1))
    held[:, sums["feature"].to_numpy()] = sums["toxic"].to_numpy(), sums["clean"].to_numpy()
    model = Model(reader, evidence(held[0, :-1], held[1, :-1], held[0, -1], held[1, -1]), 0.0, 1.0)

    strengths = with_text_columns(rows.where(aside), "text", "strength double", lambda part: [model.strengths(part["text"])])
    by = strengths.groupBy(F.round("strength", 1).alias("strength")).agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")
    ).toPandas()
    bias, slope = fitted_scale(*(by[x].to_numpy(np.float64) for x in ("strength", "toxic", "clean")))
    return model._replace(bias=bias, slope=slope)


def scored(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``toxicity``, the chance that a text is toxic.

    Null and empty texts get the chance of a text without any evidence.
    """

    def score(part: pa.RecordBatch) -> list:
        return [1 / (1 + np.exp(-np.clip(model.bias + model.slope * model.strengths(part[text]), -30, 30)))]

    return with_text_columns(documents, text, "toxicity double", score, keep_text=True)


def restored_texts(documents: DataFrame, reader: Reader, text: str = "text") -> DataFrame:
    """``documents`` with ``restored``, each text with its disguised words as they read (null: empty)."""
    return with_text_columns(
        documents, text, "restored string", lambda part: [restored(reader, part[text]).cast(pa.string())], keep_text=True
    )
