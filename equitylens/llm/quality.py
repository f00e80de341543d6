"""Ordinal quality grades of texts, learnt from graded examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.words import mixed, utf8, words

#: Weights that all hashed features share, and features of a word.
WEIGHTS, EACH = 1 << 18, 4
#: Most graded texts that the model is fitted on.
SAMPLE = 8_000
EPOCHS, BATCH, RATE, DECAY = 6, 64, 1.0, 1e-5
#: Texts without a say, split like the others, that a feature's evidence starts from.
PRIOR = 30
#: One in so many graded texts is held out, and the share of those good enough that is to be accepted.
HELD_OUT, KEPT = 5, 0.99


class Model(NamedTuple):
    """P(grade > k) = logistic(weights . features + biases[k]), biases falling with k.

    All grades share the weights; only the thresholds between them differ.  Texts with
    a chance of grade k + 1 or more of at least ``chances[k]`` are accepted.
    """

    weights: np.ndarray
    biases: np.ndarray
    chances: np.ndarray

    def tails(self, hashed: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """For each text, the chances that its grade is 1 or more, 2 or more and so on."""
        return logistic(scores(self.weights, hashed, counts)[:, None] + self.biases)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text, four a word, and the number of words of each: the word, its
    last three and first five bytes as written, and whether it repeats the one before."""
    data, _ = utf8(texts)
    found = words(texts)
    end = found.start + found.length
    tail, head = np.zeros(len(end), np.uint64), np.zeros(len(end), np.uint64)
    for k in range(1, 4):
        byte = data[np.maximum(end - k, 0)] if len(end) else data
        tail = tail * np.uint64(257) + np.where(found.length >= k, byte, 0).astype(np.uint64)
    for k in range(5):
        byte = data[np.minimum(found.start + k, len(data) - 1)] if len(end) else data
        head = head * np.uint64(257) + np.where(found.length > k, byte, 0).astype(np.uint64)
    again = np.zeros(len(end), np.uint64)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.document[1:] == found.document[:-1])
    hashed = np.stack([found.hash, mixed(tail + np.uint64(1)), mixed(head + np.uint64(1 << 50)), mixed(again + np.uint64(7))], 1)
    return (hashed & np.uint64(WEIGHTS - 1)).astype(np.int32).ravel(), found.counts


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def scores(weights: np.ndarray, hashed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features over the root of its length."""
    sums = np.append(0.0, np.cumsum(weights[hashed], dtype=np.float64))
    ends = EACH * np.cumsum(counts)
    return (sums[ends] - sums[ends - EACH * counts]) / np.sqrt(np.maximum(counts, 1))


class Text(NamedTuple):
    """Distinct features of a text and how often each occurs, over the root of its length."""

    index: np.ndarray
    share: np.ndarray


def likelihood_slopes(score: np.ndarray, biases: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the log-likelihood of each text's grade changes with its score and with each bias.

    A grade's chance is the difference between the chances of that grade or more and of
    more than it.
    """
    above = np.pad(logistic(score[:, None] + biases), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
    each = np.arange(len(grades))
    upper, lower = above[each, grades], above[each, grades + 1]
    chance = np.maximum(upper - lower, 1e-9)
    slopes = np.zeros(above.shape)
    slopes[each, grades] += upper * (1 - upper) / chance
    slopes[each, grades + 1] -= lower * (1 - lower) / chance
    return 1 - upper - lower, slopes[:, 1:-1]


def fitted_weights(texts: list[Text], grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered biases, by adaptive gradient steps on the log-likelihood.

    A feature's steps are as long as its evidence, the log odds that a text with it lies
    above a threshold or not: so a few telling words outweigh the many that say nothing.
    """
    n, evidence, biases = len(texts), np.zeros(WEIGHTS), np.zeros(levels - 1)
    held = np.zeros((levels, WEIGHTS))
    for text, grade in zip(texts, grades):
        held[grade, text.index] += 1
    for k in range(levels - 1):
        share = ((grades > k).sum() + 1) / (n + 2)
        better, worse = held[k + 1 :].sum(0) + PRIOR * share, held[: k + 1].sum(0) + PRIOR * (1 - share)
        evidence = np.maximum(evidence, np.abs(np.log(better / worse * (1 - share) / share)))
        biases[k] = np.log(share / (1 - share))
    weights, seen, moved = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-4), np.ones(levels - 1)
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        order = random.permutation(n)
        for rows in (order[i : i + BATCH] for i in range(0, n, BATCH)):
            index, share = (np.concatenate([texts[r][j] for r in rows]) for j in (0, 1))
            text = np.repeat(np.arange(len(rows)), [len(texts[r].index) for r in rows])
            score = np.bincount(text, weights[index] * share, len(rows))
            up, turn = likelihood_slopes(score, biases, grades[rows])
            step = np.bincount(index, up[text] * share, WEIGHTS) / len(rows) - DECAY * weights
            seen += step**2
            weights += RATE * evidence * step / np.sqrt(seen)
            turn = turn.sum(0) / len(rows)
            moved += turn**2
            biases = np.sort(biases + RATE * turn / np.sqrt(moved))[::-1]
    return weights.astype(np.float32), biases


def fitted(texts: list[Text], grades: np.ndarray, levels: int) -> Model:
    """A model fitted on most texts, and its chances set on the others."""
    # Every fifth text of each grade.
    aside = np.zeros(len(grades), bool)
    aside[np.argsort(grades, kind="stable")[HELD_OUT // 2 :: HELD_OUT]] = True
    most = np.flatnonzero(~aside)
    weights, biases = fitted_weights([texts[r] for r in most], grades[most], levels)
    model, others = Model(weights, biases, np.zeros(levels - 1)), [r for r in np.flatnonzero(aside) if len(texts[r].index)]
    score = np.array([weights[texts[r].index] @ texts[r].share for r in others])
    for k in range(levels - 1):
        good = logistic(score[grades[others] > k] + biases[k]) if others else score
        model.chances[k] = np.quantile(good, 1 - KEPT, method="lower") if len(good) else 0.0
    return model


def fit_quality(
    documents: DataFrame, grades: DataFrame, levels: int = 3, key: str = "doc_id", text: str = "text", sample: int = SAMPLE
) -> Model:
    """A model from ``grades`` (key, ``grade`` from 0 to levels - 1) of some documents.

    At most ``sample`` graded documents are used, picked by a hash of the key.
    Null grades and keys are left out; of several grades for a key the lowest
    counts.  Without graded texts every text gets the same middling chances and
    is accepted.
    """
    picked = (
        grades.where(F.col("grade").isNotNull() & F.col(key).isNotNull())
        .groupBy(key).agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64(key), key).limit(sample)
    )
    examples = documents.select(key, text).join(picked, key)

    def counted(rows: pa.RecordBatch) -> list:
        """No more than WEIGHTS entries for a text, however long it is."""
        index, counts = features(rows[text])
        cuts = EACH * np.append(0, np.cumsum(counts))
        each = [np.unique(index[a:b], return_counts=True) for a, b in zip(cuts, cuts[1:])]
        return [[x for x, _ in each], [n / np.sqrt(max(c, 1)) for (_, n), c in zip(each, counts)]]

    table = with_text_columns(examples, text, "features array<int>, share array<float>", counted).toArrow()
    texts = [Text(np.asarray(x.values, np.int64), np.asarray(y.values, np.float64)) for x, y in zip(table["features"], table["share"])]
    return fitted(texts, table["grade"].to_numpy(), levels)


def graded(
    documents: DataFrame, model: Model, least: int = 2, chance: float | None = None, text: str = "text"
) -> DataFrame:
    """``documents`` with ``expected_grade``, ``tail_chance`` (that the grade is
    ``least`` or higher) and ``accepted`` (tail_chance of at least ``chance``, by
    default the one that nearly all held-out texts of such grades reached).

    A text without words, or null, has grade 0 and isn't accepted.
    """
    enough = model.chances[least - 1] if chance is None else chance

    def grade(rows: pa.RecordBatch) -> list:
        index, counts = features(rows[text])
        above = model.tails(index, counts) * (counts > 0)[:, None]
        return [above.sum(1), above[:, least - 1], (above[:, least - 1] >= enough) & (counts > 0)]

    ddl = "expected_grade double, tail_chance double, accepted boolean"
    return with_text_columns(documents, text, ddl, grade, keep_text=True)
