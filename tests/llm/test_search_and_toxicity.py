"""Lexical search, hard negatives and toxicity against plain versions, on small odd tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from equitylens.llm import jobs, lexical, negatives, restoring, toxicity

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def plain_search(documents, items, k):
    """Every item against every document, term by term."""
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = [(key, Counter(TERM.findall((text or "").translate(fold)))) for key, text in documents]
    total, length = sum(bool(x) for _, x in terms), sum(x.total() for _, x in terms)
    found = []
    for item, text in items:
        scores = []
        for key, held in terms:
            score = 0
            for term in set(TERM.findall((text or "").translate(fold))) & set(held):
                df = sum(term in x for _, x in terms)
                m = 50 + 50 * held.total() * total // length
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * held[term] // (1000 * held[term] + 20 * m))
            if score and key is not None:
                scores.append((-score, key))
        found += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def test_search_equals_plain_version_with_ties(spark, monkeypatch):
    random = np.random.default_rng(3)
    said = lambda n: " ".join(random.choice(["Apple", "pear", "fig's", "é", "日本", "7up", "date"], n))
    texts = [(k, said(int(random.integers(1, 40)))) for k in range(60)]
    texts += [(100 + k, "pear fig") for k in range(9)] + [(7, "pear fig"), (None, "apple pear"), (200, None), (201, ""), (202, "date " * 5000)]
    items = [(1, "PEAR fig"), (2, "É 日本 missing"), (3, None), (4, ""), (5, "date date 7UP"), (6, "nowhere")]
    # Extra columns have names that the search uses itself.
    documents = spark.createDataFrame([(*x, 1, "t") for x in texts], "doc_id long, text string, n int, terms string").repartition(3)
    asked = spark.createDataFrame([(*x, 0) for x in items], "item_id int, text string, score int")
    monkeypatch.setattr(lexical, "COLUMNS", 2)
    got = lexical.ranked_documents(documents, asked, k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(texts, items, 5)
    monkeypatch.setattr(lexical, "TERMS", 2)
    assert sorted(map(tuple, lexical.ranked_documents(documents, asked, k=5).collect())) == plain_search(texts, items, 5)
    assert lexical.ranked_documents(documents.limit(0), asked).count() == 0
    assert lexical.ranked_documents(documents, asked.limit(0)).count() == 0


def test_column_tiles_keep_sums_exact():
    tiles = lexical.column_tiles(np.full(10, 2**33 // 3))
    assert [x for t in tiles for x in range(t.start, t.stop)] == list(range(10))
    assert all((t.stop - t.start) * (2**33 // 3) * lexical.IMPACT < lexical.EXACT for t in tiles)


def plain_negatives(rows, is_anchor):
    """Scores of all pairs, sorted."""
    sound = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector):
            sound[key] = ([math.floor(256 * x) for x in vector], label)
    found = []
    for anchor, (own, label) in sound.items():
        if not is_anchor(anchor):
            continue
        near = sorted((-sum(a * b for a, b in zip(own, v)), key, l) for key, (v, l) in sound.items() if len(v) == len(own))
        for top, positive, _ in [x for x in near if x[2] == label and x[1] != anchor][:5]:
            below = [x for x in near if x[2] != label and 80 * -top <= 100 * -x[0] <= 100 * -top][:5]
            found += [(anchor, positive, rank + 1, key, -top, -score) for rank, (score, key, _) in enumerate(below)]
    return sorted(found)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(4)
    middle = random.normal(size=(6, 8))
    rows = [(k, (middle[k % 6] + random.normal(size=8) * 0.3).tolist(), int(random.integers(0, 3))) for k in range(300)]
    rows += [(k, rows[k % 4][1], k % 3) for k in range(300, 340)]  # many equal vectors
    rows += [(400 + k, random.normal(size=5).tolist(), k % 2) for k in range(30)]  # another length
    rows += [
        (500, None, 1), (510, [], 1), (520, [math.nan] * 8, 1), (530, [None] * 8, 1), (540, [math.inf] * 8, 0),
        (None, rows[0][1], 1), (550, rows[1][1], None), (560, [0.0] * 8, 0), rows[5],
    ]
    schema = "vec_id long, embedding array<double>, label int, id string, rank int"
    vectors = spark.createDataFrame([(*x, "a", 1) for x in rows], schema).repartition(4)
    anchors = F.col("vec_id") % 10 == 0
    expected = plain_negatives(rows, lambda key: key % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, negatives.hard_negatives(vectors, anchors).collect())) == expected
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    monkeypatch.setattr(negatives, "CANDIDATES", 50)
    assert sorted(map(tuple, negatives.hard_negatives(vectors, anchors).collect())) == expected
    assert negatives.hard_negatives(vectors.limit(0), anchors).count() == 0


def test_tree_bounds_leave_most_rows_out():
    random = np.random.default_rng(5)
    anchors = np.floor(random.normal(size=16) * 100 + random.normal(size=(40, 16)))
    rows = np.floor(random.normal(size=(2000, 16)) * 100)
    scored = 0
    for anchor, matter, scores in negatives.tree_scores(anchors, rows, lambda k, low, high: high >= 150_000):
        exact = rows @ anchors[anchor]
        assert set(np.flatnonzero(exact >= 150_000)) <= set(matter) and (scores == exact[matter]).all()
        scored += len(matter)
    assert scored < 0.5 * anchors.shape[0] * len(rows)


@pytest.fixture(scope="module")
def chat(spark):
    # Made up for the tests: one in three texts holds one of two invented insults.
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("aeiou"), 2)) + x for x in "bcdfghlmnprst" for _ in range(6)]
    said = lambda n: " ".join(random.choice(words, n))
    rows = [(k, f"{said(12)} {('grobnik', 'snarfel')[k % 2] if k % 3 == 0 else said(1)} {said(9)}", int(k % 3 == 0)) for k in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3).cache()


def test_disguised_words_are_read(spark, chat):
    reader = restoring.fitted_reader(chat)
    plain = "Nothing here is hidden: it's 2024, 10 o'clock!"
    hidden = ["a gr0bnik b", "you $narfel", "g r o b n i k", "g.r.o.b.n.i.k", "grrrrobniiik", "SN4RFEL now"]
    assert reader.restored([plain, "", *hidden]) == [
        plain, "", "a grobnik b", "you snarfel", "grobnik", "grobnik", "grobnik", "snarfel now"
    ]


def test_toxic_texts_are_told_apart(spark, chat):
    learnt = chat.where("doc_id % 5 <> 0")
    model = toxicity.fit_toxicity(chat, learnt.select("doc_id", "toxic"))
    held = toxicity.scored(chat.where("doc_id % 5 = 0").withColumn("toxicity", F.lit("clash")), model).toPandas()
    assert ((held.toxicity >= 0.5) == (held.toxic == 1)).mean() > 0.98
    odd = [(1, "ai gr0bnik oub"), (2, "s n a r f e l"), (3, None), (4, ""), (5, "aib oub " * 50_000), (None, "grobnik"), (1, "ai gr0bnik oub")]
    found = toxicity.scored(spark.createDataFrame(odd, "doc_id long, text string"), model).toPandas()
    assert [x >= 0.5 for x in found.toxicity] == [True, True, False, False, False, True, True]
    assert found.toxicity.between(0, 1).all()


def test_toxicity_without_examples(spark, chat):
    none = chat.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(chat.limit(0), none)
    assert toxicity.scored(chat, model).where("toxicity is null or toxicity > 0.5").count() == 0
    assert toxicity.scored(chat.limit(0), model).count() == 0


def test_queries_keep_every_row(spark, odd):
    scores = jobs.toxicity_scores(spark, odd)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scores.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert jobs.ranked_items(spark, odd).where("rank > 50 or score <= 0").count() == 0
