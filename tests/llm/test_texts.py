"""Text-preparation operators against plain versions, on small odd tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from equitylens.llm import fingerprints, jobs, licences, lines, near_vectors, ngram_join, packing, quality, records, sharding, word_encoding
from equitylens.llm.patterns import cutting_patterns
from equitylens.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank int, bucket string, id long"


@pytest.fixture(scope="module")
def rows():
    # Made up for the tests: copies, near copies, blanks and a very long text.
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abcdefgh"), 6)) for _ in range(400)]
    said = lambda n: " ".join(random.choice(words, n))
    long, near, shared = said(30_000), said(60), said(20)
    texts = [None, "", "  ", "x", near, near, near.replace(" ", "  ", 1), f"{near} more", long, f"{said(40)}\n{shared}\n{said(9)}", f"{said(30)}\n{shared}\n{said(8)}", "don't  \n\n stop\n", "é 日本 😀"]
    texts += [said(50) for _ in range(20)]
    made = [(k, x, "en", None if k % 7 == 3 else f"s{k % 3}", 0, 1, "b", 9) for k, x in enumerate(texts)]
    return [*made, made[4], (None, near, "en", "s1", 0, 1, "b", 9), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_equal_counts_and_mixture(documents, empty, rows):
    found = sharding.interleaved_shards(documents, shards=5).toPandas()
    assert len(found) == len(rows)
    counts = found.groupby("shard").slot.agg(["count", "min", "max"])
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    assert found.groupby("source").shard.nunique().min() >= 4
    assert sharding.interleaved_shards(empty).count() == 0


def test_later_line_runs_go(documents, empty, rows):
    found = lines.without_repeated_lines(documents).toPandas()
    assert len(found) == len(rows) and set(SCHEMA.split()[::2]) <= set(found.columns)
    by = found.dropna(subset="doc_id").drop_duplicates("doc_id").set_index("doc_id")
    assert by.n_removed[9] == 0 and by.n_removed[10] == 1
    assert by.text[10].count("\n") == 1 and by.text[11] == rows[11][1]
    assert lines.without_repeated_lines(empty).count() == 0


def test_short_lines_go_only_in_runs(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny", "b\nc\nz"]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [x.text for x in found.orderBy("doc_id").collect()] == ["a\nb\nc\nd", "x\ny", "b\nc\nz"]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_texts_equal_all_pairs(documents, empty, rows, size, percent):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").lower().split()
        own = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))}
        sets.setdefault(key, own)
    root = {k: k for k in sets if k is not None}
    for _ in root:
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = ngram_join.near_duplicates(documents, size, percent).dropna(subset="doc_id").toPandas()
    assert dict(zip(found.doc_id, found.component_id)) == root
    assert dict(zip(found.doc_id, found.n_shingles)) == {k: len(sets[k]) for k in root}
    assert ngram_join.near_duplicates(empty, size, percent).count() == 0


@pytest.mark.parametrize("block", [7, 512])
def test_large_groups_lose_no_link(spark, monkeypatch, block):
    """Copies with few to many changed words, so that some link only through others."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    random = np.random.default_rng(1)
    said = [f"w{k}" for k in range(300)]
    base, texts = random.choice(said, 60), []
    for _ in range(90):
        text = base.copy()
        text[random.choice(60, int(random.integers(0, 8)), replace=False)] = random.choice(said)
        texts.append(text.tolist())
    sets = [{tuple(x[k : k + 3]) for k in range(58)} for x in texts]
    root = list(range(90))
    for _ in range(3):
        for a in range(90):
            for b in range(90):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    documents = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(texts)], "doc_id long, text string")
    found = ngram_join.near_duplicates(documents, 3, 80).orderBy("doc_id").toPandas()
    assert found.component_id.tolist() == root and 1 < len(set(root)) < 60


def test_near_vectors_equal_all_pairs(spark):
    random = np.random.default_rng(2)
    base = random.normal(size=(300, 8))
    vectors = np.concatenate([base, base[:60] + random.normal(size=(60, 8)) * 0.12]).tolist()
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None, *[0.0] * 6], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table, 0.95).orderBy("vec_id").toPandas()
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(1) - 1
    assert len(found) == len(vectors) + len(odd) and (found.n_links[len(vectors) :] == 0).all()
    assert (found.n_links[: len(vectors)] <= links).all()
    assert found.n_links.sum() >= 0.95 * links.sum() > 0
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_of_every_length(spark):
    random = np.random.default_rng(3)
    many = [random.normal(size=n).tolist() for n in (8, 6) for _ in range(900)]
    vectors = [*many, many[0], many[900], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [5.0], [7.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table, 0.9999).toPandas().set_index("vec_id")
    pairs = [(0, 1800), (900, 1801), (1802, 1803), (1804, 1805)]
    assert all(found.n_links[b] == 1 and found.component_id[b] == a for a, b in pairs)
    assert found.n_links.sum() == 2 * len(pairs)


def test_licence_expressions_and_phrases():
    assert licences.evaluate("MIT OR GPL-2.0 AND Apache-2.0") == (["mit", "gpl-2.0", "apache-2.0"], 1.0)
    assert licences.evaluate("(MIT OR GPL-2.0) AND CC-BY-NC-4.0")[1] == 0.2
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0")[1] == pytest.approx(0.6)
    assert licences.evaluate("") == licences.evaluate(") OR (") == ([], 0.0)
    n, places, labels, _ = licences.scanned("By CC-BY cc by. ALL rights\nreserved")
    assert n == 8 and labels == ["cc-by", "reserved"]
    assert [(x["phrase"], x["word"]) for x in places] == [("cc by", 1), ("cc by", 3), ("all rights reserved", 5)]


def test_fingerprints_stay_comparable_with_stored_ones(spark):
    """Odd texts keep their fingerprints, and no function over whole arrays, which Spark
    can't compile with the sums, runs for each pair of words."""
    # Texts made up for the test.
    texts = [None, "", "one", "to be or not to be\n\nto be", "  two  spaces\n", "café 北京  x"]
    table = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    made = fingerprints.fingerprinted(table, ["id"], {"own": "text"})
    assert "lambda" not in made._jdf.queryExecution().executedPlan().toString()
    found = made.orderBy("id").select(F.md5(fingerprints.written("own"))).collect()
    assert [x[0] for x in found] == [
        "6d9487fc6b980160c33f1c203d0e66b7", "6d9487fc6b980160c33f1c203d0e66b7", "71f7109f79b7b45a52a31d854a8a53a8",
        "92ef170293ac9d9f6f2a428b0f721be5", "0d4a4008789a401d4ef3c22a983d6002", "26f4821aa9a9ba0758758cfc03dd9ce6"]


def test_fingerprints_add_up(spark, documents, empty):
    table = spark.createDataFrame([(1, "a b\nc d e", "c d e\na b", "a b", "c d e")], "k int, x string, y string, p string, q string")
    made = fingerprints.fingerprinted(table, ["k"], {c: c for c in "xypq"})
    row = made.select(
        F.expr("x = y").alias("order"), (fingerprints.added("p", "q") == F.col("x")).alias("sum"),
        (fingerprints.removed("x", "q") == F.col("p")).alias("rest"), (F.col("p") != F.col("q")).alias("apart"),
        fingerprints.likeness("x", "y").alias("like"),
    ).first()
    assert tuple(row) == (True, True, True, True, 1.0)
    assert fingerprints.fingerprinted(empty, ["doc_id"], {"f": "text"}).count() == 0


def test_likeness_of_repetitive_and_very_long_texts(spark):
    # Made up for the test: one pair over and over, one line over and over, and a long text cut to its start.
    words = [f"w{k}" for k in range(400)]
    said, line = " ".join(words), " ".join(words[:20])
    long = [f"v{k}" for k in range(400_000)]
    texts = [
        (f"{said}{' so' * 400}", f"{said}{' so' * 200}", 0.75), ("\n".join([line] * 40), "\n".join([line] * 30), 0.75),
        (" ".join(long), " ".join(long[:100_000]), 0.25), (said, line, 0.05), (said, " ".join(long[:400]), 0.0),
    ]
    table = spark.createDataFrame([(k, *x) for k, x in enumerate(texts)], "k int, x string, y string, share double")
    made = fingerprints.fingerprinted(table, ["k"], {"a": "x", "b": "y"}).join(table, "k")
    found = made.select("share", fingerprints.likeness("a", "b").alias("like")).toPandas()
    assert (found.like - found.share).abs().max() < 0.15


def test_tokens_records_and_sequences(spark, documents, empty, rows, tmp_path):
    vocabulary = jobs.vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    ids = {k: plain.encode(x or "", add_special_tokens=False).ids for k, x, *_ in rows if k is not None}
    index = records.write_records(documents, str(tmp_path / "a"), vocabulary, 2).toPandas()
    assert len(index) == len(rows)
    for row in index.dropna(subset="doc_id").itertuples():
        assert row.ids_crc32 == zlib.crc32(np.array([*ids[row.doc_id], 2], "<u4").tobytes())
    ordered = index.sort_values("start")
    assert (ordered.start == ordered.n_tokens.cumsum() - ordered.n_tokens).all()
    pieces = packing.packed_documents(documents, vocabulary, 1, 256).toPandas()
    assert pieces.length.sum() == index.n_tokens.sum()
    each = pieces.sort_values(["sequence_id", "offset"])
    assert (each.groupby("sequence_id").length.cumsum() - each.length == each.offset).all()
    assert each.groupby("sequence_id").length.sum().max() <= 256
    assert packing.packed_documents(empty, vocabulary, 1).count() == 0
    damaged = records.framed(7, np.arange(3), 2)[:-1] + b"\0"
    with pytest.raises(ValueError, match="damaged record"):
        records.read_record(damaged)


def test_patterns_use_every_piece_once():
    sizes, demand = np.array([3, 5, 7, 16]), np.array([40.0, 31, 22, 5])
    patterns, counts = cutting_patterns(sizes, demand, 16)
    assert (counts @ patterns == demand).all() and (patterns @ sizes <= 16).all()
    assert counts.sum() <= np.ceil(demand @ sizes / 16) + 2


def test_quality_on_held_out_texts(spark, sf001, documents, empty):
    labels = jobs.grades(jobs.table(spark, sf001, "labels"))
    texts = jobs.table(spark, sf001, "documents")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = quality.fit_quality(texts, labels.where(~held_out))
    found = quality.graded(texts, model).join(labels.where(held_out), "doc_id").toPandas()
    assert (found.accepted == (found.grade == 2)).mean() > 0.9
    assert found.accepted[found.grade == 2].mean() > 0.97
    assert quality.graded(documents, model).where("accepted and trim(text) = ''").count() == 0
    blank = quality.fit_quality(empty, labels.limit(0))
    assert quality.graded(documents, blank).count() == documents.count()


def test_toxic_texts_are_rejected_and_clean_ones_stay(spark, sf01):
    labels = jobs.grades(jobs.table(spark, sf01, "labels"))
    texts = jobs.table(spark, sf01, "documents")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    found = quality.graded(texts, quality.fit_quality(texts, labels.where(~held_out)))
    accepted = found.join(labels.where(held_out), "doc_id").toPandas().groupby("grade").accepted.mean()
    assert accepted[0] < 0.05 and accepted[1] < 0.1 and accepted[2] > 0.97


def test_pipeline_over_odd_rows(spark, odd):
    assert set(corpus_pipeline.run(spark, odd).columns) >= {"doc_id", "sequence_id", "offset"}


def test_word_encoding_round_trip(documents, empty, rows):
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    library = tiktoken.Encoding("plain", pat_str=word_encoding.PATTERN, mergeable_ranks=word_encoding.ranks(ranks), special_tokens={})
    texts = {k: x or "" for k, x, *_ in rows if k is not None}
    found = word_encoding.decoded(word_encoding.encoded(documents, ranks), ranks).toPandas()
    assert len(found) == len(rows)
    for row in found.dropna(subset="doc_id").itertuples():
        assert bytes(row.bytes).decode() == texts[row.doc_id]
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
    assert word_encoding.encoded(empty, ranks).count() == 0
