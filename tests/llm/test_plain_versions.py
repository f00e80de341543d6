"""Operators on texts and vectors against plain versions that look at every pair or place."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from equitylens.llm import jobs, lines, near_vectors, records


def plain_line_removal(texts: list[str], run: int, line_words: int) -> list[str]:
    """Every run of lines, in order of document and place, loses its lines if it was seen."""
    seen, gone = set(), [set() for _ in texts]
    for k, text in enumerate(texts):
        said = [(n, x.strip(" ")) for n, x in enumerate(text.split("\n")) if x.strip(" ")]
        for length in (1, run):
            for at in range(len(said) - length + 1):
                part = said[at : at + length]
                if length == 1 and len(part[0][1].split(" ")) < line_words:
                    continue
                key = tuple(x for _, x in part)
                if key in seen:
                    gone[k] |= {n for n, _ in part}
                seen.add(key)
    return ["\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone[k]) for k, text in enumerate(texts)]


@pytest.mark.parametrize("run", [2, 3, 5])
def test_line_removal_equals_plain_version(spark, run):
    """Few distinct lines, one of which is a third of all and follows itself."""
    random = np.random.default_rng(run)
    said = ["the", *(f"line {k}" for k in range(12)), "", "one two three four", " one two three four "]
    chance = np.array([len(said) / 2, *[1.0] * (len(said) - 1)])
    texts = ["\n".join(random.choice(said, int(random.integers(1, 12)), p=chance / chance.sum())) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = lines.without_repeated_lines(table, run=run, line_words=4).orderBy("doc_id").collect()
    assert [x.text for x in found] == plain_line_removal(texts, run, 4)


def test_near_vectors_over_many_cells_and_copies(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(4000, 16))
    near = base[:400] + random.normal(size=(400, 16)) * 0.2
    vectors = np.concatenate([base, near, np.repeat(base[:1], 700, 0), np.repeat(near[5:6], 3, 0)])
    # A key with two vectors, and one row twice.
    rows = [*enumerate(vectors.tolist()), (7, vectors[0].tolist()), (9, vectors[9].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_vectors.near_vectors(table, 0.95).toPandas()
    units = np.concatenate([vectors, vectors[:1]])
    units /= np.linalg.norm(units, axis=1)[:, None]
    links = (units @ units.T >= 0.95).sum(1) - 1
    assert len(found) == len(rows)
    once = found[~found.vec_id.isin([7, 9])].set_index("vec_id").n_links
    expected = links[once.index]
    assert (once <= expected).all() and once.sum() >= 0.95 * expected.sum()
    assert once[4400] >= 701 and once[4400] == once[0]
    groups = found.groupby("vec_id").component_id.agg(["min", "max"])
    assert (groups["min"] == groups["max"]).all()
    assert groups["min"][7] == groups["min"][5000] == groups["min"][0] == 0


def test_record_files_follow_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "FILE_BYTES", 2000)
    table = spark.createDataFrame([(k, f"some words {k} " * 20) for k in range(200)], "doc_id long, text string")
    index = records.write_records(table, str(tmp_path / "a"), jobs.vocabulary(), 2).toPandas()
    assert index.file.nunique() > 15 and index.groupby("file").size().max() < 40
    ordered = index.sort_values("start")
    assert ordered.doc_id.tolist() == list(range(200))
    assert (ordered.start == ordered.n_tokens.cumsum() - ordered.n_tokens).all()


def test_licence_phrases_equal_plain_search(spark, odd):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    texts = jobs.table(spark, odd, "documents").select("doc_id", "text").toPandas()
    expected = Counter()
    for key, text in texts.itertuples(index=False):
        lower = re.sub("[A-Z]+", lambda x: x[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(k, label) for said, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(said)]) == said]
        starts = [k for k, _ in places]
        expected[key, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
    found = jobs.licence_statements(spark, odd).collect()
    assert Counter((x.doc_id, x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) for x in found) == expected
    assert all(0 <= x.score <= 1 and set(filter(None, x.base_labels.split(","))) <= set(x.labels.split(",")) for x in found)


def test_shards_of_odd_documents(spark, odd):
    texts = jobs.table(spark, odd, "documents").select("doc_id", "text").toPandas()
    expected = Counter((k, len((x or "").encode()) + 16, zlib.crc32((x or "").encode())) for k, x in texts.itertuples(index=False))
    found = jobs.corpus_shards(spark, odd).toPandas()
    assert Counter(zip(found.doc_id, found["size"], found.text_crc32)) == expected
    slots = found.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert slots["count"].max() - slots["count"].min() <= 1 and len(slots) == min(40, len(found))
    assert (slots["min"] == 0).all() and (slots["nunique"] == slots["max"] + 1).all()
