"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that stay, with the same columns; the last one returns token pieces with their
places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.llm import jobs, lines, ngram_join, packing, quality
from equitylens.settings import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents likely to have the highest grade: neither poor nor toxic."""
    model = quality.fit_quality(docs, jobs.grades(jobs.table(spark, sf_dir, "labels")))
    return quality.graded(docs, model).where("accepted").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that came earlier; those left with nothing go."""
    rest = lines.without_repeated_lines(docs)
    return rest.where("n_removed = 0 or trim(both ' \n\r\t' from text) <> ''").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.without_near_duplicates(docs, size=5, percent=80)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of at most 2048 ids."""
    return packing.packed_documents(docs, jobs.vocabulary(), jobs.END_OF_DOCUMENT)


STAGES = [
    ("quality", good_documents),
    ("repeated lines", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
