"""The operators of this package over the tables of a data folder."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitylens.llm import (
    lexical, licences, lines, near_vectors, ngram_join, packing, quality, records, sharding, toxicity, word_encoding,
)
from equitylens.llm.tokens import tokenizer_file
from equitylens.settings import scratch_path

END_OF_DOCUMENT, END_OF_RECORD = 1, 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE of the tokenizers library, which tasks receive as text."""
    with open(tokenizer_file("byte_bpe_50k.json", folder), encoding="utf-8") as file:
        return file.read()


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt to 40 shards of equal mixture, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.interleaved_shards(rows, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of repeated line runs."""
    return lines.without_repeated_lines(table(spark, root, "documents"))


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and freedom of reuse of every document."""
    base = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    found = licences.licence_scan(table(spark, root, "documents").select("doc_id", "text"))
    places = F.filter("places", lambda x: x["phrase"].isin(*base))
    label = F.create_map(*(F.lit(x) for pair in base.items() for x in pair))
    named = F.array_sort(F.array_distinct(F.transform("base", lambda x: label[x["phrase"]])))
    return found.withColumn("base", places).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("freedom").alias("score"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 ids."""
    return packing.packed_documents(table(spark, root, "documents"), vocabulary(), END_OF_DOCUMENT).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def grades(labels: DataFrame) -> DataFrame:
    """0 for toxic texts, 1 for poor ones, 2 for good ones; null where a label is."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    documents = table(spark, root, "documents")
    model = quality.fit_quality(documents, grades(table(spark, root, "labels")))
    return quality.graded(documents, model).select("doc_id", "expected_grade", "tail_chance", "accepted")


def record_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All documents' ids written to record files, and what reading these back gives."""
    path = out or scratch_path(spark, "record-files")
    index = records.write_records(table(spark, root, "documents"), path, vocabulary(), END_OF_RECORD)
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    found = near_vectors.near_vectors(table(spark, root, "embeddings"), 0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of all documents by the Jaccard index of their three-word shingles, 0.9 or more."""
    return ngram_join.near_duplicates(table(spark, root, "documents"), size=3, percent=90)


def encoded_and_decoded(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document by the rank file, and the text that they give back, as digests."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        ranks = file.read()
    ids = word_encoding.encoded(table(spark, root, "documents"), ranks)
    return word_encoding.decoded(ids, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def ranked_items(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return lexical.ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=50)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic, learnt from the labels of four fifths of the keys."""
    documents = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit_toxicity(documents, table(spark, root, "labels").where(~held_out))
    return toxicity.scored(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
