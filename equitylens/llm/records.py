"""Token ids in files of length-delimited binary records, with an offset index."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitylens.llm.batches import with_text_columns
from equitylens.llm.storage import stored
from equitylens.llm.tokens import encoder, vocabulary_size

# A record is: length of the body (8 bytes), its masked checksum (4), the body,
# its masked checksum (4), a line break.  All numbers are little-endian.
HEAD, CHECK = struct.Struct("<QI"), struct.Struct("<I")
# A body is: 1 if there is a key (1 byte), the key (8), bytes of an id, 2 or 4 (1), the ids.
BODY = struct.Struct("<BqB")

#: Bytes of text that a file takes, about.
FILE_BYTES = 32 << 20

INDEX = "file string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long"


def masked(data: bytes) -> int:
    """A checksum that stays sound where data holds checksums itself: CRC-32,
    turned right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(key: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record without its line break."""
    body = BODY.pack(key is not None, key or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return length + CHECK.pack(masked(length)) + body + CHECK.pack(masked(body))


def read_record(data: bytes, offset: int = 0) -> tuple[int | None, np.ndarray, int]:
    """Key and ids of the record at ``offset``, and where the next one begins.

    Raises ValueError where a checksum or the length doesn't fit.
    """
    length, check = HEAD.unpack_from(data, offset)
    start = offset + HEAD.size
    body = data[start : start + length]
    if check != masked(data[offset : offset + 8]) or len(body) < length:
        raise ValueError(f"damaged length at byte {offset}")
    if CHECK.unpack_from(data, start + length)[0] != masked(body):
        raise ValueError(f"damaged record at byte {offset}")
    has_key, key, width = BODY.unpack_from(body)
    ids = np.frombuffer(body, f"<u{width}", offset=BODY.size).astype(np.uint32)
    return key if has_key else None, ids, start + length + CHECK.size + 1


def write_records(
    documents: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each text's ids and ``end_id``, in ascending order of ``key`` (null first),
    as record files in ``path``/records; returns the index in ``path``/index.

    Rows are dealt to files by ranges of the key and encoded there.  There are as
    many as the session has shuffle partitions, or more, so that a file takes about
    FILE_BYTES of text however large the table is.  Ids take two bytes each where the
    vocabulary allows.  A null text is empty.  ``vocabulary`` is the tokenizers
    library's JSON.  ``path`` has to be new.
    """
    width = 2 if max(vocabulary_size(vocabulary), end_id + 1) <= 1 << 16 else 4

    def frames(rows: pa.RecordBatch) -> list:
        ids, begin = encoder(vocabulary)(rows["text"])
        own = zip(rows["key"].to_pylist(), begin.tolist(), begin[1:].tolist())
        return [[framed(k, np.append(ids[a:b], end_id), width) for k, a, b in own]]

    spark = documents.sparkSession
    order = [F.col("key"), F.xxhash64("text")]
    held = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-held // FILE_BYTES))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    # The text writer copies the bytes as they are and ends each record with a line break.
    record = with_text_columns(rows, "text", "record binary", frames).select(F.col("record").cast("string"))
    record.write.option("lineSep", "\n").text(f"{path}/records")
    record_index(spark, f"{path}/records").write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the files in ``path`` lies, read from the files.

    ``file``, ``offset`` and ``length`` find it, ``doc_id`` is its key, ``start``
    counts the ids of all records before it, in file order; ``n_tokens`` and
    ``ids_crc32`` (over 4-byte little-endian ids) tell what it holds.  Fails on a
    damaged record.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                data, offset, before, rows = content.as_py(), 0, 0, []
                while offset < len(data):
                    key, ids, end = read_record(data, offset)
                    rows.append((file.as_py(), offset, end - 1 - offset, key, before, len(ids), zlib.crc32(ids.tobytes())))
                    offset, before = end, before + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) if any(v is not None for v in x) else pa.nulls(len(x), pa.int64()) for x in zip(*rows)], names=names)

    names = [x.split()[0] for x in INDEX.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = stored(files.mapInArrow(scan, INDEX), "records")
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    # One row a file: few enough for a single task.
    sizes = records.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("first"))
    return records.join(starts, "file").select(
        "file", "offset", "length", "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
