"""Byte-level BPE over a corpus: every distinct pre-token is encoded once."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from equitylens.llm.tokens import pretokens
from equitylens.llm.words import slices, utf8

#: The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text of one block: the documents that share a list of pre-tokens.
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 18

_LISTS = {"block": pa.binary(), "part": pa.int32(), "words": pa.binary(), "lengths": pa.binary()}
_DOCUMENTS = {"block": pa.binary(), "keys": pa.list_(pa.int64()), "ends": pa.list_(pa.int32()), "parts": pa.binary(), "sequence": pa.binary()}


def squeezed(values: np.ndarray) -> bytes:
    """Small whole numbers below 2^32, compressed byte place by byte place."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def ranks(file: str) -> dict[bytes, int]:
    """Tokens and their ranks from the text of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, file.splitlines())}


class _Block:
    """Documents as places in a list of distinct pre-tokens."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}
        self.words: list[str] = []
        self.keys: list = []
        self.sequences: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.size = 0

    def add(self, keys: pa.Array, texts: pa.Array) -> None:
        values = [x or "" for x in texts.to_pylist()]
        text = "".join(values)
        documents = np.append(0, np.cumsum([len(x) for x in values], dtype=np.int64))
        starts, hashes = pretokens(text, documents)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        stops = np.append(starts, len(text))[first + 1].tolist()
        numbers = np.empty(len(distinct), np.int32)
        for k, (x, a, b) in enumerate(zip(distinct.tolist(), starts[first].tolist(), stops)):
            number = self.known.setdefault(x, len(self.words))
            if number == len(self.words):
                self.words.append(text[a:b])
            numbers[k] = number
        self.keys += keys.to_pylist()
        self.sequences.append(numbers[which])
        self.lengths.append(np.diff(np.searchsorted(starts, documents)))
        self.size += len(utf8(texts)[0])

    def _numbered(self, parts: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """The block's name, its documents as numbers of pre-tokens, frequent ones
        being small, and the place in ``words`` and the part of each number."""
        sequence = np.concatenate(self.sequences)
        order = np.argsort(-np.bincount(sequence, minlength=len(self.words)), kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        hashes = np.fromiter(self.known, np.uint64, len(self.known))[order]
        part = ((hashes >> np.uint64(17)) % np.uint64(parts)).astype(np.int64)
        name = hashlib.blake2b(repr(self.keys).encode(), digest_size=16)
        for x in (hashes, sequence, *self.lengths):
            name.update(x.tobytes())
        return name.digest(), number[sequence], order, part

    def lists(self, parts: int) -> Iterator[tuple]:
        """A row for each part of the list of pre-tokens, in the order of their numbers."""
        name, _, order, part = self._numbered(parts)
        for k in np.unique(part).tolist():
            words = [self.words[x] for x in order[part == k]]
            lengths = squeezed(np.array([len(x) for x in words]))
            yield name, k, zstandard.compress("".join(words).encode()), lengths

    def documents(self, parts: int) -> Iterator[tuple]:
        """One row: the documents, and which part each pre-token's number belongs to."""
        name, sequence, _, part = self._numbered(parts)
        ends = np.cumsum(np.concatenate(self.lengths)).astype(np.int32)
        yield name, self.keys, ends, squeezed(part), squeezed(sequence)


def encoded(documents: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (4-byte little-endian) of every text, as the tiktoken
    library encodes it without special tokens; a null text has none.

    Documents turn into blocks: a list of distinct pre-tokens and, for every
    document, their places in it.  The lists are shuffled by pre-token, so that
    each is encoded once however many blocks have it, and its ids go back to the
    blocks, where the documents are put together by position.  A frequent word
    counts once a block, so no task gets more than its share.

    The texts are read twice, for the lists and for the places, instead of
    storing either.  So their rows must come in the same order both times, as
    those of a table's files do; write the result of a shuffle to a table first.
    Blocks are named by their content: if they differ, the job fails.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def blocks(make: Callable[[_Block, int], Iterator[tuple]], types: dict[str, pa.DataType], ddl: str) -> DataFrame:
        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = _Block()
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    block.add(part["key"], part["text"])
                    if block.size >= BLOCK_BYTES:
                        yield from made(block)
                        block = _Block()
            if block.keys:
                yield from made(block)

        def made(block: _Block) -> Iterator[pa.RecordBatch]:
            found = list(make(block, parts))
            if found:
                columns = [pa.array(x, t) for x, t in zip(zip(*found), types.values())]
                yield pa.RecordBatch.from_arrays(columns, names=list(types))

        return rows.mapInArrow(split, ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks(rank_file), special_tokens={})
        known: dict[str, list[int]] = {}
        for lists in batches:
            counts, ids = [], []
            for text, lengths in zip(lists["words"], lists["lengths"]):
                text, ends = zstandard.decompress(text.as_py()).decode(), np.cumsum(restored(lengths.as_py())).tolist()
                words = [text[a:b] for a, b in zip([0, *ends], ends)]
                own = [known.get(x) or known.setdefault(x, encoding.encode_ordinary(x)) for x in words]
                counts.append(squeezed(np.array([len(x) for x in own])))
                ids.append(squeezed(np.array([y for x in own for y in x])))
            yield pa.RecordBatch.from_arrays([lists["block"], lists["part"], pa.array(counts), pa.array(ids)], names=["block", "part", "counts", "ids"])

    lists = blocks(_Block.lists, _LISTS, "block binary, part int, words binary, lengths binary")
    words = lists.repartition(parts, "part").mapInArrow(encode, "block binary, part int, counts binary, ids binary")

    def together(documents: pa.Table, words: pa.Table) -> pa.Table:
        if not len(documents) or (not len(words) and documents["ends"][0].as_py()[-1]):
            raise ValueError("the texts came in another order when read again: write them to a table first")
        if not len(words):
            keys = documents["keys"][0].as_py()
            return pa.table([pa.array(keys * len(documents), pa.int64()), pa.array([b""] * len(keys) * len(documents))], names=["key", "ids"])
        part = restored(documents["parts"][0].as_py())
        count, begin, every, size = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64), [], 0
        for k, counts, ids in zip(words["part"].to_pylist(), words["counts"], words["ids"]):
            own = np.flatnonzero(part == k)
            count[own] = counts = restored(counts.as_py())
            begin[own] = size + np.cumsum(counts) - counts
            every.append(restored(ids.as_py()).astype("<u4"))
            size += len(every[-1])
        every, sequence = np.concatenate(every), restored(documents["sequence"][0].as_py())
        keys, ends, found = documents["keys"][0].as_py(), documents["ends"][0].as_py(), []
        for a, b in zip([0, *ends], ends):
            own = sequence[a:b]
            n = count[own]
            place = np.arange(n.sum()) + np.repeat(begin[own] - np.cumsum(n) + n, n)
            found.append(every[place].tobytes())
        # Blocks of one name are copies of each other.
        return pa.concat_tables([pa.table([pa.array(keys, pa.int64()), pa.array(found, pa.binary())], names=["key", "ids"])] * len(documents))

    places = blocks(_Block.documents, _DOCUMENTS, "block binary, keys array<long>, ends array<int>, parts binary, sequence binary")
    made = places.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(together, "key long, ids binary")
    return made.withColumnRenamed("key", key)


def decoded(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``bytes``: each id looked up in the table of tokens, which
    has as many rows as the vocabulary."""
    tokens = sorted((rank, token) for token, rank in ranks(rank_file).items())
    table = [b""] * (tokens[-1][0] + 1)
    for rank, token in tokens:
        table[rank] = token

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(k, 500) for x in batches for k in range(0, x.num_rows, 500)):
            made = [b"".join([table[k] for k in np.frombuffer(x.as_py(), "<u4").tolist()]) for x in batch[ids]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], names=[*batch.schema.names, "bytes"])

    return encoded.mapInArrow(read, StructType([*encoded.schema.fields]).add("bytes", BinaryType()))
