"""Columns computed from whole texts, a slice of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equitylens.llm.words import SLICE_BYTES, slices


def with_text_columns(
    documents: DataFrame,
    text: str,
    ddl: str,
    compute: Callable[[pa.RecordBatch], list],
    keep_text: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``documents`` with the columns of ``ddl``, which ``compute`` returns for a
    run of rows, in place of ``text`` (``keep_text``: beside it).

    Input columns of the same names give way.  Rows stay in their partitions.
    Memory in a task follows ``slice_bytes``, or the longest single text.
    """
    made = StructType.fromDDL(ddl)
    others = [x for x in documents.columns if x not in made.names and (keep_text or x != text)]
    schema = StructType([*documents.select(*others).schema.fields, *made.fields])
    types = [x.type for x in to_arrow_schema(made)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, slice_bytes):
                columns = compute(part)
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays([*(part[x] for x in others), *arrays], names=schema.names)

    return documents.select(*dict.fromkeys([*others, text])).mapInArrow(run, schema)
