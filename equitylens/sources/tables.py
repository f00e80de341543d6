"""Reading the raw inputs with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equitylens.sources.schemas import ALIASES, RAW_TABLES


def conform(df: DataFrame, schema: T.StructType,
            aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to the declared types.

    A declared column is taken from the first of its spellings (its own name,
    then ``aliases``, for example a volume column whose name ends in a space)
    that ``df`` has and that is not NULL.  A column found under no spelling is
    an error, never a silent NULL.
    """
    aliases = aliases or {}
    present = set(df.columns)
    cols = []
    for fld in schema.fields:
        candidates = [c for c in (fld.name, *aliases.get(fld.name, ())) if c in present]
        if not candidates:
            raise ValueError(f"input lacks column {fld.name!r}")
        values = [F.col(f"`{c}`").cast(fld.dataType) for c in candidates]
        value = values[0] if len(values) == 1 else F.coalesce(*values)
        cols.append(value.alias(fld.name))
    return df.select(*cols)


def read_schema(name: str) -> T.StructType:
    """The declared schema of a raw table plus its alternative spellings, so
    Parquet is read without inferring a schema from file footers."""
    schema = RAW_TABLES[name]
    extra = [T.StructField(alias, fld.dataType, True)
             for fld in schema.fields for alias in ALIASES.get(name, {}).get(fld.name, ())]
    return T.StructType(schema.fields + extra)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table ``<root>/<name>.parquet`` into its declared schema.

    A declared column that the files lack is an error.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    stored = set(spark.read.parquet(path).columns)
    schema = T.StructType([x for x in read_schema(name).fields if x.name in stored])
    raw = spark.read.schema(schema).parquet(path)
    return conform(raw, RAW_TABLES[name], ALIASES.get(name))


def stream_table(spark: SparkSession, path: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Rows of the raw table ``name`` as a stream of the Parquet files at
    ``path``: one file or a folder, which holds a file already.

    As in batch reads, alternative spellings count and a missing column is an error.
    """
    conform(spark.read.parquet(path), RAW_TABLES[name], ALIASES.get(name))
    reader = spark.readStream.schema(read_schema(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a plain path for a folder; a pattern may also match one file.
    folder, last = path.rstrip("/").rsplit("/", 1)
    return conform(reader.parquet(f"{folder}/{{{last}}}"), RAW_TABLES[name], ALIASES.get(name))


@dataclass
class Inputs:
    """Lazily read raw tables of one refresh.

    ``Inputs.from_parquet(spark, root)`` reads ``<root>/<table>.parquet``;
    ``Inputs.from_frames(spark, {...})`` wraps frames that already exist (for
    example catalog tables or test rows).  Frames are conformed to the declared
    schemas either way.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "Inputs":
        return cls(spark=spark, root=root)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Inputs":
        """Raw tables read from a catalog database under their own names."""
        return cls.from_frames(spark, {name: spark.table(f"{database}.{name}")
                                       for name in RAW_TABLES})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Inputs":
        conformed = {
            name: conform(df, RAW_TABLES[name], ALIASES.get(name))
            for name, df in frames.items()
        }
        return cls(spark=spark, frames=conformed)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"no frame or root folder for table {name!r}")
            self.frames[name] = read_table(self.spark, self.root, name)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)
