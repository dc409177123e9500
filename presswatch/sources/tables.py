"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswatch.schemas import TABLES


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a declared schema, in its column order.

    Raises when a declared column is missing; extra columns are dropped.
    Text is cast but never altered.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet`` with its declared schema.

    Passing the schema to the reader skips footer-based schema inference
    (a Spark job per read); a file whose columns cannot be read as declared
    fails the read instead of being silently reinterpreted.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = schema if schema is not None else TABLES.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path)


def validate_schema(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> None:
    """Raise when the stored table lacks a declared column or stores one with
    a type that cannot be read as declared (reads the file footers)."""
    from pyspark.sql.types import IntegerType, LongType

    schema = schema if schema is not None else TABLES[name]
    stored = {f.name: f.dataType for f in spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema.fields}
    widening = {(IntegerType(), LongType())}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif stored[f.name] != f.dataType and (stored[f.name], f.dataType) not in widening:
            problems.append(f"{f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name} does not match its declared schema: {'; '.join(problems)}")
