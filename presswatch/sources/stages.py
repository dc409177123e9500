"""Saved stages: write a costly stage once and resume from it later.

A stage folder holds versions ``v<time>-<id>-<tag>``; a version counts only
when its ``_SUCCESS`` marker exists and its tag matches the schema, plan and
input files of the stage asked for, so a save cut short by a lost executor or a killed
job is ignored and redone. Nothing is ever deleted: recomputing writes a new
version and readers take the newest complete one. Paths may live on any
Hadoop file system (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from presswatch.session import plan_digest


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, path: str, tag: str | None = None) -> list[str]:
    """Complete versions of a stage, oldest first; with ``tag``, only versions
    saved with that schema tag."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and (tag is None or name.endswith(f"-{tag}")):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(name)
    return [f"{path.rstrip('/')}/{n}" for n in sorted(out)]


def latest_complete(spark: SparkSession, path: str, tag: str | None = None) -> str | None:
    versions = complete_versions(spark, path, tag)
    return versions[-1] if versions else None


def _as_nullable(node):
    """Schema JSON with every field, element and value marked nullable."""
    if isinstance(node, dict):
        out = {k: _as_nullable(v) for k, v in node.items()}
        for flag in ("nullable", "containsNull", "valueContainsNull"):
            if flag in out:
                out[flag] = True
        return out
    if isinstance(node, list):
        return [_as_nullable(v) for v in node]
    return node


def schema_tag(schema) -> str:
    """Short digest of a schema's names and types; a saved stage is resumed
    only by a plan of the same schema. Nullability is left out: saved stages
    read back as nullable, so a plan built on a resumed stage and one
    computed from scratch get the same tag."""
    import hashlib
    import json

    text = json.dumps(_as_nullable(schema.jsonValue()), sort_keys=True)
    return "s" + hashlib.sha1(text.encode()).hexdigest()[:10]


def new_version_path(path: str, tag: str = "") -> str:
    suffix = f"-{tag}" if tag else ""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{suffix}"


def stage_checkpoint(df: DataFrame, path: str, reuse: bool = True,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` under ``path`` as Parquet and return the saved rows.

    With ``reuse`` and a complete version saved for the same plan and inputs, the saved rows are returned
    without recomputing ``df``. The returned DataFrame reads the files, so its
    lineage is cut and later actions never re-run the stage.
    """
    spark = df.sparkSession
    # Reading back with the stage's own schema skips footer inference.
    reader = spark.read if partition_by else spark.read.schema(df.schema)
    tag = f"{schema_tag(df.schema)}-{plan_digest(df)}"
    if reuse:
        found = latest_complete(spark, path, tag)
        if found is not None:
            return reader.parquet(found)
    target = new_version_path(path, tag)
    # Stages hold mostly text, which zstd stores in about two thirds of the default's space.
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return reader.parquet(target)


@dataclass(frozen=True)
class GrowingTable:
    """A saved table that only grows: rows once added are never written or numbered
    again. Each addition is a version of its own below ``path``, and one cut short
    doesn't count."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame | None:
        """All rows added so far; None before the first addition."""
        parts = complete_versions(self.spark, self.path)
        return self.spark.read.parquet(*parts) if parts else None

    def add(self, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(new_version_path(self.path))
