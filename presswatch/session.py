"""Session-level helpers: the shared work folder and shipping this package to
Python workers."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_LOCK = threading.Lock()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, quarantines and reports go below it so that every executor
    (and a restarted job) can read them. The setting is read from the session;
    it is never invented here, because a machine-local folder would be wrong
    on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``presswatch`` importable on executors (once per SparkContext).

    Tasks that run Python (HTML extraction, shard files, model calls) import
    the package; a cluster's workers may not have it installed.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _LOCK:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="presswatch-ship-")
        archive = os.path.join(out_dir, "presswatch.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for base, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in base:
                    continue
                for f in files:
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(archive)
        _SHIPPED.add(key)


_CODE_DIGEST: list[str] = []


def code_digest() -> str:
    """Short digest of this package's source files (computed once).

    Stage folders are keyed by it too, so a changed job never resumes stages
    saved by an earlier version of the code.
    """
    import hashlib

    with _LOCK:
        if not _CODE_DIGEST:
            h = hashlib.sha1()
            pkg_dir = os.path.dirname(os.path.abspath(__file__))
            for base, dirs, files in os.walk(pkg_dir):
                dirs[:] = sorted(d for d in dirs if d != "__pycache__")
                for f in sorted(files):
                    if f.endswith((".py", ".sql")):
                        full = os.path.join(base, f)
                        h.update(os.path.relpath(full, pkg_dir).encode())
                        with open(full, "rb") as fh:
                            h.update(fh.read())
            _CODE_DIGEST.append(h.hexdigest()[:12])
        return _CODE_DIGEST[0]


def plan_digest(df: DataFrame) -> str:
    """Short digest of all that decides a DataFrame's rows: its plan with every
    parameter, this package's code, and path, length and modification time of
    each file it reads (those of a saved stage have paths of their own, so a
    stage also depends on the ones before it)."""
    import hashlib

    spark, limit = df.sparkSession, "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100000")  # else long lists are cut short
    try:
        plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
    finally:
        spark.conf.set(limit, before)
    h = hashlib.sha1(f"{code_digest()}:{plan}".encode())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        h.update(f"{name}:{status.getLen()}:{status.getModificationTime()}\n".encode())
    return h.hexdigest()[:16]
