"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs write their outputs (curated tables, fitted models, stream progress)
below the folder the session names in ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach. Writing a table there and
reading it back also cuts a long lineage, so a lost executor recomputes from
the written table rather than from the raw input.

Jobs never delete or overwrite. A table is a folder of versions: each run
writes a new ``version=<time>-<id>`` folder (a Spark write commits it whole
or not at all), and readers take the newest committed version. Replacing
the previous run's table means publishing a newer version.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, the same in every session that names it; an
    error when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and spark.sparkContext.getCheckpointDir():
        # Spark adds a folder of its own for each session to the one it is given.
        path = os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs need a shared folder "
            "to keep their outputs")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of ``job`` run over ``data_dir`` (one per input folder)."""
    path, fs = _fs(spark, data_dir)
    return os.path.join(shared_dir(spark), "farescope", _tag(fs.makeQualified(path).toString()), job)


def input_state(table: DataFrame, path: str) -> str:
    """A short name for the files that ``table``, read from ``path``, has now. It
    changes when files are added, removed or written anew."""
    root, fs = _fs(table.sparkSession, path)
    size, changed = fs.getContentSummary(root).getLength(), fs.getFileStatus(root).getModificationTime()
    return _tag("\n".join([str(size), str(changed), *sorted(table.inputFiles())]))


def _tag(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def new_version_path(table_dir: str) -> str:
    """A fresh version folder of ``table_dir``, later in name than any before."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:]
    return os.path.join(table_dir, f"version={stamp}-{uuid.uuid4().hex[:8]}")


def write_and_reload(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table_dir``; return the written rows."""
    path = new_version_path(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # Read back with the written schema (partition columns last), so an
    # empty table, which leaves no data files, still reads.
    parts = set(partition_by or [])
    fields = [f for f in df.schema.fields if f.name not in parts] + \
             [f for f in df.schema.fields if f.name in parts]
    return df.sparkSession.read.schema(T.StructType(fields)).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> str | None:
    """Path of the newest version of ``table_dir`` holding ``marker``, if any."""
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root)
                    if st.isDirectory() and st.getPath().getName().startswith("version=")),
                   reverse=True)
    for name in names:
        candidate = os.path.join(table_dir, name)
        if exists(spark, os.path.join(candidate, marker)):
            return candidate
    return None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of ``table_dir``."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version in {table_dir}")
    return spark.read.parquet(path)


def mark_committed(spark: SparkSession, path: str, marker: str = "_COMMITTED") -> None:
    """Leave an empty ``marker`` file in ``path`` once everything in it is written."""
    hadoop_path, fs = _fs(spark, os.path.join(path, marker))
    fs.create(hadoop_path, False).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    hadoop_path, fs = _fs(spark, path)
    return bool(fs.exists(hadoop_path))
