"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A session on one machine that
    names none gets a temporary one; a cluster without one is an error."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def unbroadcast(table: DataFrame) -> DataFrame:
    """``table``, marked for joins by a shuffle. A table that grows with the input may be
    small as compressed files, and yet fill the driver's memory when it is broadcast."""
    return table.hint("merge")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new folder and read it back. What follows depends
    on the written files alone, so a lost executor costs no earlier step."""
    path = f"{shared_folder(table.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
