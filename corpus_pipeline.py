"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. `run`
applies them in order, starting from the folder's ``documents`` table. Between
stages the documents are written and read again, so a stage depends on files
alone, and a lost executor repeats only its own part of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farescope.llm import benchmark_overlap, length_buckets, near_duplicates, personal_data, quality_classifier
from farescope.llm.queries import read
from farescope.llm.tables import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_classifier.fit_quality_model(docs, read(spark, data_dir, "labels"))
    return quality_classifier.keep_good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.keep_one_of_each_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return benchmark_overlap.remove_benchmark_documents(docs, read(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = personal_data.redact_documents(docs, personal_data.fit_look_alikes(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in a training batch of like lengths."""
    return length_buckets.pack_documents(docs, length_buckets.byte_tokens(F.col("text")))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches of the ``documents`` in ``data_dir`` that pass every stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
