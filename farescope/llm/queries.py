"""Jobs over a folder of text tables, one for each operator of this package.

Each takes ``(spark, data_dir)``, applies its operator to the whole table and
reduces the findings to one row per document, page or conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farescope.llm import (
    benchmark_overlap,
    chat_format,
    credential_formats,
    html_content,
    interpolated_lm,
    length_buckets,
    near_duplicates,
    personal_data,
    prefix_trie,
    quality_classifier,
    quality_rules,
    simhash,
    whitening,
)
from farescope.llm.quality_classifier import in_fold


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of the ids."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~in_fold("doc_id", 3, 1))
    model = quality_classifier.fit_quality_model(docs, labels)
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        in_fold("doc_id", 3, 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and whose."""
    found = benchmark_overlap.benchmark_overlap(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model of nine tenths of the ids."""
    docs = read(spark, data_dir, "documents")
    training = docs.where(~in_fold("doc_id", 10, 0)).select("text", in_fold("doc_id", 10, 1).alias("held"))
    model = interpolated_lm.fit_interpolated_model(training)
    return interpolated_lm.score_texts(docs, model).select(
        "doc_id",
        in_fold("doc_id", 10, 0).alias("held_out"),
        "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicate_classes(read(spark, data_dir, "documents"))


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among those linked to it."""
    return simhash.near_duplicate_components(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding, and how well they fit."""
    whole = whitening.whole_vectors(read(spark, data_dir, "embeddings"))
    model = whitening.fit_whitening(whole)
    found = whitening.whiten(whole, model)
    shares = [variance / model.total if model.total else None for variance in model.variances] if model else []
    return found.select("vec_id", "component", F.lit(model.rows if model else None).cast("long").alias("n"), "deviation", "whitened",
                        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component") - 1).alias("explained"),
                        F.lit(model.error if model else None).cast("double").alias("identity_error"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether rules and peers let it pass."""
    return quality_rules.judge_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def _count(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as kind:start:end, joined by commas in the order they have."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact formats, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_look_alikes(docs))
    kinds = (*personal_data.KINDS, "likely")
    counts = (_count("exact", number).alias(f"n_{kind}") for number, kind in enumerate(personal_data.KINDS))
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("exact"), kinds), 256).alias("base_sha256"),
                        _span_list(F.concat("exact", "added"), kinds).alias("spans"))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and slot of every document, for a model that reads bytes."""
    docs = read(spark, data_dir, "documents")
    return length_buckets.pack_documents(docs, length_buckets.byte_tokens(F.col("text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_content.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed formats, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = credential_formats.find_secrets(docs, credential_formats.learn_formats(docs))
    kinds = credential_formats.KINDS
    counts = (_count("spans", number).alias(f"n_{kind}") for number, kind in enumerate(kinds[:-1]))
    fixed = F.filter("spans", lambda span: span["kind"] < len(kinds) - 1)
    return found.select("doc_id", *counts, F.sha2(_span_list(fixed, kinds), 256).alias("base_sha256"),
                        _span_list(F.col("spans"), kinds).alias("spans"))


def conversation_digests(conversations: DataFrame, template: chat_format.Template = chat_format.marked_turns) -> DataFrame:
    """Format conversations, and describe what can be read back from the output:
    number and digest of the turns, length and digest of the texts under the loss.
    The digests grow block by block, so a conversation can have any length. Where
    ``template`` rewrites history, rewrites_history is true and those blocks count as empty."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                yield from batch.slice(start, 16).to_pylist()

    def conversations_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, parts in groupby(blocks(batches), itemgetter("conv_id")):
            n_turns = loss_chars = formatted_chars = 0
            rewrites = False
            all_turns, all_learned = hashlib.sha256(), hashlib.sha256()
            for part in parts:
                turns = chat_format.read_turns(part["formatted"])
                learned = "".join(chat_format.unescape(part["formatted"][span["start"] : span["end"]]) for span in part["loss"])
                all_turns.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                all_learned.update(learned.encode())
                n_turns += len(turns)
                loss_chars += len(learned)
                formatted_chars += len(part["formatted"])
                rewrites |= part["rewrites_history"]
            yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": all_turns.hexdigest(),
                   "loss_chars": loss_chars, "loss_sha256": all_learned.hexdigest(), "formatted_chars": formatted_chars,
                   "rewrites_history": rewrites}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                            ("rewrites_history", pa.bool_())])
        for rows in batched(conversations_of(batches), 1000):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    return chat_format.format_blocks(conversations, template).mapInArrow(
        describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
                  "rewrites_history boolean")


def conversation_prefixes(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the conversations' trie, with a digest of those that end at each."""
    nodes, endings = prefix_trie.prefix_trie(turns, conv_ids)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return nodes.join(_digests(endings), "ends_conv_id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", nothing).alias("ends_sha256"))


def _digests(endings: DataFrame) -> DataFrame:
    """For each ends_conv_id, the digest of its conv_ids, ascending and joined by commas.

    Ids are joined in pieces wherever the sorted rows lie, and only the pieces of one
    list meet, as a stream."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, ids = batch.column("ends_conv_id").to_numpy(), batch.column("conv_id").to_pylist()
            starts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist()] if ids else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(ends[starts]), pa.array([ids[start] for start in starts], pa.int64()),
                 pa.array([",".join(map(str, ids[start:end])) for start, end in zip(starts, [*starts[1:], len(ids)])], pa.string())],
                ["ends_conv_id", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("ends_conv_id").to_pylist(), batch.column("ids").to_pylist()))
        def digest(parts: Iterator[tuple[int, str]]) -> str:
            whole = hashlib.sha256(next(parts)[1].encode())
            for _, ids in parts:
                whole.update(f",{ids}".encode())
            return whole.hexdigest()

        for some in batched(((end, digest(parts)) for end, parts in groupby(rows, itemgetter(0))), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*some)], ["ends_conv_id", "sha256"])

    order = ["ends_conv_id", "conv_id"]
    joined = endings.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pieces, "ends_conv_id long, first long, ids string")
    return joined.repartition("ends_conv_id").sortWithinPartitions("ends_conv_id", "first").mapInArrow(digests, "ends_conv_id long, sha256 string")
