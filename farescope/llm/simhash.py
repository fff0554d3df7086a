"""Near-duplicate texts by fingerprints of 64 bits.

A fingerprint has those bits set that are set in over half of the hashes of the
text's runs of four words, so texts with nearly the same runs differ in few bits.

Two fingerprints that differ in at most four bits agree in at least four of their
eight bytes. So each fingerprint is filed under every choice of four bytes, and
only fingerprints filed together can be close. Those of one file are first
compared with the smallest among them, which settles a large family of copies with
one comparison each. Further pairs are compared only where a file still holds
fingerprints of different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farescope.llm import words as W
from farescope.llm.components import connected_components
from farescope.llm.tables import stored, unbroadcast

SHINGLE_WORDS = 4
HASH_SEED = 42
#: Most bits in which linked fingerprints differ; each bit touches one byte of eight.
FAR_BITS = 4
BLOCK_BYTES = 1 << 20


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, A-Z in lower case, in lists of about a megabyte of text."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes) -> int:
    """The bits that are set in over half of the hashes of all runs of four words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for more in _word_blocks(text):
        words += more
        if len(words) < SHINGLE_WORDS:
            continue
        shingles = map(b" ".join, zip(*(words[shift:] for shift in range(SHINGLE_WORDS))))
        ones += _bits([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles])
        total += len(words) - SHINGLE_WORDS + 1
        words = words[-SHINGLE_WORDS + 1 :]
    if not total and words:
        ones, total = _bits([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, from the lowest bit on."""
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and the fingerprint, as a signed number, of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            found = np.array([fingerprint(text.as_buffer().to_pybytes()) for text in batch.column("text").cast(pa.large_binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _files(fingerprints: Column) -> Column:
    """A key for every choice of bytes that close fingerprints may have in common."""
    keys = []
    for number, kept in enumerate(combinations(range(8), 8 - FAR_BITS)):
        mask = sum(0xFF << 8 * byte for byte in kept)
        keys.append(F.xxhash64(F.lit(number), fingerprints.bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return F.array(*keys)


def _close(one: str, other: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) <= FAR_BITS


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """The group of every fingerprint that is close to another one.

    ``prints`` holds distinct fingerprints. Returns fingerprint and group, which are
    equal for two fingerprints if and only if a chain of close ones connects them.
    """
    filed = prints.select("fingerprint", F.explode(_files(F.col("fingerprint"))).alias("file"))
    shared = filed.groupBy("file").agg(F.min("fingerprint").alias("first"), F.count("*").alias("size")).where("size > 1")
    members = stored(filed.join(unbroadcast(shared.select("file", "first")), "file"), "filed-fingerprints")
    near_first = members.where((F.col("fingerprint") != F.col("first")) & _close("fingerprint", "first"))
    groups = connected_components(near_first.select(F.col("first").alias("one"), F.col("fingerprint").alias("other")))

    groups = groups.select(F.col("id").alias("fingerprint"), F.col("component").alias("group"))
    members = members.join(unbroadcast(groups), "fingerprint", "left").select("file", "fingerprint", F.coalesce("group", "fingerprint").alias("group"))
    mixed = members.groupBy("file").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = stored(members.join(unbroadcast(mixed.select("file")), "file"), "fingerprints-of-mixed-files")
    other = rest.withColumnsRenamed({"fingerprint": "other_fingerprint", "group": "other"})
    late = rest.join(unbroadcast(other), "file").where((F.col("group") < F.col("other")) & _close("fingerprint", "other_fingerprint"))
    joined = connected_components(late.select(F.col("group").alias("one"), "other"))

    alone = joined.select(F.col("id").alias("fingerprint"), F.col("id").alias("group"))
    joined = joined.select(F.col("id").alias("group"), "component")
    return groups.unionByName(alone).distinct().join(unbroadcast(joined), "group", "left").select(
        "fingerprint", F.coalesce("component", "group").alias("group"))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """The fingerprint and the component of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id that can be reached over links of at most four differing bits. Words are
    compared with A-Z in lower case. A text of fewer than four words is one run, and a
    null or empty text has the fingerprint zero, linked like any other. Repeated rows
    each get a row. Rows without an id take part; a component of such rows alone has a
    null component_id.
    """
    found = stored(with_fingerprints(docs), "fingerprints")
    prints = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    placed = prints.join(unbroadcast(linked_fingerprints(prints.select("fingerprint"))), "fingerprint", "left")
    placed = placed.withColumn("group", F.coalesce("group", "fingerprint"))
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    components = placed.join(unbroadcast(smallest), "group").select("fingerprint", "component_id")
    return found.join(unbroadcast(components), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
