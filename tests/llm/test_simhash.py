"""Fingerprints and their components against a comparison of all pairs."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash

from farescope.llm import simhash
from farescope.llm.components import connected_components
from farescope.llm.queries import fingerprint_components


def _fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = np.array([xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def _components(prints):
    """The smallest id that each id reaches over close fingerprints; ``prints`` maps ids to numbers."""
    ids, values = sorted(prints), np.array([prints[i] for i in sorted(prints)], np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    label = np.arange(len(ids))
    while True:
        least = np.where(close, label, len(ids)).min(axis=1)
        if (least == label).all():
            return {i: ids[at] for i, at in zip(ids, label)}
        label = least


def test_fingerprints_of_odd_texts():
    long = " ".join(f"Wort{i % 977}" for i in range(400_000))  # longer than one block of words
    for text in ["", "  \t\n", "One", "a B c", "a b c d e", "x" * 3_000_000, "ÄÖ Ü ß É é I İ", "a b c d " * 50, long]:
        assert simhash.fingerprint(text.encode()) == _fingerprint(text), text[:20]


def test_components_of_planted_fingerprints(spark):
    """Chains, families and lone numbers, made up for the test."""
    rng = np.random.default_rng(5)
    chain = [int(rng.integers(0, 1 << 64, dtype=np.uint64))]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False)))
    family = [chain[0] ^ 0xFFFF0000 ^ (1 << int(a)) ^ (1 << int(b)) for a in range(0, 64, 3) for b in range(1, 64, 3)]
    lone = [int(n) for n in rng.integers(0, 1 << 64, 300, dtype=np.uint64)]
    half = [n & 0xFFFFFFFF for n in lone[:100]]  # all agree in four bytes
    prints = {n: n for n in {0, (1 << 64) - 1, *chain, *family, *lone, *half}}
    table = spark.createDataFrame([(n - (n >> 63 << 64),) for n in prints], "fingerprint long")
    got = {row.fingerprint % (1 << 64): row.group for row in simhash.linked_fingerprints(table).collect()}
    expected = _components(prints)
    assert len(got) == simhash.linked_fingerprints(table).count()
    groups = {}
    for n in prints:
        groups.setdefault(got.get(n, n - (n >> 63 << 64)), set()).add(n)
    wanted = {}
    for n, smallest in expected.items():
        wanted.setdefault(smallest, set()).add(n)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))
    assert len(wanted) < len(prints) - 200


def test_long_chains_are_one_component(spark):
    links = spark.range(300).selectExpr("id AS one", "id + 1 AS other").union(spark.createDataFrame([(900, 900), (950, 940)], "one long, other long"))
    found = {row.id: row.component for row in connected_components(links).collect()}
    assert {found[i] for i in range(301)} == {found[0]}
    assert len(found) == 304 and found[940] == found[950] and len(set(found.values())) == 3


def test_no_table_passes_through_the_driver(spark, texts):
    found = simhash.near_duplicate_components(texts([(1, "one two"), (2, "One two"), (3, "three")]))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_odd_rows(spark, texts):
    found = simhash.near_duplicate_components(texts([(4, None), (2, ""), (7, "One two"), (7, "one  TWO"), (9, "three"), (None, "four")]))
    rows = sorted(((r.doc_id, r.component_id) for r in found.collect()), key=str)
    assert rows == [(2, 2), (4, 2), (7, 7), (7, 7), (9, 9), (None, None)]
    assert {r.fingerprint for r in found.where("component_id = 2").collect()} == {"0" * 16}
    assert simhash.near_duplicate_components(texts([(1, "a")]).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_all_documents_against_all_pairs(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    prints = {row.doc_id: _fingerprint(row.text) for row in docs}
    expected = _components(prints)
    got = fingerprint_components(spark, data_dir).collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", expected[row.doc_id])
