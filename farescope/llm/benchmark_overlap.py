"""Benchmark passages inside training texts.

Every run of ten words of a benchmark item is a window; an item of fewer words
is one window. The hashes of all windows go to every executor as a sorted set,
where the word windows of each text are looked up in it, and each hit is
verified by comparing the words themselves. Words are runs of digits, letters
and characters beyond ASCII, A-Z in lower case.

The benchmark is read in slices of a bounded number of words. One slice is the
usual case; with more, each slice scans the texts in turn and the findings are
joined, so no executor holds more than one slice's set at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.llm import words as W
from farescope.llm.tables import stored

WINDOW_WORDS = 10
SLICE_WORDS = 2_000_000
_LOOKUP_BITS = 22
_FOUND = "doc_id long, text_key long, n_words long, runs array<struct<first:int,after:int>>, items array<long>"
#: Upper-case letters to lower case, what is not part of a word to a space.
_NORMAL = bytes((b + 32 if 65 <= b <= 90 else b) if W.ALPHANUMERIC[b] else 32 for b in range(256))


class BenchmarkWindows:
    """The windows of some benchmark items: hashes in order, and where each occurs."""

    def __init__(self, items: list[tuple[int | None, str]], window: int = WINDOW_WORDS):
        words = W.hashed_words(pa.array([text for _, text in items], pa.string()), W.ALPHANUMERIC)
        self.ids = [item for item, _ in items]
        self.words = [text.encode().translate(_NORMAL).split() for _, text in items]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        by_width: dict[int, set[int]] = defaultdict(set)
        for item, count in enumerate(words.counts.tolist()):
            if count:
                width = min(count, window)
                hashes = words.hashes[words.first[item] : words.first[item + 1]]
                for at, value in enumerate(W.rolling(hashes, width).tolist()):
                    self.places[value].append((item, at))
                    by_width[width].add(value)
        self.by_width = {width: np.array(sorted(values), np.uint64) for width, values in by_width.items()}
        self.lookup = {width: np.zeros(1 << _LOOKUP_BITS, bool) for width in by_width}
        for width, values in self.by_width.items():
            self.lookup[width][values >> np.uint64(64 - _LOOKUP_BITS)] = True

    def hits(self, words: W.Words) -> Iterator[tuple[int, int, int, list[int]]]:
        """(text, first word, word after, items) of each window found in the texts."""
        owner = words.text_of_word
        for width, known in self.by_width.items():
            hashes = W.rolling(words.hashes, width)
            if not len(hashes):
                continue
            at = np.flatnonzero(self.lookup[width][hashes >> np.uint64(64 - _LOOKUP_BITS)])
            at = at[owner[at] == owner[at + width - 1]]
            near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            at = at[known[near] == hashes[at]]
            for word in at.tolist():
                found = words.data[words.starts[word] : words.ends[word + width - 1]].tobytes().translate(_NORMAL).split()
                items = [item for item, place in self.places[int(hashes[word])]
                         if self.words[item][place : place + width] == found]
                if items:
                    yield int(owner[word]), word, word + width, items

    def overlaps(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], list[list[int]]]:
        """For each text its number of words, the runs of words inside windows,
        and the ids of the items found."""
        words = W.hashed_words(texts, W.ALPHANUMERIC)
        runs: list[list[dict]] = [[] for _ in range(len(texts))]
        items: list[set[int]] = [set() for _ in range(len(texts))]
        for text, first, after, found in sorted(self.hits(words), key=lambda hit: hit[:3]):
            first, after = first - int(words.first[text]), after - int(words.first[text])
            if runs[text] and first <= runs[text][-1]["after"]:
                runs[text][-1]["after"] = max(after, runs[text][-1]["after"])
            else:
                runs[text].append({"first": first, "after": after})
            items[text].update(self.ids[item] for item in found if self.ids[item] is not None)
        return words.counts, runs, [sorted(found) for found in items]


def benchmark_slices(benchmark: DataFrame, slice_words: int = SLICE_WORDS) -> Iterator[BenchmarkWindows]:
    """The windows of ``benchmark`` (item_id, text), at most about ``slice_words``
    at a time. Nulls and texts without words have none."""
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        items.append((row.item_id, row.text))
        size += len(row.text) // 4 + 1
        if size >= slice_words:
            yield BenchmarkWindows(items)
            items, size = [], 0
    yield BenchmarkWindows(items)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, n_hit (words inside an
    occurrence of any window) and item_ids, the items with such a window in order.

    A null text has no words. An item without an id makes hits but is not listed;
    items that share an id are listed once. Repeated rows each get their result.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    slices = benchmark_slices(benchmark, slice_words)
    found = _scan(docs, next(slices))
    more = [stored(_scan(docs, windows).where(F.size("runs") > 0), "benchmark-hits") for windows in slices]
    for hits in more:
        hits = hits.groupBy("doc_id", "text_key").agg(F.first("runs").alias("more_runs"), F.first("items").alias("more_items"))
        same = found.doc_id.eqNullSafe(hits.doc_id) & (found.text_key == hits.text_key)
        none = F.array()
        found = found.join(hits, same, "left").select(
            found.doc_id, found.text_key, "n_words",
            F.concat("runs", F.coalesce("more_runs", none)).alias("runs"),
            F.array_union("items", F.coalesce("more_items", none)).alias("items"))
    hit_words = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["first"], run["after"] - 1))))
    return found.select("doc_id", "n_words", F.size(hit_words).cast("long").alias("n_hit"), F.array_sort("items").alias("item_ids"))


def _scan(docs: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            counts, runs, items = shared.value.overlaps(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                 pa.array(items, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_words", "runs", "items"])

    return docs.mapInArrow(scan, _FOUND)


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame, slice_words: int = SLICE_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns as they are, without any window of ``benchmark``."""
    first = True
    for windows in benchmark_slices(benchmark, slice_words):
        docs = docs if first else stored(docs, "without-benchmark")
        docs = docs.mapInArrow(_keeper(docs.sparkSession.sparkContext.broadcast(windows)), docs.schema)
        first = False
    return docs


def _keeper(shared):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            _, runs, _ = shared.value.overlaps(batch.column("text"))
            yield batch.filter(pa.array([not found for found in runs], pa.bool_()))

    return keep
