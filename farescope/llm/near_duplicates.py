"""Near-duplicate texts by Order Min-Hash and banded alignment.

A text is the sequence of its runs of five words (shingles). Each sketch picks
the text's three smallest shingles under an order of its own and keeps them in
text order; texts that share a sketch are candidates. A candidate pair is
verified by aligning both sequences inside a band: with m shingles aligned of a
and b, the similarity is m / (a + b - m), and 0.8 or more makes a link. Moved
text does not align, so the measure follows edits rather than mere overlap.

Texts with the same words form one group of copies from the start, and one of
them stands for all. Linked groups form classes. Within the texts that share a
sketch, all are first compared with one of them, which settles a large family
of copies with one comparison each. Only where texts of different classes
remain are further ones compared, and among those only texts that have one of
their rarest shingles in common, as any similar pair must.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.llm import words as W
from farescope.llm.tables import stored

SHINGLE_WORDS = 5
SKETCHES = 16
SKETCH_SHINGLES = 3
SIMILARITY = 0.8
FIRST_BLOCK = 4
#: The most entries of a table that tells which rows may have a partner in a join.
SLOTS = 1 << 20
_MOST = np.uint64(2**64 - 1)


def labelled_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of each text, in text order, and the first
    of each text. A run met again in its text gets the number of the occurrence in
    its hash, so every shingle of a text is unique. A shorter text is one shingle."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    width = min(SHINGLE_WORDS, len(words))
    runs = np.concatenate([W.rolling(words, width), np.zeros(max(width - 1, 0), np.uint64)]) if width else words
    place = np.arange(len(words)) - first[owner]
    whole = place + SHINGLE_WORDS <= counts[owner]
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        runs[first[text]] = W.rolling(words[first[text] : first[text + 1]], int(counts[text]))[0]
        whole[first[text]] = True
    runs, owner = runs[whole], owner[whole]
    order = np.lexsort((runs, owner))
    same = np.concatenate([[False], (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])])[: len(runs)]
    if same.any():
        at = np.arange(len(runs))
        again = at - np.maximum.accumulate(np.where(same, 0, at))
        repeated = order[same]
        runs[repeated] = W.mix(runs[repeated] + again[same].astype(np.uint64), 5)
    return runs, np.searchsorted(owner, np.arange(len(counts) + 1))


def order_sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row per text with shingles: for each sketch, a hash of the text's
    smallest shingles under that sketch's own order of hashes, in text order."""
    starts, counts = first[:-1], np.diff(first)
    out = np.zeros((len(starts), SKETCHES), np.uint64)
    filled = np.flatnonzero(counts)
    starts, counts = starts[filled], counts[filled]
    if not len(filled):
        return out
    for sketch in range(SKETCHES):
        values = (shingles ^ np.uint64(0x9E3779B97F4A7C15 * (sketch + 1) & (2**64 - 1))) * np.uint64(0xD6E8FEB86659FD93)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xFF51AFD7ED558CCD)
        places = []
        for _ in range(SKETCH_SHINGLES):
            least = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(least, counts))
            at = at[np.searchsorted(at, starts)]
            places.append(at)
            values[at] = _MOST
        chosen = np.sort(np.stack(places), axis=0)
        total = shingles[chosen[0]].copy()
        for row in chosen[1:]:
            total = W.mix(total * np.uint64(3) + shingles[row])
        out[filled, sketch] = W.mix(total, sketch)
    return out


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Similarity of two shingle sequences, or 0 if it is below ``least``."""
    total = len(one) + len(other)
    _, at, to = np.intersect1d(one, other, return_indices=True)
    near = np.abs(at - to) <= (1 - least) / (1 + least) * total  # no such alignment leaves this band
    at, to = at[near], to[near]
    if len(at) < least * (total - len(at)):
        return 0.0
    to = to[np.argsort(at)]
    if len(to) < 2 or (np.diff(to) > 0).all():
        aligned = len(to)
    else:
        ends: list[int] = []  # the least end of an alignment of each length
        for place in to.tolist():
            spot = bisect_left(ends, place)
            ends[spot : spot + 1] = [place]
        aligned = len(ends)
    similarity = aligned / max(total - aligned, 1)
    return similarity if similarity >= least else 0.0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.small_batches(batches):
        words = W.hashed_words(batch.column("text"))
        place = np.arange(len(words.hashes)) - words.first[words.text_of_word]
        sums = np.zeros((2, len(words.hashes) + 1), np.uint64)
        for row in range(2):  # two sums that depend on every word and its place
            np.cumsum(W.mix(words.hashes + W.mix(place.astype(np.uint64), row), 2 + row), out=sums[row, 1:])
        keys = (sums[:, words.first[1:]] - sums[:, words.first[:-1]]).view(np.int64)
        shingles, first = labelled_shingles(words.hashes, words.first)
        sketches = order_sketches(shingles, first).view(np.int64)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), batch.column("text_key"), pa.array(keys[0]), pa.array(keys[1]),
             pa.array([row if filled else [] for row, filled in zip(sketches, np.diff(first))], pa.list_(pa.int64())),
             pa.array([short[low:high].tobytes() for low, high in zip(first[:-1], first[1:])], pa.binary())],
            ["row", "doc_id", "text_key", "words_key", "words_check", "sketches", "shingles"])


_SKETCHED = ("row long, doc_id long, text_key long, words_key long, words_check long, sketches array<long>, shingles binary")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similar = [aligned_similarity(np.frombuffer(one.as_buffer(), np.uint32), np.frombuffer(other.as_buffer(), np.uint32)) > 0
                   for one, other in zip(batch.column("one_shingles"), batch.column("other_shingles"))]
        yield batch.select(["one", "other"]).filter(pa.array(similar, pa.bool_()))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (one, other) whose texts are similar."""
    one = texts.select(F.col("row").alias("one"), F.col("shingles").alias("one_shingles"))
    other = texts.select(F.col("row").alias("other"), F.col("shingles").alias("other_shingles"))
    found = pairs.distinct().join(one, "one").join(other, "other")
    return stored(found.select("one", "other", "one_shingles", "other_shingles").mapInArrow(
        _compare, "one long, other long"), "similar-texts")


def _joined_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (row, class) after joining those that ``links`` connect.

    Each class moves to the smallest class it is linked to, until no link leaves
    its class."""
    while True:
        ends = links.join(classes.withColumnsRenamed({"row": "one", "class": "a"}), "one")
        ends = ends.join(classes.withColumnsRenamed({"row": "other", "class": "b"}), "other").where("a != b")
        ways = ends.select(F.greatest("a", "b").alias("class"), F.least("a", "b").alias("to"))
        moves = stored(ways.groupBy("class").agg(F.min("to").alias("to")), "class-moves")
        if moves.isEmpty():
            return classes
        next_moves = moves.select(F.col("to").alias("beyond"), F.col("class").alias("to"))
        moves = moves.join(next_moves, "to", "left").select("class", F.coalesce("beyond", "to").alias("to"))
        classes = stored(classes.join(moves, "class", "left").select("row", F.coalesce("to", "class").alias("class")), "text-classes")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of the class) and class_size
    (its rows). Texts are compared by their words, A-Z in lower case; a null is an
    empty text, all texts without words are copies of each other, and a text of
    fewer than five words only matches its copies. Repeated rows belong to one
    class. Rows without an id take part; a class of such rows alone has a null
    class_id.
    """
    placed = _placed(docs)
    named = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(named, "class").select("doc_id", "class_id", "class_size")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, but of each class of near
    duplicates only one with the smallest doc_id; a null id comes last.

    Documents that surely have no duplicate stay where they are; only others are shuffled."""
    same = _placed(docs).groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("times"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "times")).alias("first")
    kept = stored(same.groupBy("class").agg(first, F.sum("times").alias("rows")), "kept-texts")
    larger = same.join(kept.where("rows > 1").select("class"), "class")
    marked = _slots(larger, "doc_id", "text_key")
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), _text_key().alias("key"))
    whole = whole.withColumn("slot", _slot("id", "key"))
    kept = kept.select("first.doc_id", "first.text_key", "first.times")
    found = whole.join(marked, "slot").join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    repeated = found.where("times > 1").dropDuplicates(["id", "key"])
    alone = whole.join(marked, "slot", "left_anti").select("document.*")
    return alone.unionByName(found.where("times = 1").select("document.*")).unionByName(repeated.select("document.*"))


def _slot(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS))


def _slots(rows: DataFrame, *key: str) -> DataFrame:
    """The slots of all keys of ``rows``. Rows of another table with any other slot have no
    partner here, so they need not be shuffled for a join. There are `SLOTS` at most,
    whatever the number of rows, so each task can have them all."""
    return F.broadcast(rows.select(_slot(*key).alias("slot")).distinct())


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _placed(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and class of every row."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       _text_key().alias("text_key"))
    sketched = stored(rows.mapInArrow(_sketch, _SKETCHED), "text-sketches")
    groups = stored(
        sketched.groupBy("words_key", "words_check").agg(F.min(F.struct("row", "sketches")).alias("text")).select("words_key", "words_check", "text.*"),
        "distinct-texts")
    sketches = groups.select("row", F.explode("sketches").alias("sketch"))
    shared = sketches.groupBy("sketch").agg(F.min("row").alias("leader"), F.count("*").alias("texts")).where("texts > 1")
    candidates = stored(sketches.join(shared.select("sketch", "leader"), "sketch"), "shared-sketches")
    members = stored(candidates.select("row").distinct(), "rows-that-share-sketches")
    likely = sketched.select("row", "shingles", _slot("row").alias("slot")).join(_slots(members, "row"), "slot", "left_semi").drop("slot")
    texts = stored(likely.join(members, "row"), "candidate-texts")
    classes = stored(members.select("row", F.col("row").alias("class")), "text-classes")

    pairs = candidates.where("row != leader").select(F.col("leader").alias("one"), F.col("row").alias("other"))
    classes = _joined_classes(classes, _compared(pairs, texts))
    mixed = candidates.join(classes, "row").groupBy("sketch").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    classes = _compare_the_rest(texts.join(candidates.join(mixed, "sketch").select("row").distinct(), "row"), texts, classes)

    class_of = groups.join(classes, "row", "left").select("words_key", "words_check", F.coalesce("class", "row").alias("class"))
    return stored(sketched.select("doc_id", "text_key", "words_key", "words_check").join(class_of, ["words_key", "words_check"])
                  .select("doc_id", "text_key", "class"), "documents-in-classes")


def _open_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = [np.unique(np.frombuffer(text.as_buffer(), np.uint32)).astype(np.int64) for text in part.column("shingles")]
            sizes = np.array([len(text) for text in found], np.int64)
            rows = np.repeat(part.column("row").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.repeat(sizes, sizes)), pa.array(np.concatenate(found))], ["row", "size", "shingle"])


def _compare_the_rest(open_texts: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Find the links left among texts that share a sketch with another class.

    Two texts of which four fifths agree share one of the rarest fifth of their
    shingles, whatever passages they have in common with thousands of others. So
    only texts with such a rare shingle in common are compared: those of the same
    shingle in blocks, each with all others there that are of another class."""
    shingles = stored(open_texts.select("row", "shingles").mapInArrow(_open_shingles, "row long, size long, shingle long"), "open-shingles")
    times = shingles.groupBy("shingle").agg(F.count("*").alias("times"))
    rarest = F.row_number().over(Window.partitionBy("row").orderBy("times", "shingle"))
    rare = shingles.join(times, "shingle").withColumn("rank", rarest).where(
        (F.col("rank") <= F.col("size") - F.ceil(SIMILARITY * F.col("size")) + 1) & (F.col("times") > 1))
    turn = F.row_number().over(Window.partitionBy("shingle").orderBy("row"))
    keyed = stored(rare.select("shingle", "row", "size", "rank", turn.alias("turn")), "rare-shingles")
    done = 0
    for step in count():
        block = FIRST_BLOCK**step
        placed = keyed.join(classes, "row")
        leaders = placed.where(F.col("turn").between(done + 1, done + block)).select(
            "shingle", *(F.col(name).alias(f"one_{name}") for name in ("row", "size", "rank", "turn", "class")))
        if leaders.isEmpty():
            return classes
        # what can still agree if this is the first shingle in common, by rarity
        most = 1 + F.least(F.col("size") - F.col("rank"), F.col("one_size") - F.col("one_rank"))
        near = most >= SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("one_size")) - 1e-6
        pairs = placed.join(leaders, "shingle").where((F.col("turn") > F.col("one_turn")) & (F.col("class") != F.col("one_class")) & near)
        classes = _joined_classes(classes, _compared(pairs.select(F.col("one_row").alias("one"), F.col("row").alias("other")), texts))
        done += block
