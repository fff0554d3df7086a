"""A word-pair language model by deleted interpolation.

The probability of a word after another mixes its share of the training tokens
after the word before with its share of all tokens, and that with all words alike.
The weight of the pairs depends on how often the word before was seen, in steps of
a factor of two. All weights are learned by expectation-maximisation on training
texts held back from the counts.

A pair that training never saw then costs a factor of the word before times one of
the word itself. So the score of a text is a sum over its words, and a gain for
each pair that was seen: all of it comes from one lookup by word or pair.

Every word and every pair of the training texts has its own count, in tables that
grow with the texts. The ``FREQUENT_WORDS`` and ``COMMON_PAIRS`` that are seen most
are also sent to the texts, which saves their lookups; every other word or pair of a
text travels to its count. None of those is frequent, so no key of that join is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farescope.llm import words as W
from farescope.llm.tables import stored

FREQUENT_WORDS = 1 << 19
COMMON_PAIRS = 1 << 20
SMOOTHING = 0.1
_END_KEY = 1
_FLUSH_KEYS = 3_000_000
_STEPS_PER_OCTAVE = 8
_OCTAVES = 64
_PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Frequent:
    """Keys of the most frequent words in order, the end of a text first, and how
    often each was seen in the kept and in the held texts."""

    keys: np.ndarray
    kept: np.ndarray
    held: np.ndarray

    def tokens(self, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code of every token, of the one before it, and the text it is in. Each text
        ends with an end. The code of a frequent word is twice its place, that of
        another its key, which is odd."""
        text = np.repeat(np.arange(len(words.counts)), words.counts + 1)
        keys = words.hashes | np.uint64(1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        codes = np.zeros(len(text), np.int64)
        codes[np.arange(len(keys)) + words.text_of_word] = np.where(self.keys[at] == keys, 2 * at, keys.view(np.int64))
        return codes, np.append(0, codes)[:-1], text


@dataclass
class InterpolatedModel:
    """Counts and weights of a fitted model. ``words`` (key, kept, held) and ``pairs``
    (key, kept, held, and the same counts of both words) are tables."""

    frequent: Frequent
    tokens: int
    distinct: int
    alike: float
    follow: np.ndarray
    words: DataFrame
    pairs: DataFrame


def _summed(columns: list[np.ndarray], keys: int = 1) -> list[np.ndarray]:
    """One row for each value of the first column, in order: the first ``keys``
    columns, which depend on it, and the sums of the others."""
    if not len(columns[0]):
        return columns
    order = np.argsort(columns[0])
    ordered = columns[0][order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return [*(column[order[first]] for column in columns[:keys]), *(np.add.reduceat(column[order], first) for column in columns[keys:])]


def _counted(docs: DataFrame, count: Callable[[pa.RecordBatch], list[np.ndarray]], names: list[str], by: list[str]) -> DataFrame:
    """Sum kept and held, the last two columns that ``count`` finds in each batch,
    first within a task, then over all."""
    keys = len(names) - 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        held = 0
        for batch in W.small_batches(batches):
            parts.append(_summed(count(batch), keys))
            held += len(parts[-1][0])
            if held > _FLUSH_KEYS:
                parts = [_summed([np.concatenate(part) for part in zip(*parts)], keys)]
                held = len(parts[0][0])
                if held > _FLUSH_KEYS // 2:
                    yield from _batches(parts.pop(), names)
                    held = 0
        if parts:
            yield from _batches(_summed([np.concatenate(part) for part in zip(*parts)], keys), names)

    schema = ", ".join(f"{name} long" for name in names)
    return docs.mapInArrow(run, schema).groupBy(*by).agg(F.sum("kept").alias("kept"), F.sum("held").alias("held"))


def _batches(columns: list[np.ndarray], names: list[str], rows: int = 200_000) -> Iterator[pa.RecordBatch]:
    for row in range(0, len(columns[0]), rows):
        yield pa.RecordBatch.from_arrays([pa.array(column[row : row + rows].view(np.int64)) for column in columns], names)


def _pair_keys(before: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Keys of pairs are even, keys of words are odd: one table can hold both."""
    return (W.mix(W.mix(before.view(np.uint64)) * _PAIR_FACTOR + codes.view(np.uint64)) & ~np.uint64(1)).view(np.int64)


def _held_flags(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("held").to_numpy(zero_copy_only=False).astype(np.int64)


def _least_count(table: DataFrame, limit: int) -> int:
    """A count that at most ``limit`` rows reach, and about as many as can."""
    step = F.floor(F.log2(F.col("kept") + F.col("held")) * _STEPS_PER_OCTAVE)
    rows = sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True)  # a few hundred at most
    least = 64 * _STEPS_PER_OCTAVE
    for row in rows:
        limit -= row["count"]
        if limit < 0:
            break
        least = row["step"]
    return int(min(np.ceil(2.0 ** (least / _STEPS_PER_OCTAVE)), 2**62))


def fit_interpolated_model(docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> InterpolatedModel:
    """Learn from the texts of ``docs`` (text, and held boolean: whether the text
    is held back for the mixture weights). A null text is empty: only an end."""

    def count_words(batch: pa.RecordBatch) -> list[np.ndarray]:
        found = W.hashed_words(batch.column("text"))
        flags = _held_flags(batch)
        held = np.append(np.repeat(flags, found.counts), flags.sum())
        seen = np.append(np.ones(len(found.hashes), np.int64), batch.num_rows)
        return [np.append((found.hashes | np.uint64(1)).view(np.int64), _END_KEY), seen - held, held]

    docs = docs.select("text", "held")
    words = stored(_counted(docs, count_words, ["key", "kept", "held"], ["key"]), "word-counts")
    end = F.col("key") == _END_KEY
    total = words.agg(*(F.coalesce(F.sum(column), F.lit(0)).alias(name) for name, column in (
        ("kept", F.col("kept")), ("held", F.col("held")), ("kept_ends", F.when(end, F.col("kept"))),
        ("held_ends", F.when(end, F.col("held"))))), F.count("*").alias("distinct")).first()
    often = F.col("kept") + F.col("held") >= _least_count(words.where(~end), frequent_words)
    top = words.where(~end & often).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    frequent = Frequent(np.append(np.uint64(_END_KEY), keys[order]), np.append(total.kept_ends, top["kept"].to_numpy()[order]),
                        np.append(total.held_ends, top["held"].to_numpy()[order]))
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count_pairs(batch: pa.RecordBatch) -> list[np.ndarray]:
        codes, before, text = shared.value.tokens(W.hashed_words(batch.column("text")))
        held = _held_flags(batch)[text]
        return [_pair_keys(before, codes), before, codes, 1 - held, held]

    counted = stored(_counted(docs, count_pairs, ["key", "before", "word", "kept", "held"], ["before", "word"]), "pair-counts")
    pairs = _with_word_counts(counted, words.where(~end & ~often), shared)
    alike = _learn_alike(words, total.kept, total.distinct + 1)
    model = InterpolatedModel(frequent, total.kept + total.held, total.distinct, alike, np.zeros(_OCTAVES), words, pairs)
    model.follow = _learn_follow(pairs, _word_share(F.col("word_kept"), total.kept, total.distinct, alike))
    return model


def _with_word_counts(counted: DataFrame, others: DataFrame, shared: Broadcast[Frequent]) -> DataFrame:
    """Pairs by key, with the counts of both words: frequent words from ``shared``,
    others from their table."""
    names = ["before_kept", "before_held", "word_kept", "word_held"]
    columns = ["key", "kept", "held", *names]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            codes = {name: batch.column(name).to_numpy() for name in ("before", "word")}
            found = [_pair_keys(codes["before"], codes["word"]), batch.column("kept"), batch.column("held")]
            for name in names:
                word, part = name.split("_")
                odd = codes[word] & 1
                found.append(np.where(odd, batch.column(name).to_numpy(), getattr(frequent, part)[np.where(odd, 0, codes[word] >> 1)]))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], columns)

    schema = ", ".join(f"{name} long" for name in columns)
    zero = F.lit(0).cast("long")
    frequent = (F.col("before") % 2 == 0) & (F.col("word") % 2 == 0)
    rare = counted.where(~frequent)
    for name in ("before", "word"):
        counts = others.select(F.col("key").alias(name), F.col("kept").alias(f"{name}_kept"), F.col("held").alias(f"{name}_held"))
        even = rare.where(F.col(name) % 2 == 0).withColumns({f"{name}_kept": zero, f"{name}_held": zero})
        rare = even.unionByName(rare.where(F.col(name) % 2 != 0).join(counts, name))
    common = counted.where(frequent).withColumns({name: zero for name in names})
    return common.mapInArrow(place, schema).unionByName(stored(rare.mapInArrow(place, schema), "rare-pairs"))


def _mixture(held: np.ndarray, estimates: np.ndarray) -> float:
    """The weight of the second of two estimates that makes the held tokens likeliest."""
    weight = 0.5
    for _ in range(200):
        second = weight * estimates[:, 1]
        weight = held @ (second / ((1 - weight) * estimates[:, 0] + second)) / held.sum()
    return float(np.clip(weight, 1e-6, 1 - 1e-6))


def _step(share: Column) -> Column:
    """A share in eighths of an octave; null for none."""
    return F.round(F.log2(share) * _STEPS_PER_OCTAVE).cast("int")


def _shares(steps: pa.ChunkedArray) -> np.ndarray:
    return np.nan_to_num(2.0 ** (steps.cast(pa.float64()).to_numpy() / _STEPS_PER_OCTAVE))


def _learn_alike(words: DataFrame, kept: int, distinct: int) -> float:
    """The weight of all words alike against their shares of the tokens."""
    found = words.where("held > 0").groupBy(_step(F.col("kept") / max(kept, 1)).alias("share")).agg(F.sum("held").alias("held")).toArrow()
    if not found.num_rows:
        return 0.02
    shares = _shares(found["share"])
    return _mixture(found["held"].to_numpy().astype(float), np.stack([shares, np.full(len(shares), 1 / distinct)], axis=1))


def _word_share(count: Column, tokens: int, distinct: int, alike: float) -> Column:
    return F.lit(alike / (distinct + 1)) + count * F.lit((1 - alike) / max(tokens, 1))


def _octave(count: Column) -> Column:
    return F.ceil(F.log2(count + F.lit(1.0))).cast("int")


def _learn_follow(pairs: DataFrame, share: Column) -> np.ndarray:
    """The weight of the pairs for each octave of counts of the word before. The held
    tokens are summed by octave and by both estimates in eighths of an octave, a
    table whose size does not depend on the texts; the iterations run on that."""
    found = pairs.where("held > 0").groupBy(
        _octave(F.col("before_kept")).alias("octave"), _step(share).alias("share"),
        _step(F.col("kept") / F.greatest("before_kept", F.lit(1))).alias("after")).agg(F.sum("held").alias("held")).toArrow()
    octave, held = found["octave"].to_numpy(), found["held"].to_numpy().astype(float)
    estimates = np.stack([_shares(found["share"]), _shares(found["after"])], axis=1)
    weights = np.zeros(_OCTAVES)  # a word never seen has no pairs
    for bucket in range(1, _OCTAVES):
        mine = octave == bucket
        weights[bucket] = _mixture(held[mine], estimates[mine]) if mine.any() else max(weights[bucket - 1], 0.01)
    return weights


def score_texts(docs: DataFrame, model: InterpolatedModel, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), base_score (log10 of smoothed single-word shares) and score
    (log10 probability of the text in the model). Repeated rows and null ids
    are scored like any other; a null text is an end alone.
    """
    least = _least_count(model.pairs, common_pairs)
    pairs = model.pairs.select("key", (F.col("kept") + F.col("held")).alias("n"), _pair_gain(model).alias("gain"))
    common = pairs.where(F.col("n") >= least).toArrow()
    order = np.argsort(common["key"].to_numpy())
    frequent = model.frequent
    seen = frequent.kept + frequent.held
    log_base = np.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    unseen = np.log10(model.alike / (model.distinct + 1))
    values = (np.log10(seen + SMOOTHING) - log_base,
              np.log10(model.alike / (model.distinct + 1) + seen * (1 - model.alike) / max(model.tokens, 1))
              + np.log10(1 - model.follow[np.ceil(np.log2(seen + 1.0)).astype(int)]))
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent, values, common["key"].to_numpy()[order], common["gain"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (base_of, score_of), common_keys, gains = shared.value
        for batch in W.small_batches(batches):
            found = W.hashed_words(batch.column("text"))
            codes, before, text = words.tokens(found)
            rare = (codes & 1).astype(bool)
            place = np.where(rare, 0, codes >> 1)
            pair = _pair_keys(before, codes)
            at = np.minimum(np.searchsorted(common_keys, pair), max(len(common_keys) - 1, 0))
            near = common_keys[at] == pair if len(common_keys) else np.zeros(len(pair), bool)
            scores = np.where(rare, unseen, score_of[place])
            scores[near] += gains[at[near]]
            base = np.where(rare, np.log10(SMOOTHING) - log_base, base_of[place])
            owner = np.concatenate([text[rare], text[~near]])
            keys = np.concatenate([codes[rare], pair[~near]])
            order = np.lexsort((keys, owner))
            owner, keys = owner[order], keys[order]
            new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[: len(keys)])
            times = np.diff(np.append(new, len(keys))).astype(np.int32)
            offsets = np.searchsorted(owner[new], np.arange(batch.num_rows + 1)).astype(np.int32)

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(text, values, minlength=batch.num_rows))

            items = pa.StructArray.from_arrays([pa.array(keys[new]), pa.array(times)], ["key", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(found.counts + 1),
                 total(~rare & (words.kept + words.held > 0)[place]), total(base), total(scores),
                 pa.ListArray.from_arrays(pa.array(offsets), items)],
                ["row", "doc_id", "n_tokens", "known", "base", "score", "open"])

    schema = ("row long, doc_id long, n_tokens long, known double, base double, score double, "
              "open array<struct<key:long,times:int>>")
    local = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(score, schema), "text-scores")
    looked_up = _word_gains(model).unionByName(pairs.where(F.col("n") < least).select(
        "key", F.lit(0).alias("known"), F.lit(0.0).alias("base_gain"), "gain"))
    opened = local.select("row", F.inline("open")).join(looked_up, "key")
    gained = opened.groupBy("row").agg(
        F.sum(F.col("times") * F.col("known")).alias("more_known"),
        F.sum(F.col("times") * F.col("base_gain")).alias("more_base"),
        F.sum(F.col("times") * F.col("gain")).alias("more_score"))
    return local.drop("open").join(gained, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).cast("long").alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def _follow(model: InterpolatedModel, count: Column) -> Column:
    """The weight of the pairs after a word with this count."""
    return F.get(F.array(*(F.lit(float(weight)) for weight in model.follow)), _octave(count))


def _pair_gain(model: InterpolatedModel) -> Column:
    """What a pair adds to a score in which it counted as never seen."""
    before, word = (F.col(f"{name}_kept") + F.col(f"{name}_held") for name in ("before", "word"))
    weight = _follow(model, before)
    share = _word_share(word, model.tokens, model.distinct, model.alike)
    return F.log10(1 + weight * (F.col("kept") + F.col("held")) / (before * (1 - weight) * share))


def _word_gains(model: InterpolatedModel) -> DataFrame:
    """What a word adds to scores in which it counted as never seen."""
    count = F.col("kept") + F.col("held")
    share = _word_share(count, model.tokens, model.distinct, model.alike)
    return model.words.select("key", F.lit(1).alias("known"), F.log10((count + SMOOTHING) / SMOOTHING).alias("base_gain"),
                              (F.log10(share * (model.distinct + 1) / model.alike) + F.log10(1 - _follow(model, count))).alias("gain"))
