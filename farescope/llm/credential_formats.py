"""Secrets in texts: known formats, and strings that look like them.

Fixed patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. Their values are labelled credentials: from a bounded sample
of them a probabilistic automaton is inferred. A prefix tree of the values is
built, and states whose continuations are statistically compatible are merged, so
the automaton accepts the formats rather than the values. Every other long string
in any text is then scored by how likely the automaton is to emit it, and how likely
ordinary text is to contain it. Those that fit the formats as well as the labelled ones do,
and ordinary text far less, are secrets without a telling context.

Spans count characters (code points) from 0, the end exclusive.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.llm import words as W

KINDS = ("assign", "access", "hex", "format")
SAMPLE_VALUES = 1_000
CONFIDENCE = 0.05
#: Share of labelled credentials that may score below the threshold.
MISSED_SHARE = 0.02
#: At most this share of ordinary strings may be taken for credentials by chance.
FALSE_SHARE = 1e-6
#: Longer values teach no format: they would fill the prefix tree with states seen once.
LONGEST_LEARNED = 512
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: A text without a match of this has neither a fixed format nor a candidate.
_POSSIBLE = r"(?i)password|passwd|secret|token|api_?key|akia|[a-z0-9+/_.=-]{16}"
_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
#: Characters that a format does not tell apart share a symbol.
_SYMBOLS = {chr(code): "9" if code < 58 else "F" if 65 <= code <= 70 else "Z" if code < 91 else "f" if code <= 102 else "z"
            for code in (*range(48, 58), *range(65, 91), *range(97, 123))}
_SYMBOL_SIZE = {"9": 10, "F": 6, "Z": 20, "f": 6, "z": 20}
_END = ""


@dataclass
class State:
    """How often each symbol follows here, and to which state it leads."""

    times: dict[str, int] = field(default_factory=dict)
    next: dict[str, int] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.times.values())


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Iterable[str], confidence: float = CONFIDENCE):
        self.states = [State()]
        for example in examples:
            self._add([_SYMBOLS.get(letter, letter) for letter in example])
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._infer()

    def _add(self, symbols: list[str]) -> None:
        at = 0
        for symbol in symbols:
            state = self.states[at]
            state.times[symbol] = state.times.get(symbol, 0) + 1
            if symbol not in state.next:
                state.next[symbol] = len(self.states)
                self.states.append(State())
            at = state.next[symbol]
        self.states[at].times[_END] = self.states[at].times.get(_END, 0) + 1

    def _infer(self) -> None:
        """Settle states breadth first: each new one joins the first settled state it
        is compatible with, or is settled itself."""
        settled = {0: True}  # in the order of settling
        waiting = deque((0, symbol) for symbol in sorted(self.states[0].next))
        while waiting:
            source, symbol = waiting.popleft()
            state = self.states[source].next[symbol]
            if state in settled:
                continue
            match = next((other for other in settled if self._compatible(other, state)), None)
            if match is None:
                settled[state] = True
                waiting.extend((state, after) for after in sorted(self.states[state].next))
            else:
                self.states[source].next[symbol] = match
                waiting.extend((one, after) for one, after in self._fold(match, state) if one in settled)

    def _compatible(self, one: int, other: int) -> bool:
        pairs = [(one, other)]
        while pairs:
            a, b = (self.states[at] for at in pairs.pop())
            if not a.total or not b.total:
                continue
            most = self.bound * (1 / math.sqrt(a.total) + 1 / math.sqrt(b.total))
            for symbol in a.times.keys() | b.times.keys():
                if abs(a.times.get(symbol, 0) / a.total - b.times.get(symbol, 0) / b.total) > most:
                    return False
            pairs += [(a.next[symbol], b.next[symbol]) for symbol in b.next if symbol in a.next and a.next[symbol] != one]
        return True

    def _fold(self, into: int, tree: int) -> list[tuple[int, str]]:
        """Add the counts of a part of the prefix tree to the states it merges with.
        Returns the transitions that this adds to them."""
        pairs, added = [(into, tree)], []
        while pairs:
            one, other = pairs.pop()
            a, b = self.states[one], self.states[other]
            for symbol, times in b.times.items():
                a.times[symbol] = a.times.get(symbol, 0) + times
            for symbol, after in b.next.items():
                if symbol in a.next:
                    pairs.append((a.next[symbol], after))
                else:
                    a.next[symbol] = after
                    added.append((one, symbol))
        return added

    def likelihood(self, value: str) -> float:
        """Mean log probability of a character."""
        at, total = 0, 0.0
        for letter in value:
            state, symbol = self.states[at], _SYMBOLS.get(letter, letter)
            size = _SYMBOL_SIZE.get(symbol, 1)
            total += math.log((state.times.get(symbol, 0) + 0.1 * size) / (state.total + 6.8) / size)
            if symbol not in state.next:
                return -10.0
            at = state.next[symbol]
        return total / max(len(value), 1)


class OrdinaryText:
    """How likely each letter follows another in all texts. ``pairs`` counts them by both
    codes. A tenth of the letters is taken to repeat the one before, as in ruled lines."""

    def __init__(self, pairs: np.ndarray):
        self.logs = np.log(0.9 * (pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 0.5 * len(pairs)) + 0.1 * np.eye(len(pairs)))

    def likelihood(self, value: str) -> float:
        """Mean log probability of a character of an ASCII string that follows a space."""
        codes = np.frombuffer(f" {value}".encode("ascii"), np.uint8)
        return float(self.logs[codes[:-1], codes[1:]].mean())


@dataclass
class CredentialFormats:
    """An automaton, the likelihood that a credential has at least, and ordinary text."""

    automaton: Automaton | None
    threshold: float
    ordinary: OrdinaryText | None = None

    def accepts(self, value: str) -> bool:
        """Whether a string has the format of a credential. One drawn from ordinary text is
        e**x times as likely in the automaton with a chance of e**-x at most."""
        likelihood = self.automaton.likelihood(value)
        return likelihood >= self.threshold and (likelihood - self.ordinary.likelihood(value)) * len(value) >= -math.log(FALSE_SHARE)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed formats, in order."""
    spans = [(found.start(), 0, found.end()) for found in _ASSIGN.finditer(text) if len(found[2]) >= 6]
    spans += [(found.start(), 1, found.end()) for found in _ACCESS.finditer(text) if len(found[0]) >= 20]
    spans += [(found.start(), 2, found.end()) for found in _HEX.finditer(text)]
    return sorted(spans)


def likely_spans(text: str, fixed: list[tuple[int, int, int]], formats: CredentialFormats) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the other strings that have the format of a credential."""
    spans, place = [], 0
    if formats.automaton is None:
        return spans
    for found in _CANDIDATE.finditer(text):
        while place < len(fixed) and fixed[place][2] <= found.start():
            place += 1
        touched = any(start < found.end() and end > found.start() for start, _, end in fixed[place : place + 3])
        if not touched and formats.accepts(found[0]):
            spans.append((found.start(), 3, found.end()))
    return spans


def _possible(texts: pa.Array) -> list[str]:
    """The texts, those without any chance of a find as empty ones."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.match_substring_regex(texts, _POSSIBLE), texts, "").to_pylist()


def count_letter_pairs(docs: DataFrame) -> np.ndarray:
    """How often each ASCII character follows another in all texts, outside the fixed
    formats. All other characters count as one."""
    def pairs_of(letters: np.ndarray) -> np.ndarray:
        codes = np.where(letters > 127, 0, letters).astype(np.int64)
        return np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(128 * 128, np.int64)
        for batch in W.small_batches(batches):
            for text in batch.column("text"):
                letters = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for start in range(0, len(letters) - 1, W.BATCH_BYTES):
                    total += pairs_of(letters[start : start + W.BATCH_BYTES + 1])
            for text in filter(None, _possible(batch.column("text"))):
                for start, _, end in fixed_spans(text):
                    total -= pairs_of(np.frombuffer(text[start:end].encode(), np.uint8))
            total = np.maximum(total, 0)  # formats can overlap
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    counted = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(128 * 128)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(128, 128)


def learn_formats(docs: DataFrame, sample_values: int = SAMPLE_VALUES) -> CredentialFormats:
    """Infer the automaton from at most ``sample_values`` different values that fixed
    formats find in ``docs`` (text), chosen by hash. A quarter of them is kept out
    of the automaton and sets the threshold."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            found = {value[2] for text in _possible(batch.column("text")) for value in _ASSIGN.finditer(text) if 16 <= len(value[2]) <= LONGEST_LEARNED}
            found |= {text[start:end] for text in _possible(batch.column("text")) for start, kind, end in fixed_spans(text)
                      if kind and end - start <= LONGEST_LEARNED}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], ["value"])

    chosen = docs.select("text").mapInArrow(values, "value string").distinct().orderBy(F.xxhash64("value"), "value").limit(sample_values)
    found = [row.value for row in chosen.collect()]
    learned, held = [value for at, value in enumerate(found) if at % 4], found[::4]
    if not learned:
        return CredentialFormats(None, math.inf)
    automaton = Automaton(learned)
    scores = sorted(automaton.likelihood(value) for value in held)
    return CredentialFormats(automaton, scores[int(MISSED_SHARE * len(scores))], OrdinaryText(count_letter_pairs(docs)))


def find_secrets(docs: DataFrame, formats: CredentialFormats) -> DataFrame:
    """doc_id and all spans (kind by its place in ``KINDS``, start, end) of every row
    of ``docs`` (doc_id, text), by start and kind. A null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            rows = []
            for text in _possible(batch.column("text")):
                fixed = fixed_spans(text) if text else []
                spans = sorted(fixed + likely_spans(text, fixed, shared.value)) if text else []
                rows.append([{"kind": kind, "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans array<struct<kind:int,start:int,end:int>>")
