"""Conversations as training texts, with the spans that count for the loss.

A template is any function from turns to a text; nothing about it is assumed.
The turns are rendered one prefix after another. If each output continues the one
before, the difference is the new turn's span; a template that changes earlier
output when a turn is added rewrites history, and its texts get no loss spans.
Inside a span, two renderings with different probe texts show where the turn's own
text begins and ends, so the marks around it are left out of the loss.

The library's template writes a mark, the role and the text of each turn. Control
strings inside texts, its own and those of other common templates, are escaped
with a backslash after their first character, so no text can end a turn or forge
one, and reading back restores every text.
"""

from __future__ import annotations

import os.path
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

BLOCK_TURNS = 16
BATCH_CHARS = 4 << 20
START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common chat templates.
CONTROL_STRINGS = (START, END, "<|system|>", "<|user|>", "<|assistant|>", "<|endoftext|>", "<|eot_id|>", "<s>", "</s>",
                   "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_BARE = re.compile("|".join(rf"(?<={re.escape(form[0])})\\*(?={re.escape(form[1:])})" for form in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(form[0])})\\+(?={re.escape(form[1:])})" for form in CONTROL_STRINGS))
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)


@lru_cache(maxsize=2 * BLOCK_TURNS)  # each prefix renders the same texts again
def escape(text: str) -> str:
    return _BARE.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][1:], text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The library's template."""
    return "".join(f"{START}{_role(role)}\n{escape(text)}{END}\n" for role, text in turns)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` wrote."""
    def role(text: str) -> str:
        return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(text))

    return [(role(found[1]), unescape(found[2])) for found in _TURN.finditer(formatted)]


@dataclass
class Formatted:
    """A formatted conversation; ``loss`` holds the spans of the learned texts."""

    text: str
    loss: list[tuple[int, int]]
    rewrites_history: bool


def format_turns(turns: Sequence[Turn], template: Template = marked_turns, learned: str = "assistant") -> Formatted:
    """Render ``turns`` and locate the texts of the ``learned`` role in the output.

    Prefixes of a long conversation are rendered block by block. That is valid if
    the blocks together make the output of the whole; otherwise every prefix is
    rendered from the first turn on."""
    if len(turns) > BLOCK_TURNS:
        blocks = [_format_prefixes(turns[start : start + BLOCK_TURNS], template, learned) for start in range(0, len(turns), BLOCK_TURNS)]
        text = template(turns)
        if "".join(block.text for block in blocks) == text and not any(block.rewrites_history for block in blocks):
            starts = accumulate((len(block.text) for block in blocks), initial=0)
            loss = [(start + low, start + high) for start, block in zip(starts, blocks) for low, high in block.loss]
            return Formatted(text, loss, False)
    return _format_prefixes(turns, template, learned)


def _format_prefixes(turns: Sequence[Turn], template: Template, learned: str, known: int = 0) -> Formatted:
    """Render one prefix after another. The first ``known`` turns are only context: what
    they were rendered to is left out."""
    before, loss = template(turns[:known]), []
    origin = len(before) if known else 0
    for number, (role, _) in enumerate(turns[known:], known):
        text = template(turns[: number + 1])
        if not text.startswith(before):
            return Formatted(template(turns), [], True)
        if role == learned:
            one, other = (template([*turns[:number], (role, probe)])[len(before) :] for probe in ("0", "1"))
            head = len(os.path.commonprefix([one, other]))
            tail = len(os.path.commonprefix([one[::-1], other[::-1]]))
            loss.append((len(before) + head - origin, len(text) - tail - origin))
        before = text
    return Formatted(before[origin:], loss, False)


def format_conversations(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text), for
    any template. Each conversation must fit in memory; `format_blocks` has no such limit.

    Returns conv_id, formatted, loss (start and end of each learned text, in code
    points) and rewrites_history. Rows go by turn; of rows that share a turn, all
    stay, by role and text. Null roles and texts are empty. Rows without a conv_id
    form one conversation.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [format_turns([(turn["role"], turn["text"]) for turn in turns], template) for turns in part.column("turns").to_pylist()]
                spans = [[{"start": start, "end": end} for start, end in one.loss] for one in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([one.text for one in found], pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([one.rewrites_history for one in found], pa.bool_())],
                    ["conv_id", "formatted", "loss", "rewrites_history"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, formatted string, loss array<struct<start:int,end:int>>, rewrites_history boolean")


def format_blocks(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """Conversations of any length, as rows of up to ``BLOCK_TURNS`` turns.

    Returns conv_id, block (from 0 on), formatted, loss (start and end of each learned
    text in this block's text) and rewrites_history. The blocks of a conversation lie one
    after another in one partition, and their texts together are what `format_conversations`
    gives, with the same order of turns. Only one block at a time is in memory, besides
    Arrow's batches.

    Within a block every prefix is rendered. Later blocks are rendered after the last turn
    before them, so there a template may look back one turn. A block in which the template
    rewrites history has no text of its own: it is empty and flagged, and
    `format_conversations` gives the text of the whole.
    """
    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield from zip(*(part.column(name).to_pylist() for name in ("conv_id", "role", "text")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(turns(batches), itemgetter(0)):
            last: list[Turn] = []
            for block, some in enumerate(batched(rows, BLOCK_TURNS)):
                new = [(role, text) for _, role, text in some]
                one = _format_prefixes(last + new, template, "assistant", len(last))
                yield {"conv_id": conv_id, "block": block, "formatted": "" if one.rewrites_history else one.text,
                       "loss": [{"start": start, "end": end} for start, end in one.loss], "rewrites_history": one.rewrites_history}
                last = new[-1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("formatted", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            ("rewrites_history", pa.bool_())])
        ready, length = [], 0
        for block in blocks(batches):
            ready.append(block)
            length += len(block["formatted"])
            if len(ready) == 256 or length > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready, length = [], 0
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    rows = conversations.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, "conv_id long, block long, formatted string, loss array<struct<start:int,end:int>>, rewrites_history boolean")
