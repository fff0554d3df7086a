"""What conversations have in common from their start on, as a trie.

Every distinct sequence of first turns is a node. Conversations are sorted by their
turns and cut into shards. A shard writes its trie as balanced parentheses, one pair
for each node, and knows the least and the greatest excess of open ones in each block.
From these it finds where a node's subtree closes; counts of leaf pairs and running
sums up to both places then give the totals of the subtree.

Neighbouring shards share the nodes above the place where they were cut. These lie on
the first and the last path of a shard, its spines. Shards report spines apart, with
what hangs on them, and the spines of all shards are merged into one small trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farescope.llm.tables import stored

BLOCK = 64
#: Parentheses that are searched for together.
SEARCHES = 1 << 14
#: Stands for no conversation where the smallest id is sought.
NONE = np.iinfo(np.int64).max


class Parentheses:
    """A balanced sequence of parentheses; ``opens`` tells which of them open."""

    def __init__(self, opens: np.ndarray):
        self.excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int64)
        pairs = np.zeros(len(opens), bool)
        pairs[:-1] = opens[:-1] & ~opens[1:]
        self.leaf_pair = pairs
        self.levels = []
        low = high = self.excess
        while True:
            fill = -len(low) % BLOCK
            low = np.pad(low, (0, fill), constant_values=1 << 40).reshape(-1, BLOCK)
            high = np.pad(high, (0, fill), constant_values=-1).reshape(-1, BLOCK)
            self.levels.append((low, high))
            if len(low) == 1:
                break
            low, high = low.min(axis=1), high.max(axis=1)

    def closing(self, places: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at ``places`` are closed."""
        parts = [self._next(0, part, self.excess[part] - 1) for part in np.split(places, range(SEARCHES, len(places), SEARCHES))]
        return np.concatenate(parts)

    def _next(self, level: int, after: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first entry of ``level`` behind ``after`` that holds the ``wanted`` excess.
        The excess changes by one from place to place, so a block holds every value
        between its least and its greatest."""
        low, high = self.levels[level]
        block, wanted = after // BLOCK, wanted[:, None]
        holds = (low[block] <= wanted) & (wanted <= high[block]) & (np.arange(BLOCK) > (after % BLOCK)[:, None])
        found = block * BLOCK + holds.argmax(axis=1)
        beyond = ~holds.any(axis=1)
        if beyond.any():
            block = self._next(level + 1, block[beyond], wanted[beyond, 0])
            holds = (low[block] <= wanted[beyond]) & (wanted[beyond] <= high[block])
            found[beyond] = block * BLOCK + holds.argmax(axis=1)
        return found


@dataclass
class Totals:
    """For each node: its parent's number, and what its subtree holds."""

    parent: np.ndarray
    n_convs: np.ndarray
    smallest: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved: np.ndarray


def _range_minimum(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest of ``values`` from each ``start`` to before ``end``."""
    out = np.empty_like(values)
    step = np.frexp(end - start)[1] - 1  # the largest power of two that fits
    for power in range(int(step.max()) + 1):
        if power:
            half = 1 << power - 1
            values = np.minimum(values[:-half], values[half:])
        at = np.flatnonzero(step == power)
        out[at] = np.minimum(values[start[at]], values[end[at] - (1 << power)])
    return out


def subtree_totals(
    depth: np.ndarray, size: np.ndarray, n_convs: np.ndarray, smallest: np.ndarray, n_children: np.ndarray, n_leaves: np.ndarray, saved: np.ndarray
) -> Totals:
    """Sum up the trie whose nodes, each before its children, have the given depths.

    ``size`` is the length of a node's last text. The other arrays say what a node has
    besides its children here: conversations that end there, and totals of children
    that are not in the arrays."""
    count = len(depth)
    number = np.arange(count)
    opens = np.zeros(2 * count, bool)
    place = 2 * number - depth
    opens[place] = True
    brackets = Parentheses(opens)
    close = brackets.closing(place)
    end = (close + 1 + brackets.excess[close]) // 2  # how many have opened until then

    by_depth = np.sort(depth * count + number)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + number) - 1] % count
    parent[0] = -1
    children = n_children + np.bincount(parent[1:], minlength=count)

    def within(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        return running[end] - running[number]

    leaf_pairs = np.concatenate([[0], np.cumsum(brackets.leaf_pair)])
    hidden = within((n_children > 0) & brackets.leaf_pair[place])  # pairs whose children are elsewhere
    convs = within(n_convs)
    return Totals(parent, convs, _range_minimum(smallest, number, end), children,
                  leaf_pairs[close] - leaf_pairs[place] - hidden + within(n_leaves), within(saved + (convs - 1) * size))


_NODE = pa.schema([
    ("shard", pa.int32()), ("place", pa.int64()), ("on_spine", pa.bool_()), ("turn_key", pa.int64()), ("size", pa.int64()),
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_place", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_conv_id", pa.int64())])
_NODE_COLUMNS = ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'boolean' if field.type == pa.bool_() else 'long'}" for field in _NODE)


def _ids(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    return pa.array(values, pa.int64(), mask=values == NONE if missing is None else missing)


def _rows(columns: list) -> Iterator[pa.RecordBatch]:
    yield from pa.Table.from_arrays([pa.array(column, field.type) if isinstance(column, np.ndarray) else column
                                     for column, field in zip(columns, _NODE)], schema=_NODE).to_batches(max_chunksize=10_000)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard of sorted, distinct paths (path, conv_id, n_convs)."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    paths = pa.Table.from_batches(parts).combine_chunks()
    path = paths.column("path").chunk(0)
    conv_id, n_convs = (paths.column(name).to_numpy() for name in ("conv_id", "n_convs"))
    lengths = path.value_lengths().to_numpy().astype(np.int64)
    turns = path.flatten()
    key, size = (turns.field(name).to_numpy() for name in ("key", "size"))

    start = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(key)) - start[owner]
    before = np.maximum(owner - 1, 0)
    other = np.minimum(start[before] + depth, max(len(key) - 1, 0))
    same = (owner > 0) & (depth < lengths[before]) & (key == key[other]) & (size == size[other])
    differs = np.where(same, len(key), depth)
    filled = np.flatnonzero(lengths)
    common = np.minimum.reduceat(differs, start[filled]) if len(filled) else differs
    new = depth >= np.repeat(common, lengths[filled])

    # the root, then what each path adds to the one before it
    last = np.concatenate([[False], (depth == lengths[owner] - 1)[new]])
    depth, key, size = (np.concatenate([[0], values[new]]) for values in (depth + 1, key, size))
    ends, ending = np.zeros(len(depth), np.int64), np.full(len(depth), NONE)
    last[0] = lengths[0] == 0
    ends[last], ending[last] = n_convs, conv_id
    nothing = np.zeros(len(depth), np.int64)
    total = subtree_totals(depth, size, ends, ending, nothing, nothing, nothing)

    spine = np.arange(len(depth)) <= lengths[0]
    node = len(depth) - 1
    while not spine[node]:
        spine[node] = True
        node = total.parent[node]
    hangs = np.flatnonzero(~spine & spine[total.parent])
    on = total.parent[hangs]
    columns = []
    for own, whole in ((ends, total.n_convs), (nothing, np.ones_like(nothing)), (nothing, total.n_leaves), (nothing, total.saved)):
        rest = own.copy()
        np.add.at(rest, on, whole[hangs])
        columns.append(rest)
    smallest = ending.copy()
    np.minimum.at(smallest, on, total.smallest[hangs])
    rest_convs, rest_children, rest_leaves, rest_saved = columns
    to_spine = spine[total.parent]
    yield from _rows([
        np.full(len(depth), TaskContext.get().partitionId(), np.int32), np.arange(len(depth)), spine, key, size, depth,
        _ids(np.where(spine, smallest, total.smallest)), _ids(total.parent, spine | ~to_spine), _ids(total.smallest[total.parent], spine | to_spine),
        np.where(spine, rest_convs, total.n_convs), np.where(spine, rest_children, total.n_children),
        np.where(spine, rest_leaves, total.n_leaves), np.where(spine, rest_saved, total.saved), _ids(ending)])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spines of all shards, in order. Every row gets its node's conv_id; the
    first row of a node, with ``on_spine`` set, also gets the totals."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    rows = pa.Table.from_batches(parts).combine_chunks()
    known: dict[tuple, int] = {}
    node, path = np.zeros(rows.num_rows, np.int64), []
    for row, (depth, key, size) in enumerate(zip(*(rows.column(name).to_pylist() for name in ("depth", "turn_key", "size")))):
        del path[depth:]
        node[row] = known.setdefault((path[-1] if path else -1, key, size), len(known))
        path.append(int(node[row]))
    first = np.unique(node, return_index=True)[1]

    def summed(name: str) -> np.ndarray:
        out = np.zeros(len(known), np.int64)
        np.add.at(out, node, rows.column(name).to_numpy())
        return out

    def least(name: str) -> np.ndarray:
        out = np.full(len(known), NONE)
        np.minimum.at(out, node, rows.column(name).fill_null(int(NONE)).to_numpy())
        return out

    depth, size = (rows.column(name).to_numpy()[first] for name in ("depth", "size"))
    total = subtree_totals(depth, size, summed("n_convs"), least("conv_id"), *(summed(name) for name in ("n_children", "n_leaves", "saved_tokens")))
    new = np.zeros(rows.num_rows, bool)
    new[first] = True
    shard, place, key = (rows.column(name).to_numpy() for name in ("shard", "place", "turn_key"))
    yield from _rows([
        shard, place, new, key, size[node], depth[node], _ids(total.smallest[node]), _ids(node, np.ones(len(node), bool)),
        _ids(total.smallest[total.parent][node], total.parent[node] < 0), total.n_convs[node], total.n_children[node],
        total.n_leaves[node], total.saved[node], _ids(least("ends_conv_id")[node])])


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_ids`` (conv_id) may name further conversations, which have no turns. Turns are
    taken in the order of ``turn``, null first; of equal numbers the order is fixed but
    has no meaning. A null role or text is empty. Rows without conv_id belong to no
    conversation. Repeated rows are repeated turns.

    Returns the nodes and the endings. Nodes: conv_id (the smallest whose turns start with
    the node's), depth (the number of turns; both together name a node), parent_conv_id,
    n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens
    (bytes of text that are stored once instead of for each conversation, in the subtree)
    and ends_conv_id (the smallest of those that end there, or null). Endings: conv_id of
    every conversation and the ends_conv_id of the node where it ends. No conversations
    make no nodes.

    A conversation travels as 16 bytes for each turn, without its texts, in one row.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    step = F.struct("turn", F.xxhash64(role, text).alias("key"), F.octet_length(text).cast("long").alias("size"))
    known = turns.where("conv_id IS NOT NULL")
    paths = known.groupBy("conv_id").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    if conv_ids is not None:
        paths = conv_ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(paths, "conv_id", "left")
    steps = F.coalesce("steps", F.array().cast("array<struct<turn:long,key:long,size:long>>"))
    paths = stored(paths.select("conv_id", F.transform(steps, lambda step: F.struct(step["key"].alias("key"), step["size"].alias("size"))).alias("path")),
                   "conversation-paths")
    distinct = stored(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "distinct-paths")
    shards = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_encode, _NODE_COLUMNS), "trie-shards")
    spines = shards.where("on_spine").repartition(1).sortWithinPartitions("shard", "place")
    merged = stored(spines.mapInArrow(_merge, _NODE_COLUMNS), "trie-spines")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_conv_id"]
    above = merged.select("shard", F.col("place").alias("parent_place"), F.col("conv_id").alias("spine_conv_id"))
    below = shards.where("NOT on_spine").join(above, ["shard", "parent_place"], "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "spine_conv_id"))
    endings = paths.join(distinct.select("path", F.col("conv_id").alias("ends_conv_id")), "path").select("conv_id", "ends_conv_id")
    return merged.where("on_spine").select(*columns).unionByName(below.select(*columns)), endings
