"""Batches of texts of like length, with the least padding.

A model reads texts in batches padded to one length. The lengths of all texts
are counted in one histogram; dynamic programming over it chooses the bucket
lengths for which the padding of all texts together is smallest. Inside each
bucket, batches take as many texts as the token budget allows.

A text longer than the model's window is cut into whole windows and a rest, so
nothing is lost, and the histogram has at most one entry for each length up to
the window, whatever the texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farescope.llm.tables import stored

WINDOW_TOKENS = 8_192
BATCH_TOKENS = 65_536
BUCKETS = 16
#: Rows that are numbered together; batches run on from one share to the next.
SHARE_ROWS = 50_000


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The ``buckets`` or fewer lengths, the largest included, to which padding
    every length up to the next one costs least. ``lengths`` ascend."""
    size = len(lengths)
    if not size:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.concatenate([[0.0], np.full(size, np.inf)])
    cuts = []
    for _ in range(min(buckets, size)):
        found, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
        found[0] = 0.0
        spans = [(1, size, 0, size - 1)]  # the best cut never moves left as the end moves right
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            end = (low + high) // 2
            starts = np.arange(first, min(last, end - 1) + 1)
            costs = best[starts] + lengths[end - 1] * (rows[end] - rows[starts])
            at = int(np.argmin(costs))
            found[end], cut[end] = costs[at], starts[at]
            spans += [(low, end - 1, first, int(starts[at])), (end + 1, high, int(starts[at]), last)]
        cuts.append(cut)
        best = found
    chosen, end = [], size
    for cut in reversed(cuts):
        if end:
            chosen.append(int(lengths[end - 1]))
            end = int(cut[end])
    return chosen[::-1]


def byte_tokens(text: Column) -> Column:
    """Tokens of a model that reads UTF-8 bytes and one mark for the end."""
    return F.octet_length(F.coalesce(text, F.lit(""))) + 1


def pack_documents(
    docs: DataFrame, tokens: Column, window: int = WINDOW_TOKENS, budget: int = BATCH_TOKENS, buckets: int = BUCKETS
) -> DataFrame:
    """Place every row of ``docs`` (doc_id) of ``tokens`` length in batches.

    Returns one row per window: doc_id, piece (from 0), first_token, n_tokens,
    bucket_tokens (the padded length), batch (numbered inside its bucket) and slot.
    A batch never exceeds ``budget`` padded tokens, unless one text alone does, and
    only the last batch of a bucket is not full. A null or negative length counts
    as 0 and still takes a slot. Repeated rows and null ids are placed like others.
    """
    length = F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(length / window) - 1, F.lit(0)).cast("int")
    pieces = docs.select("doc_id", length.alias("length"), F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "doc_id", "piece", (F.col("piece").cast("long") * window).alias("first_token"),
        F.least(F.col("length") - F.col("piece").cast("long") * window, F.lit(window)).cast("int").alias("n_tokens"))
    pieces = stored(pieces, "text-windows")
    histogram = sorted((row.n_tokens, row.rows) for row in pieces.groupBy("n_tokens").agg(F.count("*").alias("rows")).collect())
    chosen = bucket_lengths(np.array([row[0] for row in histogram]), np.array([row[1] for row in histogram]), buckets)
    if not chosen:
        chosen = [window]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, chosen)), lambda limit: limit >= F.col("n_tokens")), 1)
    shares = max(1, -(-sum(rows for _, rows in histogram) // SHARE_ROWS))
    placed = pieces.withColumns({"bucket_tokens": bucket, "share": F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares))})
    before = placed.groupBy("bucket_tokens", "share").agg(F.count("*").alias("rows"))
    before = before.select("bucket_tokens", "share", (F.sum("rows").over(
        Window.partitionBy("bucket_tokens").orderBy("share")) - F.col("rows")).alias("before"))
    in_share = Window.partitionBy("bucket_tokens", "share").orderBy("doc_id", "piece")
    numbered = placed.withColumn("place", F.row_number().over(in_share) - 1).join(before, ["bucket_tokens", "share"])
    place = F.col("before") + F.col("place")
    batch_rows = F.greatest(F.floor(F.lit(budget) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    return numbered.select("doc_id", "piece", "first_token", "n_tokens", "bucket_tokens",
                           F.floor(place / batch_rows).alias("batch"), (place % batch_rows).cast("int").alias("slot"))
