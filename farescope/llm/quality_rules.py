"""Text statistics, fixed rules, and robust outliers among like documents.

The fixed rules reject very short texts and texts that mostly repeat themselves.
What they leave is compared with its peers: documents of one language and
source. Their typical statistics are estimated by minimum covariance
determinant, from the three quarters of the peers that lie closest together, so
junk cannot shift the measure it is judged by. A document whose statistics lie
too far from its peers' centre, by Mahalanobis distance, is rejected.

Everything is built from SQL functions: the texts are read once, and the
estimates are repeated aggregations of a small table of statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farescope.llm.columns import let, words_of
from farescope.llm.tables import stored

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
CORE_SHARE = 0.75
CONCENTRATION_STEPS = 3
LEAST_PEERS = 100
#: Squared distance beyond which a document is rejected, and the least spread of each measure.
FARTHEST = 100.0
MEASURES = {"length": 0.5, "word_length": 0.3, "symbols": 0.03, "duplicate_lines": 0.08, "repeats": 0.08}
_MEDIAN_CHI_SQUARE = len(MEASURES) * (1 - 2 / (9 * len(MEASURES))) ** 3


def text_statistics(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) > WINDOW_WORDS, _repeated_words(words)).otherwise(0).cast("long").alias("n_repeat_words")))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of eight words that the text has twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS),
                           lambda at: F.xxhash64(*(F.get(hashes, at + step) for step in range(WINDOW_WORDS))))

    def covered(places: Column) -> Column:
        after = F.transform(places, lambda place, at: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, at + 1) - place, F.lit(WINDOW_WORDS))))
        return F.aggregate(after, F.lit(0), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        def twin(at: Column, window: Column) -> Column:
            other = F.get(ordered, at)
            return F.coalesce(other["window"] == window, F.lit(False))

        marked = F.transform(ordered, lambda item, at: F.when(twin(at - 1, item["window"]) | twin(at + 1, item["window"]), item["at"]))
        return let(F.array_sort(F.array_compact(marked)), covered)

    return let(let(F.transform(words, lambda word: F.xxhash64(word)), windows), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found),
        let(F.array_sort(F.transform(found, lambda window, at: F.struct(window.alias("window"), at.alias("at")))), repeated)).otherwise(0))


def fails_fixed_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def _measures(stats: Column) -> list[Column]:
    """The statistics as numbers that spread evenly among like texts."""
    words = F.greatest(stats["n_words"], F.lit(1))
    return [F.log(words), stats["word_chars"] / words, F.sqrt(stats["n_symbols"] / F.greatest(stats["word_chars"], F.lit(1))),
            F.sqrt(stats["n_dup_lines"] / words), F.sqrt(stats["n_repeat_words"] / words)]


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the five statistics, base_failed (a fixed rule rejects it),
    distance (squared, from its peers; null only if the fixed rules reject every
    document) and kept. A null text is empty, and fails. Null languages and sources
    are values of their own. A source with fewer than ``LEAST_PEERS`` documents in a
    language is judged by all documents of the language, and by those of all
    languages if the language has too few as well.
    """
    table = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats"))
    failed = fails_fixed_rules(F.col("stats.n_words"), F.col("stats.n_repeat_words"))
    table = table.select("doc_id", "lang", "source", "stats", failed.alias("base_failed"),
                         *(value.alias(name) for name, value in zip(MEASURES, _measures(F.col("stats")))))
    table = _with_peers(stored(table, "text-statistics"))
    judged = table.where("NOT base_failed")
    limits = _robust_estimates(judged)
    joined = table.join(limits, "peers", "left")
    near = F.col("distance") <= FARTHEST
    return joined.select("doc_id", "stats.*", "base_failed", _distance().alias("distance")).withColumn("kept", ~F.col("base_failed") & near)


def _with_peers(table: DataFrame) -> DataFrame:
    """Add ``peers``, the group whose estimate judges a document, and ``member_of``,
    all groups whose estimates it is part of."""
    language = F.to_json(F.struct("lang"), {"ignoreNullFields": "false"})
    both = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    table = table.withColumns({"language": language, "both": both})
    sizes = table.groupBy("language", "both").agg(F.count_if(~F.col("base_failed")).alias("size"))
    languages = sizes.groupBy("language").agg(F.sum("size").alias("language_size"), F.min("size").alias("least"))
    groups = stored(sizes.join(languages, "language").drop("language"), "peer-groups")
    large, large_language = F.col("size") >= LEAST_PEERS, F.col("language_size") >= LEAST_PEERS
    everything = F.lit("all")
    members = F.array_compact(F.array(
        F.when(large, F.col("both")),
        F.when(large_language & (F.col("least") < LEAST_PEERS), F.col("language")),
        F.when(F.lit(not groups.where(~large_language).isEmpty()), everything)))
    return table.join(groups, "both").withColumns({
        "peers": F.when(large, F.col("both")).when(large_language, F.col("language")).otherwise(everything),
        "member_of": members}).drop("both", "language", "size", "language_size", "least")


def _robust_estimates(table: DataFrame) -> DataFrame:
    """Centre and factored covariance of each group's closest three quarters."""
    names = list(MEASURES)
    table = table.select(F.explode("member_of").alias("peers"), *names)
    middle = table.groupBy("peers").agg(*(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in names))
    limits = middle.select("peers", *(F.col(name)[1].alias(f"m_{name}") for name in names), *(
        (F.greatest((F.col(name)[2] - F.col(name)[0]) / 1.35, F.lit(MEASURES[name])) if row == column else F.lit(0.0)).alias(f"l_{row}_{column}")
        for row, name in enumerate(names) for column in range(row + 1)))
    for _ in range(CONCENTRATION_STEPS):
        limits = stored(limits, "peer-estimates")
        placed = table.join(limits, "peers").select("peers", *names, _distance().alias("distance"))
        core = placed.groupBy("peers").agg(F.percentile_approx("distance", [0.5, CORE_SHARE]).alias("cut"))
        inner = placed.join(core, "peers").where(F.col("distance") <= F.col("cut")[1])
        pairs = [(row, column) for row in range(len(names)) for column in range(row + 1)]
        moments = inner.groupBy("peers").agg(
            *(F.avg(name).alias(f"m_{name}") for name in names),
            *(F.covar_pop(names[row], names[column]).alias(f"c_{row}_{column}") for row, column in pairs))
        limits = _factored(moments)
    limits = stored(limits, "peer-estimates")
    spread = table.join(limits, "peers").groupBy("peers").agg(F.percentile_approx(_distance(), 0.5).alias("median"))
    scale = F.sqrt(F.greatest(F.col("median") / _MEDIAN_CHI_SQUARE, F.lit(1.0)))
    return stored(limits.join(spread, "peers").select(
        "peers", *(f"m_{name}" for name in names),
        *((F.col(f"l_{row}_{column}") * scale).alias(f"l_{row}_{column}") for row, column in pairs)), "peer-estimates")


def _factored(moments: DataFrame) -> DataFrame:
    """The covariances as lower triangular factors, each measure with its least spread added."""
    names = list(MEASURES)
    for column in range(len(names)):
        for row in range(column, len(names)):
            rest = F.col(f"c_{row}_{column}") - sum((F.col(f"l_{row}_{k}") * F.col(f"l_{column}_{k}") for k in range(column)), F.lit(0.0))
            if row == column:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + MEASURES[names[row]] ** 2)
            else:
                value = rest / F.col(f"l_{column}_{column}")
            moments = moments.withColumn(f"l_{row}_{column}", value)
    return moments.drop(*(f"c_{row}_{column}" for row in range(len(names)) for column in range(row + 1)))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's measures from its joined estimates."""
    steps: list[Column] = []
    for row, name in enumerate(MEASURES):
        off = F.col(name) - F.col(f"m_{name}") - sum((F.col(f"l_{row}_{k}") * steps[k] for k in range(row)), F.lit(0.0))
        steps.append(off / F.col(f"l_{row}_{row}"))
    return sum((step * step for step in steps), F.lit(0.0))
