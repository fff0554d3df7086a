"""Personal data in texts: exact formats, and look-alikes judged by boosted trees.

E-mail addresses, IP addresses, payment card numbers and international phone
numbers are found by their format and checked (ranges, digit counts, the Luhn
sum). Wider patterns propose further spans that may overlap those: addresses with
letters of any European script, and any longer group of digits. Boosted trees judge a
proposal by its format and the text around it. They learn from all proposals of the texts,
where the checked formats say which are personal data; the threshold is set on
texts the trees have not seen, so that of the spans it selects the wanted share
is confirmed.

The trees never see what only the strict formats ask for: whether letters are accented, and
the country code of a phone number. So they can't learn that whatever lacks it is harmless,
and add what the formats miss: the whole of an address with accented letters, and phone
numbers without their country.

Everything is built from SQL functions. Spans count characters (code points) from
0, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farescope.llm.boosted_trees import Case, Tree, chance, evaluate, fit_trees, trees_as_column
from farescope.llm.columns import let

KINDS = ("email", "ip", "card", "phone")
CONFIRMED_SHARE = 0.95
#: So many cases count as not confirmed, lest a few by chance set the threshold.
UNSURE_CASES = 1
#: Characters before a span that count as its context.
CONTEXT = 24
_LETTER = r"\p{IsLatin}\p{IsGreek}\p{IsCyrillic}\p{M}0-9"
_FOUND = "array<struct<start:int,end:int,value:string>>"
#: Formats as specified, written so that no start inside a run is tried twice.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "at": rf"(?:(?<![{_LETTER}._%+-])|\G)[{_LETTER}._%+-]++@[{_LETTER}-]++(?:\.[{_LETTER}-]++)*+",
    "digits": r"[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,}+",
}
#: A plus and the country code that it begins.
_COUNTRY = r"^\+(?:[0-9]{1,3}(?:[\x20./-]+|(?=\()))?"
#: Words that announce contact or payment details, in the languages of the texts.
CUES = r"(?i)(mail|contact|phone|tel|call|mobil|fax|card|visa|karte|carte|tarjeta|kontakt|correo|courriel|\bip\b|address|adresse)"


def _matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and without overlap."""
    parts = F.split(F.regexp_replace(text, pattern, "\x01$0\x01"), "\x01")
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(_FOUND).alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        # runs of a few digits are common and of no use here
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"))
        keep = state["inside"] & (F.length(part) >= 5)
        return F.struct(end.alias("at"), (~state["inside"]).alias("inside"),
                        F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def _span(span: Column, kind: int) -> Column:
    return F.named_struct(F.lit("start"), span["start"], F.lit("end"), span["end"], F.lit("kind"), F.lit(kind))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
        return F.forall(F.split(value, r"\."), lambda part: F.when(small(part), part.cast("int") <= 255).otherwise(False))
    if kind == "card":
        return let(_digits(value), lambda digits: F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _plain(text: Column) -> Column:
    """The text without nulls and without the mark that `_matches` uses."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.contains(text, F.lit("\x01")), F.translate(text, "\x01", "\x02")).otherwise(text)


def exact_spans(text: Column) -> Column:
    """Spans (start, end, kind by its place in ``KINDS``) of the checked formats,
    by kind and then start."""
    def spans(plain: Column) -> Column:
        found = []
        for number, kind in enumerate(KINDS):
            sign = {"email": "@", "phone": "+"}.get(kind)
            possible = F.contains(plain, F.lit(sign)) if sign else plain.rlike("[0-9]")
            valid = F.filter(_matches(plain, PATTERNS[kind]), lambda span: _valid(kind, span["value"]))
            placed = F.transform(valid, lambda span: _span(span, number))
            found.append(F.when(possible, placed).otherwise(F.array().cast("array<struct<start:int,end:int,kind:int>>")))
        return F.concat(*found)

    return let(_plain(text), spans)


def proposals(text: Column) -> Column:
    """Wider candidate spans (start, end) with the features the trees use."""
    def features(plain: Column, span: Column, pattern: int) -> Column:
        value = span["value"]
        before = F.substring(plain, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT)))
        after = F.substring(plain, span["end"] + 1, F.lit(1))
        local = F.regexp_replace(value, _COUNTRY, "")
        count = lambda symbols: F.length(F.regexp_replace(local, symbols, ""))
        return F.array(
            F.lit(pattern),
            F.least(count("[^0-9]"), F.lit(24)),                               # digits
            F.when(~count("[^0-9]").between(13, 19), 0).when(F.call_function("luhn_check", _digits(value)), 2).otherwise(1),
            F.least(count(r"[^.]"), F.lit(4)),                                 # dots
            F.least(count(r"[^\x20()/-]"), F.lit(6)),                          # other separators
            F.when(local.startswith("("), 1).otherwise(0),
            F.when(before.rlike(CUES), 1).otherwise(0),
            F.when(before.rlike(r"[A-Za-z0-9_=#/.-]$"), 1).otherwise(0),        # goes on to the left
            F.when(after.rlike(r"[A-Za-z0-9_=#/-]"), 1).otherwise(0))           # goes on to the right

    def found(plain: Column) -> Column:
        lists = []
        for number, (pattern, sign) in enumerate((("at", "@"), ("digits", "[0-9]{2}"))):
            placed = F.transform(_matches(plain, PATTERNS[pattern]), lambda span: F.struct(
                span["start"].alias("start"), span["end"].alias("end"), features(plain, span, number).alias("features")))
            lists.append(F.when(plain.rlike(sign), placed).otherwise(F.array().cast("array<struct<start:int,end:int,features:array<int>>>")))
        return F.concat(*lists)

    return let(_plain(text), found)


@dataclass
class LookAlikes:
    """Trees that judge proposals, and the score from which a span is selected."""

    trees: list[Tree]
    threshold: float


def fit_look_alikes(docs: DataFrame, confirmed_share: float = CONFIRMED_SHARE) -> LookAlikes:
    """Learn from every proposal in ``docs`` (doc_id, text). A proposal counts as
    personal data if a checked format covers most of it. Proposals are counted by
    their features, so what reaches the session's process has a fixed bound."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 0, F.lit(False))
    found = docs.where(F.col("text").rlike("@|[0-9]{2}")).select(
        held.alias("held"), exact_spans(F.col("text")).alias("exact"), F.explode(proposals(F.col("text"))).alias("span"))
    covers = F.exists("exact", lambda exact: 2 * (F.least(exact["end"], F.col("span.end")) - F.greatest(exact["start"], F.col("span.start")))
                      > F.col("span.end") - F.col("span.start"))
    counted = found.select("held", F.col("span.features").alias("features"), covers.cast("int").alias("personal")).groupBy("held", "features").agg(
        F.sum("personal").alias("positive"), F.count("*").alias("total"))
    rows = sorted(counted.collect(), key=lambda row: row.features)
    learned = [Case(tuple(row.features), row.positive, row.total) for row in rows if not row.held]
    if not learned:
        return LookAlikes([], float("inf"))
    trees = fit_trees(learned)
    checked = sorted(((sum(evaluate(tree, row.features) for tree in trees), row.positive, row.total) for row in rows if row.held), reverse=True)
    threshold, positive, total = float("inf"), 0, 0
    for place, (score, more, all_more) in enumerate(checked):
        positive, total = positive + more, total + all_more
        last_of_score = place + 1 == len(checked) or checked[place + 1][0] < score
        if last_of_score and positive >= confirmed_share * (total + UNSURE_CASES) and chance(score) >= 0.5:
            threshold = score
    return LookAlikes(trees, threshold)


def added_spans(text: Column, exact: Column, model: LookAlikes) -> Column:
    """Selected proposals that no checked format touches, and addresses of which the formats
    only see a part, as spans of kind ``len(KINDS)``."""
    if not model.trees or model.threshold == float("inf"):
        return F.array().cast("array<struct<start:int,end:int,kind:int>>")
    apart = lambda span: ~F.exists(exact, lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))
    wider = lambda span: (F.get(span["features"], F.lit(0)) == 0) & ~F.exists(exact, lambda other: (other["start"] <= span["start"]) & (span["end"] <= other["end"]))
    score = lambda span: trees_as_column(model.trees, lambda number: F.get(span["features"], F.lit(number)))
    chosen = F.filter(proposals(text), lambda span: (apart(span) | wider(span)) & (score(span) >= model.threshold - 1e-9))
    return F.transform(chosen, lambda span: _span(span, len(KINDS)))


def find_personal_data(docs: DataFrame, model: LookAlikes) -> DataFrame:
    """doc_id with the spans of the checked formats (``exact``) and those the trees
    add (``added``), for every row of ``docs``. A null text has none."""
    found = docs.select("doc_id", "text", exact_spans(F.col("text")).alias("exact"))
    return found.select("doc_id", "exact", added_spans(F.col("text"), F.col("exact"), model).alias("added"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping
    spans the union is replaced, named after the first."""
    def join(spans: Column) -> Column:
        start = F.array().cast("array<struct<start:int,end:int,kind:int>>")

        def merge(done: Column, span: Column) -> Column:
            last = F.get(done, F.size(done) - 1)
            wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
            return F.when(last["end"] > span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.concat(done, F.array(span)))

        return F.aggregate(F.array_sort(spans), start, merge)

    def cut(joined: Column) -> Column:
        names = F.array(*(F.lit(f"[{name}]") for name in (*KINDS, "personal")))
        end = lambda at: F.coalesce(F.get(joined, at)["end"], F.lit(0))
        pieces = F.transform(joined, lambda span, at: F.concat(
            F.substring(text, end(at - 1) + 1, span["start"] - end(at - 1)), F.get(names, span["kind"])))
        return F.concat(F.array_join(pieces, ""), F.substring(text, end(F.size(joined) - 1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(let(spans, join), cut)).otherwise(text)


def redact_documents(docs: DataFrame, model: LookAlikes) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced; all else as it is."""
    both = let(exact_spans(F.col("text")), lambda exact: F.concat(exact, added_spans(F.col("text"), exact, model)))
    return docs.withColumn("text", let(both, lambda spans: redacted(F.col("text"), spans)))
