"""Personal data: patterns propose spans, checksums confirm them, context words adjust their score.

Everything is a column expression. A pattern's matches and the pieces of text
between them give each span's place, so no text is searched twice for one match.

Null and empty texts have no spans. Spans are [start, end) in code points.
Input columns stay; one that is named like a result is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.rows import ROW, packed, unpacked

KINDS = ("email", "ip", "card", "phone", "iban", "secret")

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A span is kept from this score on.
THRESHOLD = 0.5
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
CHUNK = 1024


@dataclass(frozen=True)
class Rule:
    """probe: text without it has no match. score: of a confirmed match without context words."""

    name: str
    kind: str
    pattern: str
    probe: str
    score: float
    context: str


# The possessive quantifiers and the look-behinds keep the search linear in runs
# of letters or digits; they don't change what is found.
RULES = (
    Rule("email", "email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Rule("ip", "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.6, r"\bip\b|address|host|server"),
    Rule("card", "card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Rule("phone", "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.7, "phone|tel|call|fax|mobil"),
    # The following find what the rules above miss where numbers stand side by side.
    Rule("grouped_card", "card", r"(?<![0-9])(?:[0-9]{16}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])", "", 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Rule("grouped_phone", "phone", r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)[\x20.-]?)?[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}(?![0-9])", "+", 0.7, "phone|tel|call|fax|mobil"),
    Rule("local_phone", "phone", r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "", 0.3, "phone|tel|call|fax|mobil"),
    Rule("iban", "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])", "", 0.8, "iban|konto|account|bank|compte|cuenta"),
    # A long mix of letters and digits is a secret only where the text before it says so.
    Rule("secret", "secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,256}+(?![A-Za-z0-9_-])", "", 0.3, "token|secret|passw|api.?key|credential|bearer"),
)
BASE = ("email", "ip", "card", "phone")

SPANS = "array<struct<rank:int,start:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda d, i: d.try_cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 check."""
    moved = F.split(F.concat(iban.substr(5, 99), iban.substr(1, 4)), "")
    value = lambda c: F.when(c.rlike("[0-9]"), c.try_cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(moved, F.lit(0), lambda rest, c: (rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


def _confirmed(rule: Rule, match: Column) -> Column:
    digits = _digits(match)
    if rule.kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if rule.kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if rule.kind == "phone":
        return F.length(digits).between(8, 15)
    if rule.kind == "iban":
        return mod97(F.regexp_replace(match, " ", ""))
    return F.lit(True)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running total of an array under sum, maximum or the like, in log2(n) passes over it."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def double(totals: Column, k: Column) -> Column:
        earlier = lambda i: F.get(totals, i - F.pow(F.lit(2), k).cast("int"))
        return F.transform(totals, lambda x, i: F.coalesce(combine(x, earlier(i)), x))

    return F.aggregate(passes, values, double)


def _spans(rule: Rule, found: Column, ends: Column) -> Column:
    """found: structs of a match and the text before it, in order. ends: where each match ends."""

    def span(x: Column, i: Column) -> Column:
        near = F.lower(F.right(x["before"], F.lit(CONTEXT_CHARS))).rlike(rule.context)
        end = F.get(ends, i)
        return F.struct(
            F.lit(KINDS.index(rule.kind)).alias("rank"),
            (end - F.length(x["match"])).alias("start"),
            end.alias("end"),
            F.when(_confirmed(rule, x["match"]), F.lit(rule.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).otherwise(0.0).alias("score"),
        )

    return F.filter(F.transform(found, span), lambda s: s["score"] >= THRESHOLD)


def _located(rows: DataFrame) -> DataFrame:
    """Adds the array of spans of each rule. Each step is a column of its own, so that Spark computes it once."""

    def step(rows: DataFrame, name: str, column: Callable[[Rule], Column]) -> DataFrame:
        return rows.withColumns({f"{name}_{r.name}": column(r) for r in RULES})

    def matches(rule: Rule) -> Column:
        found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        return F.when(F.contains(F.col("text"), F.lit(rule.probe)), found) if rule.probe else found

    def found(rule: Rule) -> Column:
        pairs = F.arrays_zip(F.col(f"matches_{rule.name}").alias("match"), F.split("text", rule.pattern, -1).alias("before"))
        return F.when(F.size(f"matches_{rule.name}") > 0, pairs)

    def ends(rule: Rule) -> Column:
        lengths = F.transform(f"found_{rule.name}", lambda x: F.length(x["before"]) + F.length(x["match"]))
        return F.when(F.size(f"found_{rule.name}") > 0, running(lengths, lambda x, y: x + y))

    def spans(rule: Rule) -> Column:
        # The last piece follows the last match, so it has no match of its own.
        own = F.filter(f"found_{rule.name}", lambda x: x["match"].isNotNull())
        return F.coalesce(_spans(rule, own, F.col(f"ends_{rule.name}")), F.array().cast(SPANS))

    for name, column in (("matches", matches), ("found", found), ("ends", ends), ("spans", spans)):
        rows = step(rows, name, column)
    return rows


def _merged(rows: DataFrame, name: str) -> DataFrame:
    """Adds the spans of all rules by kind and start; of equal spans the one with the highest score."""
    same = lambda x, y: (x["rank"] == y["rank"]) & (x["start"] == y["start"]) & (x["end"] == y["end"])
    last = F.filter("sorted", lambda x, i: ~F.coalesce(same(x, F.get("sorted", i + 1)), F.lit(False)))
    # As a column of its own the array is sorted once, not again for each span.
    rows = rows.withColumn("sorted", F.array_sort(F.concat(*[F.col(f"spans_{r.name}") for r in RULES])))
    return rows.withColumn(name, F.when(F.size("sorted") > 0, last).otherwise(F.col("sorted")))


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans`` and ``base_spans``: arrays of (rank, start, end, score), by kind and start.

    rank is the kind's place in KINDS. base_spans has the matches of the first
    rule of each of the kinds email, ip, card and phone; spans has those and
    what the other rules find.
    """
    rows = _located(packed(documents, text=F.coalesce(F.col(text), F.lit(""))))
    rows = _merged(rows, "all").withColumn("base", F.concat(*[F.col(f"spans_{k}") for k in BASE]))
    return unpacked(rows, spans=F.col("all"), base_spans=F.col("base"))


def described(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replaces each span by its kind in brackets, as in [EMAIL]; overlapping spans become one.

    All columns stay as they are but the text. Null texts stay null.
    """
    rows = _located(packed(documents, text=F.coalesce(text, F.lit(""))))
    rows = _merged(rows, "spans")
    by_place = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank")))
    rows = rows.withColumn("spans", F.array_sort(by_place))
    rows = rows.withColumn("reach", running(F.transform("spans", lambda s: s["end"]), F.greatest))
    # Spark finds a place in a text by counting from its start, so pieces are cut from short chunks.
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    rows = rows.withColumn("chunks", F.when(F.size("spans") > 0, chunks))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / CHUNK).cast("int")
        some = F.slice("chunks", first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
        return F.substring(F.array_join(some, ""), start - first * CHUNK + 1, end - start)

    def piece(span: Column, i: Column) -> Column:
        done = F.coalesce(F.get("reach", i - 1), F.lit(0))
        new = F.concat(between(done, span["start"]), F.get(labels, span["rank"]))
        return F.when(span["start"] >= done, new).otherwise("")

    rest = F.substring(F.col("text"), F.element_at("reach", -1) + 1, F.length("text"))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform("spans", piece), ""), rest)).otherwise(F.col("text"))
    rows = rows.withColumn("clean", F.when(F.col(ROW).getField(text).isNotNull(), clean))
    return unpacked(rows, **{text: F.col("clean")}).select(*[f"`{c}`" for c in documents.columns])
