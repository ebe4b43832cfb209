"""Find and redact personal data with DataFrame expressions alone.

Patterns with checks (Luhn, number ranges) find e-mail and IP addresses, card
and phone numbers.  High-recall generators also propose looser spans: digit
groups, and names joined to a domain by any kind of "at".  Boosted trees score
each proposal by its format and by the words before it; the threshold is the
lowest that was precise enough on held-out texts.  The trees learn from the
proposals in all texts, where those that overlap a pattern match count as
personal data, and they never see the mark (``@``, ``+``) that made the pattern
match.  So they find what lacks the mark but looks the same.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 16
RATE = 0.4
PRECISION = 0.97

# Possessive quantifiers (++) match the same spans as plain ones here, but in
# linear time and without recursion on long runs.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

NUMBER = r"(?<![0-9A-Za-z])[0-9](?:[\x20().-]{0,2}[0-9]){6,17}+(?![0-9A-Za-z])"
NAME = (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]]|(?<=\x20)at(?=\x20))\x20?[A-Za-z0-9-]++"
        r"(?:\x20?(?:\.|[(\[]dot[)\]]|(?<=\x20)dot(?=\x20))\x20?[A-Za-z0-9-]++)++")
CUES = r"(?i)(?:tel|phone|call|mobile|fax|contact|mail|reach|ssn|passport|iban|card|account|number|id)\W*$"

OPEN, CLOSE = "\x01", "\x02"
SPAN = "struct<start:int,end:int,value:string,before:string>"


def marked(text: Column, pattern: str) -> Column:
    """The text cut before each leftmost match; ``CLOSE`` stands behind each match."""
    return F.split(F.regexp_replace(text, f"({pattern})", f"{OPEN}$1{CLOSE}"), OPEN, -1)


def spans_of(parts: Column) -> Column:
    """Matches in a marked text as structs of start, end (code points), value and the characters before."""
    state = f"struct<at:int,before:string,found:array<{SPAN}>>"
    none = F.struct(F.length(parts[0]), F.substring(parts[0], -16, 16), F.array()).cast(state)

    def add(held: Column, part: Column) -> Column:
        value = F.substring_index(part, CLOSE, 1)
        span = F.struct(held["at"].alias("start"), (held["at"] + F.length(value)).alias("end"),
                        value.alias("value"), held["before"].alias("before"))
        return F.struct((held["at"] + F.length(part) - 1).alias("at"), F.substring(part, -16, 16).alias("before"),
                        F.concat(held["found"], F.array(span)).alias("found")).cast(state)

    rest = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.when(F.size(parts) > 1, F.aggregate(rest, none, add, lambda held: held["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
        "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


CHECKS: dict[str, tuple[str, Callable[[Column], Column], Callable[[Column], Column]]] = {
    # kind: pattern, cheap test of the text, check of a match
    "email": (EMAIL, lambda t: t.contains("@"), lambda v: F.lit(True)),
    "ip": (IP, lambda t: t.contains("."), _small_parts),
    "card": (CARD, lambda t: F.lit(True), lambda v: F.length(digits(v)).between(13, 19) & F.call_function("luhn_check", digits(v))),
    "phone": (PHONE, lambda t: t.contains("+"), lambda v: F.length(digits(v)).between(9, 15)),
}
GENERATORS = {"number": (NUMBER, lambda t: F.lit(True)),
              "name": (NAME, lambda t: t.contains("@") | t.rlike(r"[(\[\x20]at[)\]\x20]"))}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def features(span: Column, kind: str) -> dict[str, Column]:
    """Small whole numbers that describe a proposal's format and context."""
    value, count = span["value"], F.length(digits(span["value"]))
    marks = F.length(F.regexp_replace(value, "[A-Za-z0-9\\x20]", ""))
    return {
        "name": F.lit(int(kind == "name")),
        "digits": F.least(count, F.lit(19)),
        "length": F.least(F.floor(F.length(value) / 4), F.lit(12)).cast("int"),
        "marks": F.least(marks, F.lit(5)),
        "spaces": F.least(F.length(value) - F.length(F.replace(value, F.lit(" "))), F.lit(4)),
        "brackets": value.contains("(").cast("int"),
        "cue": span["before"].rlike(CUES).cast("int"),
    }


FEATURES = ("name", "digits", "length", "marks", "spaces", "brackets", "cue")


def _with_spans(texts: DataFrame) -> DataFrame:
    """Adds ``base``, an array for each kind, and ``proposed``, for each generator."""
    safe = F.when(F.col("text").contains(OPEN) | F.col("text").contains(CLOSE),
                  F.translate("text", OPEN + CLOSE, "\x03\x03")).otherwise(F.coalesce("text", F.lit("")))
    # Each step is a projection of its own, so that no pattern runs twice.
    out = texts.withColumn("_text", safe)
    text = F.col("_text")
    out = out.withColumns({f"_{kind}": F.when(test(text), marked(text, pattern)).otherwise(F.array(F.lit("")))
                           for kind, (pattern, test, *_) in {**CHECKS, **GENERATORS}.items()})
    out = out.withColumns({f"_{kind}": spans_of(F.col(f"_{kind}")) for kind in (*CHECKS, *GENERATORS)})

    def checked(kind: str) -> Column:
        return F.filter(f"_{kind}", lambda s: CHECKS[kind][2](s["value"]))

    return out.withColumns({f"_{kind}": checked(kind) for kind in KINDS})


# A tree of depth two: (feature, limit, (feature, limit, low, high), (feature, limit, low, high)).
Tree = tuple


def _leaf(rows) -> float:
    return sum(r["g"] for r in rows) / (sum(r["h"] for r in rows) + 1.0)


def _split(rows) -> tuple | None:
    """The feature and limit that gain most."""
    best = None
    for name in FEATURES:
        sums: dict[int, list[float]] = {}
        for r in rows:
            s = sums.setdefault(r[name], [0.0, 0.0])
            s[0] += r["g"]
            s[1] += r["h"]
        all_g, all_h, g, h = sum(s[0] for s in sums.values()), sum(s[1] for s in sums.values()), 0.0, 0.0
        for limit in sorted(sums)[:-1]:
            g, h = g + sums[limit][0], h + sums[limit][1]
            gain = g * g / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
            if best is None or gain > best[0] + 1e-12:
                best = (gain, name, limit)
    return best and best[1:]


def _grow(rows) -> Tree | None:
    top = _split(rows)
    if not top:
        return None
    sides = []
    for keep in (True, False):
        part = [r for r in rows if (r[top[0]] <= top[1]) == keep]
        name, limit = _split(part) or top
        low, high = ([r for r in part if (r[name] <= limit) == k] for k in (True, False))
        sides.append((name, limit, _leaf(low) if low else 0.0, _leaf(high) if high else 0.0))
    return (*top, *sides)


def _value(tree: Tree, row) -> float:
    name, limit, low, high = tree
    name, limit, small, large = low if row[name] <= limit else high
    return small if row[name] <= limit else large


class SpanModel:
    """Boosted trees and the score from which on a proposal counts."""

    def __init__(self, trees: list[Tree], threshold: float):
        self.trees, self.threshold = trees, threshold

    def accepts(self, span: Column, kind: str) -> Column:
        if not self.trees:
            return F.lit(False)
        of = features(span, kind)

        def side(name, limit, low, high):
            return F.when(of[name] <= limit, F.lit(low)).otherwise(F.lit(high))

        total = F.lit(0.0)
        for name, limit, low, high in self.trees:
            total = total + F.lit(RATE) * F.when(of[name] <= limit, side(*low)).otherwise(side(*high))
        return total >= self.threshold


def proposal_counts(documents: DataFrame) -> DataFrame:
    """How often each combination of feature values occurs among the proposals of all documents.

    ``held`` splits the texts in half; ``personal`` tells whether a pattern match
    overlaps.  The values' ranges bound the number of rows.
    """
    texts = _with_spans(documents.select("doc_id", F.col("text").cast("string")))
    texts = texts.withColumn("known", F.concat(*(F.col(f"_{kind}") for kind in KINDS)))

    def described(kind: str) -> Column:
        return F.transform(f"_{kind}", lambda span: F.struct(
            _overlaps(span, F.col("known")).cast("int").alias("personal"),
            *(c.alias(n) for n, c in features(span, kind).items())))

    proposals = texts.select(F.pmod(F.hash("doc_id"), F.lit(2)).alias("held"),
                             F.inline(F.concat(*(described(kind) for kind in GENERATORS))))
    return proposals.groupBy("held", "personal", *FEATURES).count()


def train_spans(documents: DataFrame) -> SpanModel:
    """Fit the trees on the proposals of all documents, counted in Spark first."""
    table = [r.asDict() for r in proposal_counts(documents).collect()]
    table.sort(key=lambda r: tuple(map(str, r.values())))
    fitted, trees = [r for r in table if not r["held"]], []
    for r in table:
        r["f"] = 0.0
    if len({r["personal"] for r in fitted}) < 2:
        return SpanModel([], 0.0)
    for _ in range(TREES):
        for r in fitted:
            p = 1 / (1 + math.exp(-r["f"]))
            r["g"], r["h"] = r["count"] * (r["personal"] - p), r["count"] * p * (1 - p)
        tree = _grow(fitted)
        if not tree:
            break
        trees.append(tree)
        for r in table:
            r["f"] += RATE * _value(tree, r)
    right = wrong = 0
    threshold = math.inf
    held = sorted((r for r in table if r["held"]), key=lambda r: -r["f"])
    for i, r in enumerate(held):
        right, wrong = right + r["count"] * r["personal"], wrong + r["count"] * (1 - r["personal"])
        last = i + 1 == len(held) or held[i + 1]["f"] < r["f"]
        if last and r["f"] > 0 and right >= PRECISION * (right + wrong):
            threshold = r["f"]
    return SpanModel(trees, threshold - 1e-9)


def find_personal_data(documents: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """All columns of ``documents`` and ``personal``, an array of (kind, start, end) in code points.

    Pattern matches come first, by kind, then start; each is kept.  The model adds
    spans of kind ``number`` or ``name`` where no pattern matches.  Null and empty
    texts have none.  A column named ``personal`` is replaced.
    """
    model = model or train_spans(documents)
    held = [c for c in documents.columns if c.lower() != "personal"]
    found = _with_spans(documents.select(*held))
    known = F.concat(*(F.col(f"_{kind}") for kind in KINDS))

    def named(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end")))

    def accepted(kind: str) -> Column:
        return F.filter(F.col(f"_{kind}"), lambda s: model.accepts(s, kind) & ~_overlaps(s, known))

    more = [named(kind, accepted(kind)) for kind in GENERATORS]
    return found.select(*held, F.concat(*(named(kind, F.col(f"_{kind}")) for kind in KINDS), *more).alias("personal"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of ``personal`` in text replaced by its kind in brackets; drops that column."""
    spans = F.array_sort(F.transform("personal", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast("struct<at:int,out:string>")

    def replace(held: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), held["at"] + 1, F.greatest(span["start"] - held["at"], F.lit(0)))
        out = F.concat(held["out"], between, F.when(span["start"] >= held["at"], F.concat(
            F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(F.lit("")))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"), out.alias("out")).cast("struct<at:int,out:string>")

    clean = F.aggregate(spans, start, replace, lambda held: F.concat(
        held["out"], F.substring(F.col("text"), held["at"] + 1, F.length("text"))))
    return documents.withColumn("text", F.when(F.size("personal") > 0, clean).otherwise(F.col("text"))).drop("personal")
