"""Personal data in text by weak supervision, in DataFrame expressions throughout.

Strict patterns find what is certain: e-mail and IP addresses, card and phone numbers. Looser patterns
propose further spans: secrets, phone numbers without a country prefix, addresses at bare host names.
Labelers vote on every span, each for it, against it or not at all: the strict form (regex), known
names for such data before the span (gazetteer), how the span is introduced (context), and the variety
of its characters. Expectation-maximisation over the counted vote patterns estimates how reliable each
labeler is, which gives each span a probability of being personal data. On these probabilities a final
span classifier is trained: log-odds of the kind, the form and the words before the span. It decides
on the proposed spans; the certain ones always stay.

Only vote patterns and classifier buckets, both of bounded number, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from restock.llm.frames import unboxed
from restock.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret")

# The strict patterns. A match begins at a run of its characters or right after the match before it, and
# quantifiers never give back, so the time for a text grows with its length only.
MAIL_NAME, MAIL_HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
STRICT = {
    "email": rf"(?:\G|(?<!{MAIL_NAME})){MAIL_NAME}++@{MAIL_HOST}++(?:\.{MAIL_HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # Runs of digits with single blanks or hyphens between them, when they hold 14 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match has; texts without it are not searched.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
PROPOSED = {
    "email": rf"(?<!{MAIL_NAME}){MAIL_NAME}++@{MAIL_HOST}++(?!\.?{MAIL_HOST})",
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+",
}
#: Names under which such data is introduced.
GAZETTEER = {
    "email": "mail|contact|write to|from|cc",
    "ip": "ip|host|server|address|client",
    "card": "card|visa|credit|account|iban",
    "phone": "phone|tel|call|mobile|fax|cell",
    "secret": "token|secret|password|passwd|api[_ -]?key|access[_ -]?key|credential|bearer",
}
BYTE = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BEFORE = 24
LABELERS = ("form", "gazetteer", "context", "variety")
BUCKETS = 1024
SMOOTHING = 5
STEPS = 50

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string,certain:boolean>>"


def _matches(text: Column, kind: str, pattern: str, certain: bool) -> Column:
    """Matches from left to right, with places in characters and the characters before them."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["found"].alias("value"),
                        F.right(pair["between"], F.lit(BEFORE)).alias("before"), F.lit(certain).alias("certain"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), add)["spans"]
    nothing = F.array().cast(SPAN)
    needed = F.contains(text, F.lit(NEEDED[kind])) if kind in NEEDED and certain or kind == "email" else text.rlike(pattern)
    return F.when(needed, spans).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(span: Column) -> Column:
    """What a strict match must fulfil beyond its pattern; others are dropped."""
    digits = _digits(span["value"])
    return (F.when(span["kind"] == "ip", span["value"].rlike(rf"^0*{BYTE}(?:\.0*{BYTE}){{3}}$"))
            .when(span["kind"] == "card", F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(10, 15)).otherwise(F.lit(True)))


def _votes(span: Column) -> Column:
    """1 for, -1 against, 0 without a view, in the order of ``LABELERS``."""
    value, before = span["value"], F.lower(span["before"])
    known = F.lit(False)
    for kind, names in GAZETTEER.items():
        known = known | ((span["kind"] == kind) & before.rlike(rf"\b(?:{names})\b"))
    kinds_of_characters = F.size(F.array_distinct(F.split(F.lower(value), "")))
    form = span["certain"] | ((span["kind"] == "secret") & value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z]).{24,})$"))
    introduced = before.rlike(r"[:=]\s*[\"'(<]?$")
    return F.array(F.when(form, 1).otherwise(-1), F.when(known, 1).otherwise(0), F.when(introduced, 1).when(before.rlike(r"[A-Za-z]$"), -1).otherwise(0),
                   F.when(kinds_of_characters <= 3, -1).when(kinds_of_characters >= 8, 1).otherwise(0))


def _features(span: Column) -> Column:
    """Hash buckets of the kind, with its form, with the word before it, and with the characters right before it."""
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(span["value"], "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    parts = [F.lit("kind"), F.substring(form, 1, 12), F.regexp_extract(F.lower(span["before"]), r"([a-z]+)[^a-z]*$", 1), F.right(span["before"], F.lit(2))]
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), span["kind"], p), F.lit(BUCKETS)).cast("int") for i, p in enumerate(parts)])


def estimate_reliability(patterns: Sequence[Row]) -> dict[tuple, float]:
    """Expectation-maximisation over counted vote patterns: the probability of personal data for each.

    Labelers err independently of each other. Each has, for real and for false spans, its own chances
    of voting for, against or not at all. The first guess, that a vote is right more often than not,
    keeps a quarter of the weight throughout, so the two sides cannot change places.
    """
    counted = [(tuple(p["votes"]), p["n"]) for p in patterns]
    share = 0.5
    total = sum(n for _, n in counted) or 1
    guess = {real: {v: (3.0 if v == (1 if real else -1) else 1.0 if v else 1.5) / 5.5 for v in (-1, 0, 1)} for real in (True, False)}
    chance = {real: [dict(guess[real]) for _ in LABELERS] for real in (True, False)}
    belief: dict[tuple, float] = {}
    for _ in range(STEPS):
        for votes, _n in counted:
            weight = {real: prior * math.prod(chance[real][i][v] for i, v in enumerate(votes)) for real, prior in ((True, share), (False, 1 - share))}
            belief[votes] = weight[True] / (weight[True] + weight[False])
        share = min(max(sum(n * belief[v] for v, n in counted) / total, 0.01), 0.99)
        for real in (True, False):
            held = [(v, n * (belief[v] if real else 1 - belief[v])) for v, n in counted]
            for i in range(len(LABELERS)):
                of = {v: guess[real][v] * total / 4 + sum(n for votes, n in held if votes[i] == v) for v in (-1, 0, 1)}
                chance[real][i] = {v: x / sum(of.values()) for v, x in of.items()}
    return belief


def _lookup(values: Sequence[float]) -> Column:
    """A constant array, folded once when the query is planned."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans``: kind, start, end (characters, end exclusive) and whether it is certain, in order.

    Spans of one kind do not overlap; a proposed span never overlaps a certain one. Null and empty
    texts have no spans. The text is not returned; an input column named ``spans`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    names = [c for c in docs.columns if c != text]
    value = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(text).alias("text"))
    strict = F.filter(F.concat(*[_matches(value, k, p, True) for k, p in STRICT.items()]), _holds)
    proposed = F.concat(*[_matches(value, k, p, False) for k, p in PROPOSED.items()])
    found = rows.select("row", strict.alias("strict"), proposed.alias("proposed"))
    apart = F.filter("proposed", lambda p: ~F.exists("strict", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])))
    judged = F.transform(F.concat("strict", apart), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["certain"].alias("certain"), _votes(s).alias("votes"), _features(s).alias("features")))
    spans = found.select("row", judged.alias("spans")).checkpoint()

    single = spans.select(F.explode("spans").alias("s")).select("s.votes", "s.features")
    belief = estimate_reliability(single.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect())
    patterns = sorted(belief)
    place = sum((F.get("votes", F.lit(i)) + 1) * 3 ** i for i in range(len(LABELERS)))
    chances = [0.5] * 3 ** len(LABELERS)
    for votes in patterns:
        chances[sum((v + 1) * 3 ** i for i, v in enumerate(votes))] = belief[votes]
    trained = (single.withColumn("p", F.get(_lookup(chances), place.cast("int"))).select("p", F.explode("features").alias("bucket"))
               .groupBy("bucket").agg(F.sum("p").alias("real"), F.sum(1 - F.col("p")).alias("false")).collect())
    logit = lambda p: math.log(p / (1 - p))
    total = sum(r["real"] + r["false"] for r in trained)
    share = (sum(r["real"] for r in trained) + 1) / (total + 2)
    odds = [0.0] * BUCKETS
    for r in trained:  # a bucket seen rarely stays near the share of all
        odds[r["bucket"]] = logit((r["real"] + SMOOTHING * share) / (r["real"] + r["false"] + SMOOTHING)) - logit(share)
    prior = logit(share)
    score = lambda s: F.aggregate(s["features"], F.lit(prior), lambda total, b: total + F.get(_lookup(odds), b))
    kept = F.transform(F.array_sort(F.filter("spans", lambda s: s["certain"] | (score(s) > 0))),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["certain"].alias("certain")))
    return unboxed(spans, names, spans=kept)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of the spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_certain(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["certain"] & (s["kind"] == kind))).cast("long")
