"""Personal data found by weak supervision.

Certain spans (e-mail and IP addresses, card numbers that pass their
checksum, international phone numbers) are always reported.  Looser patterns
propose further candidates, and three kinds of labelers vote on every
candidate, certain ones included:

* ``regex``: does the value have the strict form of its kind?
* ``gazetteer``: does it carry a known mail suffix, dialling prefix or issuer prefix?
* ``context``: does a cue word such as *call* or *e-mail* stand just before it?

No one says which labeler to trust.  Expectation-maximisation estimates each
labeler's reliability from how the votes of all documents agree, and the
resulting probabilities train the final classifier, a naive Bayes model over
the votes, the kind and the value's length.  It decides on the loose candidates.

Only counts per vote pattern reach the driver: at most one row for each
combination of kind, votes and length class, however many documents there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimill.llm.spans import described, with_spans
from sentimill.llm.tables import written
from sentimill.sources.tables import read_table

# Each pattern starts only where a match could start: at the end of the previous one or of another character.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = r"(?i:(?<![a-z0-9._-])[a-z0-9._-]++\x20?[(\[]\x20?at\x20?[)\]]\x20?[a-z0-9-]++(?:\x20?[(\[]\x20?dot\x20?[)\]]\x20?|\.)[a-z]{2,})"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
IDENTITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

BASE = ("email", "ip", "card", "phone")
LOOSE = ("spelled_email", "local_phone", "identity")
LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 32

OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
STRICT = {
    "email": r"^[A-Za-z0-9][^@]*@.+\.[A-Za-z]{2,}$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:[0-9]{4}[\x20-]?){3}[0-9]{2,7}$",
    "phone": r"^\+[1-9]",
    "spelled_email": r"(?i)dot.{1,3}[a-z]{2,}$",
    "local_phone": r"^\(?[2-9][0-9]{2}\D{1,2}[0-9]{3}\D[0-9]{4}$",
    "identity": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:10|192|172|[1-9][0-9]?)\.",
    "card": "^[3-6]",
    "phone": r"^\+(?:1|33|34|39|44|49)(?![0-9])",
    "spelled_email": "(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|eu)$",
    "local_phone": r"^\(?(?:212|213|312|415|555|617|646|713|800|888)",
    "identity": "^[0-7]",
}
CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|credit|payment|account",
    "phone": r"phone|\btel\b|call|mobile|fax|reach",
    "spelled_email": "mail|contact|write|reach",
    "local_phone": r"phone|\btel\b|call|mobile|fax|reach",
    "identity": r"ssn|social|security|identity|\bid\b",
}


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` have a valid check digit."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    doubled = F.transform(
        digits, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int"))
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _votes(kind: str, text: Column):
    """A candidate span with its labelers' votes."""

    def judged(s: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))))
        return F.struct(
            s.alias("span"),
            s["value"].rlike(STRICT[kind]).cast("int").alias("regex"),
            s["value"].rlike(KNOWN[kind]).cast("int").alias("gazetteer"),
            before.rlike(CUES[kind]).cast("int").alias("context"),
            F.least(F.length(s["value"]) / 6, F.lit(4)).cast("int").alias("size"),
        )

    return judged


def candidates(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, the certain spans per kind, and ``candidates``: all spans with their votes."""
    df = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    always = lambda v: F.lit(True)
    for rank, (kind, pattern, keep) in enumerate(
        [
            ("email", EMAIL, always),
            ("ip", IP, lambda v: v.rlike(OCTETS)),
            ("card", CARD, lambda v: F.when(_digits(v).between(14, 19), passes_luhn(v)).otherwise(False)),
            ("phone", PHONE, lambda v: _digits(v).between(10, 15)),
            ("spelled_email", SPELLED_EMAIL, always),
            ("local_phone", LOCAL_PHONE, always),
            ("identity", IDENTITY, always),
        ]
    ):
        df = with_spans(df, kind, "text", kind, rank, pattern, keep)
    judged = F.concat(*(F.transform(F.col(kind), _votes(kind, F.col("text"))) for kind in (*BASE, *LOOSE)))
    return df.select("key", *BASE, judged.alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of a span being personal data: a bias and a weight per ``feature=value``."""

    bias: float
    weights: dict[str, float]
    reliability: dict[str, tuple[float, float]]

    def probability(self, candidate: Column) -> Column:
        """The classifier as a column expression over a candidate struct."""
        odds = F.lit(self.bias)
        for feature in (*LABELERS, "size"):
            for value in range(2 if feature in LABELERS else 5):
                weight = self.weights.get(f"{feature}={value}", 0.0)
                odds = odds + F.when(candidate[feature] == value, weight).otherwise(0.0)
        for kind in (*BASE, *LOOSE):
            odds = odds + F.when(candidate["span"]["kind"] == kind, self.weights.get(f"kind={kind}", 0.0)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit(patterns: list[dict], rounds: int = 50) -> SpanClassifier:
    """Estimate labeler reliabilities from vote-pattern counts, then train the classifier.

    ``patterns`` has ``kind, size``, a 0/1 vote per labeler and a count ``n``.
    Starting from labelers that are right four times in five, each round
    scores the patterns with the current reliabilities and re-estimates these
    from the scores.  One pseudo-observation keeps every rate inside (0, 1),
    so an empty corpus leaves the starting values.
    """
    prior, rates = 0.5, {name: (0.8, 0.2) for name in LABELERS}  # vote 1 given personal, given not
    scored: list[tuple[dict, float]] = []
    for _ in range(rounds):
        scored = []
        for p in patterns:
            odds = math.log(prior / (1 - prior))
            for name, (hit, false) in rates.items():
                odds += math.log(hit / false) if p[name] else math.log((1 - hit) / (1 - false))
            scored.append((p, 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))))
        yes, total = sum(p["n"] * q for p, q in scored), sum(p["n"] for p in patterns)
        prior = (yes + 1) / (total + 2)
        for name in LABELERS:
            hit = sum(p["n"] * q for p, q in scored if p[name])
            false = sum(p["n"] * (1 - q) for p, q in scored if p[name])
            # A labeler is taken to be right more often than not, which keeps the two classes from trading places.
            rates[name] = (max((hit + 0.8) / (yes + 1), 0.5), min((false + 0.2) / (total - yes + 1), 0.5))
    mass: dict[str, list[float]] = defaultdict(lambda: [1.0, 1.0])
    for p, q in scored:
        for feature in (*LABELERS, "size", "kind"):
            mass[f"{feature}={p[feature]}"][0] += p["n"] * q
            mass[f"{feature}={p[feature]}"][1] += p["n"] * (1 - q)
    yes, no = sum(p["n"] * q for p, q in scored) + 1, sum(p["n"] * (1 - q) for p, q in scored) + 1
    return SpanClassifier(math.log(yes / no), {f: math.log(a / yes) - math.log(b / no) for f, (a, b) in mass.items()}, rates)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Spans of personal data: ``key``, ``email``, ``ip``, ``card``, ``phone`` and ``inferred``.

    Each is an array of ``start, end, rank, kind, value``.  ``inferred`` holds
    the loose candidates (kinds ``spelled_email``, ``local_phone``,
    ``identity``) that the trained classifier gives ``threshold`` or more and
    that lie outside the certain spans.

    A null text counts as empty and has no spans.  Every input row gives one
    output row, repeated rows and rows with a null key included; an empty
    table gives an empty one.  Other columns of ``docs`` are left out.
    """
    found = written(candidates(docs, key, text), "personal-data")
    votes = found.select(F.explode("candidates").alias("c")).select("c.span.kind", *(f"c.{name}" for name in (*LABELERS, "size")))
    patterns = [row.asDict() for row in votes.groupBy(*votes.columns).agg(F.count("*").alias("n")).collect()]
    model = fit(patterns)
    base = F.concat(*BASE)
    inferred = F.filter(
        "candidates",
        lambda c: c["span"]["kind"].isin(*LOOSE)
        & (model.probability(c) >= threshold)
        & ~F.exists(base, lambda b: (b["start"] < c["span"]["end"]) & (c["span"]["start"] < b["end"])),
    )
    return found.select(F.col("key").alias(key), *BASE, F.transform(inferred, lambda c: c["span"]).alias("inferred"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind, like ``<EMAIL>``; overlapping spans are masked once."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        added = F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise(done["out"])
        return F.struct(added.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(F.array_sort(spans), start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the certain spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.concat(*BASE)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE),
        F.sha2(described(base), 256).alias("base_sha256"),
        described(F.concat(base, F.col("inferred"))).alias("spans"),
    )
