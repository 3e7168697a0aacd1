"""Personal-data detection by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; looser ones propose further candidates. Three labelers vote on each
candidate: its own format (a regular expression, check digit or number of digits), a gazetteer (known
domain endings, card prefixes, private networks) and the words before it.
Expectation-maximisation estimates how reliable each labeler is for each kind from
how the votes agree over all candidates, and its posteriors train the final span
classifier, a logistic regression on votes and shape. Strict matches always stay;
other candidates become spans where the classifier accepts them.

Spans are (kind, start, end) in code points, end exclusive. A null or empty text has none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.common import (id_and_text, in_order, match_spans, overlaps, read_documents, span_blocks, span_text, texts_before,
                               with_values, written)

KINDS = ["email", "ip", "card", "phone"]
# Each quantifier is possessive and each start is anchored, so no text takes more than linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
OCTETS = r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$"  # four parts of at most 255
# Obfuscated, differently grouped or national forms.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++(?:\x20?[\[({]at[\])}]\x20?|\x20at\x20(?=[a-z0-9-]++\x20dot\x20)|\x20@\x20?|@\x20)"
             r"[a-z0-9-]++(?:(?:\.|\x20?[\[({]dot[\])}]\x20?|\x20dot\x20)[a-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\[\.\]|\(\.\)|\x20?[\[(]dot[\])]\x20?|\x20\.\x20)[0-9]{1,3}+){3}(?![0-9.])"
          r"|(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{4}(?:[\x20._/-]{1,3}[0-9]{4}){3}|3[47][0-9]{2}[\x20._/-]{1,3}[0-9]{6}[\x20._/-]{1,3}[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9(+.-])(?<!\+[0-9]{1,3}\x20)(?:(?:1[\x20.-])?\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}"
             r"|\(?0[0-9]{1,4}\)?[\x20./-]{1,3}[0-9]{2,8}(?:[\x20.-][0-9]{2,4}){0,4})(?![0-9]|[.-][0-9])",
}
SHAPE = {  # what a value of each kind looks like, however it was found
    "email": r"(?i)^[a-z0-9][a-z0-9._%+-]*+[^a-z0-9].*[^a-z][a-z]{2,24}$",
    "ip": r"^(?:(?:[1-9]?[0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:[^0-9]+|$)){4}$|^[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}$",
    "card": r"^[2-6]",
    "phone": r"^\+[1-9]|^(?:1[^0-9])?\(?[2-9][0-9]{2}\)?[^0-9]+[2-9][0-9]{2}[^0-9][0-9]{4}$|^\(?0[1-9]",
}
CONTEXT = {  # words that announce each kind
    "email": r"(?i)e-?mail|mail|contact|write to|address",
    "ip": r"(?i)\bip\b|host|server|address|login",
    "card": r"(?i)card|visa|master|credit|payment|account",
    "phone": r"(?i)phone|call|tel|fax|mobile|contact|dial",
}
GAZETTEER = {  # well-known endings and prefixes
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "ip": r"^(?:10|127|169|172|192)[^0-9]|^(?:2[0-9a-fA-F]{3}|fe80|fd[0-9a-f]{2}):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+|^(?:1[^0-9])?\(?[2-9][0-9]{2}\)?|^\(?0[1-9]",
}
CONTEXT_CHARS = 30
ACCEPT = 0.9
_VOTES = ("format", "gazetteer", "context")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    total = F.aggregate(F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))),
        F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def strict_spans(text: Column) -> Column:
    """Matches of the strict patterns that pass their range and check-digit tests."""
    n = lambda s: F.length(_digits(s["value"]))
    # Only runs long enough for a card are located; shorter ones fail anyway and never overlap longer ones.
    card = r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?[0-9]){13})" + STRICT["card"]
    return F.concat(
        match_spans(text, STRICT["email"], "email"),
        F.filter(match_spans(text, STRICT["ip"], "ip"), lambda s: s["value"].rlike(OCTETS)),
        F.filter(match_spans(text, card, "card"), lambda s: F.when(n(s).between(14, 19), luhn(_digits(s["value"]))).otherwise(False)),
        F.filter(match_spans(text, STRICT["phone"], "phone"), lambda s: n(s).between(10, 15)))


def _by_kind(kind: Column, patterns: dict[str, str], value: Column) -> Column:
    out = F.lit(False)
    for k, p in patterns.items():
        out = F.when(kind == k, value.rlike(p)).otherwise(out)
    return out.cast("int")


def well_formed(kind: Column, value: Column) -> Column:
    """Whether a value has the format of its kind, however it was found."""
    digits = _digits(value)
    counted = F.when(kind == "card", F.length(digits).between(14, 19) & luhn(digits)).when(
        kind == "phone", F.length(digits).between(9, 15)).otherwise(True)
    return (counted & (_by_kind(kind, SHAPE, value) == 1)).cast("int")


def candidates(docs: DataFrame) -> DataFrame:
    """Per document: all candidate spans with their votes and shape."""
    text = F.col("text")
    found = with_values(id_and_text(docs), _strict=strict_spans(text), _loose=F.concat(
        *[match_spans(text, p, k) for k, p in LOOSE.items()]))
    found = with_values(found, _blocks=span_blocks(F.col("_strict")))
    clear = F.filter("_loose", lambda t: ~overlaps(F.col("_blocks"), t))
    found = with_values(found, _all=F.concat(F.transform("_strict", lambda s: F.struct(F.lit(True).alias("strict"), s.alias("s"))),
                                             F.transform(clear, lambda s: F.struct(F.lit(False).alias("strict"), s.alias("s")))))

    found = with_values(found, _before=texts_before(text, F.transform("_all", lambda c: c["s"]), CONTEXT_CHARS))

    def voted(c: Column, before: Column) -> Column:
        s = c["s"]
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), c["strict"].alias("strict"),
                        well_formed(s["kind"], s["value"]).alias("format"), _by_kind(s["kind"], GAZETTEER, s["value"]).alias("gazetteer"),
                        _by_kind(s["kind"], CONTEXT, before).alias("context"),
                        F.least(F.floor((s["end"] - s["start"]) / 8), F.lit(4)).cast("int").alias("length"))

    return found.select("doc_id", F.zip_with("_all", "_before", voted).alias("candidates"))


def estimate_reliabilities(patterns: list[dict], rounds: int = 50) -> dict[str, dict]:
    """Expectation-maximisation over counted vote patterns; returns each kind's prior and labeler rates.

    Rates are P(vote | personal data) and P(vote | not), started on the side of
    trustworthy labelers and smoothed by one pseudo-candidate of each class. Strict
    matches count as personal data. A vote is never evidence against its kind, so
    that labelers which are silent on most strict matches do not harm other forms.
    """
    models = {}
    for kind in KINDS:
        rows = [p for p in patterns if p["kind"] == kind]
        prior, rates = 0.5, {v: (0.8, 0.2) for v in _VOTES}
        for _ in range(rounds):
            weights = [1.0 if r.get("strict") else posterior(r, prior, rates) for r in rows]
            yes = sum(w * r["count"] for w, r in zip(weights, rows))
            no = sum((1 - w) * r["count"] for w, r in zip(weights, rows))
            prior = (yes + 1) / (yes + no + 2)
            rates = {v: ((sum(w * r["count"] * r[v] for w, r in zip(weights, rows)) + 0.8) / (yes + 1),
                         (sum((1 - w) * r["count"] * r[v] for w, r in zip(weights, rows)) + 0.2) / (no + 1)) for v in _VOTES}
            rates = {v: (p, min(p, q)) for v, (p, q) in rates.items()}
        models[kind] = {"prior": prior, "rates": rates}
    return models


def posterior(votes: dict, prior: float, rates: dict) -> float:
    """Probability that a candidate with these votes is personal data."""
    yes, no = prior, 1 - prior
    for v, (p, q) in rates.items():
        yes *= p if votes[v] else 1 - p
        no *= q if votes[v] else 1 - q
    return yes / (yes + no) if yes + no else 0.5


_FEATURES = [*(f"{k}_{v}" for k in KINDS for v in ("bias", *_VOTES)), *(f"length_{i}" for i in range(5))]


def _features(p: dict) -> list[float]:
    on = {f"{p['kind']}_bias", f"length_{p['length']}", *(f"{p['kind']}_{v}" for v in _VOTES if p[v])}
    return [float(f in on) for f in _FEATURES]


def train_classifier(patterns: list[dict], rounds: int = 400) -> dict[str, float]:
    """Logistic regression of the labelers' posteriors on votes and shape, by gradient steps over counted patterns."""
    models = estimate_reliabilities(patterns)
    rows = [(_features(p), posterior(p, **models[p["kind"]]), math.log1p(p["count"])) for p in patterns]
    weights, total = [0.0] * len(_FEATURES), sum(c for *_, c in rows) or 1.0
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for x, target, count in rows:
            miss = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - target
            slope = [s + count / total * miss * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return dict(zip(_FEATURES, weights))


def probability(c: Column, weights: dict[str, float]) -> Column:
    """The classifier's probability for a candidate."""
    score = F.lit(0.0)
    for k in KINDS:
        part = F.lit(weights[f"{k}_bias"])
        for v in _VOTES:
            part = part + c[v] * weights[f"{k}_{v}"]
        score = score + F.when(c["kind"] == k, part).otherwise(0.0)
    for i in range(5):
        score = score + F.when(c["length"] == i, weights[f"length_{i}"]).otherwise(0.0)
    return 1 / (1 + F.exp(-score))


def find_personal_data(docs: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Per document: ``doc_id, base`` (strict spans) and ``spans`` (those and the accepted candidates)."""
    found = written(candidates(docs))
    patterns = [r.asDict() for r in found.select(F.explode("candidates").alias("c")).select("c.*")
                .groupBy("kind", "strict", *_VOTES, "length").count().collect()]  # at most 4 * 2 * 8 * 5 rows
    weights = train_classifier(patterns)
    chosen = F.filter("candidates", lambda c: c["strict"] | (probability(c, weights) >= accept))
    return found.select("doc_id", in_order(F.filter("candidates", lambda c: c["strict"]), KINDS).alias("base"),
                        in_order(chosen, KINDS).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = find_personal_data(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
