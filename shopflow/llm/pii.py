"""Personal data in running text: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain forms, which are always reported.  Looser
patterns propose further spans (numbers without a country code, addresses
spelled with "at" and "dot").  Four labelers vote on each span: the fixed
pattern, a gazetteer of prefixes and endings, the words before it, and its
neighbouring characters.  A labeler without an opinion abstains, which says
nothing.  Expectation-maximisation (Dawid and Skene 1979) estimates how reliable
each labeler is from how well they agree; none is taken to be worse than chance,
and what is expected of each weighs as much as all its votes.  A logistic
classifier trained on the resulting probabilities decides on the proposed spans.
Besides the votes it sees how a span is written and what stands next to it.

Votes and traits take few values, so all spans of the corpus enter the training
as one small table of counts.  Positions are code points, the end exclusive.  A
null text counts as empty; repeated rows each get their own result; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:int,end:int,known:boolean,votes:string>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_PHONE = re.compile(r"(?<![0-9+(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
SPELLED_EMAIL = re.compile(
    r"\b[A-Za-z0-9._%+-]{2,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{2,63}\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[A-Za-z]{2,10}\b")
DIGIT = re.compile("[0-9]")

#: Words that announce each kind, and words that announce other numbers.
CUES = tuple(re.compile(rf"\b(?:{words})\W*(?:\w+\W+){{0,2}}$", re.I) for words in (
    "e-?mail|mail|contact|write to", "ip|host|server|address|client", "card|visa|mastercard|credit|payment",
    "phone|tel|telephone|mobile|call|fax|cell"))
OTHER_CUES = re.compile(r"\b(?:version|isbn|issn|order|invoice|page|section|figure|id|no)\W*$", re.I)
#: Endings of mail domains, first digits of cards, and country calling codes.
ENDINGS = frozenset("com org net edu gov io de fr es uk eu example test info".split())
CARD_STARTS = ("4", "5", "34", "37", "6")
#: Expected share of right votes of the pattern, the gazetteer, the words before and the characters beside a span.
RELIABILITY = np.array([0.95, 0.6, 0.95, 0.6])
LABELERS = len(RELIABILITY)
CALLING_CODES = ("1", "20", "27", "3", "4", "5", "6", "7", "8", "9")


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Each @ is extended to both sides; the part before it may not reach into the address before."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            end = m.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the plain forms; each kind is searched by itself, left to right."""
    spans = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((2, *m.span()))
        if "+" in text:
            spans += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def proposed_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Looser forms that touch none of the plain ones."""
    spans = [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)] if re.search(r"[ (\[]dot[ )\]]", text) else []
    if DIGIT.search(text):
        spans += [(3, *m.span()) for m in LOOSE_PHONE.finditer(text)]
    if not (spans and known):
        return spans
    # the plain forms by start, with the furthest end so far
    starts, ends = [], [0]
    for _, a, b in sorted(known, key=lambda s: s[1]):
        starts.append(a)
        ends.append(max(ends[-1], b))
    return [s for s in spans if ends[bisect_right(starts, s[2] - 1)] <= s[1]]


def _gazetteer(kind: int, found: str) -> bool:
    if kind == 0:
        return re.split(r"[^A-Za-z]+", found)[-1].lower() in ENDINGS
    if kind == 1:
        return not found.startswith(("0.", "127.", "255."))
    digits = re.sub("[^0-9]", "", found)
    if kind == 3 and not found.startswith("+"):
        return digits[0] > "1" and digits[3] > "1"  # area codes and exchanges start with 2 to 9
    return digits.startswith(CARD_STARTS if kind == 2 else CALLING_CODES)


def votes(text: str, kind: int, start: int, end: int, known: bool) -> str:
    """One character per labeler (y for yes, n for no, - for no opinion), then the traits of the span.

    The traits are its first separator and the kind of character before and after it.
    """
    before = text[max(0, start - 40):start]
    cue = "y" if CUES[kind].search(before) else "n" if OTHER_CUES.search(before) else "-"
    apart = not (text[start - 1:start].isalnum() if start else False) and not text[end:end + 1].isalnum()
    separator = re.search(r"[^0-9A-Za-z+]", text[start:end])
    around = "".join("w" if c.isalnum() else " " if not c or c.isspace() else "." for c in (before[-1:], text[end:end + 1]))
    return (("y" if known else "-") + ("y" if _gazetteer(kind, text[start:end]) else "n") + cue + ("y" if apart else "n")
            + (separator[0] if separator else "w") + around)


def spans_with_votes(text: str) -> list[tuple]:
    known = known_spans(text)
    spans = [(s, True) for s in known] + [(s, False) for s in proposed_spans(text, known)]
    return [(k, a, b, sure, votes(text, k, a, b, sure)) for (k, a, b), sure in sorted(spans, key=lambda s: (s[0][1], s[0][0]))]


def voted_spans(text: Column) -> Column:
    """All plain and proposed spans, by start, with the labelers' votes."""

    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(spans_with_votes)

    return found(text)


@dataclass(frozen=True)
class SpanModel:
    """Probability that a span is personal data, for each kind and combination of votes seen."""

    probability: dict[tuple[int, str], float]


def agree(table: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of each combination of votes to be right, from the counts alone.

    Right and wrong spans are taken to be equally likely before any vote.
    """
    n = np.array(list(table.values()), float)
    said = np.array([[{"y": 1, "n": -1, "-": 0}[v] for v in votes] for votes in table])
    reliable = np.array([RELIABILITY, RELIABILITY])  # of each labeler, on right and on wrong spans
    for _ in range(rounds):
        for_right = np.where(said > 0, np.log(reliable[0] / (1 - reliable[1])), np.log((1 - reliable[0]) / reliable[1]))
        right = 1 / (1 + np.exp(-np.where(said == 0, 0, for_right).sum(axis=1)))
        for side, (weight, vote) in enumerate(((right * n, 1), (n - right * n, -1))):
            agreed, spoke = weight @ (said == vote), weight @ (said != 0)
            reliable[side] = np.clip((agreed + (spoke + 1) * RELIABILITY) / (2 * spoke + 1), 0.5, 0.99)
    return dict(zip(table, right))


def train(counts: dict[tuple[int, str], int], steps: int = 25) -> SpanModel:
    """Fit the labelers' reliabilities for each kind, then one classifier over all kinds."""
    if not counts:
        return SpanModel({})
    target = {}
    for kind in {k for k, _ in counts}:
        own: dict[str, int] = {}
        for (k, v), n in counts.items():
            if k == kind:
                own[v[:LABELERS]] = own.get(v[:LABELERS], 0) + n
        target |= {(kind, v): p for v, p in agree(own).items()}
    keys = sorted(counts)
    traits = [{("kind", k), *((k, i, c) for i, c in enumerate(v) if c != "-" or i >= LABELERS)} for k, v in keys]
    names = sorted(set().union(*traits), key=str)
    x = np.array([[name in t for name in names] for t in traits], float)
    y, n = np.array([target[k, v[:LABELERS]] for k, v in keys]), np.sqrt([counts[k] for k in keys])
    w = np.zeros(len(names))
    for _ in range(steps):  # Newton's method with a small penalty on the weights
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = x.T @ (x * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(len(w))
        w += np.linalg.solve(curvature, x.T @ (n * (y - p)) - 0.01 * w)
    return SpanModel({k: float(p) for k, p in zip(keys, 1 / (1 + np.exp(-np.clip(x @ w, -30, 30))))})


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Learn from the votes on all spans of all rows of ``docs`` (text)."""
    counted = docs.select(F.explode_outer(voted_spans(F.col("text"))).alias("s")).where(F.col("s.kind").isNotNull()) \
        .groupBy("s.kind", "s.votes").count()
    return train({(r["kind"], r["votes"]): r["count"] for r in counted.collect()})


def personal_spans(text: Column, model: SpanModel, least: float = 0.5) -> Column:
    """array<struct<kind, start, end, known>>: plain forms, and proposed spans the model accepts."""
    accepted = [f"{k}{v}" for (k, v), p in model.probability.items() if p >= least]
    return F.filter(voted_spans(text), lambda s: s["known"] | F.concat(s["kind"].cast("string"), s["votes"]).isin(accepted))
