"""Quality rules applied as a short-circuit cascade.

Each rule rejects a text by its form.  How long a rule takes and how much it
rejects is measured on a sample; rules then run in order of rejections per
second, and a text that one rule rejects skips the rest.  The order changes
the time, never the verdict.

Words are runs of characters other than ASCII blanks.  A null text is empty; it
has no words and is rejected for being short.  Repeated rows each get their own
result; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"  # symbols that mark-up and noise are full of
NOT_CAPITALS = r"[^A-Z]+"
NOT_SMALL = r"[^a-z]+"


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _count(text: Column, others: str) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), others, "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def repeated_words(words: Column, size: int = 3) -> Column:
    """Of a list of words, those inside windows of ``size`` words that occur twice or more, the first included."""

    def counted(words: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                             lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        return F.get(F.transform(F.array(hashes), lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)), F.lit(0))

    def covered(hashes: Column) -> Column:
        """Equal windows stand next to each other once sorted; their places are then put back in order."""
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = F.transform(F.array(ranked), lambda r: F.sort_array(F.transform(
            F.filter(F.transform(r, lambda x, j: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(r, j - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(r, j + 1)["h"] == x["h"], F.lit(False))).alias("again"))), lambda x: x["again"]),
            lambda x: x["i"])))
        return F.aggregate(F.get(places, F.lit(0)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
                           lambda s, i: F.struct((i + size).alias("end"),
                                                 (s["n"] + i + size - F.greatest(s["end"], i)).alias("n")))["n"]

    return F.get(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= size, counted(w)).otherwise(0)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for texts to drop."""

    name: str
    rejects: Column


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules compare; ``words`` is the ``word_list`` of the text."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.array_join(words, "")).cast("long"),
        "n_symbols": _count(text, NOT_SYMBOLS),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(words),
    }


def standard_rules(text: Column, measured: dict[str, Column] | None = None) -> list[Rule]:
    """Rules with wide margins: each leaves ordinary prose of any language alone.

    ``measured`` gives the ``measures`` where they are already at hand.
    """
    m = measured or measures(text, word_list(text))
    characters = F.greatest(F.char_length(F.coalesce(text, F.lit(""))), F.lit(1))
    words = F.greatest(m["n_words"], F.lit(1))
    return [
        Rule("short", m["n_words"] < 50),
        Rule("symbols", m["n_symbols"] * 20 > characters),
        Rule("capitals", _count(text, NOT_CAPITALS) > _count(text, NOT_SMALL)),
        Rule("word_length", (m["word_chars"] > 25 * words) | (m["word_chars"] < 2 * words)),
        Rule("repeated_lines", m["n_dup_lines"] * 2 > F.size(F.split(F.coalesce(text, F.lit("")), "\n"))),
        Rule("repeated_words", m["n_repeat_words"] * 2 > words),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = 2000) -> list[Rule]:
    """``rules`` by rejections per second on a sample, best first."""
    rows = docs.count()
    sample = docs.sample(min(1.0, sample_rows / max(1, rows)), seed=7).persist()
    size = max(1, sample.count())
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects).count()
        worth[rule.name] = (rejected / size + 1e-6) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def cascade(rules: list[Rule]) -> Column:
    """Whether any rule rejects the text; later rules run only where earlier ones pass."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, True).otherwise(verdict)
    return verdict


def with_verdict(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """doc_id, the ``measures`` and a boolean ``kept`` for each row of ``docs`` (doc_id, text).

    The measures are wanted for every text, so each is taken once and the
    cascade uses it again.
    """
    text = F.col("text")
    order = [rule.name for rule in order_rules(docs.select("text"), standard_rules(text), sample_rows)]
    listed = docs.select("doc_id", "text", word_list(text).alias("words"))
    measured = listed.select("doc_id", "text", *[m.alias(name) for name, m in measures(text, F.col("words")).items()])
    rules = {rule.name: rule for rule in standard_rules(text, {name: F.col(name) for name in measured.columns})}
    return measured.withColumn("kept", ~cascade([rules[name] for name in order])).drop("text")
