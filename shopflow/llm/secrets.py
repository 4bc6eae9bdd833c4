"""Passwords, keys and tokens in running text.

Known shapes (an assignment to a name such as ``password``, access key ids,
long hexadecimal runs) are found by pattern.  Other secrets have no fixed shape
but look random.  Each run of key characters gets an inferred encoding (hex,
base32, base36 or base64) and a battery of tests:

* chi-squared, runs and serial correlation: is the run consistent with
  independent, uniformly drawn symbols of that encoding?
* likelihood: how many times likelier the run is under such draws than as
  ordinary text, where some letters are far more frequent than others and
  letters, capitals and digits stand in groups.  Text reaches a ratio of x with a
  chance of at most 1/x, so that is the p-value of the evidence for a secret.
  Every symbol adds to it, which makes 20 of them enough.

Runs that pass the first three are reported where the last p-value holds under
false-discovery control (Benjamini and Hochberg) over all runs of the corpus.
Short runs carry less evidence, so control is separate for each band of
lengths.  The p-values enter as a histogram of fixed size.

Positions are code points, the end exclusive.  A null text counts as empty;
repeated rows each get their own result, and an empty table gives an empty one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED = r"""(?i)^(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""
#: A run that is long enough starts where any run starts, so only those are matched.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
RANDOM_RUN = r"[A-Za-z0-9+/_=-]{20,}"

#: Shape, and alphabet in order of value.
ENCODINGS = (
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Letters a to z in a thousand letters of text, averaged over English, German, French and Spanish.
LETTERS = (83, 15, 31, 42, 142, 15, 18, 33, 75, 4, 9, 42, 27, 78, 55, 21, 6, 68, 70, 70, 45, 12, 13, 4, 9, 7)
#: Symbols of a run by group: small letters, capitals, digits, separators.
GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "/+-_=")
#: How often each group follows each group (row) in names, paths and ids; a run starts as if after a separator.
FOLLOWS = (
    (0.78, 0.03, 0.06, 0.13),
    (0.25, 0.57, 0.08, 0.10),
    (0.12, 0.05, 0.68, 0.15),
    (0.66, 0.14, 0.18, 0.02),
)
#: How often a symbol stands for its group, in the order of GROUPS; the last three only join words and keys, so they don't count.
SHARES = (*(n / sum(LETTERS) for n in LETTERS * 2), *[0.1] * 10, 0.9, 0.1)
#: Shortest length of each band in which false discoveries are controlled.
BANDS = (20, 28, 40, 64, 128)
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS = 300

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_blocks(values: Column) -> Column:
    """An array cut into about as many pieces as each piece is long."""
    return let(values, lambda v: let(F.ceil(F.sqrt(F.size(v))).cast("int"), lambda size: F.when(F.size(v) > 0, F.transform(
        F.sequence(F.lit(1), F.size(v), size), lambda i: F.slice(v, i, size))).otherwise(F.array(v))))


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The number, from 0 on, that ``step`` has reached before each of ``values``.

    Appending to an array copies it, so the numbers are gathered block by block.
    """
    start = F.array().cast("array<int>")

    def states(items: Column, first: Column, passed: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(items, F.struct(first.alias("at"), start.alias("out")), lambda s, x: F.struct(
            passed(s["at"], x).alias("at"), F.array_append(s["out"], s["at"]).alias("out")))["out"]

    return let(_in_blocks(values), lambda blocks: let(
        states(blocks, F.lit(0), lambda at, block: F.aggregate(block, at, step)),
        lambda begins: F.flatten(F.transform(blocks, lambda block, i: states(block, F.get(begins, i), step)))))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches as array<struct<start, end, kind, found>>.

    What stands between the matches gives their positions.
    """
    pairs = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")),
                     lambda x: x["found"].isNotNull())

    def placed(pairs: Column) -> Column:
        before = running(pairs, lambda at, x: at + F.char_length(x["before"]) + F.char_length(x["found"]))
        return let(before, lambda before: F.transform(pairs, lambda x, i: let(
            F.get(before, i) + F.char_length(x["before"]), lambda start: F.struct(
                start.alias("start"), (start + F.char_length(x["found"])).alias("end"), F.lit(kind).alias("kind"), x["found"].alias("found")))))

    return let(pairs, placed)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")


def known_secrets(text: Column) -> Column:
    """Secrets of known shape: kinds assign, access and hex."""
    assigned = F.filter(matches(text, ASSIGNMENT, "assign"), lambda m: m["found"].rlike(ASSIGNED))
    return F.concat(F.when(text.rlike(ASSIGNMENT), assigned).otherwise(_none()),
                    F.when(text.contains("AKIA"), matches(text, ACCESS_KEY, "access")).otherwise(_none()),
                    F.when(text.rlike(HEX_RUN), matches(text, HEX_RUN, "hex")).otherwise(_none()))


def _two_sided(z: Column) -> Column:
    """Normal tail on both sides, by a logistic approximation."""
    size = F.least(F.abs(z), F.lit(12.0))
    return 2.0 / (1.0 + F.exp(1.5976 * size + 0.07056 * size * size * size))


def _as_text(run: Column) -> tuple[Column, Column]:
    """Places of the symbols in GROUPS, and their groups with that of a separator before them."""
    symbols, last = "".join(GROUPS), len(GROUPS) - 1
    groups = F.translate(run, symbols, "".join(str(i) * len(group) for i, group in enumerate(GROUPS)))
    return (F.transform(F.split(run, ""), lambda c: F.instr(F.lit(symbols), c) - 1).alias("symbols"),
            F.split(F.concat(F.lit(str(last)), groups), "").cast("array<int>").alias("groups"))


def battery(run: Column) -> Column:
    """struct(fits, step, band): whether the run fits random symbols, and the evidence against text."""
    bare = F.rtrim(F.translate(run, "=-_", " +/"))
    choice = F.lit(None)
    shares, follows = F.lit(list(SHARES)), F.lit([x for row in FOLLOWS for x in row])
    for shape, alphabet in reversed(ENCODINGS):
        folded, written = (bare, run) if shape == "" else (F.lower(bare), F.lower(run))
        entry = F.struct(F.transform(F.split(folded, ""), lambda c: F.instr(F.lit(alphabet), c) - 1).alias("v"),
                         F.lit(float(len(alphabet))).alias("k"), *_as_text(written))
        choice = entry if shape == "" else F.when(run.rlike(shape), entry).otherwise(choice)

    def judged(x: Column) -> Column:
        v, k = x["v"], x["k"]
        n = F.size(v).cast("double")
        squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda s, c: s + F.pow(
            F.size(F.filter(v, lambda y: y == c)).cast("double"), F.lit(2.0)))
        chi = (squares * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n)
        steps = F.sequence(F.lit(1), F.size(v) - 1)
        middle = (k - 1) / 2
        changes = F.aggregate(steps, F.lit(0.0), lambda s, i: s + F.when(
            (F.get(v, i) > middle) != (F.get(v, i - 1) > middle), 1.0).otherwise(0.0))
        runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        products = F.aggregate(steps, F.lit(0.0), lambda s, i: s + (F.get(v, i) - middle) * (F.get(v, i - 1) - middle))
        serial = products / (F.sqrt(n - 1) * (k * k - 1) / 12)
        # natural logarithm of the likelihood ratio
        evidence = F.aggregate(F.sequence(F.lit(0), F.size(x["symbols"]) - 1), F.lit(0.0), lambda s, i: s + F.when(
            F.get(x["symbols"], i) < len(SHARES), -F.log(k * F.get(shares, F.get(x["symbols"], i)) * F.get(
                follows, F.get(x["groups"], i) * len(GROUPS) + F.get(x["groups"], i + 1)))).otherwise(0.0))
        step = F.when(evidence > 0, evidence / math.log(10) * 10).otherwise(0.0)
        return F.struct(
            (F.least(_two_sided(chi), _two_sided(runs), _two_sided(serial)) > 0.001).alias("fits"),
            F.least(F.floor(step), F.lit(STEPS)).cast("int").alias("step"),
            sum((n >= b).cast("int") for b in BANDS[1:]).alias("band"))

    return F.get(F.transform(F.array(choice), judged), F.lit(0))


def random_runs(text: Column) -> Column:
    """Runs with digits and letters that could be keys, each with the verdict of its tests."""
    runs = F.filter(matches(text, RANDOM_RUN, "random"),
                    lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]"))
    judged = F.transform(runs, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"),
                                                  battery(m["found"]).alias("test")))
    return F.when(text.rlike(RANDOM_RUN), judged)


def discovery_steps(texts: DataFrame, false_discoveries: float = 0.01) -> list[int]:
    """For each band of lengths the smallest evidence step to report; reads all rows of ``text``."""
    tests = texts.select(F.explode_outer(random_runs(F.col("text"))).alias("m")).select("m.test.*").where(F.col("band").isNotNull())
    histogram = tests.groupBy("band", "step").agg(F.count(F.lit(1)).alias("n"))  # at most 5 x 301 rows
    down = Window.partitionBy("band").orderBy(F.desc("step"))
    ranked = histogram.withColumn("found", F.sum("n").over(down)) \
        .withColumn("tests", F.sum("n").over(Window.partitionBy("band")))
    passing = ranked.where(F.pow(F.lit(10.0), -F.col("step") / 10) <= F.lit(false_discoveries) * F.col("found") / F.col("tests"))
    least = {r["band"]: r["least"] for r in passing.groupBy("band").agg(F.min("step").alias("least")).collect()}
    return [least.get(band, STEPS + 1) for band in range(len(BANDS))]


def secret_spans(docs: DataFrame, false_discoveries: float = 0.01) -> Column:
    """array<struct<start, end, kind>> of the secrets in the column ``text`` of ``docs``, sorted by start.

    Random-looking runs are reported where no secret of known shape overlaps
    them.  How random they must look is settled over all rows of ``docs``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    least = F.array(*map(F.lit, discovery_steps(docs.select(text.alias("text")), false_discoveries)))

    def ranked(m: Column, kind: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, KINDS)), kind)
        return F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), kind.alias("kind"))

    passed = F.filter(random_runs(text), lambda m: m["test"]["fits"] & (m["test"]["step"] >= F.get(least, m["test"]["band"])))
    spans = F.sort_array(F.concat(F.transform(known_secrets(text), lambda m: ranked(m, m["kind"])),
                                  F.coalesce(F.transform(passed, lambda m: ranked(m, F.lit("random"))), F.array())))
    return F.transform(let(spans, _apart), lambda m: F.struct(m["start"], m["end"], m["kind"]))


def with_secrets(docs: DataFrame, false_discoveries: float = 0.01) -> DataFrame:
    """``docs`` with the column ``secrets`` (see ``secret_spans``)."""
    return docs.withColumn("secrets", secret_spans(docs, false_discoveries))


def _apart(spans: Column) -> Column:
    """``spans``, sorted by start, without the random ones that overlap a secret of known shape."""

    def is_known(m: Column) -> Column:
        return m["kind"] != "random"

    def chosen(spans: Column) -> Column:
        known_end = running(spans, lambda at, m: F.when(is_known(m), F.greatest(at, m["end"])).otherwise(at))
        # the same from the end of the text, with positions negated
        known_start = running(F.reverse(spans), lambda at, m: F.when(is_known(m), -m["start"] - 1).otherwise(at))
        return let(F.struct(known_end.alias("end"), F.reverse(known_start).alias("start")), lambda near: F.filter(
            spans, lambda m, i: is_known(m) | (F.get(near["end"], i) <= m["start"]) & (
                (F.get(near["start"], i) == 0) | (-F.get(near["start"], i) - 1 >= m["end"]))))

    return F.when(F.exists(spans, is_known) & F.exists(spans, lambda m: ~is_known(m)), chosen(spans)).otherwise(spans)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span (sorted by start) replaced by ``mark``; overlapping spans become one.

    Finding a character's place means reading the text up to it, so each block
    of spans works on its own stretch of the text.
    """

    def replaced(spans: Column) -> Column:
        ends = running(spans, lambda at, m: F.greatest(at, m["end"]))
        gaps = let(ends, lambda ends: F.transform(spans, lambda m, i: F.struct(F.get(ends, i).alias("from"), m["start"].alias("to"))))
        last = F.array_max(F.transform(spans, lambda m: m["end"]))
        return F.concat(F.array_join(F.flatten(F.transform(_in_blocks(gaps), in_stretch)), ""),
                        let(last, lambda last: F.substring(text, last + 1, F.char_length(text))))

    def in_stretch(gaps: Column) -> Column:
        begin = F.get(gaps, F.lit(0))["from"]
        stretch = F.substring(text, begin + 1, F.element_at(gaps, -1)["to"] - begin)
        return let(F.struct(begin.alias("begin"), stretch.alias("text")), lambda s: F.transform(gaps, lambda g: F.when(
            g["to"] < g["from"], "").otherwise(F.concat(F.substring(s["text"], g["from"] - s["begin"] + 1, g["to"] - g["from"]), F.lit(mark)))))

    return F.when(F.size(spans) > 0, let(spans, replaced)).otherwise(text)
