"""How far the sources of a corpus differ in their words, and which words make the difference.

Counting runs in numpy on whole stretches of text.  A term of up to 8 bytes
becomes one 64-bit word and one of up to 16 bytes two; these are radix-sorted
by 16-bit digits and equal neighbours are counted as runs.  Longer terms are
padded to the next power of two and each width is sorted by its bytes.  Every
stretch hands on one row per (language, source, term), so texts never leave
their task.

Each source gives each term a smoothed share in billionths; the divergence of
share p from q is floor((p - q)^2 / q).  All arithmetic is in whole numbers.

Defined cases: a null text, language or source counts as ''; repeated rows
count each time; a source without any term still takes part, with equal shares
for all terms; a language without kept terms has divergence 0 between its
sources; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text_bytes import changes, joined, packed, runs, stretches
from shopflow.operators.lineage import cut

COUNTED = "lang string, source string, term string, n long, docs long"
JUDGED = "lang string, source string, part string, item string, value long"
BILLION_IN_STEPS = (1000, 1000, 1000)

# Letters and bytes of non-ASCII characters keep their (lower-cased) value; all else ends a term.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[:65] = TERM_BYTES[91:97] = TERM_BYTES[123:128] = 0
TERM_BYTES[65:91] += 32


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order by 64-bit ``words``, the first deciding most, one 16-bit digit at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Places of the terms of one width in sorted order, with the sorted keys."""
    for words, chosen in ((1, lengths <= 8), (2, (lengths > 8) & (lengths <= 16))):
        at = np.flatnonzero(chosen)
        keys = [packed(characters, starts[at] + 8 * k, np.minimum(lengths[at] - 8 * k, 8)) for k in range(words)]
        order = radix_order(keys)
        yield at[order], [key[order] for key in keys]
    width, longest = 32, lengths.max(initial=0)
    while width // 2 < longest:
        at = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        held = np.arange(width) < lengths[at][:, None]
        rows = np.zeros((len(at), width), np.uint8)
        rows[held] = characters[(starts[at][:, None] + np.arange(width))[held]]
        key = rows.view(f"S{width}").ravel()
        order = np.argsort(key, kind="stable")
        yield at[order], [key[order]]
        width *= 2


def count_terms(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """(group, term, occurrences, texts with it) for ``texts`` that are sorted by their group number."""
    data, offsets = joined(texts)
    characters = TERM_BYTES[data]
    starts, lengths, text_of = runs(characters != 0, offsets)
    characters = np.concatenate((characters, np.zeros(16, np.uint8)))
    for at, keys in _buckets(characters, starts, lengths):
        if not len(at):
            continue
        text, group = text_of[at], groups[text_of[at]]
        new_run = changes([*keys, group])
        begin = np.flatnonzero(new_run)
        first, size = starts[at[begin]], lengths[at[begin]]
        ends = np.concatenate(([0], np.cumsum(size)))
        held = characters[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
        terms = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(held))
        yield (group[begin], terms.cast(pa.string()), np.diff(begin, append=len(at)),
               np.add.reduceat((new_run | changes([text])).astype(np.int64), begin))


def _counted(batches: Iterator[pa.RecordBatch], stretch_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group = pc.dictionary_encode(pc.binary_join_element_wise(batch["lang"], batch["source"], "\x00"))
        order = np.argsort(group.indices.to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        groups, sizes = group.indices.to_numpy()[order], pc.binary_length(batch["text"]).to_numpy()
        first = np.searchsorted(groups, np.arange(len(group.dictionary)))
        for a, b in stretches(sizes, stretch_bytes):
            for of, terms, n, docs in count_terms(batch["text"].slice(a, b - a), groups[a:b]):
                row = pa.array(first[of])
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(row), batch["source"].take(row), terms, pa.array(n), pa.array(docs)],
                    ["lang", "source", "term", "n", "docs"])


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 1) / total), exact for totals up to 9 * 10^15."""
    quotient, rest = np.zeros_like(counts), counts + 1
    for step in BILLION_IN_STEPS:
        more, rest = np.divmod(rest * step, totals)
        quotient = quotient * step + more
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _judged(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Terms that a source has more of than its language, and sums over all terms for pairs of sources."""
    sums: dict[str, tuple[list[str], np.ndarray]] = {}

    def rows(lang: str, source, part: str, item, value) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array(source, pa.string()), pa.array([part] * n, pa.string()),
             pa.array(item, pa.string()), pa.array(value, pa.int64())], ["lang", "source", "part", "item", "value"])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            own = batch.filter(pc.equal(batch["lang"], lang))
            names, totals = own["names"][0].as_py(), np.array(own["totals"][0].as_py(), np.int64)
            kinds = own["kinds"][0].as_py()
            row, at = pc.list_parent_indices(own["at"]).to_numpy(), pc.list_flatten(own["at"]).to_numpy() - 1
            n = pc.list_flatten(own["n"]).to_numpy()
            p = np.tile(shares(np.zeros_like(totals), totals + kinds), (len(own), 1))
            p[row, at] = shares(n, totals[at] + kinds)
            q = shares(own["total"].to_numpy(), np.array([totals.sum() + kinds]))
            _, summed = sums.setdefault(lang, (names, np.zeros((len(names), len(names)), np.int64)))
            for s in range(len(names)):
                summed[s] += divergence(p[:, s:s + 1], p).sum(axis=0)
            more = p[row, at] > q[row]
            row, at = row[more], at[more]
            found = pa.table({"at": at, "value": divergence(p[row, at], q[row]), "item": own["term"].take(pa.array(row))})
            found = found.take(pc.sort_indices(found, [("at", "ascending"), ("value", "descending"), ("item", "ascending")]))
            at = found["at"].to_numpy()
            found = found.filter(pa.array(np.arange(len(at)) - np.searchsorted(at, at) < top))
            yield rows(lang, np.array(names, object)[found["at"].to_numpy()], "term",
                       found["item"].combine_chunks(), found["value"].combine_chunks())
    for lang, (names, summed) in sums.items():
        yield rows(lang, np.repeat(np.array(names, object), len(names)), "pair", names * len(names), summed.ravel())


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, stretch_bytes: int = 1 << 23) -> DataFrame:
    """Divergence between the sources of each language, and the ``top`` terms that mark each source.

    ``docs`` has text, lang and source.  Terms in fewer than ``least_docs``
    documents of a language are left out.  Rows have lang, source, part, item,
    value and rank: part 'pair' compares a source with each other source of
    its language, part 'term' lists terms it uses more than its language does.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    # One shuffle serves both sums: rows of a term lie together, and so do those of each of its sources.
    counted = docs.mapInArrow(lambda b: _counted(b, stretch_bytes), COUNTED).repartition("lang", "term")
    kept = cut(counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                            F.collect_list(F.struct("source", "n")).alias("held"))
               .where(F.col("docs") >= least_docs).drop("docs"))
    in_source = kept.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("words"))
    listed = (groups.join(in_source, ["lang", "source"], "left").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("words", F.lit(0)).alias("words")))).alias("s"))
              .join(kept.groupBy("lang").agg(F.count("*").alias("kinds")), "lang", "left")
              .select("lang", "kinds", F.col("s.source").alias("names"), F.col("s.words").alias("totals")))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # so that one language fills many tasks
    judged = cut(kept.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int")).join(
        listed.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))), ["lang", "slice"]).select(
        "lang", "term", "total", "kinds", "names", "totals", F.col("held.n").alias("n"),
        F.transform("held", lambda h: F.array_position("names", h["source"])).alias("at"))
        .mapInArrow(lambda b: _judged(b, top), JUDGED))
    pairs = (listed.select("lang", "names", F.explode("names").alias("source"))
             .select("lang", "source", F.lit("pair").alias("part"), F.explode("names").alias("item"))
             .where(F.col("source") != F.col("item"))
             .join(judged.where(F.col("part") == "pair").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0))))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    terms = judged.where(F.col("part") == "term").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


# The same result in SQL, over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH word AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
        FROM documents)),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM word GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
size AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
held AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM word GROUP BY lang, source, term),
sources AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
dense AS (
  SELECT s.lang, s.source, k.term, coalesce(h.n, 0) AS n, k.n AS n_lang
  FROM sources s JOIN kept k USING (lang) LEFT JOIN held h USING (lang, source, term)),
share AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + v) AS p,
         1 + 1000000000 * (n_lang + 1) // (total + v) AS q
  FROM dense JOIN size USING (lang)),
pair AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM share a JOIN share b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
listed AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pair ON pair.lang = a.lang AND pair.source = a.source AND pair.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM share WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 200
"""
