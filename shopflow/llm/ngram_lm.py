"""How predictable each text is to a bigram model of the whole corpus.

Stupid backoff (Brants et al. 2007): a word scores count(previous, word) /
count(previous) where the pair is known, else ``discount`` times the word's
share of the corpus.  A text's own occurrences of a pair are taken out of the
counts first, so a text that repeats itself does not vouch for itself.

All words and pairs of all texts are counted.  Texts are kept in stretches of
some megabytes.  Every stretch sends its distinct words and pairs, as sorted
64-bit hashes with their counts, to the partitions of the counts table.  Each
partition adds up its hashes and answers every stretch in the order in which it
asked, and the stretch scores its texts.  A pair takes part once for each
stretch, however many texts hold it, so frequent pairs overload no partition.

Words are runs of characters other than ASCII blanks with A-Z lower-cased.  A
text without words (null or empty) has 0 words and a null score.  Repeated
rows are scored and counted once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_bytes import changes, joined, packed, runs, stretches
from shopflow.operators.lineage import cut

LOW = np.arange(256, dtype=np.uint8)
LOW[65:91] += 32
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
MESSAGE = "stretch long, part long, n long, hashes binary, counts binary"
ANSWER = "stretch long, part long, n long, totals binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit numbers over all bits, one to one (Steele et al. 2014)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def compressed(numbers: np.ndarray) -> bytes:
    """Whole numbers with their equal high bytes next to each other, which compress well."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def restored(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.uint64)


class Stretch:
    """Hashes of the words and neighbouring pairs of some texts, with the text and place of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, lengths, self.text_of = runs(~BLANK[data], offsets)
        characters = np.concatenate((LOW[data], np.zeros(8, np.uint8)))
        self.words = lengths.astype(np.uint64)
        at, done = np.arange(len(starts)), 0
        while len(at):
            part = packed(characters, starts[at] + done, np.minimum(lengths[at] - done, 8))
            self.words[at] = mixed(self.words[at] * ODD + part)
            done += 8
            at = at[lengths[at] > done]
        self.first = np.flatnonzero(self.text_of[1:] == self.text_of[:-1])
        self.pairs = mixed(self.words[self.first] * ODD + self.words[self.first + 1])


def _cuts(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Where sorted ``hashes`` pass from one part of the counts table to the next."""
    bounds = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
    return np.concatenate(([0], np.searchsorted(hashes, bounds), [len(hashes)]))


def _stretched(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        for a, b in stretches(pc.binary_length(texts).to_numpy(), most_bytes):
            data, offsets = joined(texts.slice(a, b - a))
            words = np.count_nonzero(~BLANK[data[:-1]] & BLANK[data[1:]])  # each word ends before a blank
            ids = pa.ListArray.from_arrays([0, b - a], batch["doc_id"].slice(a, b - a))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([offsets]), pa.array([pa.compress(data, "zstd", asbytes=True)]), pa.array([words])],
                ["doc_ids", "offsets", "text", "words"])


def _read(row: dict) -> Stretch:
    offsets = np.array(row["offsets"])
    return Stretch(np.frombuffer(pa.decompress(row["text"], int(offsets[-1]), "zstd"), np.uint8), offsets)


def _asked(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each part of the counts table, the distinct hashes of a stretch: words first, then pairs."""
    for batch in batches:
        for row in batch.to_pylist():
            stretch = _read(row)
            kinds = [np.unique(x, return_counts=True) for x in (stretch.words, stretch.pairs)]
            cuts = [_cuts(hashes, parts) for hashes, _ in kinds]
            messages = []
            for part in range(parts):
                hashes, counts = (np.concatenate([kind[i][c[part]:c[part + 1]] for kind, c in zip(kinds, cuts)]) for i in (0, 1))
                steps = np.diff(hashes, prepend=np.uint64(0))
                messages.append((row["stretch"], part, len(hashes), compressed(steps), compressed(counts)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*messages)], ["stretch", "part", "n", "hashes", "counts"])


def _answered(messages: pa.Table) -> pa.Table:
    """Totals over all stretches, in the order in which each stretch asked."""
    sizes = messages["n"].to_numpy()
    hashes = np.concatenate([np.cumsum(restored(m.as_py(), n), dtype=np.uint64) for m, n in zip(messages["hashes"], sizes)])
    counts = np.concatenate([restored(m.as_py(), n) for m, n in zip(messages["counts"], sizes)])
    order = np.argsort(hashes)
    new = changes([hashes[order]])
    totals = np.empty(len(hashes), np.uint64)
    totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1] if len(order) else 0
    answers = [compressed(x) for x in np.split(totals, np.cumsum(sizes)[:-1])]
    return messages.select(["stretch", "part", "n"]).append_column("totals", pa.array(answers))


def _scored(stretches: pa.Table, answers: pa.Table, parts: int, all_words: int, discount: float) -> pa.Table:
    row = stretches.to_pylist()[0]
    stretch, texts = _read(row), len(row["doc_ids"])
    words, word_at = np.unique(stretch.words, return_inverse=True)
    order = np.argsort(stretch.pairs, kind="stable")  # so equal pairs of one text stay together
    hashes, text = stretch.pairs[order], stretch.text_of[stretch.first[order]]
    new_pair, new_run = changes([hashes]), changes([hashes, text])
    word_cuts, pair_cuts = _cuts(words, parts), _cuts(hashes[new_pair], parts)
    word_totals, pair_totals = np.empty(word_cuts[-1]), np.empty(pair_cuts[-1])
    for answer in answers.to_pylist():
        part, totals = answer["part"], restored(answer["totals"], answer["n"])
        of_words = word_cuts[part + 1] - word_cuts[part]
        word_totals[word_cuts[part]:word_cuts[part + 1]] = totals[:of_words]
        pair_totals[pair_cuts[part]:pair_cuts[part + 1]] = totals[of_words:]

    at = np.flatnonzero(new_run)
    n, first = np.diff(at, append=len(order)), stretch.first[order[at]]
    others = pair_totals[(np.cumsum(new_pair) - 1)[at]] - n
    known = others > 0
    seen = np.maximum(word_totals[word_at[np.where(known, first, first + 1)]] - n, 1)
    scores = n * np.log(np.where(known, others / seen, discount * seen / all_words))
    sums = np.bincount(text[at], scores, texts)
    n_words = np.bincount(stretch.text_of, minlength=texts)
    mean = pa.array(sums / np.maximum(n_words - 1, 1), mask=n_words < 2)
    return pa.table({"doc_id": pc.list_flatten(stretches["doc_ids"]), "n_words": pa.array(n_words, pa.int64()), "log_score": mean})


def score_texts(docs: DataFrame, discount: float = 0.4, stretch_bytes: int = 1 << 23) -> DataFrame:
    """(doc_id, n_words, log_score) for each row of ``docs`` (doc_id, text).

    log_score is the mean natural logarithm of the scores of all words but the
    first; null for fewer than two words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kept = cut(docs.select("doc_id", "text").mapInArrow(
        lambda b: _stretched(b, stretch_bytes), f"doc_ids array<{id_type}>, offsets array<long>, text binary, words long")
        .withColumn("stretch", F.monotonically_increasing_id()))
    all_words = kept.agg(F.sum("words")).first()[0] or 1
    answers = (kept.select("stretch", "offsets", "text").mapInArrow(lambda b: _asked(b, parts), MESSAGE)
               .groupBy("part").applyInArrow(_answered, ANSWER))
    return kept.groupBy("stretch").cogroup(answers.groupBy("stretch")).applyInArrow(
        lambda left, right: _scored(left, right, parts, all_words, discount), f"doc_id {id_type}, n_words long, log_score double")
