"""Hard negatives for contrastive training: rows almost as close to an anchor as its positives.

Vectors are scaled to whole numbers, so scores are exact.  Anchors and
candidates are dealt into blocks; each pair of blocks is one task's work.  There
the scores of a tile of anchors and candidates come from Strassen's recursive
multiplication, with odd sides padded with zeros.  Each anchor keeps only its
best few rows in bounded heaps (rows kept in order), which merge across tiles,
and across tasks through a ranked window.  A first pass finds the positives, a
second the negatives whose score lies in the window below each positive.

Defined cases: rows with a null vec_id, label, vector or component, or a
component that is not finite, take no part; nor do vectors longer than 2**17,
whose scores could leave the 64-bit range.  Of rows that share a vec_id, the
one with the smallest label, then vector, counts.  Shorter vectors count as
padded with zeros.  Equal scores are ordered by vec_id.  An anchor without
positives or a positive without negatives gives no row, nor does an empty table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.lineage import cut

TILE = 1024  # candidates (and anchors) in one multiplication
NONE = np.iinfo(np.int64).min  # the key of no row, below every real one
NO_SCORE = NONE // TILE
FOUND = "anchor_id long, place int, row_id long, score long"


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """a @ b for int64 matrices with 7 instead of 8 half-size products on each level."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, k, j = (rows + 1) // 2, (inner + 1) // 2, (columns + 1) // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = strassen(a11 + a22, b11 + b22, leaf)
    m2 = strassen(a21 + a22, b11, leaf)
    m3 = strassen(a11, b12 - b22, leaf)
    m4 = strassen(a22, b21 - b11, leaf)
    m5 = strassen(a11 + a12, b22, leaf)
    m6 = strassen(a21 - a11, b11 + b12, leaf)
    m7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j], out[:i, j:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :j], out[i:, j:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Rows:
    """Distinct rows of one block in order of vec_id: ids, labels and a matrix of vectors."""

    def __init__(self, table: pa.Table):
        vectors = table["vector"].combine_chunks()
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
        width = int(lengths.max(initial=0))
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        order = np.lexsort((labels, ids))
        if len(np.unique(ids)) < len(ids):
            order = np.array(sorted(order, key=lambda i: (ids[i], labels[i], matrix[i].tolist())))
            order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        self.ids, self.labels, self.matrix, self.order = ids[order], labels[order], matrix[order], order


class BestRows:
    """Bounded heaps, one per anchor: the best (score, id), highest score first, then smallest id."""

    def __init__(self, heaps: int, size: int):
        self.scores, self.ids = np.full((heaps, size), NO_SCORE), np.zeros((heaps, size), np.int64)

    def merge(self, at: slice, keys: np.ndarray, ids: np.ndarray) -> None:
        """Take in the rows of a tile that ``keys`` (see ``_tiles``) name, for the heaps ``at``."""
        scores = np.hstack([self.scores[at], keys // TILE])
        ids = np.hstack([self.ids[at], ids[TILE - 1 - keys % TILE]])
        order = np.lexsort((ids, ~scores))[:, :self.scores.shape[1]]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def listed(self, anchor_ids: np.ndarray, place: int) -> pa.Table:
        held = self.scores != NO_SCORE
        n = held.sum(axis=1)
        return pa.table({"anchor_id": np.repeat(anchor_ids, n), "place": np.full(n.sum(), place, np.int32),
                         "row_id": self.ids[held], "score": self.scores[held]})


def _tiles(anchors: Rows, rows: Rows):
    """(anchors' slice, row ids, keys, labels equal, same row) for each tile.

    A key is a score and, in its low digits, the row's place in the tile; the
    larger key is the better row.
    """
    width = max(anchors.matrix.shape[1], rows.matrix.shape[1])
    left, right = (np.pad(x.matrix, ((0, 0), (0, width - x.matrix.shape[1]))) for x in (anchors, rows))
    for a in range(0, len(left), TILE):
        for c in range(0, len(right), TILE):
            at, ids = slice(a, a + TILE), rows.ids[c:c + TILE]
            keys = strassen(left[at], right[c:c + TILE].T) * TILE + np.arange(TILE)[::-1][:len(ids)]
            alike, itself = anchors.labels[at, None] == rows.labels[c:c + TILE], anchors.ids[at, None] == ids
            yield at, np.pad(ids, (0, TILE - len(ids))), keys, alike, itself


def best_positives(anchors: Rows, rows: Rows, size: int) -> pa.Table:
    """The ``size`` best other rows of each anchor's label."""
    best = BestRows(len(anchors.ids), size)
    for at, ids, keys, alike, itself in _tiles(anchors, rows):
        keys = np.pad(np.where(alike & ~itself, keys, NONE), ((0, 0), (0, size)), constant_values=NONE)
        best.merge(at, np.partition(keys, -size, axis=1)[:, -size:], ids)
    return best.listed(anchors.ids, 0)


def best_negatives(anchors: Rows, positive_scores: np.ndarray, rows: Rows, size: int, least: int, most: int) -> pa.Table:
    """For each positive of each anchor the ``size`` best rows of other labels inside its window.

    The rows of a tile are sorted once per anchor; those of a window then stand
    next to each other, the best first.
    """
    heaps = [BestRows(len(anchors.ids), size) for _ in range(positive_scores.shape[1])]
    for at, ids, keys, alike, itself in _tiles(anchors, rows):
        ranked = np.sort(np.where(alike | itself, NONE, keys), axis=1)[:, ::-1]
        ranked = np.pad(ranked, ((0, 0), (0, size)), constant_values=NONE)
        percent = ranked // TILE * 100
        for place, best in enumerate(heaps):
            positive = positive_scores[at, place, None]
            first = (percent > most * positive).sum(axis=1)
            window = first[:, None] + np.arange(size)
            fits = np.take_along_axis(percent, window, 1) >= least * positive
            best.merge(at, np.where(fits, np.take_along_axis(ranked, window, 1), NONE), ids)
    return pa.concat_tables([best.listed(anchors.ids, place) for place, best in enumerate(heaps)])


def prepared(embeddings: DataFrame, label: Column, scale: int = 256) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that take part."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable & (length <= 2.0**34))
            .select("vec_id", label.cast("long").alias("label"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .where(F.col("label").isNotNull()))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, block: int = 16_384) -> DataFrame:
    """Positives of each anchor and the hardest negatives of each positive.

    ``rows`` comes from ``prepared``; ``is_anchor`` chooses the anchors among
    them.  A negative's score lies between ``least`` and ``most`` percent of
    its positive's.
    """
    rows = cut(rows)
    anchors = rows.where(is_anchor)
    spread = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices, tiles = max(spread, math.ceil(rows.count() / block)), max(1, math.ceil(anchors.count() / block))

    def dealt(df: DataFrame, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    candidates = (rows.withColumn("slice", dealt(rows, slices))
                  .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))).groupBy("tile", "slice"))

    def in_every_slice(df: DataFrame):
        return (df.select(*[F.col(c).alias(c) for c in df.columns])  # columns of its own, apart from the candidates'
                .withColumn("tile", dealt(df, tiles))
                .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("tile", "slice"))

    def best(df: DataFrame, size: int, *key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("anchor_id", *key).orderBy(F.desc("score"), "row_id"))
        return df.withColumn("rank", rank).where(F.col("rank") <= size)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_positives(Rows(left), Rows(right), positives)

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors = Rows(left)
        held = np.array([s + [NO_SCORE] * (positives - len(s)) for s in left["scores"].to_pylist()], np.int64).reshape(-1, positives)
        return best_negatives(anchors, held[anchors.order], Rows(right), negatives, least, most)

    near = cut(best(in_every_slice(anchors).cogroup(candidates).applyInArrow(find_positives, FOUND), positives))
    held = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s"))
    seeking = anchors.join(held, anchors["vec_id"] == held["anchor_id"]).select(*anchors.columns, F.col("s.score").alias("scores"))
    hard = best(in_every_slice(seeking).cogroup(candidates).applyInArrow(find_negatives, FOUND), negatives, "place")
    return (hard.withColumnsRenamed({"row_id": "negative_id", "score": "negative_score"})
            .join(near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("row_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


# The same result in SQL, over the table ``embeddings``, with every row whose vec_id is a multiple of 100 as anchor.
HARD_NEGATIVES_SQL = """
WITH usable AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
score AS (
  SELECT a.vec_id AS anchor_id, r.vec_id AS row_id, a.label = r.label AS alike,
         list_sum(list_transform(list_zip(a.vector, r.vector), lambda z: z[1] * z[2]))::BIGINT AS score
  FROM usable a JOIN usable r ON a.vec_id % 100 = 0 AND a.vec_id <> r.vec_id),
positive AS (
  SELECT * FROM score WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, row_id) <= 5)
SELECT p.anchor_id, p.row_id AS positive_id,
       row_number() OVER (PARTITION BY p.anchor_id, p.row_id ORDER BY n.score DESC, n.row_id)::INT AS rank,
       n.row_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positive p JOIN score n ON p.anchor_id = n.anchor_id AND NOT n.alike
  AND 80 * p.score <= 100 * n.score AND 100 * n.score <= 100 * p.score
QUALIFY rank <= 5
"""
