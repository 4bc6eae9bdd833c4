"""The largest inner products between two tables of learned factors, without scoring every pair.

Rows are packed into blocks, in which rows that lie close together form small
groups.  No row of a group can score more than the group's centre plus its
radius times the length of the other factor, so most groups are passed over
unscored.  The result is exact.  Each pair of blocks is one task's work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.lineage import cut

GROUP = 32             # rows in a group
BLOCK = 2**14          # rows that seek their best matches in one task
OTHER_BLOCK = 2**20    # rows they are matched with there: 64 MB at 16 factors
STEP = 2**12           # groups scored at once


def near_order(x: np.ndarray) -> np.ndarray:
    """An order of the rows of ``x`` in which each run of GROUP rows lies close together.

    The rows are halved again and again along the axis on which they differ most.
    """
    x = x @ np.linalg.eigh(x.T @ x)[1]
    runs, todo = [], [np.arange(len(x))]
    while todo:
        rows = todo.pop()
        if len(rows) <= GROUP:
            runs.append(rows)
            continue
        part = x[rows]
        half = -(-len(rows) // GROUP) // 2 * GROUP
        order = part[:, part.var(axis=0).argmax()].argpartition(half)
        todo += [rows[order[half:]], rows[order[:half]]]
    return np.concatenate(runs)


def scores(x: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` with all rows of ``groups``."""
    return x @ groups.reshape(-1, x.shape[1]).T


def best_in_block(x: np.ndarray, ids: np.ndarray, others: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` rows of ``others`` for each row of ``x``, in no order; both are in ``near_order``.

    Where there are fewer rows, the remaining scores are -inf.
    """
    spare = -len(others) % GROUP
    ids = np.pad(ids, (0, spare), constant_values=-1).reshape(-1, GROUP)
    groups = np.pad(others, ((0, spare), (0, 0)), mode="edge").reshape(len(ids), GROUP, -1)
    centres = groups.mean(axis=1)
    radii = np.sqrt(((groups - centres[:, None]) ** 2).sum(axis=2).max(axis=1))
    radii += 1e-5 * (radii + np.linalg.norm(centres, axis=1))  # more than rounding can hide
    first = max(16, 2 * -(-top // GROUP))
    found_ids, found = np.full((len(x), top), -1, ids.dtype), np.full((len(x), top), -np.inf, x.dtype)

    def score(at: slice, chosen: np.ndarray) -> None:
        some = ids[chosen].ravel()
        new = np.where(some < 0, -np.inf, scores(x[at], groups[chosen])).astype(x.dtype)
        both = np.hstack([found[at], new])
        best = both.argpartition(-top, axis=1)[:, -top:]
        named = np.hstack([found_ids[at], np.broadcast_to(some, new.shape)])
        found[at], found_ids[at] = np.take_along_axis(both, best, 1), np.take_along_axis(named, best, 1)

    for start in range(0, len(x), GROUP):
        at = slice(start, start + GROUP)
        bounds = x[at] @ centres.T + np.linalg.norm(x[at], axis=1)[:, None] * radii
        likely = (-bounds.max(axis=0)).argpartition(min(first, len(ids)) - 1)[:first]
        score(at, likely)
        within = (bounds > found[at].min(axis=1)[:, None]).any(axis=0)
        within[likely] = False
        within = np.flatnonzero(within)
        for step in range(0, len(within), STEP):
            score(at, within[step:step + STEP])
    return found_ids, found


def _pack(batches):
    """One row for all rows of a partition: their ids and factors."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        x = pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
        order = near_order(x)
        yield pa.RecordBatch.from_pydict({"ids": [table["id"].to_numpy()[order].tobytes()], "x": [x[order].tobytes()]},
                                         pa.schema({"ids": pa.binary(), "x": pa.binary()}))


def _blocks(factors: DataFrame, size: int) -> DataFrame:
    """The rows (id INT, features ARRAY<FLOAT>) in blocks of about ``size``, one to a partition."""
    return cut(factors.repartition(factors.count() // size + 1, "id").mapInArrow(_pack, "ids BINARY, x BINARY"))


def best_matches(factors: DataFrame, others: DataFrame, top: int) -> DataFrame:
    """(id, other_id, score, rank): for each row the ``top`` others with the largest inner products, best first.

    Both tables hold (id INT, features ARRAY<FLOAT>), all of one length.
    """
    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, other_ids = (np.frombuffer(row[c], np.int32) for c in ("ids", "other_ids"))
                x, y = (np.frombuffer(row[c], np.float32).reshape(len(i), -1) for c, i in (("x", ids), ("y", other_ids)))
                found_ids, found = best_in_block(x, other_ids, y, top)
                real = found_ids >= 0
                yield pa.RecordBatch.from_pydict({"id": np.repeat(ids, real.sum(axis=1)), "other_id": found_ids[real],
                                                  "score": found[real]})

    pairs = (_blocks(others, OTHER_BLOCK).toDF("other_ids", "y").hint("shuffle_replicate_nl")
             .crossJoin(_blocks(factors, BLOCK)))
    best_first = Window.partitionBy("id").orderBy(F.desc("score"), "other_id")
    return (pairs.mapInArrow(search, "id INT, other_id INT, score FLOAT")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top))
