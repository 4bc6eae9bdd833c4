"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidates come from the pigeonring principle (Qin and Xiao 2018).  The 64
bits form a ring of four segments.  If two fingerprints differ in at most k
bits, some segment starts a chain in which the first 1, 2, 3 and 4 segments
together hold at most 1/4, 2/4, 3/4 and 4/4 of k differences.  For k = 3 this
means: one segment equal, at most one difference in it and the next, at most
two in the three from there on.  The equal segment and the next one with one
bit left out are the keys that bring fingerprints together; the third segment
is checked before the full distance is.

Inside a key no pairs are listed: documents are reached one from another, each
once, so n linked fingerprints give n - 1 links.  A key with very many
fingerprints is cut into blocks and its pairs of blocks go to separate tasks.

Defined cases: a text without words (null or empty) has fingerprint zero and is
linked like any other; a text with fewer words than a shingle is one shingle;
equal fingerprints are one node however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopflow.operators.graph import connected_components
from shopflow.operators.lineage import cut

HASH_SEED = 42
SEGMENT_BITS = 16
SEGMENTS = 4


def fingerprint(text: str | None, shingle_words: int, low: bytes = bytes(
        c + 32 if 65 <= c <= 90 else c for c in range(256))) -> int:
    """Signed 64-bit SimHash of the word shingles of a text, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(low).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(words[i:i + shingle_words]), HASH_SEED) for i in range(last)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 65536):
        bits = np.unpackbits(hashes[start:start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed long."""

    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _keys(fp: Column) -> Column:
    """For each start of a chain: its number, its segment, and the next segment with one bit left out."""
    keys = []
    for start in range(SEGMENTS):
        turned = F.shiftrightunsigned(fp, start * SEGMENT_BITS).bitwiseOR(
            F.shiftleft(fp, 64 - start * SEGMENT_BITS)) if start else fp
        pair = turned.bitwiseAND((1 << 2 * SEGMENT_BITS) - 1)
        for bit in range(SEGMENT_BITS):
            place = 1 << (SEGMENT_BITS + bit)
            keys.append(pair.bitwiseAND(~place).bitwiseOR(F.lit((start * SEGMENT_BITS + bit) << 2 * SEGMENT_BITS)))
    return F.array(*keys)


def reach(fingerprints: np.ndarray, start: int, bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``bits`` of one another, one fewer than each group has."""
    left, links = fingerprints, []
    chain = sum(((1 << SEGMENT_BITS) - 1) << (SEGMENT_BITS * ((start + k) % SEGMENTS)) for k in range(3))
    mask, most = np.uint64(chain), bits * 3 // SEGMENTS
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differing = left ^ at
            near = np.bitwise_count(differing & mask) <= most
            near[near] = np.bitwise_count(differing[near]) <= bits
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                links += [(int(at), int(x)) for x in found]
    return links


def _links(bits: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key, so a key's rows follow one another, perhaps over several frames."""
        names, rest = ["key", "lo", "hi"], None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            same = (frame[names] == frame[names].iloc[-1]).all(axis=1).to_numpy()
            done = int(len(frame) - same.sum())
            rest = frame.iloc[done:]
            yield grouped(frame.iloc[:done])
        if rest is not None:
            yield grouped(rest)

    def grouped(frame: pd.DataFrame) -> pd.DataFrame:
        links: set[tuple[int, int]] = set()
        keys = frame[["key", "lo", "hi"]].to_numpy()
        edges = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1), True]) if len(keys) else np.array([0])
        fps = frame["fp"].to_numpy().view(np.uint64)
        for k in np.flatnonzero(np.diff(edges) > 1):
            a, b = edges[k], edges[k + 1]
            links.update(reach(fps[a:b], int(keys[a, 0]) >> 2 * SEGMENT_BITS + 4, bits))
        pairs = np.array(list(links), np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def fingerprint_links(fingerprints: DataFrame, bits: int = 3, block: int = 4096) -> DataFrame:
    """(a, b): enough links between distinct fingerprints ``fp`` to connect all within ``bits`` bits."""
    if not 0 <= bits < SEGMENTS:
        raise ValueError(f"the keys need a segment without a difference: at most {SEGMENTS - 1} bits")
    keyed = fingerprints.select("fp", F.explode(_keys(F.col("fp"))).alias("key"))
    shared = keyed.groupBy("key").count().where(F.col("count") > 1) \
        .select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = (keyed.join(shared, "key")
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fp"))
    return (dealt.repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
            .mapInPandas(_links(bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, bits: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links of at
    most ``bits`` differing bits.  The columns ``carry`` of ``docs`` follow.
    """
    prints = cut(docs.select("doc_id", *carry, simhash(F.col("text"), shingle_words).alias("fp")))
    nodes = cut(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(nodes.select("fp"), bits)).withColumnRenamed("node", "fp")
    linked = nodes.join(groups, "fp")
    smallest = linked.groupBy("cluster").agg(F.min("first_id").alias("smallest"))
    labels = cut(linked.join(smallest, "cluster").select("fp", "smallest"))
    known = nodes.join(labels, "fp", "left").select("fp", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.join(cut(known), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", *carry)
