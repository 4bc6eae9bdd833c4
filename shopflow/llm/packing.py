"""Packing tokenised documents into as few fixed-length training sequences as possible.

A document longer than a sequence is cut into full pieces; what is left over
(its first piece) is packed with the left-overs of other documents by a
grouping genetic algorithm (Falkenauer 1996).  An individual is a set of bins.
Crossover injects the fullest bins of one parent into the other, removes the
bins that hold the same documents, and puts the displaced documents back by
best fit.  Left-overs are dealt at random into shards of bounded size.  Every
shard is evolved on several islands, and between epochs each island receives
its neighbour's best individual.

Defined cases: a null text is an empty document, which still has its end
token; repeated rows are packed once each; an empty table gives an empty
result.
"""

from __future__ import annotations

import json
import random
import zlib
from array import array
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.bpe_count import WORDS, byte_symbols, share_file
from shopflow.operators.lineage import cut

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>"

_encoders: dict[str, TokenEncoder] = {}


class TokenEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers, for a ``tokenizers`` JSON file.

    Byte-level vocabularies whose ids follow the order of their merges, with the
    usual word pattern, have the same ids in ``tiktoken``, which encodes several
    times faster.  Any other file, and any text that ``tiktoken`` cannot take, is
    left to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.path, self.fast = path, None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
        made = [vocab.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in merges]
        splitter = spec.get("pre_tokenizer") or {}
        plain = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                 and not splitter.get("add_prefix_space") and not spec.get("normalizer"))
        if plain and made and None not in made and made == sorted(set(made)):
            import tiktoken

            of_symbol = {c: b for b, c in enumerate(byte_symbols())}
            special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(map(of_symbol.__getitem__, k)): v for k, v in vocab.items() if k not in special}
            self.fast = tiktoken.Encoding(path, pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def whole(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, text: str) -> bytes:
        if self.fast:
            try:
                return array("I", self.fast.encode(text, allowed_special="all")).tobytes()
            except ValueError:  # a run of about a million blanks is too long for its pattern engine
                pass
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()


def cut_pieces(ids: bytes, size: int, keep_ids: bool) -> list[tuple]:
    """Full pieces of ``size`` tokens; the first piece takes what is left over."""
    total = len(ids) // 4
    first = total % size or min(total, size)
    starts = [0, *range(first, total, size)]
    return [(n, a, b - a, zlib.crc32(ids[4 * a:4 * b]), ids[4 * a:4 * b] if keep_ids else None)
            for n, (a, b) in enumerate(zip(starts, [*starts[1:], total]))]


def token_pieces(spark: SparkSession, text: Column, vocabulary: str, size: int, end_token: int,
                 keep_ids: bool = False) -> Column:
    """Array of the pieces of a text: number, start, length, checksum and (on request) the ids."""
    name = share_file(spark, vocabulary)

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        if name not in _encoders:
            _encoders[name] = TokenEncoder(SparkFiles.get(name))
        end = array("I", [end_token]).tobytes()
        encode = _encoders[name].encode
        return texts.fillna("").map(lambda t: cut_pieces(encode(t) + end, size, keep_ids))

    return pieces(text)


class Bins:
    """One packing: the documents of each bin and the room each bin has left."""

    def __init__(self, lengths: list[int], size: int, bins: list[list[int]] | None = None):
        self.lengths, self.size = lengths, size
        self.bins = bins or []
        self.room = [size - sum(lengths[i] for i in b) for b in self.bins]

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, into the fullest bin that has room for it."""
        by_room: dict[int, list[int]] = {}
        levels = 0  # bit r is set when a bin has room r
        for b, r in enumerate(self.room):
            by_room.setdefault(r, []).append(b)
            levels |= 1 << r
        for i in sorted(items, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[i]
            if fitting := levels >> length:
                r = length + (fitting & -fitting).bit_length() - 1
                b = by_room[r].pop()
                if not by_room[r]:
                    levels ^= 1 << r
                self.bins[b].append(i)
            else:
                b, r = len(self.bins), self.size
                self.bins.append([i])
                self.room.append(r)
            self.room[b] = r = r - length
            by_room.setdefault(r, []).append(b)
            levels |= 1 << r

    def fitness(self) -> tuple[int, float]:
        """Fewer bins first, then unevenly filled ones, which leave more room to improve."""
        return -len(self.bins), sum((self.size - r) ** 2 for r in self.room)

    def crossover(self, other: Bins, rng: random.Random) -> Bins:
        """``self`` with some of the fullest bins of ``other`` injected."""
        donors = sorted((b for b in range(len(other.bins)) if other.room[b] * 50 <= self.size),
                        key=lambda b: (other.room[b], rng.random()))
        injected = [other.bins[b] for b in donors[:max(1, len(donors) // 4)]]
        moved = {i for b in injected for i in b}
        kept, displaced = [], []
        for b in self.bins:
            if moved.isdisjoint(b):
                kept.append(list(b))
            else:
                displaced += [i for i in b if i not in moved]
        child = Bins(self.lengths, self.size, [list(b) for b in injected] + kept)
        child.shake(displaced, rng)
        return child

    def shake(self, items: list[int], rng: random.Random, share: float = 0.03) -> None:
        """Empty the least filled bins and some others, and best-fit their documents with ``items``."""
        order = sorted(range(len(self.bins)), key=lambda b: self.room[b] + rng.random(), reverse=True)
        opened = set(order[:max(1, int(len(order) * share))])
        items = items + [i for b in opened for i in self.bins[b]]
        self.bins = [x for b, x in enumerate(self.bins) if b not in opened]
        self.room = [x for b, x in enumerate(self.room) if b not in opened]
        self.best_fit(items)


def evolve(lengths: list[int], size: int, parents: list[list[int]], seed: int,
           population: int = 6, children: int = 12) -> list[int]:
    """Bin number of each item after breeding ``children`` from ``parents`` and fresh individuals."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    people = []
    for numbers in parents:
        bins: list[list[int]] = [[] for _ in range(max(numbers) + 1)]
        for i, b in enumerate(numbers):
            bins[b].append(i)
        people.append(Bins(lengths, size, bins))
    while len(people) < population:
        fresh = Bins(lengths, size)
        fresh.best_fit(list(range(len(lengths))))
        if people:
            fresh.shake([], rng, 0.3)
        people.append(fresh)
        if len(fresh.bins) == least:
            break
    for _ in range(children):
        people.sort(key=Bins.fitness, reverse=True)
        if len(people[0].bins) == least:
            break
        mother, father = people[0], people[rng.randrange(1, len(people))]
        people[-1] = mother.crossover(father, rng) if rng.random() < 0.5 else father.crossover(mother, rng)
    numbers = [0] * len(lengths)
    for b, members in enumerate(max(people, key=Bins.fitness).bins):
        for i in members:
            numbers[i] = b
    return numbers


def _epoch(state: DataFrame, size: int, epoch: int) -> DataFrame:
    """Evolve every island of every shard, starting from the individuals it was sent."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["bins"] = [
                evolve(lengths.tolist(), size, parents.reshape(-1, len(lengths)).tolist(), hash((shard, island, epoch)))
                for shard, island, lengths, parents in
                zip(frame["shard"], frame["island"], frame["lengths"], frame["parents"])]
            yield frame.drop(columns="parents")

    return state.mapInPandas(run, "shard long, items array<long>, lengths array<int>, island int, bins array<int>")


def pack_lengths(items: DataFrame, size: int, shard_items: int = 4096, islands: int = 2, epochs: int = 2) -> DataFrame:
    """(item, sequence_id, offset) for rows of (item, length), each length at most ``size``.

    ``item`` must be unique.  Shards hold about ``shard_items`` items each, so
    the bins they cannot share cost less than one sequence per shard.
    """
    shards = max(1, -(-items.count() // shard_items))
    listed = (items.groupBy(F.pmod(F.xxhash64("item"), F.lit(shards)).alias("shard"))
              .agg(F.sort_array(F.collect_list(F.struct("item", F.col("length").cast("int").alias("length")))).alias("x"))
              .select("shard", F.col("x.item").alias("items"), F.col("x.length").alias("lengths")))
    state = listed.select("*", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          F.array().cast("array<int>").alias("parents"))
    for epoch in range(epochs):
        best = cut(_epoch(state.repartition(max(2, shards * islands), "shard", "island"), size, epoch))
        sent = best.select("shard", "items", "lengths", "bins", F.explode(
            F.array_distinct(F.array("island", ((F.col("island") + 1) % islands).cast("int")))).alias("island"))
        state = sent.groupBy("shard", "island").agg(
            F.first("items").alias("items"), F.first("lengths").alias("lengths"),
            F.flatten(F.collect_list("bins")).alias("parents")).select("shard", "items", "lengths", "island", "parents")
    winners = best.groupBy("shard").agg(F.min_by(
        F.struct("items", "lengths", "bins"), F.struct(F.array_max("bins"), "island")).alias("w")).select("shard", "w.*")
    placed = winners.select("shard", F.explode_outer(F.arrays_zip("items", "lengths", "bins")).alias("x")).select(
        F.col("x.items").alias("item"), F.col("x.lengths").alias("length"),
        (F.col("x.bins") * F.lit(shards).cast("long") + F.col("shard")).alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_token: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in training sequences of ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset and, with ``keep_ids``, the piece's token ids as little-endian
    32-bit numbers.  Full pieces get negative sequence ids.
    """
    spark = docs.sparkSession
    pieces = docs.select("doc_id", token_pieces(spark, F.col("text"), vocabulary, size, end_token, keep_ids).alias("p"))
    pieces = pieces.select("doc_id", F.explode_outer("p").alias("p")).select("doc_id", "p.*")
    pieces = cut((pieces if keep_ids else pieces.drop("ids")).withColumn("item", F.monotonically_increasing_id()))
    full = F.col("length") == size
    places = pack_lengths(pieces.where(~full).select("item", "length"), size)
    whole = pieces.where(full).withColumn("sequence_id", -1 - F.col("item")).withColumn("offset", F.lit(0).cast("long"))
    return whole.unionByName(pieces.where(~full).join(places, "item")).drop("item")
