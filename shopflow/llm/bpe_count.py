"""Token counts by byte-pair merging, without producing token ids.

A word's symbols form a linked list and its mergeable neighbours a heap ordered
by merge rank; the lowest rank is merged until none is left.  The count is the
number of initial symbols minus the number of merges.  Words repeat, so each
task remembers the counts of the pieces it has seen, up to a fixed number.

Special strings of the vocabulary (such as an end-of-text mark) count as one
token wherever they stand in a text.  A null text counts as empty: 0 tokens.
"""

from __future__ import annotations

import heapq
import json
import re

import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A cut before a blank that follows a visible character never changes the words.
CROWDED = re.compile(r"\s ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairMerger:
    """Counts tokens with the merge table of a ``tokenizers`` JSON file."""

    def __init__(self, path: str, remember: int = 700_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.symbols = byte_symbols()
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = Remembered(self.merged_length, remember)
        self.stretches = Remembered(
            lambda part: sum(map(self.words.__getitem__, WORDS.findall(" " + part))), remember)

    def merged_length(self, word: str) -> int:
        """Number of tokens of one word."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        n, ranks = len(symbols), self.ranks
        if n < 2:
            return n
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = symbols[i] + symbols[j], None
            merges += 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return n - merges

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(self.count(x) for x in self.special.split(text) if x)
        if CROWDED.search(text):
            return sum(map(self.words.__getitem__, WORDS.findall(text)))
        first, *rest = text.split(" ")
        return sum(map(self.words.__getitem__, WORDS.findall(first))) + sum(map(self.stretches.__getitem__, rest))


class Remembered(dict):
    """A function's results by argument, of which the first ``size`` short ones are kept."""

    def __init__(self, function, size: int):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, key: str):
        value = self.function(key)
        if len(self) < self.size and len(key) < 64:
            self[key] = value
        return value


_mergers: dict[str, PairMerger] = {}


def share_file(spark: SparkSession, path: str) -> str:
    """Send a local vocabulary file to every executor; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def token_counts(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """struct(n_bytes, n_tokens) of each whole text, for a byte-level ``tokenizers`` JSON file."""
    name = share_file(spark, vocabulary)

    @F.pandas_udf("n_bytes long, n_tokens long")
    def counted(texts: pd.Series) -> pd.DataFrame:
        if name not in _mergers:
            _mergers[name] = PairMerger(SparkFiles.get(name))
        merger = _mergers[name]
        return pd.DataFrame([(len(t.encode("utf-8", "surrogatepass")), merger.count(t)) for t in texts.fillna("")],
                            columns=["n_bytes", "n_tokens"])

    return counted(text)
