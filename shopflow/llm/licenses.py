"""Finding short licence notices in running text, typing errors included.

A notice of n characters that may hold k errors is cut into k + 1 pieces; by
the pigeonhole principle at least one piece occurs unchanged, so exact
searches for the pieces find every candidate place.  There the ``regex``
library's bounded-error matching decides and counts the errors.  Short names and
version numbers tell licences apart, so these words must stand there unchanged
and no other number beside them.

Texts are compared as words: A-Z lower-cased, everything else in ASCII that is
not a letter or digit separates words.  A null text has no words; repeated rows
each get their own result; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and digits stay, capitals become small, other ASCII characters become spaces.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Notice:
    label: str
    phrase: str
    errors: int
    #: Words of the phrase that may hold no error.
    fixed: tuple[str, ...] = ()
    #: Names of other licences that share the phrase; it counts only in texts without them.
    unless: tuple[str, ...] = ()


#: Notices that are searched word for word.
EXACT_NOTICES = (
    Notice("mit", "under the mit license", 0),
    Notice("apache-2", "apache license version 2", 0),
    Notice("cc-by-nc", "cc by nc", 0),
)

#: Notices that may hold errors; short codes that differ in one letter from another licence allow none.
FUZZY_NOTICES = (
    Notice("mit", "under the mit license", 2, ("mit",)),
    Notice("apache-2", "apache license version 2", 2, ("2",)),
    Notice("bsd", "under the bsd license", 2, ("bsd",)),
    Notice("bsd", "under the bsd 2 license", 2, ("bsd", "2")),
    Notice("bsd", "under the bsd 3 license", 2, ("bsd", "3")),
    Notice("gpl-2", "gnu general public license version 2", 3, ("gnu", "2")),
    Notice("gpl-3", "gnu general public license version 3", 3, ("gnu", "3")),
    Notice("lgpl", "gnu lesser general public license", 3, ("gnu",)),
    Notice("agpl", "gnu affero general public license", 3, ("gnu",)),
    Notice("mpl-2", "mozilla public license version 2", 3, ("2",)),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("cc-by-sa", "creative commons attribution sharealike", 3),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("cc-by-nd", "cc by nd", 0),
    Notice("cc0", "creative commons zero", 2, ("zero",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 5, ("this",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 5, (),
           ("apache software", "openssl", "php license", "apache license")),
    # short names, and the identifiers that the head of a source file gives
    *(Notice(f"{family}-{version}" if family == "gpl" else family, name, 0) for family in ("gpl", "lgpl", "agpl")
      for version in (2, 3) for name in (f"{family}v{version}", f"{family} v{version}")),
    *(Notice(label, f"spdx license identifier {name}", 1, tuple(name.split())) for label, name in (
        ("mit", "mit"), ("apache-2", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("gpl-2", "gpl 2 0"),
        ("gpl-3", "gpl 3 0"), ("lgpl", "lgpl 2 1"), ("lgpl", "lgpl 3 0"), ("agpl", "agpl 3 0"), ("mpl-2", "mpl 2 0"), ("cc0", "cc0 1 0"),
        ("cc-by-nc", "cc by nc"), ("cc-by-sa", "cc by sa"), ("cc-by-nd", "cc by nd"))),
)
#: A number behind these names makes them another licence.
ALONE = ("identifier mit",)

MATCHES = "n_words long, matches array<struct<label:string,exact:boolean,first_word:long,words:int,errors:int,score:double>>"


def seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """The pieces of a phrase, each with its place: at least one survives ``errors`` errors."""
    phrase = notice.phrase.encode()
    cuts = [len(phrase) * i // (notice.errors + 1) for i in range(notice.errors + 2)]
    return [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def _pattern(notice: Notice):
    parts = [(fixed, " ".join(words).encode()) for fixed, words in groupby(notice.phrase.split(), notice.fixed.__contains__)]
    end = rb"(?![^ ]| [0-9])" if notice.phrase.endswith(ALONE) else rb"(?![^ ])"
    return regex.compile(rb"(?be)(?<![^ ])%s%s" % (b" ".join(
        part if fixed else rb"(?:%s){e<=%d}" % (part, notice.errors) for fixed, part in parts), end))


def _numbers(words: bytes) -> list[bytes]:
    return [w for w in words.split() if w.isdigit()]


def _places(text: bytes, part: bytes):
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class WordPlaces:
    """Number of the word at a place in a line of words with single spaces around them."""

    def __init__(self, line: bytes):
        self.line = line

    @cached_property
    def spaces(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.line, np.uint8) == 32)

    def __getitem__(self, at: int) -> int:
        return int(np.searchsorted(self.spaces, at)) - 1


def find_exact(text: bytes, notices) -> list[tuple]:
    """Every place where a phrase's words stand one after another; ``text`` has single spaces around words."""
    words = WordPlaces(text)
    return [(x.label, True, words[at + 1], x.phrase.count(" ") + 1, 0, 1.0)
            for x in notices for at in _places(text, b" %s " % x.phrase.encode())]


def find_fuzzy(text: bytes, prepared) -> list[tuple]:
    """Places with at most the allowed errors, the best notice first where several overlap."""
    found = []
    for notice, parts, pattern in prepared:
        size, done = len(notice.phrase), set()
        if any(other.encode() in text for other in notice.unless):
            continue
        for offset, part in parts:
            for at in _places(text, part):
                begin = max(0, at - offset - notice.errors)
                if begin in done:
                    continue
                done.add(begin)
                if m := pattern.search(text, begin, min(len(text), begin + size + 2 * notice.errors + 3)):
                    errors = sum(m.fuzzy_counts)
                    if errors > notice.errors or notice.fixed and _numbers(m[0]) != _numbers(notice.phrase.encode()):
                        continue
                    found.append((errors / size, m.start(), m.end(), notice.label, errors))
    words, out = WordPlaces(text), []
    taken: list[tuple[int, int]] = []  # places of the notices so far, in order
    for share, a, b, label, errors in sorted(set(found)):
        k = bisect(taken, (a, b))
        if (k == 0 or taken[k - 1][1] <= a) and (k == len(taken) or taken[k][0] >= b):
            taken.insert(k, (a, b))
            out.append((label, False, words[a], words[b] - words[a], errors, 1.0 - share))
    return out


def notice_matches(text: Column, exact=EXACT_NOTICES, fuzzy=FUZZY_NOTICES) -> Column:
    """n_words and all matches: label, first word (from 0), number of words, errors and a score of 0 to 1."""

    @F.pandas_udf(MATCHES)
    def scan(texts: pd.Series) -> pd.DataFrame:
        prepared = [(x, seeds(x), _pattern(x)) for x in fuzzy]
        rows = []
        for raw in texts:
            words = (raw or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
            line = b" %s " % b" ".join(words)
            rows.append((len(words), find_exact(line, exact) + find_fuzzy(line, prepared)))
        return pd.DataFrame(rows, columns=["n_words", "matches"])

    return scan(text)
