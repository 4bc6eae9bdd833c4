"""Whole stretches of texts as one array of bytes, for work in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def stretches(sizes: np.ndarray, most_bytes: int) -> list[tuple[int, int]]:
    """Cut a batch of texts of these ``sizes`` into ranges of about ``most_bytes``; each text stays whole."""
    number = (np.cumsum(sizes, dtype=np.int64) - sizes) // most_bytes
    cuts = [*np.flatnonzero(np.diff(number, prepend=-1)), len(sizes)]
    return list(zip(cuts, cuts[1:]))


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line end, and where each text begins and the last one ends."""
    nothing, line_end = (pa.scalar(x, pa.large_binary()) for x in (b"", b"\n"))
    lines = pc.binary_join_element_wise(texts.cast(pa.large_binary()), nothing, line_end)
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lines.offset:lines.offset + len(lines) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of each run of bytes that are ``inside`` a word."""
    inside = np.concatenate(([False], inside, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts = edges[::2]
    text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(np.searchsorted(starts, offsets)))
    return starts, edges[1::2] - starts, text_of


def packed(characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The up to 8 bytes from each start as one number that sorts like the bytes.

    ``characters`` needs 8 bytes after the last start.
    """
    rows = np.lib.stride_tricks.sliding_window_view(characters, 8)[starts]
    words = rows.view(">u8").ravel().astype(np.uint64)
    unused = (64 - 8 * lengths).astype(np.uint64)
    return words >> unused << unused


def changes(values: list[np.ndarray]) -> np.ndarray:
    """Whether each place differs from the one before in any of ``values``."""
    changed = np.zeros(len(values[0]), bool)
    changed[:1] = True
    for value in values:
        changed[1:] |= value[1:] != value[:-1]
    return changed
