"""Words of many texts at once: their places and hashes as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomial sums over the UTF-8 bytes, so
they do not depend on the process, the batch or the position of a word, and a
lost task computes the same values again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of about this many bytes, to bound a task's memory.
PIECE_BYTES = 1 << 20

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a piece: byte ranges in ``data``, and the first word of each text (one more entry at the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of rows whose texts hold about ``limit`` bytes; no row is split."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
        # Workers stay alive between tasks; what one batch needed is not held for the next job.
        pa.default_memory_pool().release_unused()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, joined, and the offsets of each text in them; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    held = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _is_space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


_SPACE = _is_space()


def find_words(texts: pa.Array) -> Words:
    """The words of every text."""
    data, offsets = utf8(texts)
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    out = []
    for step in (_STEP, inverse):
        p = np.full(n, step, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    source = np.arange(256, dtype=np.uint64)
    if fold:
        source[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix((source + np.uint64(1)) * _BASE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; with ``fold``, A-Z count as a-z."""
    if not len(data):
        return np.zeros(len(starts), np.uint64)
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(fold)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, n: int, seed: int = 1) -> np.ndarray:
    """Hash of every ``n`` consecutive entries, by the place of the first; windows may cross texts (see ``whole``)."""
    count = max(0, len(hashes) - n + 1)
    step = np.uint64((0x9FB21C651E98DF25 + 2 * seed) % (1 << 64))
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * step + hashes[k : k + count]
    return mix(out + np.uint64(seed))


def whole(first: np.ndarray, n: int) -> np.ndarray:
    """Places of the windows of ``n`` words that lie within one text."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return np.flatnonzero(room >= n)


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    span = 1
    while span < n:
        step = min(span, n - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values


def belongs(rows: np.ndarray, keys: np.ndarray, found: pa.Array) -> np.ndarray:
    """Whether each key is in the list that ``found`` holds for the key's text."""
    lists = found.fill_null([]) if found.null_count else found
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    salt = mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
    return np.isin(keys ^ salt[rows], listed ^ salt[owner])
