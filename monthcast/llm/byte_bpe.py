"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is split by a pattern, and each piece is merged on its own: again and
again the leftmost pair whose merged bytes have the lowest rank becomes one
token. Pieces new to a worker are merged together in padded numpy matrices,
one for each range of lengths: every row merges one pair per round, pairs are
looked up in a hash table, and finished rows leave the matrix. Pieces that are
too long for a matrix are merged by the same rule with a heap.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from monthcast.llm.words import mix, pieces

#: Splits contractions, letters, digits, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Largest piece in bytes for each matrix; longer pieces go through the heap.
WIDTHS = (4, 8, 16, 32, 64, 128, 256)
#: Pieces a worker remembers before it starts afresh, and the most rows of one matrix.
REMEMBERED, ROWS = 100_000, 1 << 14

_NONE = np.iinfo(np.int32).max


def default_rank_file() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; each line has a token in base64 and its rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class PairTable:
    """Rank of the token that two adjacent tokens merge into, by open addressing."""

    def __init__(self, tokens: list[bytes], ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for rank, token in enumerate(tokens)
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys = np.array([k for k, _ in pairs], np.uint64)
        values = np.array([v for _, v in pairs], np.int32)
        self._mask = (1 << (4 * len(pairs) + 16).bit_length()) - 1
        self._keys = np.full(self._mask + 1, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.full(self._mask + 1, _NONE, np.int32)
        self._steps = 0
        while len(keys):
            slots = self._slots(keys, self._steps)
            free = np.flatnonzero(self._values[slots] == _NONE)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[placed]], self._values[slots[placed]] = keys[placed], values[placed]
            keys, values = np.delete(keys, placed), np.delete(values, placed)
            self._steps += 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        return (mix(keys).astype(np.int64) + step) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged rank of each pair; the largest int32 where it does not merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        out = np.full(keys.shape, _NONE, np.int32)
        slots = self._slots(keys, 0)
        for _ in range(self._steps):
            hit = self._keys[slots] == keys
            out[hit] = self._values[slots[hit]]
            slots = (slots + 1) & self._mask
        return out


class BytePairEncoder:
    """Encodes texts to token ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._pairs = PairTable(tokens, self._ranks)
        self._bytes = np.array([self._ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of each text."""
        parts = [self._split(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list({part for found in parts for part in found}.difference(self._known))
        self._known.update(zip(new, self._merge_all([part.encode() for part in new]), strict=True))
        return [b"".join(map(self._known.__getitem__, found)) for found in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _merge_all(self, parts: list[bytes]) -> list[bytes]:
        out = [b""] * len(parts)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        low = 0
        for width in WIDTHS:
            group = np.flatnonzero((sizes > low) & (sizes <= width))
            for at in range(0, len(group), ROWS):
                rows = group[at : at + ROWS].tolist()
                for row, ids in zip(rows, self._merge_matrix([parts[i] for i in rows], width), strict=True):
                    out[row] = ids
            low = width
        for row in np.flatnonzero(sizes > low).tolist():
            out[row] = self._merge_long(parts[row])
        return out

    def _merge_matrix(self, parts: list[bytes], width: int) -> list[bytes]:
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        columns = np.arange(width)
        ids = np.zeros((len(parts), width), np.int32)
        ids[columns < sizes[:, None]] = self._bytes[np.frombuffer(b"".join(parts), np.uint8)]
        # ranks[r, c]: what the tokens in columns c and c + 1 merge into; the last column stays empty.
        ranks = np.full((len(parts), width), _NONE, np.int32)
        ranks[:, :-1] = np.where(columns[1:] < sizes[:, None], self._pairs.ranks(ids[:, :-1], ids[:, 1:]), _NONE)
        out = [b""] * len(parts)
        rows = np.arange(len(parts))
        while len(rows):
            at = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), at]
            done = merged == _NONE
            if done.any():
                for row, size, tokens in zip(rows[done].tolist(), sizes[done].tolist(), ids[done], strict=True):
                    out[row] = tokens[:size].astype("<u4").tobytes()
                left = ~done
                rows, sizes, ids, ranks, at, merged = (x[left] for x in (rows, sizes, ids, ranks, at, merged))
                if not len(rows):
                    break
                width = int(sizes.max())
                ids, ranks, columns = ids[:, :width], ranks[:, :width], columns[:width]
            every = np.arange(len(rows))
            # Closes the gap behind each merged pair.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[every, at] = merged
            sizes = sizes - 1
            ranks[every, at] = _NONE
            ranks[:, -1] = _NONE
            for move in (-1, 0):
                left = at + move
                r = np.flatnonzero((left >= 0) & (left + 1 < sizes))
                ranks[r, left[r]] = self._pairs.ranks(ids[r, left[r]], ids[r, left[r] + 1])
        return out

    def _merge_long(self, part: bytes) -> bytes:
        ids: list[int | None] = self._bytes[np.frombuffer(part, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        tokens, ranks = self._tokens, self._ranks

        def pair(i: int) -> tuple[int, int] | None:
            j = after[i]
            rank = None if j < 0 else ranks.get(tokens[ids[i]] + tokens[ids[j]])
            return None if rank is None else (rank, i)

        heap = [found for i in range(len(ids)) if (found := pair(i))]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] is None or pair(i) != (rank, i):
                continue
            gone = after[i]
            ids[i], ids[gone] = rank, None
            after[i] = after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (found := pair(k)):
                    heapq.heappush(heap, found)
        return np.array([i for i in ids if i is not None], "<u4").tobytes()


_ENCODERS: dict[tuple[int, str], BytePairEncoder] = {}


def _encoder(tokens: Broadcast, pattern: str) -> BytePairEncoder:
    """One encoder per worker process, so that later tasks find its table and known pieces."""
    key = (hash(tuple(tokens.value)), pattern)
    if key not in _ENCODERS:
        _ENCODERS[key] = BytePairEncoder(tokens.value, pattern)
    return _ENCODERS[key]


def encode_texts(
    docs: DataFrame,
    rank_file: str | None = None,
    pattern: str = PATTERN,
    text_column: str = "text",
    ids_column: str = "ids",
    decoded_column: str | None = None,
) -> DataFrame:
    """Replaces each text by its token ids, packed as little-endian unsigned 32-bit integers.

    Special tokens are not looked for: their strings are ordinary text. Null
    and empty texts have no ids (an empty value). ``rank_file`` is read once,
    where the job starts; it defaults to :func:`default_rank_file`. With
    ``decoded_column`` the ids are decoded again in the same pass, and their
    bytes returned for comparison. Other columns are kept; none of them may
    bear the name of a new one.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokens, pattern)
        for piece in pieces(batches, text_column):
            ids = encoder.encode(text or "" for text in piece[text_column].to_pylist())
            piece = piece.drop_columns([text_column]).append_column(ids_column, pa.array(ids, pa.binary()))
            if decoded_column:
                piece = piece.append_column(decoded_column, pa.array(map(encoder.decode, ids), pa.binary()))
            yield piece

    fields = T.StructType([field for field in docs.schema.fields if field.name != text_column]).add(ids_column, "binary")
    return docs.mapInArrow(run, fields.add(decoded_column, "binary") if decoded_column else fields)


def decode_ids(
    encoded: DataFrame, rank_file: str | None = None, ids_column: str = "ids", bytes_column: str = "decoded"
) -> DataFrame:
    """Appends the bytes that the packed ids in ``ids_column`` stand for; null stays null."""
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokens, PATTERN)
        for piece in pieces(batches, ids_column):
            found = [None if ids is None else encoder.decode(ids) for ids in piece[ids_column].to_pylist()]
            yield piece.append_column(bytes_column, pa.array(found, pa.binary()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields]).add(bytes_column, "binary"))
