"""Removes passages that an earlier document already holds, word for word.

Repeated windows are found level by level. Windows of a short length are
counted over the whole collection; only where they repeat is the window of
about twice that length looked at, and so on up to the wanted length. On the
shortest level a window stands for its surroundings: of the short windows
within each window of the next length, the one with the least hash is counted.
Equal long windows choose equal short ones, so nothing that repeats is missed,
and only about a quarter of the positions is counted.

A document with the same text as an earlier one loses every word that a window
covers, so it needs no comparison and is set aside before the windows are
counted.

Windows are compared by 64-bit hashes. Counting combines before the shuffle,
so a passage that a third of all documents share is no burden on one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.tables import restored_id, texts_by_id
from monthcast.llm.words import Words, belongs, find_words, pieces, sliding_min, span_hashes, whole, window_hashes

#: Bits of the hashes on the shortest level. It only chooses candidates, so a rare wrong match does no harm.
COARSE_BITS = 48
#: Windows are halved down to a length below this one.
SHORTEST = 12


def level_lengths(window: int) -> list[int]:
    """The window lengths to go through: each about twice the one before, the last is ``window``."""
    lengths = [window]
    while lengths[0] >= SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _candidates(words: Words, lengths: list[int], level: int, found: pa.Array | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, texts and hashes of the windows of a level that can still repeat, given what ``found`` says of the level below."""
    hashes = span_hashes(words.data, words.starts, words.ends)
    length = lengths[level]
    if level == 0 and len(lengths) > 1:
        places = whole(words.first, lengths[1])
        keys = _representatives(hashes, lengths)[places]
    else:
        places = whole(words.first, length)
        keys = window_hashes(hashes, length)[places]
    rows = words.rows()[places]
    if level == 1:
        alive = belongs(rows, _representatives(hashes, lengths)[places], found)
    elif level > 1:
        half = window_hashes(hashes, lengths[level - 1])
        alive = belongs(rows, half[places], found) & belongs(rows, half[places + length - lengths[level - 1]], found)
    else:
        return places, rows, keys
    return places[alive], rows[alive], keys[alive]


def _representatives(hashes: np.ndarray, lengths: list[int]) -> np.ndarray:
    """For every window of the second level, the least hash of the first-level windows within it."""
    short = window_hashes(hashes, lengths[0]) >> np.uint64(64 - COARSE_BITS)
    return sliding_min(short, lengths[1] - lengths[0] + 1)


def _is_copy(piece: pa.RecordBatch) -> np.ndarray:
    """Which texts are among those that an earlier document has as well."""
    marked = np.zeros(piece.num_rows, bool)
    for row in np.flatnonzero(piece["copies"].is_valid().to_numpy(zero_copy_only=False)).tolist():
        marked[row] = hashlib.sha1(piece["body"][row].as_buffer()).hexdigest() in piece["copies"][row].as_py()
    return marked


def _copies(texts: DataFrame) -> DataFrame:
    """For each document that has the text of an earlier one, the digests of such texts."""
    digests = texts.select("rid", F.sha1("body").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("rid").alias("first_rid"), F.max("rid").alias("last_rid"))
    again = first.where("first_rid < last_rid").select("digest", "first_rid")
    later = digests.join(again, "digest").where("rid > first_rid")
    return later.groupBy("rid").agg(F.collect_set("digest").alias("copies"))


def _window_keys(lengths: list[int], level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists (hash, document) of a level's candidate windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            piece = piece.filter(pa.array(~_is_copy(piece)))
            words = find_words(piece["body"])
            _, rows, keys = _candidates(words, lengths, level, piece["found"] if level else None)
            order = np.lexsort((keys, rows)) if level else np.arange(len(keys))
            rows, keys = rows[order], keys[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
            ids = piece["rid"].to_numpy(zero_copy_only=False)
            yield pa.record_batch({"key": keys[new].view(np.int64), "rid": ids[rows[new]]})

    return run


def _strip(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops the words that the windows listed in ``found`` cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            lost: dict[int, np.ndarray] = {}
            copy = _is_copy(piece)
            marked = np.flatnonzero(piece["found"].is_valid().to_numpy(zero_copy_only=False))
            if len(marked):
                part = piece.take(pa.array(marked))
                words = find_words(part["body"])
                places = whole(words.first, window)
                keys = window_hashes(span_hashes(words.data, words.starts, words.ends), window)[places]
                hit = places[belongs(words.rows()[places], keys, part["found"])]
                edges = np.zeros(len(words.starts) + window + 1, np.int64)
                edges[hit] += 1
                edges[hit + window] -= 1
                covered = np.cumsum(edges)[: len(words.starts)] > 0
                lost = dict(zip(marked.tolist(), np.split(covered, words.first[1:-1]), strict=True))
            kept, total, removed = [], [], []
            for row, body in enumerate(piece["body"].cast(pa.binary()).to_pylist()):
                parts = body.split()
                if copy[row] and len(parts) >= window:
                    lost[row] = np.ones(len(parts), bool)
                total.append(len(parts))
                gone = lost.get(row)
                removed.append(0 if gone is None else int(gone.sum()))
                kept.append(b" ".join(parts if gone is None else compress(parts, ~gone)))
            yield pa.record_batch(
                {
                    "rid": piece["rid"],
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Removes every word inside a window of ``window`` words that also starts in a document with a smaller id.

    Windows are judged on the given texts, not on what earlier removals leave.
    Returns a row per given row: the id, ``n_words``, ``n_removed`` and
    ``kept_text`` (the kept words joined by one space).

    A null or blank text has no words; texts shorter than the window keep all
    of theirs. Rows with equal ids are one document: none of them loses words
    to another. A null id counts as larger than any other. Other columns are
    ignored. Ids must be whole numbers.
    """
    texts = texts_by_id(docs, id_column, text_column)
    texts = texts.join(_copies(texts), "rid", "left")
    lengths = level_lengths(window)
    found = None
    for level in range(len(lengths)):
        held = texts if found is None else texts.join(found, "rid")
        keys = held.mapInArrow(_window_keys(lengths, level), "key long, rid long")
        last = level == len(lengths) - 1
        first = [F.min("rid").alias("first_rid")] if last else []
        repeated = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), *first).where("n > 1").drop("n")
        hits = keys.join(repeated, "key")
        if last:
            hits = hits.where("rid > first_rid")
        found = hits.groupBy("rid").agg(F.collect_list("key").alias("found"))
    out = texts.join(found, "rid", "left").mapInArrow(
        _strip(window), "rid long, n_words long, n_removed long, kept_text string"
    )
    return out.select(restored_id().alias(id_column), "n_words", "n_removed", "kept_text")
