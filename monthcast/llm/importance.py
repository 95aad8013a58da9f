"""Draws documents that resemble a target collection, by importance weights over hashed word runs.

Every run of words falls into one of a fixed number of buckets. A bucket's gain
says how much more common it is in the target than in the documents; a
document's weight is the mean gain of its runs, looked up in an array. Noise
that depends on the id alone turns the highest scores into a weighted draw.

The draw needs no sort of all scores: a quantile sketch brackets the cutoff,
exact counts outside the bracket confirm or widen it, and only the rows within
it are sorted to find the last document that is drawn.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.tables import numbered, restored_id, stored, texts_by_id
from monthcast.llm.words import pieces

#: The quantile sketch is off by up to this share of the rows.
SKETCH_ERROR = 1e-4


def _plain_bytes() -> bytes:
    """A-Z become a-z; every other byte below 128 that is neither letter nor digit becomes a space."""
    return bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


_PLAIN = _plain_bytes()


def run_buckets(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The buckets of all runs of 1 to ``longest`` words, repeats included, and the number of words."""
    words = text.translate(_PLAIN).split()
    hashes = list(map(crc32, words))
    found = [np.array(hashes, np.int64)]
    following = [b" " + word for word in words]
    for n in range(1, min(longest, len(words))):
        # A checksum goes on from that of the run without its last word.
        hashes = list(map(crc32, following[n:], hashes))
        found.append(np.array(hashes, np.int64))
    return np.concatenate(found) % buckets, len(words)


def _bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket; each task sends one sum per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches, "body"):
            for body in piece["body"].cast(pa.binary()).to_pylist():
                total += np.bincount(run_buckets(body, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("body").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies, rounded down."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _weights(
    gains: np.ndarray, longest: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            rows = []
            for body in piece["body"].cast(pa.binary()).to_pylist():
                held, n_words = run_buckets(body, longest, len(gains))
                rows.append((n_words, len(held), int(gains[held].sum()) // max(len(held), 1)))
            n_words, n_features, weight = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch({"rid": piece["rid"], "n_words": n_words, "n_features": n_features, "weight": weight})

    return run


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths from a digest of the seed and the id, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("rid").cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def _last_drawn(scored: DataFrame, percent: int) -> dict | None:
    """The last row that belongs to the highest ``percent`` percent of the scores; None if there is none."""
    margin = 2 * SKETCH_ERROR
    while True:
        low, high = (min(1.0, max(0.0, 1 - percent / 100 + side * margin)) for side in (-1, 1))
        rows, bracket = scored.agg(
            F.count(F.lit(1)), F.percentile_approx("score", [low, high], round(1 / SKETCH_ERROR))
        ).first()
        wanted = percent * rows // 100
        if not wanted:
            return None
        above, within = scored.agg(
            F.count_if(F.col("score") > bracket[1]), F.count_if(F.col("score").between(*bracket))
        ).first()
        if above < wanted <= above + within:
            break
        if margin > 1:
            raise RuntimeError("scores changed while they were counted")
        margin *= 8
    inside = numbered(scored.where(F.col("score").between(*bracket)), F.desc("score"), "rid", "tie", column="place")
    return inside.where(F.col("place") == wanted - above).first().asDict()


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
    id_column: str = "doc_id",
    text_column: str = "text",
    target_column: str = "text",
) -> DataFrame:
    """Draws ``percent`` percent of the documents, rounded down, those like ``target`` more often.

    Words are runs of digits, a-z and signs beyond ASCII; A-Z count as a-z.
    Features are all runs of 1 to ``longest`` words. Returns a row per given
    row: the id, ``n_features``, ``weight`` (thousandths of a log ratio),
    ``score`` (with noise) and ``rank``, from 1 for the highest score; ties go
    to the smaller id, and ``rank`` is null for what is not drawn. The percentage
    refers to documents of at least ``min_words`` words; shorter ones are never drawn.

    Null and empty texts have no features and weight 0. A null id counts as
    the largest; rows with equal ids are drawn one by one. An empty target
    leaves only smoothing and noise. Other columns are ignored. Ids must be
    whole numbers.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    texts = texts_by_id(docs, id_column, text_column)
    wanted = target.select(F.coalesce(target[target_column], F.lit("")).alias("body"))
    gains = bucket_gains(_bucket_counts(texts, longest, buckets), _bucket_counts(wanted, longest, buckets))
    scored = stored(
        texts.mapInArrow(_weights(gains, longest), "rid long, n_words long, n_features long, weight long").select(
            "*", (F.col("weight") + _noise(seed)).alias("score"), F.monotonically_increasing_id().alias("tie")
        ),
        "scores",
    )
    last = _last_drawn(scored.where(F.col("n_words") >= min_words), percent)
    if last is None:
        drawn = F.lit(False)
    else:
        score, rid = F.col("score"), F.col("rid")
        same = (rid < last["rid"]) | ((rid == last["rid"]) & (F.col("tie") <= last["tie"]))
        drawn = (F.col("n_words") >= min_words) & ((score > last["score"]) | ((score == last["score"]) & same))
    ranked = numbered(scored.where(drawn), F.desc("score"), "rid", "tie", column="rank")
    left = scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(left).select(restored_id().alias(id_column), "n_features", "weight", "score", "rank")
