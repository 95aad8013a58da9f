"""A linear-chain conditional random field that marks a text's lines as content or boilerplate."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from monthcast.llm.words import Words, find_words, mix, span_hashes

#: Upper bounds of each measure's bins; a line has one feature per measure.
BINS = {
    "words": (2, 9, 40),
    "bytes_per_word": (3.0, 8.0, 14.0),
    "symbol_share": (0.0, 0.02, 0.08),
    "capital_share": (0.12, 0.5),
    "digit_share": (0.02, 0.25),
    "punctuation_share": (0.02, 0.06, 0.12),
    "repeated": (0.0,),
}
FIRST_FEATURE = np.cumsum([0, *(len(b) + 1 for b in BINS.values())])
CONTENT, BOILERPLATE = 0, 1


def _byte_class(signs: bytes) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(signs)] = 1
    return table


SYMBOLS = _byte_class(b"#*$%&|<>")
_CAPITALS = _byte_class(bytes(range(65, 91)))
_DIGITS = _byte_class(b"0123456789")
_PUNCTUATION = _byte_class(b"!\"'()+,-./:;=?@[\\]^_`{}~")
_LETTERS = _CAPITALS + _byte_class(bytes(range(97, 123))) + (np.arange(256) >= 192)


class Lines(NamedTuple):
    """Lines that have a word: their text's number, word counts, features, and whether an earlier line of the text is equal."""

    rows: np.ndarray
    words: np.ndarray
    features: np.ndarray
    repeated: np.ndarray


def counts_within(table: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of a class each byte range has."""
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(table[data], out=sums[1:])
    return sums[ends] - sums[starts]


def find_lines(texts: pa.Array, words: Words, offsets: np.ndarray) -> Lines:
    """The lines with a word, in order. ``words`` and ``offsets`` are those of the texts."""
    data = words.data
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends -= (ends > starts) & (data[ends - 1] == 10)
    first = np.searchsorted(words.starts, np.append(starts, len(data)))
    n = np.diff(first)
    starts, ends, n = starts[n > 0], ends[n > 0], n[n > 0]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    keys = span_hashes(data, starts, ends) ^ mix(rows.astype(np.uint64) + np.uint64(1))
    repeated = np.ones(len(keys), bool)
    repeated[np.unique(keys, return_index=True)[1]] = False
    letters = np.maximum(counts_within(_LETTERS, data, starts, ends), 1)
    size = np.maximum(ends - starts, 1)
    measures = {
        "words": n,
        "bytes_per_word": size / np.maximum(n, 1),
        "symbol_share": counts_within(SYMBOLS, data, starts, ends) / size,
        "capital_share": counts_within(_CAPITALS, data, starts, ends) / letters,
        "digit_share": counts_within(_DIGITS, data, starts, ends) / size,
        "punctuation_share": counts_within(_PUNCTUATION, data, starts, ends) / size,
        "repeated": repeated.astype(np.int64),
    }
    features = np.stack(
        [at + np.searchsorted(BINS[k], measures[k]) for at, k in zip(FIRST_FEATURE, BINS, strict=False)], axis=1
    )
    return Lines(rows, n, features, repeated)


class LineModel(NamedTuple):
    """Weights of the field: for boilerplate over content per feature, and for each pair of neighbouring labels."""

    unary: np.ndarray
    pairs: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of one text's lines, by Viterbi decoding."""
        (cc, cb), (bc, bb) = self.pairs.tolist()
        scores, back = self.unary[features].sum(axis=1).tolist(), []
        content, boiler = 0.0, scores[0]
        for score in scores[1:]:
            from_content, from_boiler = (content + cc, boiler + bc), (content + cb, boiler + bb)
            back.append((from_content[1] > from_content[0], from_boiler[1] > from_boiler[0]))
            content, boiler = max(from_content), max(from_boiler) + score
        at = int(boiler > content)
        labels = [at]
        for step in reversed(back):
            at = int(step[at])
            labels.append(at)
        return np.array(labels[::-1], np.int64)


def weak_labels(texts: list[np.ndarray], poor: np.ndarray) -> list[np.ndarray]:
    """Line labels from labels of whole texts.

    A line is boilerplate if its text is poor and lines like it, with the same
    features, take a larger share of poor texts than of others.
    """
    merged = np.concatenate(texts)
    _, kind = np.unique(merged, axis=0, return_inverse=True)
    kind = kind.ravel()
    from_poor = np.repeat(poor, [len(t) for t in texts])
    in_poor = np.bincount(kind[from_poor], minlength=kind.max() + 1) / max(from_poor.sum(), 1)
    in_rest = np.bincount(kind[~from_poor], minlength=kind.max() + 1) / max((~from_poor).sum(), 1)
    labels = (from_poor & (in_poor > in_rest)[kind]).astype(np.int64)
    return np.split(labels, np.cumsum([len(t) for t in texts])[:-1])


def fit(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 120, decay: float = 1e-3) -> LineModel:
    """Fits the field to labelled lines by gradient ascent on their likelihood."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes)
    sizes, longest = sizes[order], int(sizes.max())
    features = np.zeros((longest, len(texts), len(BINS)), np.int64)
    truth = np.zeros((longest, len(texts)), np.int64)
    for column, i in enumerate(order):
        features[: len(texts[i]), column], truth[: len(texts[i]), column] = texts[i], labels[i]
    live = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with a line at each place
    width, total = int(FIRST_FEATURE[-1]), int(sizes.sum())
    inside = np.arange(longest)[:, None] < sizes
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
    weights, speed, scale = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        unary, pairs = weights[:width], weights[width:].reshape(2, 2)
        score = np.stack([np.zeros_like(truth, float), unary[features].sum(axis=2)], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, longest):
            n = live[t]
            ahead[t, :n] = np.logaddexp.reduce(ahead[t - 1, :n, :, None] + pairs, axis=1) + score[t, :n]
        for t in range(longest - 2, -1, -1):
            n = live[t + 1]
            behind[t, :n] = np.logaddexp.reduce(pairs + (score[t + 1, :n] + behind[t + 1, :n])[:, None], axis=2)
        norm = np.logaddexp.reduce(ahead[0] + behind[0], axis=1)
        chance = np.where(inside, np.exp(ahead + behind - norm[:, None])[:, :, BOILERPLATE], 0)
        joint = ahead[:-1, :, :, None] + pairs + (score[1:] + behind[1:])[:, :, None] - norm[:, None, None]
        gradient = np.concatenate(
            [
                np.bincount(features[inside].ravel(), np.repeat((truth - chance)[inside], len(BINS)), width),
                (seen_pairs - np.exp(joint[inside[1:]]).sum(axis=0)).ravel(),
            ]
        )
        gradient = gradient / total - decay * weights
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        weights = weights + 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights[:width], weights[width:].reshape(2, 2))
