"""Language identification from known words first, then from parts of words.

A word that the model knows is scored by how often each language uses it. An
unknown word is scored by its character n-grams, of the longest length at
which the model knows any of them.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm.words import pieces, whole, window_hashes

#: Documents of each language that the model learns from, chosen by a hash of their text.
SAMPLE_DOCUMENTS = 300
#: The longest n-grams, and how often a word or n-gram must occur to be known.
LONGEST, LEAST_COUNT = 5, 3
UNKNOWN = "und"

_find_words = re.compile(r"[^\W\d_]+").findall


def _grams(word: str, n: int) -> list[str]:
    """The word's n-grams; its ends are marked, so that beginnings and endings count as such."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel(NamedTuple):
    """Log frequencies per language, centred over the languages.

    ``words`` maps known words to rows of ``scores``; ``grams`` has, for each
    size, the sorted hashes of the known n-grams and their rows.
    """

    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    scores: np.ndarray


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def fit_language_model(
    docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Learns word and n-gram frequencies from about ``sample`` documents of each language.

    Rows without a text or a language are left out. Without any others the
    model knows no language and answers ``und``.
    """
    known = docs.select(docs[text_column].alias("body"), docs[language_column].alias("language")).dropna()
    sizes = {r["language"]: r["n"] for r in known.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for language, n in sizes.items():
        share = F.when(F.col("language") == language, min(1.0, sample / n)).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("body"), F.lit(1_000_003)) / 1_000_003 < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            words: dict[str, Counter] = defaultdict(Counter)
            for body, language in zip(piece["body"].to_pylist(), piece["language"].to_pylist(), strict=True):
                words[language].update(_find_words(body.lower()))
            for language, found in words.items():
                counts: Counter = Counter()
                for word, n in found.items():
                    counts[0, word] += n
                    for size in range(1, LONGEST + 1):
                        for gram in _grams(word, size):
                            counts[size, gram] += n
                yield pa.record_batch(
                    {
                        "language": [language] * len(counts),
                        "size": pa.array([size for size, _ in counts], pa.int32()),
                        "part": [part for _, part in counts],
                        "n": pa.array(counts.values(), pa.int64()),
                    }
                )

    counted = (
        chosen.mapInArrow(count, "language string, size int, part string, n long")
        .groupBy("size", "part")
        .pivot("language", languages or [UNKNOWN])
        .agg(F.sum("n"))
        .fillna(0)
    )
    columns = [f"`{c}`" for c in counted.columns[2:]]
    rows = counted.where(F.expr(" + ".join(columns)) >= LEAST_COUNT).toArrow() if languages else None
    if rows is None:
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0), np.float32))
    counts = np.stack([rows.column(i).to_numpy() for i in range(2, rows.num_columns)], axis=1).astype(float)
    sizes_of, parts, grams = rows["size"].to_numpy(), np.array(rows["part"].to_pylist(), object), {}
    for size in range(LONGEST + 1):
        own = np.flatnonzero(sizes_of == size)
        counts[own] = np.log((counts[own] + 0.5) / (counts[own].sum(axis=0) + 0.5 * max(len(own), 1)))
        if size:
            keys = window_hashes(_codes("".join(parts[own])), size)[::size]
            grams[size] = np.sort(keys), own[np.argsort(keys)]
    words = {parts[row]: row for row in np.flatnonzero(sizes_of == 0).tolist()}
    total = sum(sizes.values())
    prior = np.log([sizes[language] / total for language in languages])
    return LanguageModel(languages, prior, words, grams, (counts - counts.mean(axis=1, keepdims=True)).astype(np.float32))


def _unknown_words(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Scores of words that the model does not know, from their longest known n-grams."""
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    open_words = np.arange(len(words))
    for size in range(LONGEST, 0, -1):
        known, rows = model.grams[size]
        if not len(open_words) or not len(known):
            continue
        marked = [f"<{words[i]}>" for i in open_words.tolist()]
        first = np.concatenate([[0], np.cumsum([len(word) for word in marked])])
        places = whole(first, size)
        keys = window_hashes(_codes("".join(marked)), size)[places]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        word = (np.searchsorted(first, places, side="right") - 1)[hit]
        n = np.bincount(word, minlength=len(open_words))
        for language in range(len(model.languages)):
            found = np.bincount(word, model.scores[rows[at[hit]], language], len(open_words))
            scores[open_words, language] = found / np.maximum(n, 1)
        open_words = open_words[n == 0]
    return scores


def _predict(model: LanguageModel, texts: list[str | None]) -> Iterator[tuple[str, float]]:
    """The likeliest language of each text and its probability."""
    found = [_find_words(text.lower()) if text else [] for text in texts]
    distinct = list(set().union(*found))
    rows = np.array([model.words.get(word, -1) for word in distinct], np.int64)
    scores = model.scores[rows] if len(model.scores) else np.zeros((len(distinct), 0), np.float32)
    unknown = np.flatnonzero(rows < 0)
    if model.languages:
        scores[unknown] = _unknown_words(model, [distinct[i] for i in unknown.tolist()])
    number = {word: i for i, word in enumerate(distinct)}
    for words in found:
        if not model.languages or not any(letter.isalpha() for word in words for letter in word):
            yield UNKNOWN, 0.0
            continue
        own = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        total = model.prior + scores[own].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        yield model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    language_column: str = "lang_pred",
    score_column: str = "score",
) -> DataFrame:
    """Appends the likeliest language of each text, and its probability from 0 to 1.

    A null text, or one without a letter, gets ``und`` and 0. A text of which
    the model knows nothing gets the commonest language. The two new columns
    must not exist yet.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_column):
            found = list(_predict(held.value, piece[text_column].to_pylist()))
            piece = piece.append_column(language_column, pa.array([language for language, _ in found], pa.string()))
            yield piece.append_column(score_column, pa.array([score for _, score in found], pa.float64()))

    fields = T.StructType([*docs.schema.fields]).add(language_column, "string").add(score_column, "double")
    return docs.mapInArrow(run, fields)
