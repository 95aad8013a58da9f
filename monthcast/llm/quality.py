"""Quality rules: simple counts of each text, and how much of it is content.

A linear-chain conditional random field labels the lines of a text as content
or boilerplate; the text passes if content lines hold enough of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthcast.llm.line_model import BINS, BOILERPLATE, SYMBOLS, LineModel, counts_within, find_lines, fit, weak_labels
from monthcast.llm.tables import restored_id, texts_by_id
from monthcast.llm.words import Words, find_words, mix, pieces, span_hashes, utf8, whole, window_hashes

#: Documents of each class that the line model is fitted to, and lines taken from each.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 1_500, 60

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> LineModel | None:
    """Fits the line model to labelled documents (1 good, 0 poor).

    It uses about ``sample`` documents of each class, chosen by a hash of the
    id. Of a document with more than ``sample_lines`` lines it uses that many
    in a row, from a place chosen by the same hash. Returns None if either class
    has no lines. Rows with null labels are left out.
    """
    known = labels.select(labels[id_column].cast("long").alias("rid"), labels[label_column].alias("good")).where(
        "good IN (0, 1) AND rid IS NOT NULL"
    )
    sizes = {row["good"]: row["n"] for row in known.groupBy("good").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for good, n in sizes.items():
        share = F.when(F.col("good") == good, min(1.0, sample / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("rid"), F.lit(1_000_003)) / 1_000_003
    chosen = known.where(draw < share).dropDuplicates(["rid"])
    # The sample's size is bounded by the parameter.
    taught = texts_by_id(docs, id_column, text_column).join(F.broadcast(chosen), "rid")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body"):
            lines = find_lines(piece["body"], find_words(piece["body"]), utf8(piece["body"])[1])
            parts = np.split(lines.features.astype(np.uint8), np.searchsorted(lines.rows, np.arange(1, piece.num_rows)))
            place = mix(piece["rid"].to_numpy().astype(np.uint64)).tolist()
            starts = [at % max(1, len(part) - sample_lines + 1) for at, part in zip(place, parts, strict=True)]
            parts = [part[at : at + sample_lines].tobytes() for at, part in zip(starts, parts, strict=True)]
            yield pa.record_batch({"good": piece["good"].cast(pa.int32()), "lines": pa.array(parts, pa.binary())})

    rows = [row for row in taught.mapInArrow(run, "good int, lines binary").collect() if row["lines"]]
    poor = np.array([row["good"] == 0 for row in rows], bool)
    if not poor.any() or poor.all():
        return None
    texts = [np.frombuffer(row["lines"], np.uint8).reshape(-1, len(BINS)).astype(np.int64) for row in rows]
    return fit(texts, weak_labels(texts, poor))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words in 3-word windows that it has twice or more."""
    places = whole(words.first, 3)
    rows = words.rows()
    keys = window_hashes(span_hashes(words.data, words.starts, words.ends), 3)[places]
    _, kind, n = np.unique(
        keys ^ mix(rows[places].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True
    )
    hit = places[n[kind] > 1]
    edges = np.zeros(len(rows) + 4, np.int64)
    edges[hit] += 1
    edges[hit + 3] -= 1
    covered = np.cumsum(edges)[: len(rows)] > 0
    return np.bincount(rows[covered], minlength=len(words.first) - 1)


def _measure(
    model: LineModel | None, carried_text: str | None = None
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Measures the texts in ``body``, or in that field of the carried columns, so that no text is sent twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if carried_text:
            batches = (b.append_column("body", b["carried"].field(carried_text).fill_null("")) for b in batches)
        leads = ((np.arange(256) & 0xC0) != 0x80).astype(np.int64)
        for piece in pieces(batches, "body"):
            _, offsets = utf8(piece["body"])
            words = find_words(piece["body"])
            lines = find_lines(piece["body"], words, offsets)
            n, rows = words.counts, piece.num_rows
            boiler = np.zeros(len(lines.rows), bool)
            if model is not None:
                for part in np.split(np.arange(len(lines.rows)), np.searchsorted(lines.rows, np.arange(1, rows))):
                    if len(part):
                        boiler[part] = model.label(lines.features[part]) == BOILERPLATE
            content = np.bincount(lines.rows, np.where(boiler, 0, lines.words), rows)
            chars = np.bincount(words.rows(), counts_within(leads, words.data, words.starts, words.ends), rows)
            found = {
                "n_words": n,
                "word_chars": chars.astype(np.int64),
                "n_symbols": counts_within(SYMBOLS, words.data, offsets[:-1], offsets[1:]),
                "n_dup_lines": np.bincount(lines.rows[lines.repeated], minlength=rows),
                "n_repeat_words": _repeated_words(words),
            }
            carried = {"carried": piece["carried"]} if "carried" in piece.schema.names else {}
            yield pa.record_batch(
                {"rid": piece["rid"], **found, "content_share": content / np.maximum(n, 1), **carried}
            )

    return run


def rate_documents(
    docs: DataFrame,
    model: LineModel | None,
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_content: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decides which documents are worth keeping.

    Returns a row per given row: the id; ``n_words``; ``word_chars``, their
    characters; ``n_symbols``, the characters ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in
    3-word windows that the text has twice or more; ``content_share``, the
    share of words in lines that ``model`` labels as content; ``base_failed``
    (too few words, or too large a share of repeated ones) and ``kept``.

    Null and empty texts have no words and fail. Without a model every line
    counts as content. Ids must be whole numbers. Other columns are ignored,
    but for those named in ``carry``, which are returned in a struct column
    ``carried``.
    """
    texts = texts_by_id(docs, id_column, text_column, carry)
    fields = T.StructType([T.StructField(c, T.LongType()) for c in ("rid", *COUNTS)]).add("content_share", "double")
    if carry:
        fields = fields.add(texts.schema["carried"])
    carried_text = text_column if text_column in carry else None
    measured = (texts.drop("body") if carried_text else texts).mapInArrow(_measure(model, carried_text), fields)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.select(
        restored_id().alias(id_column),
        *COUNTS,
        "content_share",
        failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= min_content)).alias("kept"),
        *(["carried"] if carry else []),
    )
