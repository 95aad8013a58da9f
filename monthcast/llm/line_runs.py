"""Removes runs of lines that already occurred, by winnowing over line hashes.

Every window of consecutive lines selects its line with the least hash as a
fingerprint, so two equal runs of at least a window's length always share one.
Fingerprints that occur once are dropped. The others carry the hashes of the
lines around them, which extends each match both ways: all windows that
contain the fingerprint are compared, and those that occurred before mark
their lines for removal. Windows that follow each other add up to whole runs.

Shorter runs count if they hold many words. Each window of so few lines is a
fingerprint of its own and goes through the same steps.

Everything is built from DataFrame functions. Occurrences are compared with
the first one only, never with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.tables import restored_id, stored, texts_by_id

#: A line break before a line that has a word; blank lines stay with the line before them.
_BREAK = r"\n(?=[ \t\x0B\f\r]*[^ \t-\r])"
_BLANKS = " \t\n\x0b\f\r"
_WORD = r"[^ \t-\r]++"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deletes every run of at least ``min_lines`` lines or ``min_words`` words that occurred before, in the same order.

    Earlier means in a document with a smaller id, or further up in the same
    one; the first occurrence stays. Returns a row per given row: the id,
    ``n_lines``, ``n_removed`` and ``kept_text``.

    Runs consist of whole lines, words are what blanks separate. Lines are
    compared without blanks at their end. A blank line belongs to the line
    before it and goes or stays with it. Null and empty texts come
    back empty. A null id counts as larger than any other; rows with equal ids
    and texts are one document, so none of them loses lines to another. Ids must
    be whole numbers. Other columns are ignored, but for those named in
    ``carry``, which are returned in a struct column ``carried``.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = texts_by_id(docs, id_column, text_column, carry).withColumn("digest", F.xxhash64("body"))
    carried = ["carried"] if carry else []
    lines = F.split("body", _BREAK, -1)
    hashed = stored(
        texts.select(
            F.struct("rid", "digest").alias("doc"),
            F.transform(lines, lambda x: F.xxhash64(F.rtrim(x, F.lit(_BLANKS)))).alias("h"),
            F.transform(lines, lambda x: F.regexp_count(x, F.lit(_WORD))).alias("words"),
        ),
        "lines",
    )
    removed = _later_lines(_repeated_fingerprints(hashed, min_lines, min_words), min_lines)
    out = (
        texts.select("rid", "digest", lines.alias("lines"), *carried)
        .join(removed, ["rid", "digest"], "left")
        .withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    )
    kept = F.expr("transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i])")
    return out.select(
        restored_id().alias(id_column),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
        F.array_join(kept, "\n").alias("kept_text"),
        *carried,
    )


def _repeated_fingerprints(hashed: DataFrame, width: int, min_words: int) -> DataFrame:
    """Fingerprints that occur more than once, with the hashes of the lines (``around``) in the windows they stand for."""
    # Windows next to each other often choose the same line. Its number tells; comparing hashes as well would take far longer.
    chosen = f"""transform(array_distinct(transform(sequence(0, size(h) - {width}), i ->
        array_min(transform(slice(h, i + 1, {width}), (x, k) -> struct(x AS hash, i + k AS at))).at)), at ->
            struct(h[at] AS hash, greatest(at - {width - 1}, 0) AS start, least(at + {width}, size(h)) AS end))"""
    found = [F.expr(f"if(size(h) < {width}, array(), {chosen})")]
    found += [_wordy_windows(n, min_words) for n in range(1, width)]
    prints = hashed.select("doc", "h", F.explode(F.concat(*found)).alias("pick")).select(
        "doc",
        F.col("pick.hash").alias("hash"),
        F.col("pick.start").alias("start"),
        F.slice("h", F.col("pick.start") + 1, F.col("pick.end") - F.col("pick.start")).alias("around"),
    )
    # Stored, so that the join can split a fingerprint that very many places share.
    repeated = stored(prints.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated")
    return stored(prints.join(repeated, "hash"), "fingerprints")


def _wordy_windows(lines: int, min_words: int) -> Column:
    """The windows of ``lines`` lines with at least ``min_words`` words.

    Those are left out in which both windows of one line less have as many,
    since these mark the same lines.
    """

    def words(start: str, n: int) -> str:
        return " + ".join(f"words[{start} + {k}]" for k in range(n)) or "0"

    return F.expr(
        f"""if(size(h) < {lines}, array(), transform(
            filter(sequence(0, size(h) - {lines}), i -> {words("i", lines)} >= {min_words}
                AND least({words("i", lines - 1)}, {words("i + 1", lines - 1)}) < {min_words}),
            i -> struct(xxhash64(slice(h, i + 1, {lines}), {lines}) AS hash, i AS start, i + {lines} AS end)))"""
    )


def _later_lines(prints: DataFrame, width: int) -> DataFrame:
    """For each document, the numbers (``gone``) of the lines in windows that occurred before."""
    windows = (
        prints.select(
            "doc",
            F.explode(
                F.expr(
                    f"""transform(sequence(0, greatest(size(around) - {width}, 0)), i ->
                        struct(start + i AS at, slice(around, i + 1, {width}) AS window))"""
                )
            ).alias("w"),
        )
        .select(
            F.xxhash64("w.window").alias("key"),
            F.xxhash64(F.reverse("w.window"), F.lit(1)).alias("key2"),
            F.size("w.window").alias("lines"),
            F.struct("doc", F.col("w.at").alias("at")).alias("place"),
        )
    )
    first = stored(
        windows.groupBy("key", "key2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "first-places",
    )
    later = windows.join(first, ["key", "key2"]).where("place > first")
    # Where a run overlaps its own first occurrence, that occurrence stays whole.
    start = F.when(
        F.col("place.doc") == F.col("first.doc"), F.greatest("place.at", F.col("first.at") + F.col("lines"))
    ).otherwise(F.col("place.at"))
    end = F.col("place.at") + F.col("lines") - 1
    return (
        later.select(F.col("place.doc.*"), F.explode(F.sequence(start, end)).alias("line"))
        .groupBy("rid", "digest")
        .agg(F.collect_set("line").alias("gone"))
    )
