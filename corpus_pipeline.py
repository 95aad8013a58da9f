"""Prepares a document collection for training: five stages, each over all that the one before kept.

Poor documents are dropped, lines that occurred before are deleted, one
document of each group of near duplicates stays, documents that hold benchmark
items are dropped, and the rest is encoded to token ids.

Each stage takes the session, its documents and the folder with the other
tables. All but the last return the columns of the documents they were given.
Rows with equal ids are one document and share its fate; a null id is an id
like any other. Documents whose lines are all deleted stay, with an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.byte_bpe import encode_texts
from monthcast.llm.decontamination import find_benchmark_items
from monthcast.llm.jobs import table
from monthcast.llm.line_runs import remove_repeated_runs
from monthcast.llm.quality import fit_line_model, rate_documents
from monthcast.llm.simhash import group_near_duplicates
from monthcast.llm.tables import stored, temporary_tables


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    model = fit_line_model(docs, table(spark, sf_dir, "labels"))
    return rate_documents(docs, model, carry=docs.columns).where("kept").select("carried.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes runs of three or more lines, or 50 or more words, that occurred before; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c != "text"]
    cleaned = remove_repeated_runs(docs, min_lines=3, min_words=50, carry=others)
    new = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("kept_text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(new.get(c, F.col("carried").getField(c)).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = group_near_duplicates(docs, shingle=3, max_distance=2)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leak"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    sized = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return encode_texts(sized, decoded_column="decoded").select(
        "doc_id",
        "ids",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("quality rules", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``.

    Each result is stored and read again by the next stage, and removed with
    everything else that led to it once that stage's own result is stored.
    """
    docs, before = table(spark, sf_dir, "documents"), []
    for _, stage in STAGES:
        with temporary_tables(spark) as made:
            made += before
            docs = stored(stage(spark, docs, sf_dir), "stage")
            before = [made.pop()]
    return docs
