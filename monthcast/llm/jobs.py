"""The operators of this package applied to whole tables with production settings.

Each job takes the session and the folder that holds the tables as
``<name>.parquet``, and returns a row per document or page unless it says
otherwise.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.byte_bpe import encode_texts
from monthcast.llm.decontamination import find_benchmark_items
from monthcast.llm.hard_negatives import mine_hard_negatives
from monthcast.llm.importance import draw_like_target
from monthcast.llm.language import fit_language_model, identify_languages
from monthcast.llm.line_runs import remove_repeated_runs
from monthcast.llm.page_text import extract_text, learn_name_costs
from monthcast.llm.passages import remove_repeated_passages
from monthcast.llm.quality import fit_line_model, rate_documents
from monthcast.llm.shards import assign_shards
from monthcast.llm.simhash import group_near_duplicates
from monthcast.llm.vector_search import top_products
from monthcast.llm.web_archives import page_record_id, read_archives, write_archives
from monthcast.sources.storage import scratch_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables, f"{name}.parquet"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    pages = table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_text(pages, learned=learn_name_costs(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of 13 words or more that an earlier document holds, and a digest of the rest."""
    return remove_repeated_passages(table(spark, tables, "documents"), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash of 3-word shingles and the smallest id in its group of near duplicates."""
    return group_near_duplicates(table(spark, tables, "documents"), shingle=3, max_distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, share of content lines and verdict for each document, with a line model fitted to the labelled ones."""
    docs = table(spark, tables, "documents")
    return rate_documents(docs, fit_line_model(docs, table(spark, tables, "labels")))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Puts the documents into 24 contiguous shards of nearly equal bytes."""
    return assign_shards(table(spark, tables, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's byte-pair tokens, and a digest of what they decode to."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return encode_texts(docs, decoded_column="decoded").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's text without the runs of three or more lines, or 50 or more words, that occurred before."""
    return remove_repeated_runs(table(spark, tables, "documents"), min_lines=3, min_words=50)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every web page to web archives and lists the records read back from them."""
    archives = write_archives(table(spark, tables, "pages"), scratch_dir(spark, "web-archives"))
    start, end = (len(part) for part in page_record_id(0).split("0"))

    def page_id(record_id: str):
        return F.expr(f"substring({record_id}, {start + 1}, length({record_id}) - {start + end})").cast("long")

    return read_archives(archives, with_payload=False).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def leaked_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """A row for each benchmark item that a document contains, re-parameterised items included."""
    return find_benchmark_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of each document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draws a quarter of the documents of at least 20 words, those that resemble the benchmark more often."""
    return draw_like_target(table(spark, tables, "documents"), table(spark, tables, "benchmark"), percent=25, min_words=20)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five largest inner products with every fiftieth vector, components in 256ths."""
    vectors = table(spark, tables, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth vector, components in 256ths.

    A seventh of the vectors counts under the next label, as training with noisy labels does.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables, "embeddings").withColumn("label", label)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"), scale=256)
