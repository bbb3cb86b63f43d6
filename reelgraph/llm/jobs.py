"""One function per operator, taking (spark, root), with production parameters.

``root`` is the folder holding documents.parquet, pages.parquet and
embeddings.parquet.  Every function works on the whole table and returns a row
per document, page, piece or vector with short columns derived from what its
operator produces: digests and counts instead of texts and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..settings import apply_recommended, work_dir
from . import (bestfit, extraction, languages, mixing, neighbours, packing, pii, quality, simhash, urls,
               warc)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_recommended(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to deduplicated web archives and list what they hold."""
    pages = _table(spark, root, "pages")
    path = work_dir(spark, "archives")
    warc.write_archives(warc.resolve_revisits(pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
        F.col("html").alias("payload"))), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in the training sequences."""
    pieces = packing.cut_documents(_table(spark, root, "documents"), packing.default_tokenizer())
    return packing.number_sequences(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "task",
        "ordinal"))


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in as few sequences as possible."""
    pieces = bestfit.cut_documents(_table(spark, root, "documents"), bestfit.default_tokenizer())
    return bestfit.place_pieces(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "ordinal"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or terms that disclose it."""
    found = pii.find(_table(spark, root, "documents").select("doc_id", "text"))
    is_base = lambda s: s["kind"] < pii.KINDS.index("term")

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == pii.KINDS.index(kind))).cast(
            "bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.PATTERNS),
        F.sha2(pii.written(F.filter("_spans", is_base)), 256).alias("base_sha256"),
        pii.written(F.col("_spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.document_shares(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's statistics and whether it is fit for training."""
    return quality.judge(_table(spark, root, "documents")).select(
        "doc_id", *quality.COUNTS, "base_failed", "distance", "kept")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return urls.judge(_table(spark, root, "pages"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's near-duplicates and whether it stands for its group."""
    return neighbours.near_duplicates(_table(spark, root, "embeddings"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page, by its text, markup, address and host."""
    return languages.identify(_table(spark, root, "pages"), _table(spark, root, "documents"))
