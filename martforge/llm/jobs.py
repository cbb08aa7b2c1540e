"""Runnable corpus jobs: each takes a SparkSession and the folder of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.best_fit import best_fit_packed
from martforge.llm.decontamination import benchmark_matches, covered_words
from martforge.llm.language_model import scored
from martforge.llm.line_dedup import repeated_lines
from martforge.llm.packing import packed
from martforge.llm.quality_rules import failed_fixed_rules, judged, text_measures
from martforge.llm.simhash import near_duplicates
from martforge.llm.substring_dedup import without_repeated_passages
from martforge.llm.surrogates import with_surrogates
from martforge.llm.text import saved
from martforge.llm.url_filters import UrlRule, judge_urls
from martforge.llm.warc import read_archives, with_revisits, write_archives
from martforge.session import scratch_path

URL_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).drop("url")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages and the items these come from."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scanned = benchmark_matches(documents, _table(spark, folder, "benchmark"))
    n_hit = F.size(covered_words(F.col("matches"))).cast("bigint")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda match: match["item"])))
    return scanned.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules of its source."""
    measured = text_measures(_table(spark, folder, "documents").select("doc_id", "lang", "source", "text"))
    rated = judged(saved(measured.drop("text"), "quality-measures"))
    return rated.select(
        "doc_id", "measures.*", failed_fixed_rules(F.col("measures")).alias("base_failed"), "kept", "lang", "source"
    ).drop("n_lines")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(documents, "doc_id").select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed(_table(spark, folder, "documents"), tokenizer, with_ids=False)
    return pieces.withColumnRenamed("key", "doc_id").drop("ids")


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the fewest training sequences of 4096 tokens that best fit finds."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit_packed(_table(spark, folder, "documents"), tokenizer, with_ids=False)
    return pieces.withColumnRenamed("key", "doc_id").drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list their records."""
    records = with_revisits(_table(spark, folder, "pages"), "page_id", "html")
    archives = saved(write_archives(records, scratch_path(spark, "warc")), "archives")
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines that repeat an earlier line of the corpus, and where that one stands."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = repeated_lines(documents, "doc_id").withColumnRenamed("key", "doc_id")
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_lines", "n_links")],
        F.coalesce(F.size("repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
        "repeated",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many words lie in passages that stand earlier in the corpus, and a digest of the rest."""
    found = without_repeated_passages(_table(spark, folder, "documents"), with_text=False)
    return found.withColumnRenamed("key", "doc_id").drop("kept_text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = _table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return scored(documents, "held_out").withColumnRenamed("key", "doc_id")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates of the same type and format.

    The key is read from ``SURROGATE_KEY``; without one, surrogates are the same for everybody.
    """
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return with_surrogates(documents, os.environ.get("SURROGATE_KEY", ""))
