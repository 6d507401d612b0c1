"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.decontaminate import benchmark_leaks
from dimflow.llm.edit_probe import fingerprint_stability
from dimflow.llm.licenses import find_licenses
from dimflow.llm.line_templates import drop_recurring_lines
from dimflow.llm.mixture import mix_sources
from dimflow.llm.near_duplicates import near_duplicates
from dimflow.llm.packaged_archives import read_archives, write_archives
from dimflow.llm.page_text import main_text
from dimflow.llm.prefix_trie import coded_turns, lend_openings, prefix_trie
from dimflow.llm.quality import ACCEPT, learn_quality, quality_score
from dimflow.llm.ranked_search import ranked_search
from dimflow.llm.repeated_passages import drop_repeated_passages
from dimflow.llm.url_filters import ALLOW, BLOCK, judge_urls
from dimflow.sources.files import scratch_root

#: (host, beginning of the path, verdict)
URL_RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
             ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix to target weights takes from every document."""
    return (mix_sources(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that repeat an earlier one's, with their offsets."""
    return drop_repeated_passages(_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to packaged archives and report what reading them back gives.

    A page without an id is archived, too, and reported without one.
    """
    archives = write_archives(_table(spark, folder, "pages"), f"{scratch_root(spark)}/archives")
    page = {c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return (read_archives(archives, with_payload=False)
            .select(page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page["refers_to"].alias("refers_to")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it."""
    return fingerprint_stability(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation beginnings, after conversations took over shared first turns."""
    return prefix_trie(lend_openings(coded_turns(_table(spark, folder, "conversations"))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
