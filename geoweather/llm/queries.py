"""The corpus operations applied to whole tables of a folder.

Each function takes the session and the folder that holds the tables as
``<name>.parquet``, and returns one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweather.llm import (
    decontamination,
    exact_dedup,
    fill_in_middle,
    language_id,
    line_dedup,
    mixing,
    prefix_trie,
    quality,
    secrets,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from geoweather.llm.tables import Workspace, read_table

MAX_TOKENS = 512


def remainder(id_col: str, parts: int):
    """Which of ``parts`` folds a row belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and read the records back."""
    workspace = Workspace.create(spark, "warc")
    pages = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")
    )
    archives = f"{workspace.folder}/archives"
    warc.write_archives(pages, archives, workspace)
    records = warc.read_archives(spark, archives).where("problem IS NULL")
    page = F.regexp_extract("record_id", r"(-?\d+)$", 1).cast("long")
    refers_to = F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long")
    return records.select(page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to"), "target_uri")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds 512 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.token_count(spark, F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, Workspace.create(spark, "mix"), keep_text=False)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "row.source")


def mixed_text(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of text that the mix with source weights 5, 2, 1 consists of."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mixed_blocks(docs, Workspace.create(spark, "mixed-text"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with exactly the same text, and which one stays."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = exact_dedup.exact_duplicates(docs, Workspace.create(spark, "exact-dedup"), keep_text=False)
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat, nearly or fully, a line kept elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = line_dedup.duplicate_lines(docs, Workspace.create(spark, "line-dedup"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("removed").alias("n_removed"), "removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of ten benchmark words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    counted = found.select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
    )
    return counted.withColumn("contaminated", F.col("n_hit") > 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder("doc_id", 4) == 2
    labeller = language_id.train_labeller(docs.where(~held_out))
    found = language_id.detect_language(docs.select("doc_id", "text"), labeller)
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, Workspace.create(spark, "simhash"), keep_text=False)
    return found.select("row.doc_id", "fingerprint", "component_id")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = remainder("doc_id", 5) == 0
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train_model(docs, labels)
    found = toxicity.score_toxicity(docs, model).select("row.doc_id", "score", "sentences")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate secrets in all documents, each judged by a forest.

    The forest learns from the findings whose format settles what they are,
    and judges all of them.
    """
    workspace = Workspace.create(spark, "secrets")
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = secrets.with_features(secrets.candidates(docs), secrets.common_words(docs), workspace)
    found = workspace.save(found, "features")
    forest = secrets.train_forest(found.withColumn("label", secrets.labels_by_format(F.col("value"), F.col("before"))))
    return secrets.judge(found, forest).withColumnRenamed("id", "doc_id")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all conversations, in families that share their openings."""
    workspace = Workspace.create(spark, "prefix-trie")
    turns = prefix_trie.ordered_turns(read_table(spark, folder, "conversations"), workspace)
    return prefix_trie.prefix_trie(prefix_trie.shared_openings(turns, workspace), workspace)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, and whether it can be restored from that."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    made = fill_in_middle.fill_in_middle(docs)
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = quality.judged(docs, Workspace.create(spark, "quality"))
    return found.select("row.doc_id", *quality.COUNTS, "removed_words", "base_failed", "kept")
