"""The corpus operators applied to a folder of tables.

Each function takes (spark, data_dir) and reads ``<name>.parquet`` from the
folder. Tokenizer files are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import (
    bpe_automaton,
    compression_quality,
    fill_in_middle,
    hard_negatives,
    packing,
    quality_rules,
    repeated_passages,
    simhash,
    similarity_join,
    surrogates,
    threshold_search,
    token_records,
    web_archives,
)
from tablelens.sources.store import fresh_path
from tablelens.sources.tables import read_table

#: Variable with the secret key that decides the replacements for personal data.
SURROGATE_KEY = "TABLELENS_SURROGATE_KEY"


def surrogate_key() -> str:
    """The key from the environment, or a new random one, with which nobody can
    guess originals by trying; replacements then differ from run to run."""
    return os.environ.get(SURROGATE_KEY) or secrets.token_hex(32)


def tokenizer_definition(name: str) -> str:
    """The content of a tokenizer's JSON file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.assess(docs, read_table(spark, data_dir, "labels").select("doc_id", "quality"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"stats.{n}") for n in names), "base_failed", "kept")


def document_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    definition = tokenizer_definition("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe_automaton.encode_column("text", definition).alias("ids"))
    decoded = coded.select("doc_id", "ids", bpe_automaton.decode_column("ids", definition).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to record files and report what the files hold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = fresh_path(spark, "document_tokens")
    token_records.write_token_records(docs, path, tokenizer_definition("word_bpe_49k.json"))
    stored = token_records.read_token_records(token_records.read_index(spark, path), path)
    return stored.select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest whole-number inner product for every 20th vector."""
    stored = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    # Components that are not finite stay so, and keep their vector out.
    scaled = lambda x: F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")).cast("double")).otherwise(x)
    vectors = stored.select("vec_id", F.transform("embedding", scaled).alias("embedding"))
    best = threshold_search.top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs elsewhere, and the rest with its digest.

    A cut may divide a character; what is left of it reads U+FFFD in ``text``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages.remove_repeated(docs)
    return found.select(
        "doc_id",
        "repeats.n_bytes",
        "repeats.n_removed",
        "repeats.n_spans",
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("repeats.kept").cast("string")).alias("text"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fixed quarter of the labels is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out)
    model = compression_quality.learn(docs, labels)
    scored = compression_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page to WARC packages and report the records read back."""
    path = fresh_path(spark, "page_archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages").select("page_id", "url", "html"), path)
    records = web_archives.read_records(web_archives.record_places(web_archives.list_packages(spark, path)))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_with_missing_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in its fill-in-middle training form, as digests of that form and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    made = made.select("doc_id", "made.*")
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three hard negatives for each positive of every 50th vector.

    A seventh of the labels is shifted by one first, so that there are near
    vectors of another label; scores are products of whole numbers.
    """
    stored = read_table(spark, data_dir, "embeddings")
    # Components that are not finite stay so, and keep their vector out.
    scaled = lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")).otherwise(x)
    vectors = stored.select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", scaled).alias("embedding"),
    )
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
    scores = {name: F.col(name).cast("long") for name in ("positive_score", "negative_score")}
    return found.withColumns(scores)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles; the first of each is kept."""
    found = similarity_join.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents with their sources, largest first, to find feeds that copy each other."""
    return similarity_join.group_report(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
