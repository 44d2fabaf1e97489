"""Corpus jobs over a data folder with the tables documents, labels, benchmark and embeddings.

Each function takes (spark, data_dir) and works on the whole of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.llm import decontamination, fingerprints, language, mixing, near_duplicates, personal_data, quality_classifier
from fjallstat.llm import quality_rules, secret_scan, sharding, target_sampling, token_files, vector_codes
from fjallstat.llm.spans import by_kind, by_start, count_kind, described
from fjallstat.session import new_folder
from fjallstat.sources.tables import table_path

#: The id that ends each document in the token files.
END_OF_DOCUMENT = 2


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, item_id, coverage, tiles."""
    return decontamination.benchmark_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document: doc_id, source, size, source_size, target, taken."""
    mixed = mixing.mix(_read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back: doc_id, start, n_tokens, ids_crc32.

    The tokenizer file is taken from the folder named by TOKENIZER_DIR.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), tokenizer, folder, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them: doc_id, held_out, lang_pred, score."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = quality_classifier.in_fold(4, 2)
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each document and whether the quality rules keep it."""
    return quality_rules.screen(_read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts and a digest for the general rules, and all spans."""
    found = secret_scan.find_secrets(_read(spark, data_dir, "documents").select("doc_id", "text"))
    general = [rule.kind for rule in secret_scan.GENERAL_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(general))
    return found.select(
        "doc_id",
        *[count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind in general],
        F.sha2(described(by_start(base, general)), 256).alias("base_sha256"),
        described(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group and number of links: doc_id, class_id, n_links, text_class."""
    classes = near_duplicates.near_duplicate_classes(_read(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links", "text_class")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    law names what holds for the shards: `bytes`, near-equal sums of size.
    grown_shard is null, since full shards pass documents on.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    docs = _read(spark, data_dir, "documents").select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    placed = sharding.shard_documents(docs, F.col("size"), shards=8)
    added = {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    return placed.withColumns(added).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels: doc_id, held_out, score, predicted."""
    docs, held_out = _read(spark, data_dir, "documents").select("doc_id", "text"), quality_classifier.in_fold(5, 0)
    weights = quality_classifier.train_quality_model(docs, _read(spark, data_dir, "labels").where(~held_out))
    scored = quality_classifier.score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts and a digest for the fixed forms, and all spans."""
    found = personal_data.find_personal_data(_read(spark, data_dir, "documents").select("doc_id", "text"))
    forms = [kind for kind in personal_data.KINDS if kind != "term"]
    base = F.filter("personal", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id",
        *[count_kind(F.col("personal"), kind).alias(f"n_{kind}") for kind in forms],
        F.sha2(described(by_kind(base, forms)), 256).alias("base_sha256"),
        described(F.col("personal")).alias("spans"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of the embeddings: vec_id, code, error, label_error, codebooks_sha256."""
    coded, books = vector_codes.compress_vectors(_read(spark, data_dir, "embeddings"))
    code = F.concat_ws("", F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")))
    return vector_codes.with_label_error(coded).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a tenth of the documents, those most like the benchmark first: doc_id, n_features, weight, score, rank."""
    return target_sampling.resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of its edited and its next text, with their likeness."""
    compared = fingerprints.compare_with_edited(_read(spark, data_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.described(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.described(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
