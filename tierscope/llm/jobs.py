"""Corpus jobs over the `documents` and `embeddings` tables of a folder.

Each job is `job(spark, folder) -> DataFrame`.  It applies one operator of
this package to the whole table with production settings and reports what the
operator found in columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.llm import curve_packing, language_id, max_sketch, multiset_hash, ngram_join, pivot_index, secret_scan, source_mixing, string_kernel, suffix_tree_lm, virtual_slots, window_join
from tierscope.session import fresh_dir
from tierscope.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 1


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def byte_tokenizer(folder: str | None = None) -> str:
    """Content of the byte-level tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "benchmark"))


def _fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to, by its id; documents without an id are in none."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text under a suffix tree learnt from four fifths of them, beside that of single words."""
    scored = suffix_tree_lm.score_documents(_documents(spark, folder), _fold(5) != 1)
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + 0.5 * (F.col("vocabulary") + 1))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")


def paragraph_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next document; report how alike they are."""
    text, half = F.col("text"), F.floor(F.char_length("text") / 2).cast("int")
    pairs = multiset_hash.with_next_document(_documents(spark, folder)).withColumn(
        "edited", F.concat(F.left(text, F.char_length(text) - half), F.left(F.col("next"), half))
    )
    told = pairs.select(F.struct("id", F.char_length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("sha")).alias("id"), "text", "edited", "next")
    return multiset_hash.compare_texts(told).select(
        F.col("id.id").alias("doc_id"), F.col("id.n_chars").alias("n_chars"), F.col("id.sha").alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.ngram_components(_documents(spark, folder), width=3, share=(90, 100))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with its sources at flattened weights, documents repeated or left out by a Poisson draw."""
    return source_mixing.mix_sources(_documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Divide all documents over 16 shards of near equal bytes."""
    shards = virtual_slots.shard_documents(_documents(spark, folder), f"{fresh_dir(spark, 'slot-map')}/slot_map")
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences along a curve through their contents."""
    pieces = curve_packing.pack_documents(_documents(spark, folder), byte_tokenizer(), END_ID, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts and a digest of the known forms, and all spans with those that look random."""
    scanned = secret_scan.scan_secrets(_documents(spark, folder)).select("doc_id", F.col("secret_spans").alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] < len(secret_scan.FORMS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{form[0]}") for k, form in enumerate(secret_scan.FORMS)]
    return scanned.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"), secret_scan.spans_text(F.col("spans")).alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return pivot_index.near_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learnt from three quarters of the labelled documents."""
    fold = _fold(4)
    docs = _documents(spark, folder).select("doc_id", "text", "lang")
    found = language_id.identify_languages(docs, fold != 2)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every text is, learnt from four fifths of the labels."""
    fold = _fold(5)
    labels = spark.read.parquet(table_path(folder, "labels")).where(fold != 0)
    scored = string_kernel.score_toxicity(_documents(spark, folder), labels)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten-word windows of benchmark items, and which items those are."""
    found = window_join.find_items(_documents(spark, folder), _benchmark(spark, folder))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return max_sketch.rank_documents(_documents(spark, folder), _benchmark(spark, folder))
