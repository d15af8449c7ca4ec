"""The text operators applied to whole tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from unitlens.llm import (license_scan, near_duplicates as duplicates, ngram_scores, piece_sampling, pseudonyms as personal,
                          quality_ledger as quality, sharding, source_mixing, text_classifier, token_alignment, token_counts as counts,
                          vector_links)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed-rule bits and the policy's verdict for every document."""
    ledger = quality.rule_ledger(documents(spark, folder).select("doc_id", "text"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = [name for name in ledger.schema["ledger"].dataType.names if name not in first]
    return ledger.select("doc_id", *[f"ledger.{name}" for name in first], (~quality.passes("base")).alias("base_failed"),
                         quality.passes("2").alias("kept"), *[f"ledger.{name}" for name in others])


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, over two-word shingles."""
    return duplicates.near_duplicates(documents(spark, folder), shingle=2).withColumnRenamed("key", "doc_id")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; shards hold 64 MB of text at most."""
    return sharding.assign_shards(documents(spark, folder)).select("doc_id", "source", "n_bytes", "shard", "shard_bytes")


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and the licence sentences found."""
    return license_scan.scan_licences(documents(spark, folder)).select("doc_id", "licences", "licence_sentences")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as often as a mix of evened-out sources reads them, with their place in each pass."""
    return source_mixing.mix_sources(documents(spark, folder))


def sampled_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """One sampled segmentation of every document, and whether it decodes to the same text."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_sampling.encode_texts(documents(spark, folder).select("doc_id", "text"), model)
    decoded = piece_sampling.decode_texts(encoded.withColumnRenamed("text", "original"), model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          F.col("text").eqNullSafe(F.col("original")).alias("lossless"))


def pseudonymised(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with pseudonyms for its personal data, and how many values they replace; ``key`` defaults to the session's."""
    return personal.pseudonymise_texts(documents(spark, folder), key or personal.session_key(spark), count="n_pseudonyms").select("doc_id", "text", "n_pseudonyms")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every document, and whether they exceed a context of 2048."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return counts.count_tokens(documents(spark, folder), file).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, at a cosine of 0.95."""
    return vector_links.linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("key", "vec_id")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of the training documents."""
    return ngram_scores.score_texts(documents(spark, folder)).withColumnRenamed("key", "doc_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    classifier = text_classifier.fit_classifier(docs.filter(~held_out).join(labels, "doc_id"), "quality")
    scored = text_classifier.classify_texts(docs, classifier).withColumn("score", classifier.probability(1))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where a byte-level and a piece tokenizer cut every document alike, and how common its linked tokens are."""
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_texts(documents(spark, folder).select("doc_id", "text"), os.path.join(home, "byte_bpe_50k.json"),
                                          os.path.join(home, "piece_bpe_32k.model"))
    digest = F.when(F.col("alignment.n_a") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    short = aligned.select("doc_id", "alignment.n_a", "alignment.n_b", "alignment.n_groups", "alignment.links", digest.alias("groups_sha256")).checkpoint()
    rated = token_alignment.rate_links(short, token_alignment.link_counts(short))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "rating.n_links", "rating.n_best", "rating.count_sum", "groups_sha256")
