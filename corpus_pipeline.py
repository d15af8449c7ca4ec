"""Prepare a training corpus from ``documents``: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes (spark, docs, folder) and returns the rows that go on; ``run`` writes every
stage as Parquet in the shared checkpoint folder and reads it back for the next one, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from unitlens.llm import near_duplicates, piece_sampling, pseudonyms, quality_ledger, source_mixing
from unitlens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_ledger.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class: five-word shingles, similarity 0.8."""
    return near_duplicates.drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms under the key of the session."""
    return pseudonyms.pseudonymise_texts(docs, pseudonyms.session_key(spark))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until sources are nearly even, each pass in an order of its own."""
    return source_mixing.mix_sources(docs).sort("mix_pass", "mix_block", "mix_row").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode texts as sampled pieces."""
    return piece_sampling.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", pseudonymise),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
