"""The corpus operators over a folder of tables, each with the parameters used in production.

Every function takes a session and the folder that holds `documents`, `labels`,
`pages` and `embeddings` as Parquet.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    centroid_clusters,
    class_ngrams,
    near_duplicates,
    near_vectors,
    packing,
    quality_rules,
    repeated_passages,
    repeated_windows,
    token_records,
    toxicity,
    trie_bpe,
    url_filter,
)
from tallyhouse.plans.storage import materialize, shared_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passages_repeated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that also occur earlier, with the place of a copy."""
    return repeated_passages.repeated_passages(_table(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes all documents into record files, and reads each sequence's place, length and checksum back."""
    folder = f"{shared_root(spark)}/token-records/{uuid.uuid4().hex}"
    token_records.write_records(_table(spark, source_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_records.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality ledger of all documents with the standard policy's verdict."""
    return quality_rules.judged(_table(spark, source_dir, "documents"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 20-word windows that stand earlier."""
    return repeated_windows.remove_repeated_windows(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw a third of them."""
    return toxicity.held_out_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allows or blocks every page by its URL."""
    return url_filter.judge(_table(spark, source_dir, "pages"), URL_RULES)


def vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_vectors.near_vectors(_table(spark, source_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all documents' token ids, and of the texts decoded from them."""
    coded = trie_bpe.digests(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", F.col("ids").alias("ids_sha256"), F.col("decoded").alias("decoded_sha256"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates.near_duplicates(_table(spark, source_dir, "documents"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json")).withColumn(
        "ids_crc32", F.crc32("ids")
    ).drop("ids")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings in 40 clusters, with how tight each is."""
    return centroid_clusters.cluster_vectors(_table(spark, source_dir, "embeddings"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is, by word classes learnt from six sevenths of them."""
    return class_ngrams.held_out_scores(_table(spark, source_dir, "documents"))


def rule_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality rule rejects, and what it alone does, from a stored ledger that a policy can be tuned on."""
    ledger = materialize(quality_rules.ledger(_table(spark, source_dir, "documents")))
    return quality_rules.ablation(ledger, quality_rules.STANDARD)
