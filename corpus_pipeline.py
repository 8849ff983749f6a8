"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns what it keeps; `run`
writes every stage's result as Parquet under the session's shared folder, and
the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import near_duplicates, packing, quality_rules, repeated_passages, toxicity
from tallyhouse.llm.queries import tokenizer_file
from tallyhouse.plans.storage import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a model learnt from the folder's `labels` doesn't find toxic; all columns stay."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the standard quality policy keeps; all columns stay."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest doc_id; all columns stay."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that stand earlier; `n_chars` follows the text."""
    return repeated_passages.cut_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents' token ids in sequences of at most 4096, with the place of each."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packs the documents of a folder; returns the pieces of all training sequences."""
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
