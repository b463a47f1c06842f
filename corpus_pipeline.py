"""Turn the raw ``documents`` table into packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before it kept, and the folder of the raw tables; all but the last return the columns
of ``documents``. ``run`` writes every step's result as Parquet in the shared scratch
folder and reads it again, so a lost executor costs no more than the step at hand.

Documents keep their row and text unless a step decides otherwise. Null texts have no
language and go in the first step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, jaccard_join, language_id, packing, phrase_dedup
from tallyspark.session import scratch_root

SEQUENCE = 4096  # tokens of a training sequence


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those that are far less clearly in a language than labelled ones are.

    Without labels to learn from, every text with letters stays.
    """
    lettered = docs.where(language_id.has_letter(F.col("text")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labelled = lettered.where("lang is not null")
    net = language_id.fit(labelled.where(~held_out))
    limit = language_id.least_clarity(labelled.where(held_out), net) if net else 0.0
    if limit == 0:
        return lettered
    unclear = language_id.predict(lettered, net).where(F.col("clarity") < limit)
    return lettered.join(unclear.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of copies and near copies."""
    first = jaccard_join.similar_groups(docs).where("component_id = doc_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents that consist of nothing else."""
    left = phrase_dedup.remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(
        F.col("n_chars"))).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents contaminated with benchmark passages."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.where(~decontamination.contaminated()).select("doc_id"), "doc_id", "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in training sequences.

    The ids stay with their places, as the edited texts are not kept. A task holds them for a whole group of
    pieces, so the groups follow from the amount of text as well as from the number of documents.
    """
    size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    pieces = packing.token_pieces(docs, packing.default_tokenizer(), SEQUENCE)
    return packing.pack(pieces, size[0] + (size[1] or 0) // SEQUENCE, SEQUENCE)


STAGES = [
    ("language id", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
