"""Turns raw documents into packed training sequences, one saved stage after another.

Toxic documents go, one document of each near-duplicate group stays, personal data is replaced,
sources are repeated to their mixing weights, and the result is tokenised and packed. Each stage
is written under ``spark.checkpoint.dir`` and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import mixture, packing, privacy, simhash, toxicity
from tripyard.llm.queries import (
    END_OF_DOCUMENT,
    SIMHASH_MAX_BITS,
    SIMHASH_SHINGLE_WORDS,
    TOKENIZER,
    TOXIC_FROM,
    table,
    toxicity_model,
)
from tripyard.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below the limit."""
    model = toxicity_model(spark, sf_dir)
    return docs.where(toxicity.toxicity(model, F.col("text"))["score"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicated(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced."""
    return privacy.sanitised(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their source's weight, in the order of the mixture's blocks."""
    placed = mixture.mixed(docs).repartitionByRange("_place.block", "_place.draw")
    return placed.sortWithinPartitions("_place.block", "_place.draw").drop("_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of even attention cost, in the order of the mixture's blocks: one row per piece of a document.

    Files are not read back in the order they were written in, so it is restored from their numbers.
    """
    file = docs.metadataColumn("_metadata")
    number = F.regexp_extract(file["file_name"], r"part-(\d+)", 1).cast("long")
    in_order = docs.select("doc_id", "text", number.alias("file"), file["row_index"].alias("row"))
    docs = in_order.repartitionByRange("file", "row").sortWithinPartitions("file", "row")
    return packing.packed(docs, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_OF_DOCUMENT)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", replace_private_data),
    ("source_mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the packed sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
