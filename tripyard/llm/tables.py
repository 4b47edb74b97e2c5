"""Shared helpers: saved intermediate tables, skew-proof joins and text columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.sources.filesystem import work_root

SALTS = 16


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later jobs reread the files instead of computing ``df`` again, also after executors are lost.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_join(left: DataFrame, right: DataFrame, on: list[str], spread: Column, how: str = "left") -> DataFrame:
    """Join on ``on`` with every key's left rows dealt over ``SALTS`` tasks by ``spread``.

    ``right`` holds few rows per key and is repeated once per salt, so a key holding a third of
    all left rows loads no single task. NULL keys match nothing. The copies are never broadcast: Spark
    estimates their size without the repetition, and the driver would hold all of them. A saved table needs no
    copies: a plain join broadcasts it once or splits large keys by itself.
    """
    left = left.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def whole_text(name: str = "text") -> Column:
    """The text column with NULL read as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def hash_bucket(name: str, buckets: int) -> Column:
    """crc32 of an id's decimal text modulo ``buckets``: a fixed split into folds."""
    return F.pmod(F.crc32(F.col(name).cast("string").cast("binary")), F.lit(buckets))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents, drawn evenly by a hash of their id.

    Rows without a label are left out. The bound keeps the training set, and what is
    learnt from it, the same size however large the corpus is.
    """
    drawn = (
        labels.where(F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(drawn), "doc_id")


def carried(df: DataFrame, *results: str) -> list[Column]:
    """All columns of ``df`` but those named like the operator's ``results``, which replace them."""
    return [F.col(f"`{name}`") for name in df.columns if name not in results]
