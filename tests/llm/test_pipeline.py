"""The corpus pipeline over a small folder of made-up documents and labels."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark):
    """The documents and what every stage made of them, by name."""
    draw, folder = random.Random(9), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("n", "rd", "st", "lt")]
    texts = [" ".join(draw.choices(words, k=draw.randint(20, 60))) for _ in range(400)]
    texts[:40] = [text + " vile scum vile" * 5 for text in texts[:40]]
    texts[100:120] = [texts[99]] * 20
    texts[200] += " write to ann.example@mail.example now"
    rows = [(i, text, "en", f"source{i % 3 if i % 2 else 0}", len(text)) for i, text in enumerate(texts)] + [(400, None, None, None, None), (401, "", "en", "source1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 40)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {"documents": spark.read.parquet(f"{folder}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        found[name] = corpus_pipeline.saved(stage(spark, list(found.values())[-1], folder), f"test-{name}")
    return found


def test_stages_take_effect_on_all_that_came_before(stages):
    ids = {name: {r[0] for r in df.select("doc_id").distinct().collect()} for name, df in stages.items()}
    assert ids["toxicity"] == set(range(40, 402))
    copies = set(range(99, 120))
    assert len(ids["near_duplicates"] & copies) == 1 and ids["near_duplicates"] >= ids["toxicity"] - copies - {400, 401}
    assert ids["private_data"] == ids["source_mixture"] == ids["packing"] == ids["near_duplicates"]
    assert stages["private_data"].where("text like '%ann.example%'").count() == 0
    assert all(df.columns == stages["documents"].columns for name, df in stages.items() if name != "packing")


def test_sequences_follow_the_mixture(spark, monkeypatch):
    """Written over many files, documents are packed in the order they were written in."""
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 50 + 1).cast("int")).alias("text"))
    written = corpus_pipeline.saved(rows.repartitionByRange(40, "doc_id").sortWithinPartitions("doc_id"), "test-order")
    monkeypatch.setattr(corpus_pipeline.packing, "GROUP_TOKENS", 4096)
    pieces = corpus_pipeline.pack_sequences(spark, written, "").groupBy("sequence_id").agg(F.min("doc_id"), F.max("doc_id")).orderBy("sequence_id").collect()
    firsts = np.array([r[1] for r in pieces])
    assert (np.maximum.accumulate(firsts) - firsts).max() <= 400 and firsts[0] < 400 and firsts[-1] > 2600
